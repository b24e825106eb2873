"""Dashboard reports over a folder of source tables.

Each function takes ``(spark, base)`` where ``base`` is the folder holding the
source tables, and returns the report as a lazy DataFrame. Change feeds are
not applied: the reports price the lines of the order-entry snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderstar.operators import analytics as A
from orderstar.operators import planning as PL
from orderstar.sources.tables import SourceTables


def _t(spark: SparkSession, base: str) -> SourceTables:
    return SourceTables(spark, base)


def total_net_sales_report(spark: SparkSession, base: str) -> DataFrame:
    """Headline: total net sales."""
    t = _t(spark, base)
    return A.total_net_sales(t.order_headers, t.order_details)


def total_gross_sales_report(spark: SparkSession, base: str) -> DataFrame:
    """Headline: total gross sales."""
    t = _t(spark, base)
    return A.total_gross_sales(t.order_headers, t.order_details)


def total_discount_report(spark: SparkSession, base: str) -> DataFrame:
    """Headline: total discount given."""
    t = _t(spark, base)
    return A.total_discount(t.order_headers, t.order_details)


def total_orders_report(spark: SparkSession, base: str) -> DataFrame:
    """Headline: number of orders that have lines."""
    t = _t(spark, base)
    return A.total_orders(t.order_headers, t.order_details)


def average_order_value_report(spark: SparkSession, base: str) -> DataFrame:
    """Average net sales per order."""
    t = _t(spark, base)
    return A.average_order_value(t.order_headers, t.order_details)


def sales_over_time_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily net sales by order date."""
    t = _t(spark, base)
    return A.sales_over_time(t.order_headers, t.order_details)


def gross_vs_net_by_month_report(spark: SparkSession, base: str) -> DataFrame:
    """Monthly gross and net sales."""
    t = _t(spark, base)
    return A.gross_vs_net_by_month(t.order_headers, t.order_details)


def discount_trend_by_month_report(spark: SparkSession, base: str) -> DataFrame:
    """Monthly discount given."""
    t = _t(spark, base)
    return A.discount_trend_by_month(t.order_headers, t.order_details)


def sales_by_quarter_report(spark: SparkSession, base: str) -> DataFrame:
    """Net sales per calendar quarter."""
    t = _t(spark, base)
    return A.sales_by_quarter(t.order_headers, t.order_details)


def sales_by_category_report(spark: SparkSession, base: str) -> DataFrame:
    """Net sales per product category."""
    t = _t(spark, base)
    return A.sales_by_category(t.order_headers, t.order_details, t.products, t.categories)


def top_products_report(spark: SparkSession, base: str) -> DataFrame:
    """The ten best-selling products."""
    t = _t(spark, base)
    return A.top_products(t.order_headers, t.order_details, t.products)


def top_customers_report(spark: SparkSession, base: str) -> DataFrame:
    """The ten best customers."""
    t = _t(spark, base)
    return A.top_customers(t.order_headers, t.order_details, t.customers)


def sales_by_country_report(spark: SparkSession, base: str) -> DataFrame:
    """Net sales per ship-to country."""
    t = _t(spark, base)
    return A.sales_by_country(t.order_headers, t.order_details)


def sales_by_employee_report(spark: SparkSession, base: str) -> DataFrame:
    """Net sales per employee."""
    t = _t(spark, base)
    return A.sales_by_employee(t.order_headers, t.order_details, t.employees)


def sales_by_reporting_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Net sales of every employee's whole team, through all levels."""
    t = _t(spark, base)
    return A.sales_by_reporting_line(t.order_headers, t.order_details, t.employees)


def orders_by_employee_report(spark: SparkSession, base: str) -> DataFrame:
    """Distinct orders per employee."""
    t = _t(spark, base)
    return A.orders_by_employee(t.order_headers, t.order_details, t.employees)


def freight_by_employee_report(spark: SparkSession, base: str) -> DataFrame:
    """Allocated freight per employee."""
    t = _t(spark, base)
    return A.freight_by_employee(t.order_headers, t.order_details, t.employees)


def approx_distinct_customers_by_month_report(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    t = _t(spark, base)
    return A.approx_distinct_customers_by_month(t.order_headers)


def approx_order_value_quantiles_report(spark: SparkSession, base: str) -> DataFrame:
    """Estimated median and 90th percentile of order value per year."""
    t = _t(spark, base)
    return A.approx_order_value_quantiles(t.order_headers, t.order_details)


def product_demand_forecast_report(spark: SparkSession, base: str) -> DataFrame:
    """Forecast monthly demand per product, and the forecast of the last months beside what was sold."""
    t = _t(spark, base)
    return PL.product_demand_forecast(t.order_headers, t.order_details)


def products_bought_together_report(spark: SparkSession, base: str) -> DataFrame:
    """The five products most often bought together with each product."""
    t = _t(spark, base)
    return PL.products_bought_together(t.order_headers, t.order_details)


def customer_cohort_retention_report(spark: SparkSession, base: str) -> DataFrame:
    """Customers of each first-order month that keep ordering, and what they spend."""
    t = _t(spark, base)
    return PL.customer_cohort_retention(t.order_headers, t.order_details)
