"""Dashboard queries over priced sales lines.

Each report prices the lines of existing orders exactly and aggregates with
decimal sums. Only the header columns a report needs are read, so the scan
of the orders table is pruned. Grouping by a skewed key (a customer with a
large share of orders, a best-selling product) is safe: aggregates combine
partially on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.money import TOTAL, freight_share
from orderstar.functions.text import clean_key, strip_white_space
from orderstar.operators.fact import sales_lines
from orderstar.session import shared_dir


def _sum(col: str) -> F.Column:
    return F.sum(col).cast(TOTAL).alias(col)


def total_net_sales(orders: DataFrame, details: DataFrame) -> DataFrame:
    return sales_lines(orders, details).agg(_sum("NetSales"))


def total_gross_sales(orders: DataFrame, details: DataFrame) -> DataFrame:
    return sales_lines(orders, details).agg(_sum("GrossSales"))


def total_discount(orders: DataFrame, details: DataFrame) -> DataFrame:
    return sales_lines(orders, details).agg(_sum("DiscountAmount"))


def total_orders(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct orders that have lines: a semi-join, then an exact count."""
    with_lines = orders.select("OrderID").join(details.select("OrderID"), "OrderID", "left_semi")
    return with_lines.agg(F.count(F.lit(1)).cast("long").alias("TotalOrders"))


def average_order_value(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Sum of net sales over distinct orders, rounded half-up; NULL when no lines.

    Summed per order first, so the distinct count is a plain count of the
    per-order rows. The operands' precisions leave the quotient 15 decimals,
    so that rounding to cents is the only rounding that counts.
    """
    per_order = sales_lines(orders, details).groupBy("OrderID").agg(F.sum("NetSales").alias("_net"))
    agg = per_order.agg(F.sum("_net").alias("_total"), F.count(F.lit(1)).alias("_orders"))
    value = F.when(
        F.col("_orders") > 0,
        F.round(F.col("_total").cast("decimal(24,2)") / F.col("_orders").cast("decimal(12,0)"), 2),
    )
    return agg.select(value.cast("decimal(24,2)").alias("AverageOrderValue"))


def sales_over_time(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Net sales per calendar date of OrderDate."""
    lines = sales_lines(orders, details, ["OrderDate"])
    return lines.groupBy(F.to_date("OrderDate").alias("OrderDate")).agg(_sum("NetSales"))


def _by_month(orders: DataFrame, details: DataFrame, cols: list[str]) -> DataFrame:
    lines = sales_lines(orders, details, ["OrderDate"])
    month = F.trunc(F.to_date("OrderDate"), "month").alias("MonthStart")
    return lines.groupBy(month).agg(*[_sum(c) for c in cols])


def gross_vs_net_by_month(orders: DataFrame, details: DataFrame) -> DataFrame:
    return _by_month(orders, details, ["GrossSales", "NetSales"])


def discount_trend_by_month(orders: DataFrame, details: DataFrame) -> DataFrame:
    return _by_month(orders, details, ["DiscountAmount"])


def sales_by_quarter(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Net sales per year and quarter of OrderDate, labelled like 2021-Q3."""
    lines = sales_lines(orders, details, ["OrderDate"])
    return quarterly(lines)


def quarterly(lines: DataFrame) -> DataFrame:
    """Group priced lines carrying OrderDate by year and quarter."""
    agg = lines.groupBy(
        F.year("OrderDate").cast("int").alias("Year"),
        F.quarter("OrderDate").cast("int").alias("Quarter"),
    ).agg(_sum("NetSales"))
    return agg.select(
        "Year", "Quarter",
        F.concat(F.col("Year").cast("string"), F.lit("-Q"), F.col("Quarter").cast("string")).alias("QuarterLabel"),
        "NetSales",
    )


def sales_by_category(
    orders: DataFrame, details: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Net sales per product category; unknown or NULL categories form one NULL row.

    Lines are summed per product first, so the product and category joins
    touch one row per product rather than one per line.
    """
    per_product = sales_lines(orders, details).groupBy("ProductID").agg(F.sum("NetSales").alias("_net"))
    prod = products.select(F.col("ProductID").alias("_pid"), F.col("CategoryID").alias("_cat"))
    cat = categories.select("CategoryID", "CategoryName")
    joined = (
        per_product.join(prod, per_product.ProductID == prod._pid, "left")
        .join(cat, F.col("_cat") == cat.CategoryID, "left")
    )
    return joined.groupBy(cat.CategoryID, "CategoryName").agg(F.sum("_net").cast(TOTAL).alias("NetSales"))


def _top(df: DataFrame, id_col: str, n: int) -> DataFrame:
    """Rank by NetSales desc, id asc (NULL last); keep the top ``n``."""
    order = [F.col("NetSales").desc(), F.col(id_col).asc_nulls_last()]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("Rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(orders: DataFrame, details: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest net sales, ties to the lower ProductID."""
    per_product = sales_lines(orders, details).groupBy("ProductID").agg(_sum("NetSales"))
    top = _top(per_product, "ProductID", n)
    names = products.select(F.col("ProductID").alias("_pid"), "ProductName")
    return top.join(names, top.ProductID == names._pid, "left").select(
        "Rank", "ProductID", "ProductName", "NetSales"
    )


def top_customers(orders: DataFrame, details: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers (id trimmed) with the highest net sales."""
    lines = sales_lines(orders, details, ["CustomerID"])
    per_customer = lines.groupBy(strip_white_space("CustomerID").alias("CustomerID")).agg(_sum("NetSales"))
    top = _top(per_customer, "CustomerID", n)
    names = customers.select(F.col("CustomerID").alias("_cid"), "CompanyName")
    return top.join(names, top.CustomerID == names._cid, "left").select(
        "Rank", "CustomerID", "CompanyName", "NetSales"
    )


def sales_by_country(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Net sales per ship-to country (trimmed; NULL, '' and blank as NULL)."""
    lines = sales_lines(orders, details, ["ShipCountry"])
    country = F.nullif(clean_key("ShipCountry"), F.lit("")).alias("Country")
    return lines.groupBy(country).agg(_sum("NetSales"))


def employee_names(employees: DataFrame) -> DataFrame:
    """EmployeeID and 'First Last', each part trimmed of edge white space."""
    return employees.select(
        F.col("EmployeeID").alias("_eid"),
        F.concat_ws(" ", strip_white_space("FirstName"), strip_white_space("LastName")).alias("EmployeeName"),
    )


def _by_employee(per_employee: DataFrame, employees: DataFrame, value: str) -> DataFrame:
    names = employee_names(employees)
    return per_employee.join(names, per_employee.EmployeeID == names._eid, "left").select(
        "EmployeeID", "EmployeeName", value
    )


def sales_by_employee(orders: DataFrame, details: DataFrame, employees: DataFrame) -> DataFrame:
    lines = sales_lines(orders, details, ["EmployeeID"])
    return _by_employee(lines.groupBy("EmployeeID").agg(_sum("NetSales")), employees, "NetSales")


def teams(employees: DataFrame) -> DataFrame:
    """(ManagerID, MemberID) for every member of every employee's team, themselves included.

    Each round joins the pairs with themselves and so doubles the number of
    levels covered, until nothing is added; circles end there too. The pairs
    number employees times levels above them.
    """
    ids = employees.select(F.col("EmployeeID").alias("ManagerID"))
    direct = employees.select(F.col("ReportsTo").alias("ManagerID"), F.col("EmployeeID").alias("MemberID"))
    themselves = ids.select("ManagerID", F.col("ManagerID").alias("MemberID"))
    shared_dir(employees.sparkSession)  # where checkpoints go
    pairs = direct.join(ids, "ManagerID", "left_semi").union(themselves).distinct().checkpoint()
    found, before = pairs.count(), 0
    while found > before:
        below = pairs.select(F.col("ManagerID").alias("_via"), F.col("MemberID").alias("_member"))
        pairs = (
            pairs.join(below, F.col("MemberID") == F.col("_via"))
            .select("ManagerID", F.col("_member").alias("MemberID")).distinct().checkpoint()
        )
        found, before = pairs.count(), found
    return pairs


def sales_by_reporting_line(orders: DataFrame, details: DataFrame, employees: DataFrame) -> DataFrame:
    """Team size, own and whole team's net sales per employee; no sales count as 0.00."""
    own = sales_lines(orders, details, ["EmployeeID"]).groupBy("EmployeeID").agg(F.sum("NetSales").alias("_net"))
    members = teams(employees).join(own, F.col("MemberID") == own.EmployeeID, "left")
    net = F.coalesce("_net", F.lit(0))
    return members.groupBy(F.col("ManagerID").alias("EmployeeID")).agg(
        F.count(F.lit(1)).alias("TeamSize"),
        F.sum(F.when(F.col("ManagerID") == F.col("MemberID"), net).otherwise(0)).cast(TOTAL).alias("OwnNetSales"),
        F.sum(net).cast(TOTAL).alias("TeamNetSales"),
    )


def orders_by_employee(orders: DataFrame, details: DataFrame, employees: DataFrame) -> DataFrame:
    """Distinct orders per employee: orders with lines, counted once each."""
    with_lines = orders.select("OrderID", "EmployeeID").join(
        details.select("OrderID"), "OrderID", "left_semi"
    )
    per = with_lines.groupBy("EmployeeID").agg(F.count(F.lit(1)).cast("long").alias("Orders"))
    return _by_employee(per, employees, "Orders")


def freight_by_employee(orders: DataFrame, details: DataFrame, employees: DataFrame) -> DataFrame:
    """Sum of per-line freight shares per employee.

    Every line of an order carries the same share, so the sum per order is
    share x line count; lines are counted per order before joining headers.
    """
    counts = details.groupBy("OrderID").agg(F.count(F.lit(1)).alias("_lines"))
    per_order = orders.select("OrderID", "EmployeeID", "Freight").join(counts, "OrderID")
    share = freight_share(F.col("Freight"), F.col("_lines"))
    per = per_order.groupBy("EmployeeID").agg(
        F.sum(share * F.col("_lines")).cast(TOTAL).alias("AllocatedFreight")
    )
    return _by_employee(per, employees, "AllocatedFreight")


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers (trimmed, '' ignored) per month."""
    cust = F.nullif(clean_key("CustomerID"), F.lit(""))
    month = F.trunc(F.to_date("OrderDate"), "month").alias("MonthStart")
    return orders.groupBy(month).agg(
        F.approx_count_distinct(cust, rsd).cast("long").alias("Customers")
    )


def approx_order_value_quantiles(orders: DataFrame, details: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate P50 and P90 of order net value per year (Greenwald-Khanna sketch)."""
    lines = sales_lines(orders, details, ["OrderDate"])
    per_order = lines.groupBy("OrderID", F.year("OrderDate").cast("int").alias("Year")).agg(
        F.sum("NetSales").alias("_value")
    )
    q = F.percentile_approx(F.col("_value").cast("double"), [0.5, 0.9], accuracy)
    agg = per_order.groupBy("Year").agg(q.alias("_q"), F.count(F.lit(1)).cast("long").alias("Orders"))
    return agg.select(
        "Year", F.col("_q")[0].alias("P50"), F.col("_q")[1].alias("P90"), "Orders"
    )
