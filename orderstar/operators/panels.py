"""The sixteen dashboard panels from partial sums that changes can correct.

Every figure is a sum over orders of what each order adds to it, numbers of
orders included. When an order changes, its old share is subtracted and its new
one added, so a panel never needs the lines of other orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.money import TOTAL
from orderstar.functions.text import clean_key

MONEY = ("NetSales", "GrossSales", "DiscountAmount", "AllocatedFreight")
SUMS = (*MONEY, "Orders", "Lines")


def _groups() -> dict[str, Column]:
    """What sums are kept by, and the header or line value that names the group."""
    return {
        "all": F.lit(None).cast("string"), "date": F.to_date("OrderDate").cast("string"), "product": F.col("ProductID").cast("string"),
        "country": F.nullif(clean_key("ShipCountry"), F.lit("")), "customer": F.col("CustomerID"), "employee": F.col("EmployeeID").cast("string"),
    }


def partial_sums(lines: DataFrame, pieces: int = 1) -> DataFrame:
    """Kind, Item and SUMS of live lines, for every group that any panel needs.

    The lines are dealt by order into ``pieces`` tasks, each of which then sums
    its own orders; only sums per group leave them.
    """
    lines = lines.repartition(pieces, "OrderID")
    groups = F.array(*[F.struct(F.lit(kind).alias("Kind"), item.alias("Item")) for kind, item in _groups().items()])
    each = lines.select("OrderID", *MONEY, F.explode(groups).alias("_g")).select("OrderID", *MONEY, "_g.*")
    per_order = each.groupBy("Kind", "Item", "OrderID").agg(*[F.sum(c).alias(c) for c in MONEY], F.count(F.lit(1)).alias("Lines"))
    return _added(per_order.withColumn("Orders", F.lit(1).cast("long")))


def _added(sums: DataFrame) -> DataFrame:
    total = [F.sum(c).cast("long" if c in ("Orders", "Lines") else TOTAL).alias(c) for c in SUMS]
    return sums.groupBy("Kind", "Item").agg(*total)


def correction(before: DataFrame, after: DataFrame, pieces: int = 1) -> DataFrame:
    """What to add to the sums when the lines ``before`` become the lines ``after``."""
    less = partial_sums(before, pieces).select("Kind", "Item", *[(-F.col(c)).alias(c) for c in SUMS])
    return _added(partial_sums(after, pieces).unionByName(less)).filter(F.greatest(*[F.abs(c) for c in SUMS]) > 0)


def current(sums: DataFrame) -> DataFrame:
    """The sums with all corrections added; groups without a live line are gone."""
    return _added(sums).filter(F.col("Lines") > 0)


def _figures(panel: str, rows: DataFrame, item: Column, measures: dict[str, Column]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(name).alias("Measure"), value.cast(TOTAL).alias("Value")) for name, value in measures.items()])
    return rows.select(F.lit(panel).alias("Panel"), item.cast("string").alias("Item"), F.explode(pairs).alias("_m")).select("Panel", "Item", "_m.*")


def panels(sums: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """All panels as rows of Panel, Item, Measure and Value, from ``current`` sums.

    Item is the date, quarter, country or id that a row is about (NULL for
    headline figures and for lines without one).
    """
    def of(kind: str) -> DataFrame:
        return sums.filter(F.col("Kind") == kind)

    def by(rows: DataFrame, item: Column) -> DataFrame:
        return rows.groupBy(item.alias("Item")).agg(*[F.sum(c).alias(c) for c in SUMS])

    def best(kind: str, tie: Column) -> DataFrame:
        return of(kind).orderBy(F.col("NetSales").desc(), tie.asc_nulls_last()).limit(top)

    item, c = F.col("Item"), {name: {name: F.col(name)} for name in (*MONEY, "Orders")}
    day = item.cast("date")
    months = by(of("date"), F.trunc(day, "month"))
    quarters = by(of("date"), F.concat(F.year(day).cast("string"), F.lit("-Q"), F.quarter(day).cast("string")))
    whole = of("all").agg(*[F.sum(x).alias(x) for x in SUMS])  # one row, also without any lines
    value = F.when(F.col("Orders") > 0, F.round(F.col("NetSales").cast("decimal(24,2)") / F.col("Orders").cast("decimal(12,0)"), 2))
    categories = products.select(F.col("ProductID").cast("string").alias("Item"), "CategoryID")
    per_category = by(of("product").join(categories, "Item", "left"), F.col("CategoryID"))
    none = F.lit(None)
    return reduce(DataFrame.unionByName, [
        _figures("total_net_sales", whole, none, c["NetSales"]),
        _figures("total_gross_sales", whole, none, c["GrossSales"]),
        _figures("total_discount", whole, none, c["DiscountAmount"]),
        _figures("total_orders", whole, none, {"TotalOrders": F.coalesce("Orders", F.lit(0))}),
        _figures("average_order_value", whole, none, {"AverageOrderValue": value}),
        _figures("sales_over_time", of("date"), item, c["NetSales"]),
        _figures("gross_vs_net_by_month", months, item, c["GrossSales"] | c["NetSales"]),
        _figures("discount_trend_by_month", months, item, c["DiscountAmount"]),
        _figures("sales_by_quarter", quarters, item, c["NetSales"]),
        _figures("sales_by_category", per_category, item, c["NetSales"]),
        _figures("top_products", best("product", item.cast("long")), item, c["NetSales"]),
        _figures("sales_by_country", of("country"), item, c["NetSales"]),
        _figures("top_customers", best("customer", item), item, c["NetSales"]),
        _figures("sales_by_employee", of("employee"), item, c["NetSales"]),
        _figures("orders_by_employee", of("employee"), item, c["Orders"]),
        _figures("freight_by_employee", of("employee"), item, c["AllocatedFreight"]),
    ])
