"""Exact line pricing in decimal arithmetic.

Amounts are rounded half-up to cents with Spark's decimal ``round`` (never
``bround`` and never through a double).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNT = "decimal(14,2)"
TOTAL = "decimal(24,2)"


def cents(c: Column) -> Column:
    """Round half-up to two decimals and store as an amount."""
    return F.round(c, 2).cast(AMOUNT)


def line_amounts(
    unit_price: Column, quantity: Column, discount: Column
) -> tuple[Column, Column, Column]:
    """Gross, discount amount and net of one line.

    Gross = r2(price x quantity); DiscountAmount = r2(Gross x rate);
    Net = Gross - DiscountAmount.
    """
    gross = cents(unit_price * quantity)
    disc = cents(gross * discount)
    net = (gross - disc).cast(AMOUNT)
    return gross, disc, net


def with_line_financials(
    lines: DataFrame,
    unit_price: str = "UnitPrice",
    quantity: str = "Quantity",
    discount: str = "Discount",
) -> DataFrame:
    """Add GrossSales, DiscountAmount and NetSales to each line."""
    gross = cents(F.col(unit_price) * F.col(quantity))
    return (
        lines.withColumn("GrossSales", gross)
        .withColumn("DiscountAmount", cents(F.col("GrossSales") * F.col(discount)))
        .withColumn(
            "NetSales", (F.col("GrossSales") - F.col("DiscountAmount")).cast(AMOUNT)
        )
    )


def freight_share(freight: Column, line_count: Column) -> Column:
    """r2(Freight / lines), NULL freight as 0.00; remainders are not spread."""
    return cents(F.coalesce(freight, F.lit(0).cast(AMOUNT)) / line_count.cast("decimal(20,0)"))
