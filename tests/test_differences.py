"""Differences between two facts are found line by line, also where all totals agree."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderstar.operators import quality as Q

MONEY = "GrossSales decimal(14,2), DiscountAmount decimal(14,2), NetSales decimal(14,2), AllocatedFreight decimal(14,2)"


def fact(spark, changes=None, gone=()):
    """Made-up lines of 3,000 orders, two each; ``changes`` maps lines to another net amount."""
    rows = spark.range(6000).selectExpr("id div 2 * 3 as OrderID", "id % 2 + 1 as ProductID")
    net = F.col("OrderID") + F.col("ProductID")
    for (order, product), value in (changes or {}).items():
        net = F.when((F.col("OrderID") == order) & (F.col("ProductID") == product), F.lit(value)).otherwise(net)
    rows = rows.select("*", net.alias("NetSales")).withColumns({"GrossSales": F.lit(9), "DiscountAmount": F.lit(None), "AllocatedFreight": F.lit(1)})
    kept = rows.filter(~F.col("OrderID").isin(*gone)) if gone else rows
    return kept.select("OrderID", "ProductID", *[F.col(f.split()[0]).cast(f.split()[1]) for f in MONEY.split(", ")])


def test_a_swapped_amount_is_named_although_the_totals_agree(spark):
    right, swapped = fact(spark), fact(spark, {(300, 1): 302, (300, 2): 301, (8997, 1): None})
    assert Q.fact_totals(right).first().GrossSales == Q.fact_totals(swapped).first().GrossSales
    found = {(r.OrderID, r.ProductID, r.LiveNetSales, r.ReloadNetSales) for r in Q.fact_differences(right, swapped).collect()}
    assert found == {(300, 1, 301, 302), (300, 2, 302, 301), (8997, 1, 8998, None)}


def test_missing_lines_and_equal_or_empty_facts(spark):
    right = fact(spark)
    lost = {(r.OrderID, r.ProductID, r.ReloadGrossSales) for r in Q.fact_differences(right, fact(spark, gone=(0, 4095, 4098)), (64, 8, 1)).collect()}
    assert lost == {(o, p, None) for o in (0, 4095, 4098) for p in (1, 2)}
    assert Q.fact_differences(right, right).count() == 0
    assert Q.fact_differences(right.limit(0), right).count() == 6000
    assert Q.fact_differences(right.limit(0), right.limit(0)).count() == 0
