"""Data-quality checks and reconciliation, each one aggregate over its input.

Checks return their findings as DataFrames; callers act on them before any
write (a ``raise_error`` column could be pruned away by the optimizer).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.money import TOTAL
from orderstar.operators.apply import touched_ranges

MONEY_COLUMNS = ("GrossSales", "DiscountAmount", "NetSales", "AllocatedFreight")


class CheckFailed(RuntimeError):
    """A data-quality check failed; nothing may be published."""


def fact_metrics() -> list[Column]:
    """What every load must know of a fact: RowCount, four sums, ErrorRows and MissedGeography.

    They are plain aggregates, so Spark can take them while it writes the fact
    (``DataFrame.observe``) instead of reading it again.
    """
    return [
        F.count(F.lit(1)).alias("RowCount"), *[F.sum(c).cast(TOTAL).alias(c) for c in MONEY_COLUMNS],
        F.count_if(_wrong_net()).alias("ErrorRows"), F.count_if(F.col("GeographyKey").isNull()).alias("MissedGeography"),
    ]


def _wrong_net() -> Column:
    """Whether the net amount is not gross minus discount (never for NULLs)."""
    return F.coalesce(F.round("NetSales", 2) != F.round(F.col("GrossSales") - F.col("DiscountAmount"), 2), F.lit(False))


def fact_profile(fact: DataFrame, product_col: str = "ProductKey") -> DataFrame:
    """Row count and exact distinct orders and products."""
    return fact.agg(
        F.count(F.lit(1)).cast("long").alias("RowCount"),
        F.countDistinct("OrderID").cast("long").alias("DistinctOrders"),
        F.countDistinct(product_col).cast("long").alias("DistinctProducts"),
    )


def check_financials(fact: DataFrame) -> DataFrame:
    """Rows whose net is not gross minus discount (NULLs pass); Passed when none."""
    return fact.agg(F.count_if(_wrong_net()).cast("long").alias("ErrorRows")).select(
        "ErrorRows", (F.col("ErrorRows") == 0).alias("Passed")
    )


def require_financials(fact: DataFrame) -> None:
    """Raise when ``check_financials`` finds an error."""
    found = check_financials(fact).first()
    if not found["Passed"]:
        raise CheckFailed(f"{found['ErrorRows']} rows with net not equal to gross minus discount")


def fact_totals(fact: DataFrame) -> DataFrame:
    """Exact decimal sums of the four money columns."""
    return fact.agg(*[F.sum(c).cast(TOTAL).alias(c) for c in MONEY_COLUMNS])


def _differing(one: DataFrame, other: DataFrame, span: int) -> DataFrame:
    """OrderID of the first order of every ``span`` orders whose lines or money columns are not the same in both facts."""
    first = F.col("OrderID") - F.pmod("OrderID", F.lit(span))
    values = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("OrderID", "ProductID", *MONEY_COLUMNS)]
    sums = [
        fact.groupBy(first.alias("OrderID")).agg(F.struct(F.count(F.lit(1)), F.sum(F.xxhash64(*values).cast("decimal(20,0)"))).alias(side))
        for side, fact in (("one", one), ("other", other))
    ]
    return sums[0].join(sums[1], "OrderID", "full").filter(~F.col("one").eqNullSafe(F.col("other"))).select("OrderID")


def fact_differences(live: DataFrame, reload: DataFrame, spans: Sequence[int] = (4096, 1)) -> DataFrame:
    """Lines that only one of two facts holds, or whose money columns differ, with both sides' values.

    Checksums are compared first, of ranges of ``spans[0]`` orders, then of
    smaller ones inside those that differ, and so on. Only the lines of the
    last ones are matched, so two facts that agree but for a few orders cost
    little more than a scan each, however equal their totals are.
    """
    line, sides = ["OrderID", "ProductID"], [live, reload]
    for span in spans:
        found = _differing(*sides, span).persist()
        near, first = touched_ranges(found, span=span), F.col("OrderID") - F.pmod("OrderID", F.lit(span))
        found = found.withColumnRenamed("OrderID", "_first")
        sides = [side.filter(near).join(found, first == F.col("_first"), "left_semi") for side in sides]
    named = [
        side.select(*line, F.lit(True).alias(f"_{name}"), *[F.col(c).alias(f"{name}{c}") for c in MONEY_COLUMNS])
        for name, side in zip(("Live", "Reload"), sides)
    ]
    differs = F.col("_Live").isNull() | F.col("_Reload").isNull()
    for c in MONEY_COLUMNS:
        differs = differs | ~F.col(f"Live{c}").eqNullSafe(F.col(f"Reload{c}"))
    return named[0].join(named[1], line, "full").filter(differs).drop("_Live", "_Reload")


def check_not_empty(fact: DataFrame) -> DataFrame:
    """RowCount and Proceed (true when there is at least one row)."""
    return fact.agg(F.count(F.lit(1)).cast("long").alias("RowCount")).select(
        "RowCount", (F.col("RowCount") > 0).alias("Proceed")
    )


def _metrics(fact: DataFrame, side: str) -> DataFrame:
    wide = fact.agg(
        F.count(F.lit(1)).cast("decimal(38,2)").alias("RowCount"),
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in MONEY_COLUMNS],
    )
    names = ["RowCount", *MONEY_COLUMNS]
    return wide.unpivot([], names, "Metric", side)


def reconcile(staging: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Row count and four sums of both sides; Matches when exactly equal."""
    s = _metrics(staging, "StagingValue")
    w = _metrics(warehouse, "WarehouseValue")
    return s.join(w, "Metric").select(
        "Metric", "StagingValue", "WarehouseValue",
        F.col("StagingValue").eqNullSafe(F.col("WarehouseValue")).alias("Matches"),
    )


def check_keys(
    fact: DataFrame, targets: Mapping[str, DataFrame], primary: str = "SalesKey"
) -> DataFrame:
    """Primary-key repeats and foreign-key misses of a fact.

    ``targets`` maps each foreign-key column to a one-column DataFrame of the
    valid keys. Violations count rows whose non-NULL key is absent from its
    target; NullRows counts NULL keys, which are allowed. Fact rows are counted
    per key before the join, so a key on many rows costs no more than a rare
    one. The fact is read twice: pass a written table.
    """
    repeated = F.sum(F.when(F.col("_n") > 1, F.col("_n")))
    dup = (
        fact.groupBy(primary).agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(repeated, F.lit(0)).cast("long").alias("Violations"))
        .select(F.lit(primary).alias("KeyName"), "Violations", F.lit(0).cast("long").alias("NullRows"))
    )
    used = (
        fact.select(*[F.col(c).cast("long").alias(c) for c in targets])
        .unpivot([], list(targets), "KeyName", "_key")
        .groupBy("KeyName", "_key").agg(F.count(F.lit(1)).alias("_n"))
    )
    valid = reduce(DataFrame.unionByName, [
        keys.select(F.lit(name).alias("_name"), F.col(keys.columns[0]).cast("long").alias("_valid")).distinct()
        for name, keys in targets.items()
    ])
    matched = used.join(valid, (F.col("KeyName") == F.col("_name")) & (F.col("_key") == F.col("_valid")), "left")

    def rows(name: str, condition: Column) -> Column:
        n = F.sum(F.when((F.col("KeyName") == name) & condition, F.col("_n")))
        return F.coalesce(n, F.lit(0)).cast("long")

    absent = F.col("_key").isNotNull() & F.col("_valid").isNull()
    findings = matched.agg(F.array(*[
        F.struct(
            F.lit(name).alias("KeyName"), rows(name, absent).alias("Violations"),
            rows(name, F.col("_key").isNull()).alias("NullRows"),
        )
        for name in targets
    ]).alias("_found"))
    return dup.unionByName(findings.select(F.inline("_found")))


def geography_coverage(customer_keys: DataFrame, fact: DataFrame) -> DataFrame:
    """Matched and unmatched geography lookups for customers (0) and fact rows (NULL)."""
    cust = customer_keys.agg(
        F.count_if(F.col("GeographyKey") != 0).cast("long").alias("Matched"),
        F.count_if(F.col("GeographyKey") == 0).cast("long").alias("Unmatched"),
    ).select(F.lit("customers").alias("Subject"), "Matched", "Unmatched")
    facts = fact.agg(
        F.count_if(F.col("GeographyKey").isNotNull()).cast("long").alias("Matched"),
        F.count_if(F.col("GeographyKey").isNull()).cast("long").alias("Unmatched"),
    ).select(F.lit("fact").alias("Subject"), "Matched", "Unmatched")
    return cust.unionByName(facts)


# Declared character limits of the staging customer table.
CUSTOMER_LIMITS = {
    "CustomerID": 10,
    "CompanyName": 100,
    "ContactName": 100,
    "ContactTitle": 100,
    "Address": 255,
    "City": 100,
    "Region": 100,
    "PostalCode": 20,
    "Country": 100,
    "Phone": 50,
    "Fax": 50,
}


def conform_schema_violations(
    df: DataFrame, limits: Mapping[str, int], required: tuple[str, ...], id_col: str
) -> DataFrame:
    """One row per (row, column) a declared table would reject.

    Rules: 'too_long' when the character length exceeds the limit,
    'required' for a NULL in a required column. Built as one ``stack`` over
    the columns, so the table is read once.
    """
    checks = []
    for c, limit in limits.items():
        length = F.length(c).cast("int")
        checks.append(
            F.when(length > limit, F.struct(F.lit(c).alias("ColumnName"), length.alias("Length"), F.lit("too_long").alias("Rule")))
        )
    for c in required:
        checks.append(
            F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("ColumnName"), F.lit(None).cast("int").alias("Length"), F.lit("required").alias("Rule")))
        )
    exploded = df.select(F.col(id_col).alias("CustomerID"), F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
    return exploded.select("CustomerID", "v.ColumnName", "v.Length", "v.Rule")
