"""Successive nights and cycles: keys last, reruns add nothing, runs report only their own rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderstar.operators import cdc as C
from orderstar.operators.analytics import average_order_value
from orderstar.plans import changes as P
from orderstar.plans import warehouse as W
from orderstar.operators.lookups import address_keys
from orderstar.session import new_run_dir
from orderstar.sources.tables import SourceTables


class _Changed(SourceTables):
    """The source tables with some of them replaced."""

    def __init__(self, spark, base, **tables):
        super().__init__(spark, base)
        self._tables = tables

    def __getitem__(self, name):
        return self._tables.get(name) or super().__getitem__(name)


def _everything(spark, night):
    """All rows of all tables of a night."""
    tables = ["fact_sales", "staging_fact", "address_keys", *[f"history/{name}" for name in W.HISTORIES]]
    return {name: sorted(map(repr, spark.read.parquet(f"{night}/{name}").collect())) for name in tables}


def test_addresses_keep_their_first_key(spark):
    schema = "GeographyKey long, Country string, Region string, City string, PostalCode string, Address string"
    # Made-up addresses: 3 and 7 differ in white space alone, 9 in composition.
    first = address_keys(spark.createDataFrame([(3, "A", None, "B", "", "Rue é "), (5, "A", None, "B", "", "C")], schema))
    later = address_keys(spark.createDataFrame([(7, "A", "", " B", None, "Rue é"), (9, "A", None, "B", "", "Rue e\u0301"), (8, "A", None, "D", None, None)], schema), first)
    assert sorted(r.GeographyKey for r in later.collect()) == [3, 5, 8]


def test_cleaning_resumes_from_its_log(spark, small):
    rows = {(r.Run, r.TableName): r for r in P.cdc_clean_resume_job(spark, small).collect()}
    for table in P.FEEDS:
        one, two, three = (rows[run, table] for run in (1, 2, 3))
        assert one.RowsKept and two.RowsKept and not three.RowsKept
        assert (three.LastLSN, three.LastSeqVal, three.CleanRows) == (two.LastLSN, two.LastSeqVal, one.RowsKept + two.RowsKept)


def test_second_extract_reads_only_the_last_position_again(spark, small):
    t, target = SourceTables(spark, small), new_run_dir(spark, "extract")
    captures = P.capture_tables({name: t[table] for name, table in P.FEEDS.items()})
    state = spark.createDataFrame([(name, None, None) for name in P.FEEDS], "TableName string, LastProcessedLSN string, LastProcessedAt timestamp_ntz")
    first = P.extract_cycle(spark, captures, state, target, P.APPLY_RUN).collect()
    high = first[0].ToLSN
    again = P.extract_cycle(spark, captures, P.extract_state(spark, target), target, P.APPLY_RUN.replace(hour=23)).collect()
    assert {r.TableName: r.RowsExtracted for r in first} == {n: c.count() for n, c in captures.items()}
    assert {r.TableName: r.RowsExtracted for r in again} == {n: c.filter(F.col("StartLSN") == high).count() for n, c in captures.items()}
    assert P.extract_state(spark, target).filter(F.col("LastProcessedLSN") == high).count() == len(P.FEEDS)


def test_average_rounds_once(spark):
    # Made-up orders, just under half of them worth one cent: the mean is 0.0049999975.
    n = 2_000_001
    orders = spark.range(n).select(F.col("id").alias("OrderID"))
    details = orders.select("OrderID", F.lit(1).cast("long").alias("ProductID"), (F.col("OrderID") < n // 2).cast("decimal(12,2)").alias("UnitPrice"), F.lit(1).alias("Quantity"), F.lit(0).cast("decimal(10,6)").alias("Discount"))
    cents = details.withColumn("UnitPrice", (F.col("UnitPrice") / 100).cast("decimal(12,2)"))
    assert str(average_order_value(orders, cents).first()[0]) == "0.00"
