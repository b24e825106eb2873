"""How the sales fact is built: lines are moved once, numbered in order and published where they lie."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from orderstar.operators import cdc as C
from orderstar.operators import fact as FT
from orderstar.operators.lookups import digest, lookup_geography_null_safe, of_orders
from orderstar.operators.panels import MONEY, partial_sums
from orderstar.plans import warehouse as W
from orderstar.sources.sinks import read_written, write_full_refresh


def _plan(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_publishing_does_not_move_the_fact(spark):
    # Made-up fact and products; the threshold stands for products too many for Spark's own choice.
    fact = spark.range(20).select(*[F.col("id").alias(c) for c in FT.STAGING_FACT_COLUMNS])
    products = spark.range(20).select(F.col("id").alias("ProductKey"), (F.col("id") + 100).alias("ProductID"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(FT.fact_baseline(fact, products, W.FIRST_NIGHT))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan


def test_rising_numbers_are_stored_as_differences(spark, tmp_path):
    lines = spark.range(20_000).select((F.col("id") + 1).alias("SalesKey"), F.floor(F.col("id") / 4).alias("OrderID")).coalesce(1)
    write_full_refresh(lines, f"{tmp_path}/lines")
    assert read_written(lines, f"{tmp_path}/lines").exceptAll(lines).isEmpty()
    assert sum(f.stat().st_size for f in tmp_path.glob("lines/*.parquet")) < 20_000


def test_numbers_count_only_lines_with_an_order(spark):
    # Made-up orders: 5 has no lines, 7 has no header, 3000 lies in a later block, -1 in an earlier one.
    lines = spark.createDataFrame([(3000, 1), (2, 9), (2, 4), (7, 1), (-1, 8)], "OrderID long, ProductID long")
    headers = spark.createDataFrame([(2, 5), (5, 1), (3000, 1), (-1, None)], "OrderID long, Freight int").withColumn("Freight", F.col("Freight").cast("decimal(14,2)"))
    got = FT.numbered_lines(lines, headers, headers).select("SalesKey", "OrderID", "ProductID", F.col("AllocatedFreight").cast("double"))
    assert sorted(map(tuple, got.collect())) == [(1, -1, 8, 0.0), (2, 2, 4, 2.5), (3, 2, 9, 2.5), (4, 3000, 1, 1.0)]


def test_rows_of_orders_are_found_where_they_lie(spark):
    # Made-up ids around the ends of blocks, below zero and without a value.
    ids = [-1025, -1024, -1, 0, 1, 1023, 1024, 5000, None]
    rows = spark.createDataFrame([(i, n) for n, i in enumerate(ids * 2)], "OrderID long, n int")
    orders = spark.createDataFrame([(-1024,), (0,), (0,), (1023,), (5000,), (None,), (7,)], "OrderID long")
    found = of_orders(rows, orders)
    assert sorted(r.OrderID for r in found.collect()) == [-1024, -1024, 0, 0, 1023, 1023, 5000, 5000]
    assert found.columns == rows.columns and "SortMergeJoin" not in _plan(found)
    rest = of_orders(rows, orders, others=True)
    assert rest.unionByName(found).exceptAll(rows).count() == 0 and rest.count() + found.count() == rows.count()


def test_lines_without_later_versions_stay_where_they_lie(spark, tmp_path):
    # Made-up log: a line updated, one deleted, one of an untouched order, and one that the baseline holds twice.
    schema = "OrderID long, ProductID long, CDCVersion long, IsDeleted int"
    baseline = spark.createDataFrame([(1, 1, 1, 0), (1, 2, 1, 0), (2, 1, 1, 0), (3, 1, 1, 0), (3, 1, 1, 0)], schema)
    versions = spark.createDataFrame([(1, 1, 2, 0), (1, 2, 2, 1)], schema)
    FT.orders_to_rank(baseline, versions).write.parquet(str(tmp_path / "moved"))
    live = FT.live_fact(baseline, versions, spark.read.parquet(str(tmp_path / "moved")))
    whole = FT.fact_current(baseline.unionByName(versions))
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, whole.collect())) == [(1, 1, 2, 0), (2, 1, 1, 0), (3, 1, 1, 0)]
    untouched = of_orders(baseline, versions, others=True)
    assert "hashpartitioning(OrderID" not in _plan(untouched)


def test_unchanged_orders_are_not_moved_to_bring_them_up_to_date(spark):
    # Made-up headers and lines; order 1 is changed and order 2 deleted.
    headers = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "OrderID long, CustomerID string")
    lines = spark.createDataFrame([(1, 5, 1, 1, 0), (3, 5, 1, 1, 0)], "OrderID long, ProductID long, UnitPrice int, Quantity int, Discount int")
    events = spark.createDataFrame([("1", "1", 4, 1, "x"), ("1", "2", 1, 2, "b")], "StartLSN string, SeqVal string, Operation int, OrderID long, CustomerID string")
    line_events = spark.createDataFrame([("1", "3", 4, 1, 5, 2, None, 0)], "StartLSN string, SeqVal string, Operation int, OrderID long, ProductID long, UnitPrice int, Quantity int, Discount int")
    now = C.orders_up_to_date(headers, lines, events, line_events)
    assert [sorted(map(tuple, df.collect())) for df in now] == [[(1, "x"), (3, "c")], [(1, 5, 2, 0, 0), (3, 5, 1, 1, 0)]]


def test_orders_that_differ_are_found_by_their_checksums(spark):
    # Made-up rows: equal, a value in another column, a row twice, and one side only.
    schema = "OrderID long, a string, b string"
    one = spark.createDataFrame([(1, "x", None), (2, "x", None), (3, "x", "y"), (3, "x", "y"), (4, None, None)], schema)
    other = spark.createDataFrame([(1, "x", None), (2, None, "x"), (3, "x", "y"), (5, None, None)], schema)
    assert sorted(r.OrderID for r in C.differing_orders(one, other).collect()) == [2, 3, 4, 5]


def test_digests_tell_texts_apart_and_do_not_match_nulls(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), ("a", None), (None, "a"), ("a", "bc")], "x string, y string")  # made-up texts
    found = [tuple(r) for r in rows.select(*digest("_d", "x", "y")).collect()]
    assert found[0] == found[4] != found[1] and found[2] == found[3] == (None, None) and len({*found[0], *found[1]}) == 4


def test_panel_sums_do_not_depend_on_the_number_of_tasks(spark):
    # Made-up lines of three orders, two of them on one day.
    lines = spark.range(9).selectExpr(
        "id % 3 as OrderID", "id as ProductID", "date'2025-01-01' + cast(id % 3 > 1 as int) as OrderDate", "'X' as ShipCountry", "'C' as CustomerID",
        "1L as EmployeeID", *[f"cast(id as decimal(14,2)) as {c}" for c in MONEY],
    )
    one, many = (sorted(map(repr, partial_sums(lines, n).collect())) for n in (1, 5))
    assert one == many and any("Kind='all'" in r and "Orders=3, Lines=9" in r for r in one)


def test_lines_are_sorted_once_to_be_numbered(spark):
    # Made-up lines and headers; order 2 has two headers, so its lines count twice.
    lines = spark.createDataFrame([(2, 4), (2, 9), (600, 1)], "OrderID long, ProductID long")
    headers = spark.createDataFrame([(2, 8), (2, 8), (600, 1)], "OrderID long, Freight int").withColumn("Freight", F.col("Freight").cast("decimal(14,2)"))
    numbered = FT.numbered_lines(lines, headers, headers)
    assert sorted((r.SalesKey, r.OrderID, r.ProductID, r.LineCount) for r in numbered.collect()) == [(1, 2, 4, 4), (2, 2, 4, 4), (3, 2, 9, 4), (4, 2, 9, 4), (5, 600, 1, 1)]
    after_shuffle = _plan(numbered).split("rangepartitioning(_block")[0]
    assert after_shuffle.count("Sort [") == 1


def test_addresses_of_changes_meet_their_members_without_moving_texts(spark):
    # Made-up addresses: NULL and '' differ, and a NULL city matches nothing.
    ship = "OrderID long, ShipCountry string, ShipRegion string, ShipCity string, ShipPostalCode string, ShipAddress string"
    events = spark.createDataFrame([(1, "A", None, "B", "", "x"), (2, "A", "", "B", None, "x"), (3, "A", None, None, None, None)], ship)
    members = spark.createDataFrame(
        [(7, "A", None, "B", "", "x", 1), (8, "A", "", "B", None, "x", 1), (9, "A", None, None, None, None, 1), (10, "A", None, "B", "", "x", 0)],
        "GeographyKey long, Country string, Region string, City string, PostalCode string, Address string, IsCurrent int",
    ).withColumn("StartDate", F.lit("2025-01-01"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        keys = lookup_geography_null_safe(events, members).select("OrderID", "GeographyKey")
        shuffles = [line for line in _plan(keys).splitlines() if "Exchange" in line]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(map(tuple, keys.collect())) == [(1, 7), (2, 8), (3, None)]
    assert shuffles and not any("Country" in line for line in shuffles)
