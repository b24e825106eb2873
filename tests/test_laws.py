"""Laws the jobs promise: approximate answers within tolerance, keys that do
not depend on row order or partitioning, and a nightly rerun that changes
nothing."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from orderstar.operators.keys import dense_rank_keys, distinct_keys
from orderstar.operators.quality import check_keys
from orderstar.plans import reports as R
from orderstar.plans import warehouse as W
from tests.oracle import duckdb_rows

WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def test_approx_distinct_customers_within_tolerance(spark, medium):
    got = {r.MonthStart: r.Customers for r in R.approx_distinct_customers_by_month_report(spark, medium).collect()}
    _, exact = duckdb_rows(medium, f"""
        SELECT CAST(date_trunc('month', OrderDate) AS DATE),
               count(DISTINCT nullif(regexp_replace(CustomerID, '^{WS}+|{WS}+$', '', 'g'), ''))
        FROM order_headers GROUP BY 1""")
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(got[month] - n) <= allowed, (month, got[month], n)


def test_approx_quantiles_within_rank_tolerance(spark, medium):
    got = {r.Year: r for r in R.approx_order_value_quantiles_report(spark, medium).collect()}
    _, values = duckdb_rows(medium, """
        WITH l AS (SELECT d.OrderID, year(h.OrderDate) AS y, round(d.UnitPrice * d.Quantity, 2) AS g, d.Discount
                   FROM order_details d JOIN order_headers h ON d.OrderID = h.OrderID)
        SELECT y, OrderID, sum(g - round(g * Discount, 2)) FROM l GROUP BY 1, 2""")
    per_year: dict[int, list[float]] = {}
    for y, _, v in values:
        per_year.setdefault(y, []).append(float(v))

    def exact(vals, q):
        vals = sorted(vals)
        return vals[max(0, math.ceil(q * len(vals)) - 1)]

    assert set(got) == set(per_year)
    for y, vals in per_year.items():
        row = got[y]
        assert row.Orders == len(vals)
        assert exact(vals, 0.49) <= row.P50 <= exact(vals, 0.51)
        assert exact(vals, 0.89) <= row.P90 <= exact(vals, 0.91)


def test_keys_do_not_depend_on_row_order_or_partitions(spark, small):
    geo = W.stage_geography_job(spark, small)
    members = geo.drop("GeographyKey")
    shuffled = members.repartition(7, F.rand(3)).orderBy(F.rand(5))
    again = distinct_keys(shuffled, list(members.columns), "GeographyKey", partitions=3)
    a = sorted((tuple(r) for r in geo.select("GeographyKey", *members.columns).collect()), key=repr)
    b = sorted((tuple(r) for r in again.select("GeographyKey", *members.columns).collect()), key=repr)
    assert a == b
    keys = [r.GeographyKey for r in geo.collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_equal_values_share_a_dense_key(spark):
    # Made-up rows with repeats and NULLs.
    df = spark.createDataFrame([("b",), (None,), ("a",), ("b",), (None,), ("c",)], "v string")
    got = sorted((r.v or "", r.k) for r in dense_rank_keys(df, ["v"], "k", partitions=2).collect())
    assert got == [("", 1), ("", 1), ("a", 2), ("b", 3), ("b", 3), ("c", 4)]


def test_key_check_counts_rows_of_absent_repeated_and_null_keys(spark):
    # Made-up fact: SalesKey 2 twice; key 9 has no target on three rows.
    schema = "SalesKey long, ProductKey long, OrderDateKey int"
    fact = spark.createDataFrame([(1, 9, 20250101), (2, 9, None), (2, 9, 20250102), (3, None, None), (4, 1, 1)], schema)
    targets = {
        "ProductKey": spark.createDataFrame([(1,), (1,), (2,)], "k long"),
        "OrderDateKey": spark.createDataFrame([(20250101,), (20250102,)], "k int"),
    }
    got = {tuple(r) for r in check_keys(fact, targets).collect()}
    assert got == {("SalesKey", 2, 0), ("ProductKey", 3, 1), ("OrderDateKey", 1, 2)}
    empty = {tuple(r) for r in check_keys(fact.limit(0), targets).collect()}
    assert empty == {("SalesKey", 0, 0), ("ProductKey", 0, 0), ("OrderDateKey", 0, 0)}
