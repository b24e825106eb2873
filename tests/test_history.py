"""Snapshot-driven histories against reference SQL, and the merge laws."""

from __future__ import annotations

import datetime as dt

import pytest
from orderstar.functions.text import normalize_text
from orderstar.operators import cdc as C
from orderstar.operators import scd2 as H
from orderstar.plans import history as P
from orderstar.sources.tables import SourceTables
from tests.oracle import  reference_sql

JOBS = [
    "scd2_classify", "scd2_summary", "scd2_column_diffs", "scd2_changed_sample",
    "scd2_product_load", "scd2_product_replay", "dimension_history_integrity",
    "scd2_customer_load", "scd2_customer_replay", "assign_surrogate_keys",
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _one_by_one(customers, events, tracked):
    """The same history, one event after the other."""
    versions, current, count = [], {}, {}

    def start(row, at):
        count[row["CustomerID"]] = count.get(row["CustomerID"], 0) + 1
        current[row["CustomerID"]] = [row["CustomerID"], count[row["CustomerID"]], *[row[c] for c in tracked], *at, None, None, 1]
        versions.append(current[row["CustomerID"]])

    def end(key, at):
        current.pop(key)[-3:] = [*at, 0]

    for row in customers:
        start(row, (None, None))
    for e in sorted(events, key=lambda e: (e["StartLSN"], e["SeqVal"], e["Operation"])):
        key, at = e["CustomerID"], (e["StartLSN"], e["SeqVal"])
        same = key in current and current[key][2:-5] == [e[c] for c in tracked]
        if key in current and not (same and e["Operation"] != C.DELETE):
            end(key, at)
        if e["Operation"] != C.DELETE and not same:
            start(e, at)
    return sorted(map(tuple, versions), key=repr)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_history_from_changes_equals_one_event_at_a_time(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = SourceTables(spark, base)
    tracked = [c for c in t.customers.columns if c != "CustomerID"]
    plain = {c: normalize_text(c) for c in tracked}
    expected = _one_by_one(t.customers.withColumns(plain).collect(), C.cdc_clean(t.customer_changes).withColumns(plain).collect(), tracked)
    got = P.customer_history_from_changes_job(spark, base)
    assert got.columns == ["CustomerID", "Version", *tracked, "FromLSN", "FromSeqVal", "ToLSN", "ToSeqVal", "IsCurrent"]
    assert _rows(got) == expected


def test_history_from_events_scenario(spark):
    # Hand-made changes: a repeat, an edit, a delete twice over, a return, and a newcomer.
    first = spark.createDataFrame([("A", "tea"), ("B", None)], "id string, v string")
    events = spark.createDataFrame(
        [("1", "0", 4, "A", "tea"), ("2", "0", 4, "A", "oil"), ("3", "0", 1, "A", "oil"), ("4", "0", 1, "A", "oil"),
         ("5", "0", 2, "A", "oil"), ("6", "0", 2, "C", None), ("7", "0", 1, "D", "x")],
        "StartLSN string, SeqVal string, Operation int, id string, v string",
    )
    got = H.history_from_events(first, events, "id", ["v"]).select("id", "Version", "v", "FromLSN", "ToLSN", "IsCurrent")
    assert _rows(got) == _rows(spark.createDataFrame(
        [("A", 1, "tea", None, "2", 0), ("A", 2, "oil", "2", "3", 0), ("A", 3, "oil", "5", None, 1),
         ("B", 1, None, None, None, 1), ("C", 1, None, "6", None, 1)],
        "id string, n long, v string, a string, b string, c int",
    ))


def test_version_in_force(spark):
    day = lambda d: dt.datetime(2025, 1, d)
    history = spark.createDataFrame(
        [(1, 1, day(5), day(7), 10), (1, 2, day(7), None, 20)],
        "id long, Version long, StartDate timestamp_ntz, EndDate timestamp_ntz, price int",
    )
    rows = spark.createDataFrame([(1, day(1)), (1, day(6)), (1, day(7)), (1, None), (2, day(6))], "item long, at timestamp_ntz")
    got = H.with_version_in_force(rows, history, "item", "id", "at", {"price": "price"})
    assert _rows(got) == sorted([(1, day(1), 10), (1, day(6), 10), (1, day(7), 20), (1, None, None), (2, day(6), None)], key=repr)


def test_every_sales_line_has_one_product_version(spark, odd):
    got = P.sales_with_product_version_job(spark, odd)
    assert got.columns == ["OrderID", "ProductID", "OrderDate", "UnitPrice", "ProductVersion", "ListPrice"]
    assert got.count() == got.select("OrderID", "ProductID").distinct().count() > 0
