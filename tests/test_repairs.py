"""Late and lost changes: the live fact ends as if every change had come in time."""

from __future__ import annotations

import pytest
from orderstar.operators import cdc as C
from orderstar.operators.fact import fact_current


def test_missing_events_turn_one_table_into_another(spark):
    schema = "OrderID long, a string, b int"
    # Made-up rows: kept, changed to NULL, changed in white space, gone, and new.
    now = spark.createDataFrame([(1, "x", None), (2, None, 1), (3, "x ", 1), (5, None, None)], schema)
    then = spark.createDataFrame([(1, "x", None), (2, "x", 1), (3, "x", 1), (4, "y", 2)], schema)
    events = C.missing_events(now, then, ["OrderID"])
    assert {tuple(r) for r in events.collect()} == {(4, 2, None, 1), (4, 3, "x ", 1), (1, 4, "y", 2), (2, 5, None, None)}
    assert C.missing_events(now, now, ["OrderID"]).count() == 0
