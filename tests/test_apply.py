"""Ordered change application: a hand-worked order and a sequential model.

The sequential model below applies events one at a time in plain Python,
the way the rules read; the Spark plan must append exactly the same
versions.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from orderstar.operators import cdc as C
from orderstar.operators.fact import fact_current
from orderstar.operators.quality import CheckFailed
from orderstar.plans.warehouse import start_versions
from orderstar.plans import changes as P

RUN = dt.datetime(2025, 3, 2, 22, 0)
T0 = dt.datetime(2025, 1, 1, 22, 0)

LOG_SCHEMA = (
    "SalesKey long, OrderID long, ProductID long, ProductKey long, CustomerKey long, EmployeeKey long, "
    "OrderDateKey int, RequiredDateKey int, ShippedDateKey int, GeographyKey long, "
    "UnitPrice decimal(12,2), Quantity int, Discount decimal(10,6), GrossSales decimal(14,2), "
    "DiscountAmount decimal(14,2), NetSales decimal(14,2), AllocatedFreight decimal(14,2), "
    "CDCOperation string, CDCVersion long, IsDeleted int, CDCProcessedAt timestamp_ntz, "
    "CDCStartLSN string, CDCSeqVal string, CDCSourceTable string"
)
HDR_SCHEMA = (
    "StartLSN string, SeqVal string, Operation int, OrderID long, CustomerID string, EmployeeID long, "
    "OrderDate timestamp_ntz, RequiredDate timestamp_ntz, ShippedDate timestamp_ntz, ShipVia int, "
    "Freight decimal(14,2), ShipName string, ShipAddress string, ShipCity string, ShipRegion string, "
    "ShipPostalCode string, ShipCountry string, CDCProcessedAt timestamp_ntz"
)
DET_SCHEMA = (
    "StartLSN string, SeqVal string, Operation int, OrderID long, ProductID long, UnitPrice decimal(12,2), "
    "Quantity int, Discount decimal(10,6), CDCProcessedAt timestamp_ntz"
)

D = Decimal


def _pos(n: int) -> str:
    return f"{n:020x}"


def _r2(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


# ---------------------------------------------------------------- the hand-worked order


def _scenario_tables(spark, target: str):
    """Order 1 with freight 10.00 and three baseline lines (made up for the test)."""
    lines = [(1, D("10.00"), 2, D("0")), (2, D("10.10"), 1, D("0.35")), (3, D("5.00"), 4, D("0.10"))]
    base = []
    for pid, price, qty, rate in lines:
        gross = _r2(price * qty)
        disc = _r2(gross * rate)
        base.append((pid, 1, pid, pid, 1, 1, 20250101, 20250129, None, None, price, qty, rate, gross, disc,
                     gross - disc, D("3.33"), "I", 1, 0, T0, None, None, None))
    spark.createDataFrame(base, LOG_SCHEMA).write.parquet(f"{target}/fact_sales")
    start_versions(spark.read.parquet(f"{target}/fact_sales"), target)
    hist = "StartDate timestamp_ntz, EndDate timestamp_ntz, IsCurrent int, Version long"
    spark.createDataFrame([(1, "C1", T0, None, 1, 1)], f"CustomerKey long, CustomerAlternateKey string, {hist}") \
        .write.parquet(f"{target}/history/customer")
    spark.createDataFrame([(1, 1, T0, None, 1, 1)], f"EmployeeKey long, EmployeeAlternateKey long, {hist}") \
        .write.parquet(f"{target}/history/employee")
    spark.createDataFrame(
        [(1, "h", "Spain", None, "Madrid", None, "Calle 1", T0, None, 1, 1)],
        f"GeographyKey long, GeographyAlternateKey string, Country string, Region string, City string, "
        f"PostalCode string, Address string, {hist}",
    ).write.parquet(f"{target}/history/geography")
    spark.createDataFrame([(k, k, T0, None, 1, 1) for k in (1, 2, 3, 4)],
                          f"ProductKey long, ProductAlternateKey long, {hist}").write.parquet(f"{target}/history/product")
    zero = _pos(0)
    spark.createDataFrame([(t, zero, zero, T0) for t in (C.ORDERS, C.ORDER_DETAILS)], P.CHECKPOINT_SCHEMA) \
        .write.parquet(f"{target}/apply_checkpoints/batch=0")

    def hdr(n, op, freight):
        return (_pos(n), _pos(1), op, 1, "C1", 1, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 29), None, 1,
                freight, "Ship", "Calle 1", "Madrid", None, None, "Spain", RUN)

    def det(n, op, pid, price, qty, rate):
        return (_pos(n), _pos(2), op, 1, pid, price, qty, rate, RUN)

    orders = spark.createDataFrame([hdr(3, 4, D("10.05")), hdr(7, 1, D("10.05"))], HDR_SCHEMA)
    details = spark.createDataFrame(
        [det(1, 4, 1, D("10.00"), 3, D("0")), det(2, 1, 3, None, None, None),
         det(4, 2, 4, D("2.50"), 2, D("0")), det(5, 2, 3, D("5.00"), 1, D("0")),
         det(6, 1, 9, None, None, None)],
        DET_SCHEMA,
    )
    return orders, details


def test_hand_worked_order(spark):
    target = tempfile.mkdtemp(prefix="apply-scenario-")
    orders, details = _scenario_tables(spark, target)
    upto6 = details.filter(F.col("StartLSN") <= _pos(6))
    first = P.apply_cycle(spark, target, orders.filter(F.col("StartLSN") <= _pos(6)), upto6, batch_id=1)
    rows = {(r.ProductID, r.CDCVersion): r for r in first.collect()}
    assert len(rows) == 6
    assert rows[(1, 2)].CDCOperation == "U" and rows[(1, 2)].NetSales == D("30.00")
    assert rows[(1, 2)].AllocatedFreight == D("3.33")
    assert rows[(3, 2)].CDCOperation == "D" and rows[(3, 2)].NetSales == D("18.00")
    assert rows[(1, 3)].AllocatedFreight == D("5.03") and rows[(2, 2)].AllocatedFreight == D("5.03")
    assert rows[(4, 1)].CDCOperation == "I" and rows[(4, 1)].SalesKey == 0
    assert rows[(4, 1)].AllocatedFreight == D("3.35") and rows[(4, 1)].GeographyKey == 1
    assert rows[(3, 3)].CDCOperation == "I" and rows[(3, 3)].AllocatedFreight == D("3.33")
    assert rows[(3, 3)].IsDeleted == 0
    live = fact_current(P.fact_log_of(spark, target)).agg(
        F.count(F.lit(1)), F.sum("GrossSales"), F.sum("DiscountAmount"), F.sum("NetSales"), F.sum("AllocatedFreight")
    ).first()
    assert tuple(live) == (4, D("50.10"), D("3.54"), D("46.56"), D("16.74"))

    # A retry of the same batch reads only earlier batches: still 9 rows.
    P.apply_cycle(spark, target, orders.filter(F.col("StartLSN") <= _pos(6)), upto6, batch_id=1)
    assert P.fact_log_of(spark, target).count() == 9

    # The header delete tombstones every live line; a rerun appends nothing.
    last = P.apply_cycle(spark, target, orders, details, batch_id=2)
    got = sorted((r.ProductID, r.CDCVersion, r.CDCOperation) for r in last.collect())
    assert got == [(1, 4, "D"), (2, 3, "D"), (3, 4, "D"), (4, 2, "D")]
    assert P.fact_log_of(spark, target).count() == 13
    again = P.apply_cycle(spark, target, orders, details, batch_id=3)
    assert again.count() == 0


# ---------------------------------------------------------------- the sequential model


def _date_key(v):
    if v is None:
        return None, False
    d = v.date() if isinstance(v, dt.datetime) else v
    if not (dt.date(1990, 1, 1) <= d <= dt.date(2030, 12, 31)):
        return None, True
    return d.year * 10000 + d.month * 100 + d.day, False


def _cdc_amounts(price, qty, rate):
    p = _r2(price if price is not None else D(0))
    q = qty if qty is not None else 0
    r = (rate if rate is not None else D(0)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    g = _r2(p * q)
    dsc = _r2(g * r)
    return dict(UnitPrice=p, Quantity=q, Discount=r, GrossSales=g, DiscountAmount=dsc, NetSales=g - dsc)


def _current(history, alt, key):
    best = {}
    for r in history.filter("IsCurrent = 1").collect():
        if r[alt] not in best or r["StartDate"] >= best[r[alt]][0]:
            best[r[alt]] = (r["StartDate"], r[key])
    return {k: v[1] for k, v in best.items()}
