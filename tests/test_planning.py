"""Demand forecasts and the restatement of net sales."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from orderstar.plans import changes as P
from orderstar.plans import reports as R
from tests.oracle import duckdb_rows

MONTHLY = """
SELECT ProductID, CAST(date_trunc('month', OrderDate) AS DATE), CAST(sum(Quantity) AS BIGINT)
FROM order_details JOIN order_headers USING (OrderID) WHERE OrderDate IS NOT NULL GROUP BY ALL
"""


def month(number: int) -> dt.date:
    return dt.date(number // 12, number % 12 + 1, 1)


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_forecast_is_about_as_good_as_last_years_mean(spark, request, folder):
    base = request.getfixturevalue(folder)
    sold = defaultdict(int)
    for product, start, quantity in duckdb_rows(base, MONTHLY)[1]:
        sold[product, start.year * 12 + start.month - 1] += quantity or 0
    last = max(m for _, m in sold)
    early = {p for p, m in sold if m < last - 2}
    got = {(r.ProductID, r.MonthStart): r for r in R.product_demand_forecast_report(spark, base).collect()}
    tested = {(p, month(m)): sold.get((p, m), 0) for p in early for m in range(last - 2, last + 1)}
    coming = {(p, month(m)) for p, _ in sold for m in range(last + 1, last + 4)}
    assert set(got) == set(tested) | coming
    assert all(r.ForecastQuantity >= 0 for r in got.values())
    assert {k: got[k].ActualQuantity for k in tested} == tested and all(got[k].ActualQuantity is None for k in coming)
    mean = {p: sum(sold.get((p, m), 0) for m in range(last - 14, last - 2)) / 12 for p in early}
    error = sum((got[k].ForecastQuantity - actual) ** 2 for k, actual in tested.items())
    assert error <= 1.1 * sum((mean[k[0]] - actual) ** 2 for k, actual in tested.items())


def test_restated_sales_add_up_to_the_live_fact(spark, small):
    rows = P.net_sales_restatement_job(spark, small).collect()
    loaded = {r.MonthStart: r.NetSales for r in R.gross_vs_net_by_month_report(spark, small).collect()}
    assert {r.MonthStart: r.NetSalesBefore for r in rows if r.MonthStart in loaded} == loaded
    assert all(r.NetSalesBefore + r.Created - r.Deleted + r.Changed == r.NetSalesAfter for r in rows)
    assert sum(r.NetSalesAfter for r in rows) == P.fact_live_totals_job(spark, small).agg(F.sum("NetSales")).first()[0]
    assert all(sum(r[c] != 0 for r in rows) for c in ("Created", "Deleted", "Changed"))
