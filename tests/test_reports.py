"""Dashboard reports against their reference SQL, on clean and on odd data."""

from __future__ import annotations

import pytest

from orderstar.operators.analytics import teams
from tests.oracle import reference_sql

REPORTS = [
    "total_net_sales", "total_gross_sales", "total_discount", "total_orders",
    "average_order_value", "sales_over_time", "gross_vs_net_by_month",
    "discount_trend_by_month", "sales_by_quarter", "sales_by_category",
    "top_products", "top_customers", "sales_by_country", "sales_by_employee",
    "orders_by_employee", "freight_by_employee", "sales_by_reporting_line",
    "products_bought_together", "customer_cohort_retention",
]


def test_teams_with_a_circle_and_an_unknown_manager(spark):
    # Made-up staff: 1 leads 2, who leads 3; 4 and 5 report to each other and 6 to 5; 7 names nobody known.
    staff = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 5), (7, 99)], "EmployeeID long, ReportsTo long")
    got = {}
    for r in teams(staff).collect():
        got.setdefault(r.ManagerID, []).append(r.MemberID)
    assert {k: sorted(v) for k, v in got.items()} == {1: [1, 2, 3], 2: [2, 3], 3: [3], 4: [4, 5, 6], 5: [4, 5, 6], 6: [6], 7: [7]}
