"""Staging, lookups, the staging fact and its checks against reference SQL."""

from __future__ import annotations

import pytest

from orderstar.operators.lookups import LookupError_
from orderstar.plans import warehouse as W
from tests.oracle import reference_sql

ANY_DATA = [
    "stage_category", "stage_supplier", "stage_employee", "stage_customer", "stage_product",
    "stage_geography", "ship_geography_lookup", "clean_ship_keys", "order_date_keys",
    "line_financials", "allocate_freight", "missing_required_lookups", "product_row_hashes",
    "customer_geography_lookup", "normalize_customer_text", "conform_schema_violations",
    "scd2_category_load", "scd2_supplier_load", "scd2_employee_load", "scd2_geography_load",
]
RESOLVED_DATA = [
    "fact_sales_staging_load", "fact_profile", "fact_totals", "check_financials",
    "check_not_empty", "check_fact_keys", "geography_coverage",
    "fact_sales_warehouse_publish", "reconcile_staging_warehouse", "nightly_warehouse_refresh",
]


def test_unresolved_lookups_stop_the_load(spark, odd):
    # The odd tables hold orders without a customer or employee.
    with pytest.raises(LookupError_):
        W.fact_sales_staging_load_job(spark, odd)
