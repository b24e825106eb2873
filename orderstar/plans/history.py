"""Dimension history from nightly snapshots of products and customers.

A snapshot table holds one extract per night (``SnapshotAt``); rows doubled
within a night count once. Night one is an initial load, and every later
night is merged at its own timestamp.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.dates import ntz_literal
from orderstar.functions.text import normalize_text
from orderstar.operators import cdc as C
from orderstar.operators import histories as HS
from orderstar.operators import scd2 as H
from orderstar.operators.dimensions import GEOGRAPHY_COLUMNS
from orderstar.operators.fact import order_lines
from orderstar.operators.keys import dense_rank_keys, distinct_keys
from orderstar.plans.warehouse import load_history, stored
from orderstar.sources.tables import SourceTables

log = logging.getLogger(__name__)


def first_nights(snapshots: DataFrame, n: int = 2) -> list:
    """The ``n`` earliest snapshot timestamps (a handful of scalars)."""
    rows = snapshots.select("SnapshotAt").distinct().orderBy("SnapshotAt").limit(n).collect()
    return [r[0] for r in rows]


def night(snapshots: DataFrame, at, key: str) -> DataFrame:
    """One night's extract with doubled rows counted once."""
    return snapshots.filter(F.col("SnapshotAt") == ntz_literal(at)).dropDuplicates([key])


def _products(spark: SparkSession, base: str) -> DataFrame:
    return SourceTables(spark, base).product_snapshots


def _two_product_nights(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The first two extracts; with fewer nights the earlier one is empty, so every product is new."""
    snaps = _products(spark, base)
    nights = [night(snaps, at, "ProductID") for at in first_nights(snaps)]
    one, two = ([snaps.limit(0)] * 2 + nights)[-2:]
    return one, two


def classify_products(one: DataFrame, two: DataFrame) -> DataFrame:
    """Night-two products as new, changed or unchanged by their row hash.

    Keeps the raw night-one values as ``_old_<column>`` for side-by-side
    reports.
    """
    old = one.select(
        F.col("ProductID").alias("_pid"),
        HS.product_row_hash(one).alias("OldHash"),
        *[F.col(c).alias(f"_old_{c}") for c in HS.PRODUCT_TRACKED],
    )
    new = two.select("*", HS.product_row_hash(two).alias("NewHash"))
    joined = new.join(old, new.ProductID == old._pid, "left")
    status = (
        F.when(F.col("_pid").isNull(), "new")
        .when(F.col("OldHash") != F.col("NewHash"), "changed")
        .otherwise("unchanged")
    )
    return joined.withColumn("Status", status)


def scd2_classify_job(spark: SparkSession, base: str) -> DataFrame:
    one, two = _two_product_nights(spark, base)
    return classify_products(one, two).select("ProductID", "Status", "OldHash", "NewHash")


def scd2_summary_job(spark: SparkSession, base: str) -> DataFrame:
    one, two = _two_product_nights(spark, base)
    return H.scd2_summary(classify_products(one, two))


def scd2_column_diffs_job(spark: SparkSession, base: str) -> DataFrame:
    one, two = _two_product_nights(spark, base)
    return H.scd2_column_diffs(classify_products(one, two), HS.PRODUCT_TRACKED)


def scd2_changed_sample_job(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first ``n`` changed products by ProductKey, old and new side by side."""
    one, two = _two_product_nights(spark, base)
    changed = classify_products(one, two).filter(F.col("Status") == "changed")
    first = changed.orderBy("ProductID").limit(n)
    keys = distinct_keys(one.select("ProductID"), ["ProductID"], "ProductKey")
    return first.join(keys, "ProductID").select(
        "ProductKey", "ProductID",
        F.col("_old_UnitPrice").alias("OldUnitPrice"), F.col("UnitPrice").alias("NewUnitPrice"),
        F.col("_old_UnitsInStock").alias("OldUnitsInStock"), F.col("UnitsInStock").alias("NewUnitsInStock"),
        "OldHash", "NewHash",
    )


def scd2_product_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Initial load of night one, then night two merged at its timestamp; each state is one written table."""
    snaps, history = _products(spark, base), None
    for at in first_nights(snaps):
        history = load_history(history, night(snaps, at, "ProductID"), HS.PRODUCT, at)
    return history


def scd2_product_replay_job(spark: SparkSession, base: str) -> DataFrame:
    return H.scd2_replay(_products(spark, base), HS.PRODUCT)


def scd2_missed_night_repair_job(spark: SparkSession, base: str) -> DataFrame:
    """History rows that change when the third night's extract arrives after all others."""
    snaps = _products(spark, base)
    nights = first_nights(snaps, 3)
    at = nights[2] if len(nights) == 3 else None
    in_time = snaps if at is None else snaps.filter(F.col("SnapshotAt") != ntz_literal(at))
    before = stored(H.scd2_replay(in_time, HS.PRODUCT), "history_product")
    if at is None:
        return H.history_differences(before, before, HS.PRODUCT)
    since = snaps.filter(F.col("SnapshotAt") >= ntz_literal(at))
    after = stored(H.scd2_splice(before, since, HS.PRODUCT, at), "history_product")
    return H.history_differences(before, after, HS.PRODUCT)


def dimension_history_integrity_job(spark: SparkSession, base: str) -> DataFrame:
    return H.history_integrity(scd2_product_replay_job(spark, base), "ProductAlternateKey")


# ---------------------------------------------------------------- customers


def customers_with_geography(snapshots: DataFrame) -> DataFrame:
    """Customer snapshot rows with ``_geo``, the key of their normalized address (``_g<column>``).

    Members are the distinct normalized five-part addresses of the
    snapshots themselves, ranked; every row therefore has a member.
    """
    names = [f"_g{c}" for c in GEOGRAPHY_COLUMNS]
    with_addr = snapshots.select(
        "*", *[F.coalesce(normalize_text(c), F.lit("")).alias(n) for c, n in zip(GEOGRAPHY_COLUMNS, names)]
    )
    return dense_rank_keys(with_addr, names, "_geo", unique=True)


def _customer_history(snapshots: DataFrame) -> DataFrame:
    spec = HS.customer_spec(F.col("_geo"))
    return H.scd2_replay(customers_with_geography(snapshots), spec)


def customer_column_diffs(snapshots: DataFrame) -> DataFrame:
    """Per night after the first and tracked column, the changed customers whose normalized value differs."""
    first = first_nights(snapshots, 1)
    address = {f"_g{c}": F.coalesce(normalize_text(c), F.lit("")) for c in GEOGRAPHY_COLUMNS}
    values = snapshots.select(
        "SnapshotAt", normalize_text("CustomerID").alias("CustomerID"),
        *[normalize_text(c).alias(c) for c in HS.CUSTOMER_TEXT], *[v.alias(n) for n, v in address.items()],
    )
    compared = {"GeographyKey": list(address)} | {c: [c] for c in HS.CUSTOMER_TEXT}
    diffs = H.nightly_column_diffs(values, "CustomerID", compared)
    return diffs.filter(F.col("SnapshotAt") > ntz_literal(first[0])) if first else diffs


def scd2_customer_column_diffs_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_column_diffs(SourceTables(spark, base).customer_snapshots)


def scd2_customer_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Two nights of customers as one written table, after the history of their addresses."""
    snaps = SourceTables(spark, base).customer_snapshots
    nights = first_nights(snaps)
    snaps = snaps.filter(F.col("SnapshotAt").isin(*[ntz_literal(n) for n in nights]))
    keyed = stored(customers_with_geography(snaps), "customer_addresses")
    geography = None
    for at in nights:
        members = keyed.filter(F.col("SnapshotAt") == ntz_literal(at)).select(
            F.col("_geo").alias("GeographyKey"), *[F.col(f"_g{c}").alias(c) for c in GEOGRAPHY_COLUMNS]
        ).distinct()
        geography = load_history(geography, members, HS.GEOGRAPHY, at)
    history = stored(H.scd2_replay(keyed, HS.customer_spec(F.col("_geo"))), "history_customer")
    for row in customer_column_diffs(snaps).collect():  # six rows
        log.info("customer history: %s differs for %d changed customers", row["ColumnName"], row["ChangedRows"])
    return history


def scd2_customer_replay_job(spark: SparkSession, base: str) -> DataFrame:
    return _customer_history(SourceTables(spark, base).customer_snapshots)


def customer_history_from_changes_job(spark: SparkSession, base: str) -> DataFrame:
    """Customer history from captured changes, with those that no nightly extract saw."""
    t = SourceTables(spark, base)
    tracked = [c for c in t.customers.columns if c != "CustomerID"]

    def normalized(rows: DataFrame) -> DataFrame:
        return rows.withColumns({c: normalize_text(c) for c in tracked})

    return H.history_from_events(normalized(t.customers), normalized(C.cdc_clean(t.customer_changes)), "CustomerID", tracked)


def sales_with_product_version_job(spark: SparkSession, base: str) -> DataFrame:
    """Every sales line after all captured changes, with the list price in force when it was ordered."""
    t = SourceTables(spark, base)
    orders, details = C.orders_up_to_date(
        t.order_headers, t.order_details, C.cdc_clean(t.order_changes), C.cdc_clean(t.detail_changes)
    )
    lines = order_lines(orders, details, ["OrderDate"]).select("OrderID", "ProductID", "OrderDate", "UnitPrice")
    return H.with_version_in_force(
        lines, scd2_product_replay_job(spark, base), "ProductID", "ProductAlternateKey", "OrderDate",
        {"Version": "ProductVersion", "UnitPrice": "ListPrice"},
    )


def assign_surrogate_keys_job(spark: SparkSession, base: str) -> DataFrame:
    """A stable dense key for every customer ever extracted.

    Ranked by (first night seen, CustomerID): the first night's customers
    get 1..n by id, and each later night's newcomers follow the maximum.
    """
    snaps = SourceTables(spark, base).customer_snapshots
    firsts = snaps.groupBy("CustomerID").agg(F.min("SnapshotAt").alias("FirstSeenAt"))
    keyed = dense_rank_keys(firsts, ["FirstSeenAt", "CustomerID"], "CustomerKey", unique=True)
    return keyed.select("CustomerID", "CustomerKey", "FirstSeenAt")
