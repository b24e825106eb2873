"""Staging, the sales fact, its checks, SCD2 loads and the nightly refresh.

Functions named ``*_job`` take ``(spark, base)`` with ``base`` the folder of
source tables and return a DataFrame; ``refresh_warehouse`` is the nightly
flow that writes all tables of a night and then publishes them together.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.dates import dim_date
from orderstar.functions.text import clean_key, normalize_text
from orderstar.operators import dimensions as D
from orderstar.operators import fact as FT
from orderstar.operators import lookups as L
from orderstar.operators import quality as Q
from orderstar.operators import scd2 as H
from orderstar.operators import histories as HS
from orderstar.session import new_run_dir
from orderstar.sources.nights import last_night, previous_night, publish_night
from orderstar.sources.sinks import read_written, write_full_refresh
from orderstar.sources.tables import SourceTables

log = logging.getLogger(__name__)

# Timestamp of the first nightly load, and the change position its snapshot
# corresponds to (before every captured change).
FIRST_NIGHT = dt.datetime(2025, 1, 1, 22, 0, 0)
SNAPSHOT_POSITION = ("00000000000000000000", "00000000000000000000")


def _t(spark: SparkSession, base: str) -> SourceTables:
    return SourceTables(spark, base)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the table ``name`` of this run and return it as written."""
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    write_full_refresh(df, path)
    return read_written(df, path)


# ---------------------------------------------------------------- staging


def stage_category_job(spark: SparkSession, base: str) -> DataFrame:
    return stored(D.stage_category(_t(spark, base).categories), "stage_category")


def stage_supplier_job(spark: SparkSession, base: str) -> DataFrame:
    return stored(D.stage_supplier(_t(spark, base).suppliers), "stage_supplier")


def stage_employee_job(spark: SparkSession, base: str) -> DataFrame:
    return stored(D.stage_employee(_t(spark, base).employees), "stage_employee")


def stage_customer_job(spark: SparkSession, base: str) -> DataFrame:
    return stored(D.stage_customer(_t(spark, base).customers), "stage_customer")


def stage_product_job(spark: SparkSession, base: str) -> DataFrame:
    return stored(D.stage_product(_t(spark, base).products), "stage_product")


def _geography(t: SourceTables) -> DataFrame:
    return D.stage_geography(t.customers, t.suppliers, t.employees, t.order_headers)


def stage_geography_job(spark: SparkSession, base: str) -> DataFrame:
    return stored(_geography(_t(spark, base)), "stage_geography")


# ---------------------------------------------------------------- lookups and cleaning


def clean_ship_keys_job(spark: SparkSession, base: str) -> DataFrame:
    """Customer id and ship-to fields cleaned before lookups."""
    h = _t(spark, base).order_headers
    cols = ["CustomerID", "ShipAddress", "ShipCity", "ShipRegion", "ShipPostalCode", "ShipCountry"]
    return h.select("OrderID", *[clean_key(c).alias(c) for c in cols])


def normalize_customer_text_job(spark: SparkSession, base: str) -> DataFrame:
    """Every customer text column normalized (NFC, trimmed, '' to NULL)."""
    c = _t(spark, base).customers
    return c.select(F.col("CustomerID").alias("SourceCustomerID"), *[normalize_text(x).alias(x) for x in c.columns])


def conform_schema_violations_job(spark: SparkSession, base: str) -> DataFrame:
    """Customer values the declared staging table would reject."""
    c = _t(spark, base).customers
    return Q.conform_schema_violations(c, Q.CUSTOMER_LIMITS, ("CustomerID",), "CustomerID")


def ship_geography_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return L.lookup_ship_geography(t.order_headers, _geography(t))


def customer_geography_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return L.lookup_customer_geography(t.customers, _geography(t))


def order_date_keys_job(spark: SparkSession, base: str) -> DataFrame:
    return L.order_date_keys(_t(spark, base).order_headers)


def missing_required_lookups_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return L.missing_required_lookups(t.order_headers, t.order_details, t.products, t.customers, t.employees)


def line_financials_job(spark: SparkSession, base: str) -> DataFrame:
    return FT.line_financials(_t(spark, base).order_details)


def allocate_freight_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return FT.allocate_freight(t.order_headers, t.order_details)


def product_row_hashes_job(spark: SparkSession, base: str) -> DataFrame:
    p = _t(spark, base).products
    return p.select("ProductID", HS.product_row_hash(p).alias("RowHash"))


# ---------------------------------------------------------------- the staging fact


# Business key of each staged dimension, and its name in the history.
_HISTORY_KEYS = {
    "category": ("CategoryID", "CategoryAlternateKey", "CategoryKey"),
    "supplier": ("SupplierID", "SupplierAlternateKey", "SupplierKey"),
    "employee": ("EmployeeID", "EmployeeAlternateKey", "EmployeeKey"),
    "customer": ("CustomerID", "CustomerAlternateKey", "CustomerKey"),
    "product": ("ProductID", "ProductAlternateKey", "ProductKey"),
}


class Staged:
    """Staged dimensions of one night, each built on first use.

    ``previous`` is the folder of the last night: members in its histories and
    normalized addresses keep their keys.
    """

    def __init__(self, t: SourceTables, previous: str | None = None):
        self._t = t
        self._previous = previous
        self._resolved = False

    def _known(self, name: str) -> DataFrame | None:
        if self._previous is None:
            return None
        history = self._t.spark.read.parquet(f"{self._previous}/history/{name}")
        if name == "geography":
            return history
        business, alternate, key = _HISTORY_KEYS[name]
        return history.select(F.col(alternate).alias(business), key)

    @cached_property
    def category(self) -> DataFrame:
        return D.stage_category(self._t.categories, self._known("category"))

    @cached_property
    def supplier(self) -> DataFrame:
        return D.stage_supplier(self._t.suppliers, self._known("supplier"))

    @cached_property
    def employee(self) -> DataFrame:
        return D.stage_employee(self._t.employees, self._known("employee"))

    @cached_property
    def customer(self) -> DataFrame:
        return D.stage_customer(self._t.customers, self._known("customer"))

    @cached_property
    def product(self) -> DataFrame:
        return D.stage_product(self._t.products, self._known("product"))

    @cached_property
    def geography(self) -> DataFrame:
        t = self._t
        return D.stage_geography(t.customers, t.suppliers, t.employees, t.order_headers, self._known("geography"))

    @cached_property
    def address_keys(self) -> DataFrame:
        """The lasting key of every normalized address; only members new tonight are looked at."""
        if self._previous is None:
            return L.address_keys(self.geography)
        new = self.geography.join(self._known("geography").select("GeographyKey"), "GeographyKey", "left_anti")
        return L.address_keys(new, self._t.spark.read.parquet(f"{self._previous}/address_keys"))

    def require_lookups(self) -> None:
        """``require_lookups`` of the sources, once."""
        if not self._resolved:
            require_lookups(self._t)
            self._resolved = True

    def write(self, target: str) -> None:
        """Write every table once; from then on the written ones are used."""
        names = {f"stage_{name}": name for name in HISTORIES}
        for table, name in {**names, "address_keys": "address_keys"}.items():
            df = getattr(self, name)
            write_full_refresh(df, f"{target}/{table}")
            setattr(self, name, read_written(df, f"{target}/{table}"))


def stage_all(t: SourceTables) -> Staged:
    return Staged(t)


def require_lookups(t: SourceTables) -> None:
    """Raise when a product, customer or employee of a line does not resolve."""
    tables = t.order_headers, t.order_details, t.products, t.customers, t.employees
    if not L.all_lookups_resolve(*tables):
        L.require_empty(L.missing_required_lookups(*tables), "product, customer or employee lookup")


def staging_fact(t: SourceTables, staged: Staged | None = None, numbered: bool = True) -> DataFrame:
    """The staging fact, with SalesKey if ``numbered``; an unresolved lookup raises first."""
    staged = staged or stage_all(t)
    staged.require_lookups()
    return FT.build_fact_sales(
        t.order_headers, t.order_details, staged.product, staged.customer, staged.employee, staged.geography, numbered
    )


def write_staging_fact(t: SourceTables, staged: Staged, path: str) -> tuple[DataFrame, dict]:
    """Write the staging fact: (the fact as written, its metrics, taken by the write itself).

    A line whose net is not gross minus discount raises.
    """
    seen = Observation("staging fact")
    fact = staging_fact(t, staged)
    write_full_refresh(fact.observe(seen, *Q.fact_metrics()), path)
    metrics = seen.get
    if metrics["ErrorRows"]:
        raise Q.CheckFailed(f"{metrics['ErrorRows']} rows with net not equal to gross minus discount")
    log.info("staging fact: %d of %d lines without a ship-to geography", metrics["MissedGeography"], metrics["RowCount"])
    return read_written(fact, path), metrics


def load_staging_fact(t: SourceTables, staged: Staged | None = None) -> DataFrame:
    """Write the staging fact to a folder of its own and check its amounts."""
    return write_staging_fact(t, staged or stage_all(t), f"{new_run_dir(t.spark, 'staging_fact')}/staging_fact")[0]


def fact_sales_staging_load_job(spark: SparkSession, base: str) -> DataFrame:
    return load_staging_fact(_t(spark, base))


def fact_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return Q.fact_profile(staging_fact(_t(spark, base), numbered=False))


def check_financials_job(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_financials(staging_fact(_t(spark, base), numbered=False))


def fact_totals_job(spark: SparkSession, base: str) -> DataFrame:
    return Q.fact_totals(staging_fact(_t(spark, base), numbered=False))


def check_not_empty_job(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_not_empty(staging_fact(_t(spark, base), numbered=False))


def check_fact_keys_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    staged = stage_all(t)
    fact = load_staging_fact(t, staged)
    cal = dim_date(spark).select("DateKey")
    targets = {
        "ProductKey": staged.product.select("ProductKey"),
        "CustomerKey": staged.customer.select("CustomerKey"),
        "EmployeeKey": staged.employee.select("EmployeeKey"),
        "OrderDateKey": cal,
        "RequiredDateKey": cal,
        "ShippedDateKey": cal,
        "GeographyKey": staged.geography.select("GeographyKey"),
    }
    return Q.check_keys(fact, targets)


def geography_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    staged = stage_all(t)
    cust = L.lookup_customer_geography(t.customers, staged.geography)
    return Q.geography_coverage(cust, staging_fact(t, staged, numbered=False))


# ---------------------------------------------------------------- publishing


class PublishRefused(RuntimeError):
    """The warehouse fact was not replaced."""


def publish_fact(staging: DataFrame, metrics: dict, stage_product: DataFrame, target: str, run_ts) -> DataFrame:
    """Write the warehouse fact to ``target``: ``staging`` as version 1 of every line.

    Refuses an empty fact before anything is written. The written table is
    then reconciled with ``metrics``, those of the staging fact; any
    difference raises.
    """
    if not metrics["RowCount"]:
        raise PublishRefused("empty staging fact: the warehouse fact is left untouched")
    # The staging fact is sorted by order, and so is this one: a batch of changes reads only the pages of its orders.
    baseline = FT.fact_baseline(staging, stage_product, run_ts)
    write_full_refresh(baseline, target)
    published = read_written(baseline, target)
    found = published.agg(*Q.fact_metrics()).first().asDict()
    if found != metrics:
        raise Q.CheckFailed(f"reconciliation failed: staging {metrics}, warehouse {found}")
    return published


def start_versions(published: DataFrame, target: str) -> None:
    """An empty table of later fact versions: a new baseline erases the change history of the last one."""
    none = published.limit(0)
    write_full_refresh(none, f"{target}/fact_versions")
    write_full_refresh(none, f"{target}/fact_versions/batch=0")


def publish_first_night(spark: SparkSession, base: str) -> tuple[str, DataFrame, DataFrame]:
    """Stage and publish the fact: (warehouse folder, staging fact, published fact)."""
    t = _t(spark, base)
    staged = stage_all(t)
    target = new_run_dir(spark, "publish")
    staging, metrics = write_staging_fact(t, staged, f"{target}/staging_fact")
    published = publish_fact(staging, metrics, staged.product, f"{target}/fact_sales", FIRST_NIGHT)
    start_versions(published, target)
    return target, staging, published


def fact_sales_warehouse_publish_job(spark: SparkSession, base: str) -> DataFrame:
    return publish_first_night(spark, base)[2]


def reconcile_staging_warehouse_job(spark: SparkSession, base: str) -> DataFrame:
    _, staging, published = publish_first_night(spark, base)
    return Q.reconcile(staging, published)


# ---------------------------------------------------------------- SCD2 initial loads


def load_history(history: DataFrame | None, source: DataFrame, spec: H.Scd2Spec, run_ts) -> DataFrame:
    """Merge ``source`` into ``history``, write the result as one table and log what changed."""
    merged = stored(H.scd2_merge(history, source, spec, run_ts), f"history_{spec.name}")
    counts = H.merge_counts(merged, run_ts).first()
    log.info("%s history: %d new, %d changed, %d unchanged", spec.name, *counts)
    return merged


def scd2_category_load_job(spark: SparkSession, base: str) -> DataFrame:
    return load_history(None, _t(spark, base).categories, HS.CATEGORY, FIRST_NIGHT)


def scd2_supplier_load_job(spark: SparkSession, base: str) -> DataFrame:
    return load_history(None, _t(spark, base).suppliers, HS.SUPPLIER, FIRST_NIGHT)


def scd2_employee_load_job(spark: SparkSession, base: str) -> DataFrame:
    return load_history(None, _t(spark, base).employees, HS.EMPLOYEE, FIRST_NIGHT)


def scd2_geography_load_job(spark: SparkSession, base: str) -> DataFrame:
    return load_history(None, _geography(_t(spark, base)), HS.GEOGRAPHY, FIRST_NIGHT)


# ---------------------------------------------------------------- the nightly flow


def refresh_warehouse(
    spark: SparkSession,
    sources: SourceTables,
    warehouse: str,
    run_ts=FIRST_NIGHT,
    snapshot_position: tuple[str, str] = SNAPSHOT_POSITION,
    after_table: Callable[[str], None] = log.debug,
) -> DataFrame:
    """One nightly full reload of the folder ``warehouse``; returns the new fact log.

    Stages the dimensions and the calendar, writes the staging fact and checks
    it, merges the sources into the last night's history of six dimensions
    (geography before customer), writes the baseline fact, reconciles it, and
    seeds the change-capture checkpoints of Orders and Order Details at
    ``snapshot_position``. Members known from earlier nights keep their keys.

    All of it goes to a new folder, which becomes the current night in one
    step at the end (see ``sources.nights``). If any check fails or the run
    stops, readers stay on the last night; the next run starts from that one
    again. ``after_table`` is called with the name of each finished table.
    """
    previous, target = previous_night(spark, warehouse), f"{warehouse}/nights/{uuid.uuid4().hex[:12]}"
    staged = Staged(sources, previous)
    staged.require_lookups()
    staged.write(target)
    after_table("stage")
    staging, metrics = write_staging_fact(sources, staged, f"{target}/staging_fact")
    if not metrics["RowCount"]:
        raise PublishRefused("empty staging fact: the warehouse stays on its last night")
    after_table("staging_fact")
    write_full_refresh(dim_date(spark), f"{target}/dim_date")

    histories = [
        (staged.geography, HS.GEOGRAPHY),
        (L.with_address_key(staged.customer, staged.address_keys), HS.customer_merge_spec()),
        (staged.employee, HS.EMPLOYEE),
        (staged.supplier, HS.SUPPLIER),
        (staged.category, HS.CATEGORY),
        (staged.product, HS.PRODUCT),
    ]
    for source, spec in histories:
        before = spark.read.parquet(f"{previous}/history/{spec.name}") if previous else None
        write_full_refresh(H.scd2_merge(before, source, spec.with_staged_keys(), run_ts), f"{target}/history/{spec.name}")
        after_table(f"history/{spec.name}")

    published = publish_fact(staging, metrics, staged.product, f"{target}/fact_sales", run_ts)
    start_versions(published, target)
    lsn, seq = snapshot_position
    seeds = spark.createDataFrame(
        [(name, lsn, seq, run_ts, 0) for name in ("Orders", "Order Details")],
        "TableName string, LastProcessedLSN string, LastProcessedSeqVal string, LastProcessedAt timestamp_ntz, batch int",
    )
    write_full_refresh(seeds, f"{target}/apply_checkpoints", ["batch"])
    after_table("fact_sales")
    publish_night(spark, warehouse, target, run_ts)
    return published


HISTORIES = ("category", "customer", "employee", "geography", "product", "supplier")


def night_contents(spark: SparkSession, warehouse: str) -> DataFrame:
    """What a reader of the warehouse finds now: TableName, RowCount and CurrentRows of the fact and the histories.

    Of a history, RowCount has all versions and CurrentRows the current ones.
    """
    night = last_night(spark, warehouse)
    rows = F.count(F.lit(1)).alias("RowCount")
    found = spark.read.parquet(f"{night}/fact_sales").agg(rows).select(F.lit("FactSales").alias("TableName"), "RowCount", F.col("RowCount").alias("CurrentRows"))
    for name in HISTORIES:
        history = spark.read.parquet(f"{night}/history/{name}").agg(rows, F.count_if(F.col("IsCurrent") == 1).alias("CurrentRows"))
        found = found.unionByName(history.select(F.lit(f"Dim{name.capitalize()}").alias("TableName"), "RowCount", "CurrentRows"))
    return found


def nightly_warehouse_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    return refresh_warehouse(spark, _t(spark, base), new_run_dir(spark, "nightly"))


def scd2_nightly_rerun_job(spark: SparkSession, base: str) -> DataFrame:
    """History versions that a second night over unchanged sources adds or closes: none, if all is well."""
    warehouse, sources, nights = new_run_dir(spark, "rerun"), _t(spark, base), []
    for day in (0, 1):
        refresh_warehouse(spark, sources, warehouse, FIRST_NIGHT + dt.timedelta(days=day))
        nights.append(last_night(spark, warehouse))
    out = None
    for name in HISTORIES:
        both = [
            spark.read.parquet(f"{night}/history/{name}").agg(F.count(F.lit(1)).alias(f"n{i}"), F.count_if(F.col("EndDate").isNotNull()).alias(f"closed{i}"))
            for i, night in enumerate(nights)
        ]
        row = both[0].join(both[1]).select(
            F.lit(name.capitalize()).alias("Dimension"), F.col("n0").alias("FirstVersions"),
            (F.col("n1") - F.col("n0")).alias("AddedVersions"), (F.col("closed1") - F.col("closed0")).alias("ClosedVersions"),
        )
        out = row if out is None else out.unionByName(row)
    return out
