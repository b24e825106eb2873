"""Change-capture jobs over the raw feeds of a folder of source tables.

Functions named ``*_job`` take ``(spark, base)``. Jobs that must record
their work (clean tables, checkpoint logs, fact versions) write to a fresh
folder under the cluster's shared folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import apply as AP
from orderstar.operators import cdc as C
from orderstar.operators import fact as FT
from orderstar.operators import histories as HS
from orderstar.operators import lookups as L
from orderstar.operators import planning as PL
from orderstar.operators import quality as Q
from orderstar.operators import scd2 as H
from orderstar.functions.dates import date_key, ntz_literal
from orderstar.plans import warehouse as W
from orderstar.session import new_run_dir
from orderstar.sources.nights import last_night
from orderstar.sources.sinks import read_written, write_append, write_full_refresh
from orderstar.sources.tables import SourceTables
from orderstar.streaming.clean import clean_by_half_hour

FEEDS = {C.ORDERS: "order_changes", C.ORDER_DETAILS: "detail_changes", C.CUSTOMERS: "customer_changes"}
# A position in the middle of the captured log, used by jobs that take one.
MID_POSITION = ("00062cd0000000000000", "00000000000000000000")
# A checkpoint time inside the capture period, for the late-change report.
LATE_CUTOFF = dt.datetime(2025, 2, 1, 0, 0, 0)
# Timestamp stamped on versions written by change application.
APPLY_RUN = dt.datetime(2025, 3, 2, 22, 0, 0)

CHECKPOINT_SCHEMA = (
    "TableName string, LastProcessedLSN string, LastProcessedSeqVal string, LastProcessedAt timestamp_ntz"
)


def _t(spark: SparkSession, base: str) -> SourceTables:
    return SourceTables(spark, base)


# ---------------------------------------------------------------- cleaning


def clean_checkpoints(spark: SparkSession, target: str) -> dict[str, tuple[str, str]]:
    """The checkpoint in force per table, from the log in ``target`` (begun here if it is new)."""
    path = f"{target}/clean_checkpoints"
    spark.createDataFrame([], CHECKPOINT_SCHEMA).write.mode("ignore").parquet(path)
    rows = C.latest_checkpoints(spark.read.schema(CHECKPOINT_SCHEMA).parquet(path)).collect()  # one per table
    return {r["TableName"]: (r["LastProcessedLSN"], r["LastProcessedSeqVal"]) for r in rows}


def clean_feed(spark: SparkSession, feed: DataFrame, table: str, target: str, run_ts) -> DataFrame:
    """Clean what one raw feed holds after its stored checkpoint; returns this run's rows.

    Kept rows go to a folder of ``<target>/clean/<table>`` named after the
    checkpoint that the run starts from, and only then is their greatest
    position appended to the checkpoint log. A run that failed in between
    starts from the same checkpoint again and so replaces its own rows. A run
    that keeps nothing moves no checkpoint.
    """
    checkpoint = clean_checkpoints(spark, target).get(table)
    kept = C.cdc_clean(feed, checkpoint)
    path = f"{target}/clean/{table.replace(' ', '_')}/after={'-'.join(checkpoint or ('start',))}"
    write_full_refresh(kept, path)
    written = read_written(kept, path)
    top = C.greatest_position(written).first()
    if top["LastLSN"] is not None:
        row = spark.createDataFrame([(table, top["LastLSN"], top["LastSeqVal"], run_ts)], CHECKPOINT_SCHEMA)
        write_append(row, f"{target}/clean_checkpoints")
    return written


def clean_rows(spark: SparkSession, table: str, target: str) -> DataFrame:
    """Every row that the runs so far have kept of one feed."""
    return spark.read.parquet(f"{target}/clean/{table.replace(' ', '_')}").drop("after")


def _clean_job(spark: SparkSession, base: str, table: str) -> DataFrame:
    feed = _t(spark, base)[FEEDS[table]]
    return clean_feed(spark, feed, table, new_run_dir(spark, "clean"), APPLY_RUN)


def cdc_clean_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return _clean_job(spark, base, C.ORDERS)


def cdc_clean_order_details_job(spark: SparkSession, base: str) -> DataFrame:
    return _clean_job(spark, base, C.ORDER_DETAILS)


def cdc_clean_customers_job(spark: SparkSession, base: str) -> DataFrame:
    return _clean_job(spark, base, C.CUSTOMERS)


def clean_cycle(spark: SparkSession, feeds: Mapping[str, DataFrame], target: str, run_ts=APPLY_RUN) -> DataFrame:
    """Clean every feed after its stored checkpoint; one summary row per table, of this run alone."""
    rows = []
    for table, feed in feeds.items():
        written = clean_feed(spark, feed, table, target, run_ts)
        summary = written.agg(
            F.count(F.lit(1)).cast("long").alias("RowsKept"),
            F.max(F.struct("StartLSN", "SeqVal")).alias("_p"),
        ).select(
            F.lit(table).alias("TableName"), "RowsKept",
            F.col("_p.StartLSN").alias("LastLSN"), F.col("_p.SeqVal").alias("LastSeqVal"),
        )
        rows.append(summary)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def cdc_clean_cycle_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    feeds = {name: t[table] for name, table in FEEDS.items()}
    return clean_cycle(spark, feeds, new_run_dir(spark, "clean-cycle"))


def cdc_clean_resume_job(spark: SparkSession, base: str) -> DataFrame:
    """Three cleaning runs over growing feeds, each going on from the log that the last one left.

    The first run sees what was extracted before February, the others see
    everything; the third finds nothing new.
    """
    t, target, out = _t(spark, base), new_run_dir(spark, "clean-resume"), []
    for run in (1, 2, 3):
        seen = F.col("CDCProcessedAt") < ntz_literal(LATE_CUTOFF) if run == 1 else F.lit(True)
        ts = APPLY_RUN + dt.timedelta(minutes=30 * run)
        kept = {r["TableName"]: r["RowsKept"] for r in clean_cycle(spark, {n: t[f].filter(seen) for n, f in FEEDS.items()}, target, ts).collect()}
        marks = clean_checkpoints(spark, target)
        out += [(run, n, kept[n], *marks.get(n, (None, None)), clean_rows(spark, n, target).count()) for n in FEEDS]
    return spark.createDataFrame(out, "Run int, TableName string, RowsKept long, LastLSN string, LastSeqVal string, CleanRows long")


def cdc_high_watermark_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return C.high_watermark([t[x] for x in FEEDS.values()])


def cdc_after_checkpoint_job(spark: SparkSession, base: str) -> DataFrame:
    return C.after_checkpoint(_t(spark, base).order_changes, MID_POSITION)


def cdc_dedup_events_job(spark: SparkSession, base: str) -> DataFrame:
    ev = C.dedup_events(_t(spark, base).detail_changes, ["OrderID", "ProductID"])
    return ev.drop("CDCProcessedAt")


def _clean(t: SourceTables) -> tuple[DataFrame, DataFrame]:
    return C.cdc_clean(t.order_changes), C.cdc_clean(t.detail_changes)


def stored_clean(t: SourceTables) -> tuple[DataFrame, DataFrame]:
    """Clean header and line changes, written once for jobs that read them many times."""
    orders, details = _clean(t)
    return W.stored(orders, "clean_orders"), W.stored(details, "clean_details")


def cdc_interleave_events_job(spark: SparkSession, base: str) -> DataFrame:
    orders, details = _clean(_t(spark, base))
    return C.interleave(orders, details)


def cdc_late_events_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    parts = [C.late_changes(t[table], name, LATE_CUTOFF) for name, table in FEEDS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


class NoHeader(RuntimeError):
    """A line change has no header event and no snapshot header."""


def header_as_of_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    orders, details = _clean(t)
    out = C.header_as_of(details, orders, t.order_headers)
    missing = out.filter(F.col("HeaderSource").isNull())
    if not missing.isEmpty():
        raise NoHeader(f"line changes without any header: {missing.limit(5).collect()}")
    return out


# ---------------------------------------------------------------- the fact log


def append_versions(versions: DataFrame, target: str, batch_id: int) -> DataFrame:
    """Append versions to the fact log in ``target`` as one batch (a retry replaces it); returns them as written."""
    path = f"{target}/fact_versions/batch={batch_id}"
    write_full_refresh(versions, path)
    return read_written(versions, path)


def with_line_deletes(spark: SparkSession, base: str) -> tuple[str, DataFrame]:
    """Publish the first night's baseline and append the tombstones of deleted lines: (folder, tombstones)."""
    target, _, baseline = W.publish_first_night(spark, base)
    _, details = _clean(_t(spark, base))
    return target, append_versions(C.line_delete_tombstones(baseline, details, APPLY_RUN), target, 1)


def cdc_line_delete_job(spark: SparkSession, base: str) -> DataFrame:
    return with_line_deletes(spark, base)[1]


def cdc_order_delete_job(spark: SparkSession, base: str) -> DataFrame:
    target, _, baseline = W.publish_first_night(spark, base)
    orders, _ = _clean(_t(spark, base))
    return append_versions(C.order_delete_tombstones(baseline, orders, APPLY_RUN), target, 1)


def _log(spark: SparkSession, base: str) -> str:
    """The folder of a fact log: the baseline, line tombstones, and order tombstones of the lines still live after those."""
    target, _ = with_line_deletes(spark, base)
    orders, _ = _clean(_t(spark, base))
    live = FT.fact_current(L.of_orders(fact_log_of(spark, target), orders.filter(F.col("Operation") == C.DELETE)))
    append_versions(C.order_delete_tombstones(live, orders, APPLY_RUN), target, 2)
    return target


def live_fact_of(spark: SparkSession, target: str, position: tuple[str, str] | None = None) -> DataFrame:
    """The live fact of the folder ``target``, now or as it stood at ``position``; see ``FT.fact_current`` and ``FT.fact_as_of``."""
    baseline = spark.read.parquet(f"{target}/fact_sales")
    versions = spark.read.parquet(f"{target}/fact_versions").select(*baseline.columns)
    if position is not None:
        versions = versions.filter(FT.position_at_or_before("CDCStartLSN", "CDCSeqVal", *position))
    return FT.live_fact(baseline, versions, W.stored(FT.orders_to_rank(baseline, versions), "orders_to_rank"))


def fact_current_job(spark: SparkSession, base: str) -> DataFrame:
    return live_fact_of(spark, _log(spark, base))


def fact_as_of_position_job(spark: SparkSession, base: str) -> DataFrame:
    return live_fact_of(spark, _log(spark, base), MID_POSITION)


def skip_applied_events_job(spark: SparkSession, base: str) -> DataFrame:
    target, _ = with_line_deletes(spark, base)
    _, details = _clean(_t(spark, base))
    return C.skip_applied(details, fact_log_of(spark, target))


# ---------------------------------------------------------------- key lookups under change capture


class UnresolvedChange(RuntimeError):
    """A change names a customer, employee or date the warehouse cannot resolve."""


def first_night_histories(t: SourceTables) -> dict[str, DataFrame]:
    """Current-state SCD2 histories of customers, employees and geography."""
    geography = W._geography(t)
    return {
        "customer": H.scd2_merge(None, L.with_address_key(t.customers, L.address_keys(geography)), HS.customer_merge_spec(), W.FIRST_NIGHT),
        "employee": H.scd2_merge(None, t.employees, HS.EMPLOYEE, W.FIRST_NIGHT),
        "geography": H.scd2_merge(None, geography, HS.GEOGRAPHY, W.FIRST_NIGHT),
    }


def resolve_header_keys(events: DataFrame, histories: Mapping[str, DataFrame]) -> DataFrame:
    """Customer, employee, date and geography keys of header upserts.

    Keys come from current history rows (latest StartDate wins). Strict
    rules are checked first: an unknown non-NULL customer or employee, or a
    date off the calendar, raises.
    """
    cust = L.current_keys(histories["customer"], "CustomerAlternateKey", "CustomerKey")
    emp = L.current_keys(histories["employee"], "EmployeeAlternateKey", "EmployeeKey")
    joined = (
        events.join(cust, events.CustomerID == cust.CustomerAlternateKey, "left")
        .join(emp, events.EmployeeID == emp.EmployeeAlternateKey, "left")
    )
    bad = joined.filter(
        (F.col("CustomerID").isNotNull() & F.col("CustomerKey").isNull())
        | (F.col("EmployeeID").isNotNull() & F.col("EmployeeKey").isNull())
    )
    if not bad.isEmpty():
        raise UnresolvedChange(f"unknown customer or employee: {bad.select('OrderID', 'CustomerID', 'EmployeeID').limit(5).collect()}")
    off = L.off_calendar_dates(events)
    if not off.isEmpty():
        raise UnresolvedChange(f"dates off the calendar: {off.select('OrderID').limit(5).collect()}")
    with_geo = L.lookup_geography_null_safe(joined, histories["geography"])
    return with_geo.select(
        *events.columns, "CustomerKey", "EmployeeKey",
        date_key("OrderDate").alias("OrderDateKey"),
        date_key("RequiredDate").alias("RequiredDateKey"),
        date_key("ShippedDate").alias("ShippedDateKey"),
        "GeographyKey",
    )


def cdc_header_key_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    orders, _ = _clean(t)
    upserts = orders.filter(F.col("Operation").isin(C.INSERT, C.AFTER))
    keyed = resolve_header_keys(upserts, first_night_histories(t))
    return keyed.select(
        "StartLSN", "SeqVal", "Operation", "OrderID",
        F.col("CustomerKey").cast("long"), F.col("EmployeeKey").cast("long"),
        "OrderDateKey", "RequiredDateKey", "ShippedDateKey", F.col("GeographyKey").cast("long"),
    )


# ---------------------------------------------------------------- applying changes to the fact


def warehouse_dimensions(spark: SparkSession, target: str) -> AP.ApplyDimensions:
    """Histories of the night in the folder ``target``."""
    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{target}/history/{name}")

    return AP.ApplyDimensions(read("customer"), read("employee"), read("geography"), read("product"))


def fact_log_of(spark: SparkSession, target: str, before_batch: int | None = None) -> DataFrame:
    """The fact log: the published baseline plus applied batches (those below ``before_batch``)."""
    base = spark.read.parquet(f"{target}/fact_sales")
    applied = spark.read.parquet(f"{target}/fact_versions")
    if before_batch is not None:
        applied = applied.filter(F.col("batch") < before_batch)
    return base.unionByName(applied.select(*base.columns))


def apply_checkpoints(spark: SparkSession, target: str, before_batch: int) -> dict:
    """Latest apply checkpoint per table written by batches below ``before_batch``."""
    log = spark.read.parquet(f"{target}/apply_checkpoints").filter(F.col("batch") < before_batch)
    rows = C.latest_checkpoints(log.drop("batch")).collect()
    return {r["TableName"]: (r["LastProcessedLSN"], r["LastProcessedSeqVal"]) for r in rows}


def require_resolved(applied: DataFrame) -> None:
    """Raise when a change breaks a strict rule, naming a few of them."""
    bad = AP.unresolved(applied)
    if not bad.isEmpty():
        raise AP.ApplyFailed(f"unresolvable changes: {bad.select('OrderID', 'ProductID', 'CDCStartLSN').limit(5).collect()}")


def apply_cycle(
    spark: SparkSession,
    target: str,
    clean_orders: DataFrame,
    clean_details: DataFrame,
    batch_id: int,
    run_ts=APPLY_RUN,
    snapshot_headers: DataFrame | None = None,
    header_history: DataFrame | None = None,
) -> DataFrame:
    """Apply pending clean changes to the fact log of the night in ``target``; returns the new versions.

    Batch ``batch_id`` reads the log and the checkpoints of earlier batches
    only, so a retry recomputes the same versions and overwrites its own
    output instead of applying anything twice. Both apply checkpoints must
    exist. Events strictly after them are applied in log order. The new
    versions are checked (net equals gross minus discount; earlier ones were
    checked when they were written), then written, and last the checkpoints
    move. Of the log, only the ranges of orders that the events name are read.
    ``header_history`` (default ``clean_orders``) holds the clean header
    events the as-of lookup may use.
    """
    by_table = apply_checkpoints(spark, target, batch_id)
    missing = [t for t in (C.ORDERS, C.ORDER_DETAILS) if t not in by_table]
    if missing:
        raise C.MissingState(f"no apply checkpoint for {missing}")
    orders = clean_orders.filter(C.after(by_table[C.ORDERS])).persist()
    details = clean_details.filter(C.after(by_table[C.ORDER_DETAILS])).persist()
    named = orders.select("OrderID").unionByName(details.select("OrderID"))
    log = fact_log_of(spark, target, before_batch=batch_id).filter(AP.touched_ranges(named))
    dims = warehouse_dimensions(spark, target)
    applied = AP.apply_changes(
        log, orders, details, dims, run_ts,
        header_history=header_history if header_history is not None else clean_orders,
        snapshot_headers=snapshot_headers,
    ).persist()
    try:
        require_resolved(applied)
        out = AP.versions(applied)
        Q.require_financials(out)
        written = append_versions(out, target, batch_id)
        moves = [(t, *by_table[t], run_ts) for t in (C.ORDERS, C.ORDER_DETAILS)]
        for i, (table, events) in enumerate(((C.ORDERS, orders), (C.ORDER_DETAILS, details))):
            top = C.greatest_position(events).first()
            if top["LastLSN"] is not None:
                moves[i] = (table, top["LastLSN"], top["LastSeqVal"], run_ts)
    finally:
        for df in (applied, orders, details):
            df.unpersist()
    spark.createDataFrame(moves, CHECKPOINT_SCHEMA).write.mode("overwrite").parquet(
        f"{target}/apply_checkpoints/batch={batch_id}"
    )
    return written


def replay_orders(
    spark: SparkSession, target: str, orders: DataFrame, order_feed: DataFrame, detail_feed: DataFrame, batch_id: int,
    run_ts=APPLY_RUN, snapshot_headers: DataFrame | None = None,
) -> DataFrame:
    """Put whole orders right, as batch ``batch_id`` of the night in ``target``; returns the correcting versions.

    ``orders`` names them (OrderID); the raw feeds hold all of their changes,
    whenever these were extracted. Versions of other orders are neither read
    nor changed, and no checkpoint moves. A retry replaces its own versions.
    """
    named = orders.select("OrderID").distinct()
    near, loaded = AP.touched_ranges(named), apply_checkpoints(spark, target, 1)  # the nightly load holds what came before
    events = [
        C.cdc_clean(feed.filter(near).join(named, "OrderID", "left_semi"), loaded[table])
        for table, feed in ((C.ORDERS, order_feed), (C.ORDER_DETAILS, detail_feed))
    ]
    log = fact_log_of(spark, target, before_batch=batch_id).filter(near).join(named, "OrderID", "left_semi")
    fixed = AP.corrections(log, *events, warehouse_dimensions(spark, target), run_ts, snapshot_headers).persist()
    try:
        require_resolved(fixed)
        out = AP.versions(fixed)
        Q.require_financials(out)
        return append_versions(out, target, batch_id)
    finally:
        fixed.unpersist()


def late_change_repair_job(spark: SparkSession, base: str) -> DataFrame:
    """The lines of all orders with late changes, once these have been applied at their own positions.

    Half-hourly cleaning passes over changes that are extracted late, so the
    live fact lacks them at first; then the orders concerned are replayed.
    """
    t = _t(spark, base)
    target = first_night(spark, t)
    feeds = (t.order_changes, t.detail_changes)
    in_time = [clean_by_half_hour(feed, None).drop("BatchStart") for feed in feeds]
    apply_cycle(spark, target, *in_time, batch_id=1, snapshot_headers=t.order_headers, header_history=C.cdc_clean(feeds[0]))
    missed = C.missed_changes(feeds[0]).unionByName(C.missed_changes(feeds[1]))
    late = W.stored(missed.groupBy("OrderID").agg(F.count(F.lit(1)).alias("LateChanges")), "late_orders")
    replay_orders(spark, target, late, *feeds, batch_id=2, snapshot_headers=t.order_headers)
    lines = FT.fact_current(L.of_orders(fact_log_of(spark, target), late), include_deleted=True).join(late, "OrderID")
    return lines.select("OrderID", "ProductID", "LateChanges", "IsDeleted", *AP.AMOUNT_FIELDS, "AllocatedFreight")


def repair_gap(
    spark: SparkSession, target: str, snapshot: tuple[DataFrame, DataFrame], rebuilt: tuple[DataFrame, DataFrame], batch_id: int, run_ts=APPLY_RUN,
) -> tuple[DataFrame, DataFrame]:
    """Bring the live fact up to a fresh snapshot after changes were lost; returns the header and line events applied.

    Both arguments hold order headers and order lines: as the source has them
    now, and as the changes that are left give them. Their differences are
    applied as one batch at a position right after the checkpoints.
    """
    marks = apply_checkpoints(spark, target, batch_id).values()
    position = {"StartLSN": F.lit(max(marks)[0]), "SeqVal": F.lit("g"), "CDCProcessedAt": ntz_literal(run_ts)}  # after every hexadecimal SeqVal
    keys = (["OrderID"], ["OrderID", "ProductID"])
    events = [
        W.stored(C.missing_events(now, then, key).withColumns(position), name)
        for now, then, key, name in zip(snapshot, rebuilt, keys, ("missing_orders", "missing_lines"))
    ]
    apply_cycle(spark, target, *events, batch_id=batch_id, run_ts=run_ts, snapshot_headers=snapshot[0])
    return events[0], events[1]


def first_night(spark: SparkSession, t: SourceTables) -> str:
    """Refresh a new warehouse from ``t``; the folder of its night."""
    warehouse = new_run_dir(spark, "warehouse")
    W.refresh_warehouse(spark, t, warehouse)
    return last_night(spark, warehouse)


def apply_everything(spark: SparkSession, base: str) -> tuple[str, DataFrame]:
    """The first night with every captured change applied: (its folder, the appended versions)."""
    t = _t(spark, base)
    target = first_night(spark, t)
    return target, apply_cycle(spark, target, *stored_clean(t), batch_id=1, snapshot_headers=t.order_headers)


def cdc_apply_cycle_job(spark: SparkSession, base: str) -> DataFrame:
    """Baseline, then every captured change applied in order: the appended versions."""
    return apply_everything(spark, base)[1]


def fact_live_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows, orders and money sums of the live fact after every captured change."""
    target, _ = apply_everything(spark, base)  # checks net = gross - discount
    live = FT.fact_current(fact_log_of(spark, target).repartition("OrderID"))  # serves the versions and the number of orders
    sums = [F.sum(c).cast("decimal(24,2)").alias(c) for c in Q.MONEY_COLUMNS]
    return live.agg(F.count(F.lit(1)).alias("LiveRows"), F.count_distinct("OrderID").alias("Orders"), *sums)


def net_sales_restatement_job(spark: SparkSession, base: str) -> DataFrame:
    """How the captured changes restated each month's net sales since the nightly load.

    Only the lines of changed orders are compared; the rest is summed once.
    """
    t = _t(spark, base)
    night, (orders, details) = first_night(spark, t), stored_clean(t)
    changed = W.stored(orders.select("OrderID").union(details.select("OrderID")).distinct(), "changed_orders")
    dates = L.of_orders(t.order_headers.select("OrderID", "OrderDate"), changed)
    loaded = L.of_orders(spark.read.parquet(f"{night}/fact_sales"), changed).join(dates, "OrderID")
    applied = W.stored(
        AP.apply_changes(loaded, orders, details, warehouse_dimensions(spark, night), APPLY_RUN, snapshot_headers=t.order_headers, carried=("OrderDate",)),
        "restated_lines",
    )
    require_resolved(applied)
    live = FT.fact_current(loaded.unionByName(applied.drop("_fail")))
    return PL.net_sales_restatement(FT.sales_lines(t.order_headers, t.order_details, ["OrderDate"]), loaded, live)


def cdc_line_upsert_job(spark: SparkSession, base: str) -> DataFrame:
    """Versions created, updated or revived by line inserts and updates."""
    _, out = apply_everything(spark, base)
    return out.filter((F.col("CDCSourceTable") == C.ORDER_DETAILS) & (F.col("CDCOperation") != "D"))


def cdc_order_update_job(spark: SparkSession, base: str) -> DataFrame:
    """Versions re-keyed and re-split by header inserts and updates."""
    _, out = apply_everything(spark, base)
    return out.filter((F.col("CDCSourceTable") == C.ORDERS) & (F.col("CDCOperation") == "U"))


# ---------------------------------------------------------------- extract windows and the extract cycle


def capture_tables(feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Capture tables as the source log holds them: one row per change, no extract time."""
    return {name: f.dropDuplicates(list(C.CHANGE_KEY)).drop("CDCProcessedAt") for name, f in feeds.items()}


def extract_window_table(state: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """FromLSN, ToLSN and RecoveryMode per table; a table without state fails."""
    C.require_state(state, list(feeds))
    return C.extract_windows(state, feeds)


def extract_state(spark: SparkSession, target: str) -> DataFrame:
    """The stored LSN per table that the latest extract into ``target`` left."""
    log = spark.read.parquet(f"{target}/extract_state")
    latest = F.max_by(F.struct(*log.columns), F.struct("LastProcessedAt", "LastProcessedLSN")).alias("_s")
    return log.groupBy("TableName").agg(latest).select("_s.*")


def extract_cycle(
    spark: SparkSession,
    captures: Mapping[str, DataFrame],
    state: DataFrame,
    target: str,
    run_ts,
) -> DataFrame:
    """One half-hourly extract of every capture table into the raw feeds.

    All tables are cut at one shared high position. Each table's rows with
    FromLSN <= StartLSN <= ToLSN (both ends inclusive, all four codes) go to a
    folder of ``<target>/raw/<table>`` named after FromLSN, with lowercase hex
    positions and ``run_ts``; a later run from the same position reads all of
    them again, so it may replace them. Only after every extract succeeded are
    all stored LSNs moved to ToLSN (even for tables with no rows), by new rows
    appended to ``<target>/extract_state``; see ``extract_state``.
    """
    windows = extract_window_table(state, captures).collect()  # one row per table
    summary = []
    for w in windows:
        rows = C.extract(captures[w["TableName"]], F.lit(w["FromLSN"]), F.lit(w["ToLSN"]))
        rows = rows.withColumn("StartLSN", F.lower("StartLSN")).withColumn("SeqVal", F.lower("SeqVal"))
        rows = rows.withColumn("CDCProcessedAt", ntz_literal(run_ts))
        path = f"{target}/raw/{w['TableName'].replace(' ', '_')}/since={w['FromLSN']}"
        write_full_refresh(rows, path)
        n = read_written(rows, path).count()
        summary.append((w["TableName"], w["FromLSN"], w["ToLSN"], bool(w["RecoveryMode"]), n))
    moved = state.join(
        spark.createDataFrame([(s[0], s[2]) for s in summary], "TableName string, _to string"), "TableName", "left"
    ).select(
        "TableName", *[c for c in state.columns if c not in ("TableName", "LastProcessedLSN", "LastProcessedAt")],
        F.coalesce("_to", "LastProcessedLSN").alias("LastProcessedLSN"),
        ntz_literal(run_ts).alias("LastProcessedAt"),
    )
    write_append(moved, f"{target}/extract_state")
    return spark.createDataFrame(
        summary, "TableName string, FromLSN string, ToLSN string, RecoveryMode boolean, RowsExtracted long"
    )
