"""Change data capture: extract windows, cleaning, checkpoints and event order.

A change's position is (StartLSN, SeqVal), fixed-width lowercase hex, so
text order is log order. Operation codes: 1 delete, 2 insert, 3 update
before-image, 4 update after-image. The "watermark" here is a log position,
not event time: anything at or below a checkpoint is already processed.

Position filters are written as an OR of literal comparisons, which Parquet
can push down (a struct comparison would not be pushed).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import half_hour, ntz_literal
from orderstar.operators.keys import dense_rank_keys
from orderstar.operators.lookups import of_orders

DELETE, INSERT, BEFORE, AFTER = 1, 2, 3, 4
ORDERS, ORDER_DETAILS, CUSTOMERS = "Orders", "Order Details", "Customers"
POSITION = ("StartLSN", "SeqVal")
CHANGE_KEY = ("StartLSN", "SeqVal", "Operation")


class MissingState(RuntimeError):
    """A table has no stored state row; the job must stop."""


def after(position: tuple[str, str] | None, lsn: str = "StartLSN", seq: str = "SeqVal") -> Column:
    """Positions strictly after ``position`` (everything when it is None)."""
    if position is None:
        return F.lit(True)
    l, s = position
    return (F.col(lsn) > F.lit(l)) | ((F.col(lsn) == F.lit(l)) & (F.col(seq) > F.lit(s)))


def at_or_before(position: tuple[str, str], lsn: str = "StartLSN", seq: str = "SeqVal") -> Column:
    return ~after(position, lsn, seq)


def after_checkpoint(feed: DataFrame, checkpoint: tuple[str, str] | None = None) -> DataFrame:
    """Rows still to process: before-images dropped, strictly after the checkpoint."""
    return feed.filter((F.col("Operation") != BEFORE) & after(checkpoint))


def latest_copy(rows: DataFrame, keys: Sequence[str] = CHANGE_KEY) -> DataFrame:
    """One row per ``keys``: the copy with the latest CDCProcessedAt.

    ``row_number() = 1`` lets Spark apply a partial group limit before the
    shuffle, so repeats are thinned map-side.
    """
    newest = Window.partitionBy(*keys).orderBy(F.col("CDCProcessedAt").desc())
    return rows.withColumn("_rn", F.row_number().over(newest)).filter("_rn = 1").drop("_rn")


def cdc_clean(feed: DataFrame, checkpoint: tuple[str, str] | None = None) -> DataFrame:
    """Clean a raw feed: after the checkpoint, no before-images, latest copy per change."""
    return latest_copy(after_checkpoint(feed, checkpoint))


def greatest_position(rows: DataFrame) -> DataFrame:
    """One row: the greatest (StartLSN, SeqVal), NULLs when ``rows`` is empty."""
    top = F.max(F.struct("StartLSN", "SeqVal"))
    return rows.agg(top.alias("_p")).select(
        F.col("_p.StartLSN").alias("LastLSN"), F.col("_p.SeqVal").alias("LastSeqVal")
    )


def high_watermark(feeds: Sequence[DataFrame]) -> DataFrame:
    """One row: HighLSN, the greatest StartLSN over all feeds."""
    lsns = None
    for f in feeds:
        part = f.select("StartLSN")
        lsns = part if lsns is None else lsns.unionByName(part)
    return lsns.agg(F.max("StartLSN").alias("HighLSN"))


def extract_windows(state: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: FromLSN, ToLSN and RecoveryMode from stored state and retention.

    ``state`` has TableName and LastProcessedLSN (possibly NULL). Retention
    starts at the table's least StartLSN; ToLSN is the greatest StartLSN over
    all feeds. A stored LSN below retention restarts there in recovery mode.
    """
    bounds = None
    for name, f in feeds.items():
        part = f.agg(F.min("StartLSN").alias("_retention"), F.max("StartLSN").alias("_high")).select(
            F.lit(name).alias("TableName"), "_retention", "_high"
        )
        bounds = part if bounds is None else bounds.unionByName(part)
    high = F.max("_high").over(Window.partitionBy(F.lit(1)))
    bounds = bounds.withColumn("ToLSN", high)
    joined = bounds.join(state.select("TableName", "LastProcessedLSN"), "TableName", "left")
    stored, retention = F.col("LastProcessedLSN"), F.col("_retention")
    return joined.select(
        "TableName",
        F.when(stored.isNull() | (stored < retention), retention).otherwise(stored).alias("FromLSN"),
        "ToLSN",
        (stored.isNotNull() & (stored < retention)).alias("RecoveryMode"),
    )


def require_state(state: DataFrame, tables: Sequence[str]) -> None:
    """Raise when a table has no stored state row."""
    present = {r[0] for r in state.select("TableName").distinct().collect()}
    missing = [t for t in tables if t not in present]
    if missing:
        raise MissingState(f"no stored extract state for {missing}")


def extract(capture: DataFrame, from_lsn: Column, to_lsn: Column) -> DataFrame:
    """Capture rows with from_lsn <= StartLSN <= to_lsn, all four codes."""
    return capture.filter((F.col("StartLSN") >= from_lsn) & (F.col("StartLSN") <= to_lsn))


def latest_checkpoints(log: DataFrame) -> DataFrame:
    """Latest checkpoint per table: latest LastProcessedAt, then greatest position."""
    best = F.max_by(
        F.struct("LastProcessedLSN", "LastProcessedSeqVal", "LastProcessedAt"),
        F.struct("LastProcessedAt", "LastProcessedLSN", "LastProcessedSeqVal"),
    )
    return log.groupBy("TableName").agg(best.alias("_c")).select(
        "TableName", "_c.LastProcessedLSN", "_c.LastProcessedSeqVal", "_c.LastProcessedAt"
    )


def dedup_events(events: DataFrame, business_key: Sequence[str]) -> DataFrame:
    """One event per position, operation and business key; latest copy's values."""
    return latest_copy(events.filter(F.col("Operation") != BEFORE), [*CHANGE_KEY, *business_key])


def interleave(order_events: DataFrame, detail_events: DataFrame) -> DataFrame:
    """Header and line events in one log order, lines first on equal positions.

    EventSeq ranks (StartLSN, SeqVal, source with 'Order Details' first,
    Operation). The ranking is a distributed dense numbering, not a
    single-partition window.
    """
    o = order_events.select(
        F.lit(ORDERS).alias("SourceTable"), *CHANGE_KEY, "OrderID",
        F.lit(None).cast("long").alias("ProductID"), F.lit(1).alias("_src"),
    )
    d = detail_events.select(
        F.lit(ORDER_DETAILS).alias("SourceTable"), *CHANGE_KEY, "OrderID",
        F.col("ProductID").cast("long"), F.lit(0).alias("_src"),
    )
    both = o.unionByName(d)
    ranked = dense_rank_keys(both, ["StartLSN", "SeqVal", "_src", "Operation"], "EventSeq", unique=True)
    return ranked.select("EventSeq", "SourceTable", *CHANGE_KEY, "OrderID", "ProductID")


def up_to_date(table: DataFrame, events: DataFrame, key: Sequence[str]) -> DataFrame:
    """``table`` after clean ``events``: the last event of a key decides its row.

    Inserts and after-images put their whole row in place of the key's row, a
    delete removes it. Untouched rows stay as they are.
    """
    last = F.max_by(F.struct("Operation", *table.columns), F.struct("StartLSN", "SeqVal", "Operation"))
    final = events.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(last.alias("_e")).select("_e.*")
    kept = table.join(final.select(*key), list(key), "left_anti").select(*table.columns)
    images = final.filter(F.col("Operation") != DELETE).select(*[F.col(f.name).cast(f.dataType) for f in table.schema])
    return kept.unionByName(images)


def orders_up_to_date(
    headers: DataFrame, lines: DataFrame, header_events: DataFrame, line_events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Order headers and lines after their clean events; missing numbers of changed lines count as 0.

    Only the rows of changed orders are matched to events; the others stay where they lie.
    """
    line_events = line_events.fillna({c: 0 for c in ("UnitPrice", "Quantity", "Discount")})

    def changed(table: DataFrame, events: DataFrame, key: Sequence[str]) -> DataFrame:
        return of_orders(table, events, others=True).unionByName(up_to_date(of_orders(table, events), events, key))

    return changed(headers, header_events, ["OrderID"]), changed(lines, line_events, ["OrderID", "ProductID"])


def differing_orders(one: DataFrame, other: DataFrame) -> DataFrame:
    """OrderID of every order whose rows are not the same in two tables with the same columns.

    Each order is compared by its number of rows and a 64-bit checksum of them,
    summed in two halves, so no row leaves its place.
    """
    row = F.xxhash64(*one.columns, *[F.col(c).isNull() for c in one.columns])  # the hash alone passes over NULLs
    parts = [F.lit(1).cast("long"), F.shiftright(row, 32), row.bitwiseAND(F.lit(0xFFFFFFFF))]
    names = [f"_{i}" for i in range(len(parts))]
    sides = [
        table.select("OrderID", *[(part * sign).alias(name) for part, name in zip(parts, names)])
        for table, sign in ((one, 1), (other, -1))
    ]
    sums = sides[0].unionByName(sides[1]).groupBy("OrderID").agg(*[F.sum(name).alias(name) for name in names])
    return sums.filter(" or ".join(f"{name} != 0" for name in names)).select("OrderID")


def missing_events(snapshot: DataFrame, rebuilt: DataFrame, key: Sequence[str]) -> DataFrame:
    """The changes that turn ``rebuilt`` into ``snapshot``: Operation and the columns of the table.

    An insert for a row that only the snapshot has, a delete (with the old
    row) for one that it lacks, an after-image for one with any other value.
    NULL equals NULL only. Only the rows of orders that differ are matched.
    """
    differ = differing_orders(snapshot, rebuilt.select(*snapshot.columns)).persist()
    snapshot, rebuilt = of_orders(snapshot, differ), of_orders(rebuilt, differ)
    sides = [table.select(*key, F.struct(*snapshot.columns).alias(side)) for side, table in (("_new", snapshot), ("_old", rebuilt))]
    operation = F.when(F.col("_old").isNull(), INSERT).when(F.col("_new").isNull(), DELETE).when(~F.col("_new").eqNullSafe(F.col("_old")), AFTER)
    found = sides[0].join(sides[1], list(key), "full").select(operation.alias("Operation"), F.coalesce("_new", "_old").alias("_row"))
    return found.filter(F.col("Operation").isNotNull()).select("Operation", "_row.*")


def late_changes(feed: DataFrame, source: str, cutoff) -> DataFrame:
    """Changes first extracted after ``cutoff`` at or below that time's checkpoint.

    The checkpoint is the greatest position among rows processed by the
    cutoff; cleaning after it silently drops such changes.
    """
    rows = feed.filter(F.col("Operation") != BEFORE)
    ts = ntz_literal(cutoff)
    ck = rows.filter(F.col("CDCProcessedAt") <= ts).agg(F.max(F.struct(*POSITION)).alias("_ck"))
    per_change = rows.groupBy(*CHANGE_KEY).agg(
        F.min("CDCProcessedAt").alias("FirstProcessedAt")
    ).filter(F.col("FirstProcessedAt") > ts)
    ck_row = ck.first()["_ck"]
    if ck_row is None:
        return per_change.limit(0).select(F.lit(source).alias("SourceTable"), *CHANGE_KEY, "FirstProcessedAt")
    covered = at_or_before((ck_row["StartLSN"], ck_row["SeqVal"]))
    return per_change.filter(covered).select(F.lit(source).alias("SourceTable"), *CHANGE_KEY, "FirstProcessedAt")


def missed_changes(feed: DataFrame) -> DataFrame:
    """(OrderID, StartLSN, SeqVal, Operation) of every change that half-hourly cleaning never keeps.

    A change is missed when an earlier half hour than the one that first
    brought it held a change at or after its position: the checkpoint had
    passed it already. Before-images do not count, copies count once.
    """
    rows = feed.filter(F.col("Operation") != BEFORE)
    first = rows.groupBy(*CHANGE_KEY).agg(F.min("CDCProcessedAt").alias("_at"), F.min("OrderID").alias("OrderID"))
    first = first.select("OrderID", *CHANGE_KEY, half_hour(F.col("_at")).alias("_half"))
    tops = rows.groupBy(half_hour(F.col("CDCProcessedAt")).alias("_half")).agg(F.max(F.struct(*POSITION)).alias("_top"))
    earlier = Window.orderBy("_half").rowsBetween(Window.unboundedPreceding, -1)
    # One row per half hour.
    passed = F.broadcast(tops.select("_half", F.max("_top").over(earlier).alias("_passed")))
    return first.join(passed, "_half").filter(F.struct(*POSITION) <= F.col("_passed")).select("OrderID", *CHANGE_KEY)


HEADER_FIELDS = ("CustomerID", "EmployeeID", "OrderDate", "Freight")


def header_as_of(
    line_events: DataFrame,
    header_events: DataFrame,
    snapshot: DataFrame | None = None,
    fields: Sequence[str] = HEADER_FIELDS,
    line_fields: Sequence[str] = (),
) -> DataFrame:
    """The header in force at each line event's position, with the ``line_fields`` of the event.

    Per OrderID, header and line events are ordered by position (headers
    first on a tie) and the last header at or before each line is carried
    forward ('before'); otherwise the order's last header ('later');
    otherwise the snapshot row ('snapshot'). Lines with none keep a NULL
    HeaderSource; callers treat that as a failure. Every window is
    partitioned by OrderID, so an order's events stay in one task.
    """
    hdr = header_events.select(
        "OrderID", "StartLSN", "SeqVal", "Operation", F.lit(0).alias("_kind"),
        F.struct(
            F.col("StartLSN").alias("HeaderLSN"), F.col("SeqVal").alias("HeaderSeqVal"),
            *[F.col(c) for c in fields],
        ).alias("_h"),
        F.lit(None).cast("long").alias("ProductID"),
    )
    lines = line_events.select(
        "OrderID", "StartLSN", "SeqVal", "Operation", F.lit(1).alias("_kind"),
        F.lit(None).cast(hdr.schema["_h"].dataType).alias("_h"),
        F.col("ProductID").cast("long"), *line_fields,
    )
    both = hdr.unionByName(lines, allowMissingColumns=True)
    w = Window.partitionBy("OrderID").orderBy("StartLSN", "SeqVal", "_kind", "Operation")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("OrderID").orderBy("StartLSN", "SeqVal", "_kind", "Operation").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tagged = both.select(
        "*",
        F.last("_h", ignorenulls=True).over(running).alias("_before"),
        F.last("_h", ignorenulls=True).over(whole).alias("_later"),
    ).filter(F.col("_kind") == 1)
    source = F.when(F.col("_before").isNotNull(), F.lit("before")).when(
        F.col("_later").isNotNull(), F.lit("later")
    )
    picked = F.coalesce("_before", "_later")
    out = tagged.select(
        "StartLSN", "SeqVal", "Operation", "OrderID", "ProductID", *line_fields,
        source.alias("HeaderSource"), picked.alias("_p"),
    )
    if snapshot is not None:
        snap = snapshot.select(
            F.col("OrderID").alias("_sid"),
            F.struct(
                F.lit(None).cast("string").alias("HeaderLSN"), F.lit(None).cast("string").alias("HeaderSeqVal"),
                *[F.col(c) for c in fields],
            ).alias("_s"),
        )
        out = out.join(snap, out.OrderID == snap._sid, "left").select(
            "StartLSN", "SeqVal", "Operation", "OrderID", "ProductID", *line_fields,
            F.coalesce("HeaderSource", F.when(F.col("_s").isNotNull(), F.lit("snapshot"))).alias("HeaderSource"),
            F.coalesce("_p", "_s").alias("_p"),
        )
    return out.select(
        "StartLSN", "SeqVal", "Operation", "OrderID", "ProductID", "HeaderSource",
        F.col("_p.HeaderLSN").alias("HeaderLSN"), F.col("_p.HeaderSeqVal").alias("HeaderSeqVal"),
        *[F.col(f"_p.{c}").alias(c) for c in fields], *line_fields,
    )


def skip_applied(events: DataFrame, fact_log: DataFrame, source: str = ORDER_DETAILS) -> DataFrame:
    """Events the fact log does not yet record (anti-join on line, source and position)."""
    log = fact_log.filter(F.col("CDCSourceTable") == source).select(
        F.col("OrderID").alias("_o"), F.col("ProductID").alias("_p"),
        F.col("CDCStartLSN").alias("_l"), F.col("CDCSeqVal").alias("_s"),
    )
    cond = (
        (events.OrderID == log._o) & (events.ProductID == log._p)
        & (events.StartLSN == log._l) & (events.SeqVal == log._s)
    )
    return events.join(log, cond, "left_anti")


def _tombstones(lines: DataFrame, first_delete: DataFrame, on: Sequence[str], source: str, run_ts) -> DataFrame:
    hit = of_orders(lines, first_delete).join(first_delete, list(on))
    cols = [c for c in lines.columns if c not in (
        "CDCOperation", "CDCVersion", "IsDeleted", "CDCProcessedAt", "CDCStartLSN", "CDCSeqVal", "CDCSourceTable")]
    return hit.select(
        *cols,
        F.lit("D").alias("CDCOperation"),
        (F.col("CDCVersion") + 1).cast("long").alias("CDCVersion"),
        F.lit(1).alias("IsDeleted"),
        ntz_literal(run_ts).alias("CDCProcessedAt"),
        F.col("_d.StartLSN").alias("CDCStartLSN"),
        F.col("_d.SeqVal").alias("CDCSeqVal"),
        F.lit(source).alias("CDCSourceTable"),
    )


def line_delete_tombstones(live: DataFrame, detail_events: DataFrame, run_ts) -> DataFrame:
    """A 'D' version of each live line that has a line delete, at its earliest delete."""
    first = detail_events.filter(F.col("Operation") == DELETE).groupBy("OrderID", "ProductID").agg(
        F.min(F.struct(*POSITION)).alias("_d")
    )
    return _tombstones(live, first, ["OrderID", "ProductID"], ORDER_DETAILS, run_ts)


def order_delete_tombstones(live: DataFrame, order_events: DataFrame, run_ts) -> DataFrame:
    """A 'D' version of every live line of each order with a header delete."""
    first = order_events.filter(F.col("Operation") == DELETE).groupBy("OrderID").agg(
        F.min(F.struct(*POSITION)).alias("_d")
    )
    return _tombstones(live, first, ["OrderID"], ORDERS, run_ts)
