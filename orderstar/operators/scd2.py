"""Type 2 slowly changing dimensions.

A history holds every version of every member: surrogate key, alternate
(business) key, tracked values, StartDate, EndDate, IsCurrent, Version. The
surrogate key identifies the member, not the version.

Two ways to build a history, with the same result:

- ``scd2_merge`` folds one source snapshot into an existing history at
  ``run_ts``: a left join of the source to the current rows classifies keys
  as new, changed or unchanged; changed current rows are closed and new
  versions appended. Keys missing from the source are never expired.
- ``scd2_replay`` rebuilds the whole history from a table of nightly
  snapshots in one pass: per key, a window over its nights compares each
  appearance with the previous one, and every change starts a version.
  No loop over nights and no driver-side state.

A member has changed when a compared column differs as text (see
``functions.text.comparable``), NULL equal only to NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import ntz_literal
from orderstar.functions.text import comparable
from orderstar.operators.keys import dense_rank_keys, max_key
from orderstar.operators.lookups import digest, small_side
from orderstar.session import shared_dir
from orderstar.sources.tables import scan_current


@dataclass(frozen=True)
class Scd2Spec:
    """How one dimension keeps history.

    ``stored`` maps a source DataFrame to its stored columns (alternate key
    first). ``compared`` names the columns that decide a change (default: the
    tracked ones); with ``null_is_blank`` NULL equals ''. With
    ``key_from_source`` the stored columns hold the surrogate key.
    """

    name: str
    key_name: str
    alternate_key: str
    tracked: tuple[str, ...]
    stored: Callable[[DataFrame], list[Column]]
    compared: tuple[str, ...] = ()
    null_is_blank: bool = False
    key_from_source: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key_name, self.alternate_key, *self.tracked,
                "StartDate", "EndDate", "IsCurrent", "Version")

    def with_staged_keys(self) -> Scd2Spec:
        """The same history over the staged dimension, whose surrogate keys it takes."""
        if self.key_from_source:
            return self
        return replace(self, key_from_source=True, stored=lambda df: [*self.stored(df), F.col(self.key_name).cast("long")])


def compared_values(df: DataFrame, spec: Scd2Spec, prefix: str = "") -> list[Column]:
    """The values of ``df`` (stored form, names after ``prefix``) that decide whether a member has changed."""
    values = [comparable(F.col(prefix + c), df.schema[prefix + c].dataType) for c in spec.compared or spec.tracked]
    return [F.coalesce(v, F.lit("")) for v in values] if spec.null_is_blank else values


def stored_source(source: DataFrame, spec: Scd2Spec) -> DataFrame:
    """The source in stored form: alternate key, [surrogate key], tracked columns."""
    return source.select(*spec.stored(source))


def scd2_classify(source: DataFrame, history: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Source rows (stored form) with Status new / changed / unchanged.

    Adds ``_oldKey`` and ``_oldVersion`` from the current row, if any.
    """
    src = stored_source(source, spec)
    cur = scan_current(history).select(
        F.col(spec.alternate_key).alias("_alt"),
        F.col(spec.key_name).alias("_oldKey"),
        F.col("Version").alias("_oldVersion"),
        *[F.col(c).alias(f"_old_{c}") for c in spec.tracked],
    )
    joined = src.join(cur, src[spec.alternate_key] == cur["_alt"], "left")
    changed = F.lit(False)
    for new, old in zip(compared_values(joined, spec), compared_values(joined, spec, "_old_")):
        changed = changed | ~new.eqNullSafe(old)
    status = (
        F.when(F.col("_alt").isNull(), "new").when(changed, "changed").otherwise("unchanged")
    )
    return joined.withColumn("Status", status)


def _empty_history(source: DataFrame, spec: Scd2Spec) -> DataFrame:
    src = stored_source(source, spec)
    base = src.limit(0)
    if spec.key_name not in base.columns:
        base = base.withColumn(spec.key_name, F.lit(None).cast("long"))
    return base.select(
        F.col(spec.key_name).cast("long"), spec.alternate_key, *spec.tracked,
        F.lit(None).cast("timestamp_ntz").alias("StartDate"),
        F.lit(None).cast("timestamp_ntz").alias("EndDate"),
        F.lit(None).cast("int").alias("IsCurrent"),
        F.lit(None).cast("long").alias("Version"),
    )


def scd2_merge(history: DataFrame | None, source: DataFrame, spec: Scd2Spec, run_ts) -> DataFrame:
    """The next full history after folding ``source`` in at ``run_ts``.

    New keys get version 1 and, unless the spec copies the key from the
    source, the greatest existing key plus their rank. A changed key's
    current row ends at ``run_ts`` and version+1 starts there with the same
    surrogate key. Nothing changes when nothing differs.
    """
    first_load = history is None
    if first_load:
        history = _empty_history(source, spec)
    ts = ntz_literal(run_ts)
    classified = scd2_classify(source, history, spec)
    if not first_load:
        # Every part of the result needs the few members that moved; the source meets the history only once to find them.
        shared_dir(source.sparkSession)
        classified = classified.filter(F.col("Status") != "unchanged").checkpoint()
    new = classified.filter(F.col("Status") == "new")
    if not spec.key_from_source:
        offset = 1 if first_load else max_key(history, spec.key_name) + 1
        new = dense_rank_keys(new, [spec.alternate_key], spec.key_name, start=offset, unique=True)
    changed = classified.filter(F.col("Status") == "changed").withColumn(
        spec.key_name, F.col("_oldKey")
    )
    versions = new.withColumn("Version", F.lit(1).cast("long")).unionByName(
        changed.withColumn("Version", (F.col("_oldVersion") + 1).cast("long"))
    ).select(
        F.col(spec.key_name).cast("long"), spec.alternate_key, *spec.tracked,
        ts.alias("StartDate"),
        F.lit(None).cast("timestamp_ntz").alias("EndDate"),
        F.lit(1).alias("IsCurrent"),
        "Version",
    )
    closing = small_side(changed.select(*digest("_close", spec.alternate_key)).distinct().withColumn("_closes", F.lit(True)))
    hist = history.select("*", *digest("_close", spec.alternate_key)).join(closing, ["_close1", "_close2"], "left")
    close = F.col("_closes").isNotNull() & (F.col("IsCurrent") == 1)
    expired = hist.select(
        *[F.col(c) for c in spec.columns if c not in ("EndDate", "IsCurrent")],
        F.when(close, ts).otherwise(F.col("EndDate")).alias("EndDate"),
        F.when(close, F.lit(0)).otherwise(F.col("IsCurrent")).alias("IsCurrent"),
    ).select(*spec.columns)
    return expired.unionByName(versions).select(*spec.columns)


def merge_counts(history: DataFrame, run_ts) -> DataFrame:
    """New, changed and unchanged keys of the merge at ``run_ts``, from the history it left."""
    started = F.col("StartDate") == ntz_literal(run_ts)
    return history.agg(
        F.count_if(started & (F.col("Version") == 1)).alias("NewRows"),
        F.count_if(started & (F.col("Version") > 1)).alias("ChangedRows"),
        F.count_if(~started & (F.col("IsCurrent") == 1)).alias("UnchangedRows"),
    )


def scd2_summary(classified: DataFrame) -> DataFrame:
    """Source, new, changed, unchanged, closed and inserted counts of one merge."""
    return classified.agg(
        F.count(F.lit(1)).cast("long").alias("SourceRows"),
        F.count_if(F.col("Status") == "new").cast("long").alias("NewRows"),
        F.count_if(F.col("Status") == "changed").cast("long").alias("ChangedRows"),
        F.count_if(F.col("Status") == "unchanged").cast("long").alias("UnchangedRows"),
    ).select(
        "SourceRows", "NewRows", "ChangedRows", "UnchangedRows",
        F.col("ChangedRows").alias("ClosedRows"),
        (F.col("NewRows") + F.col("ChangedRows")).cast("long").alias("InsertedRows"),
    )


def scd2_column_diffs(classified: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per tracked column, how many changed rows differ (raw values, null-safe)."""
    changed = classified.filter(F.col("Status") == "changed")
    wide = changed.agg(
        *[F.count_if(~F.col(c).eqNullSafe(F.col(f"_old_{c}"))).cast("long").alias(c) for c in columns]
    )
    return wide.unpivot([], list(columns), "ColumnName", "ChangedRows")


def scd2_replay(
    snapshots: DataFrame, spec: Scd2Spec, night_col: str = "SnapshotAt"
) -> DataFrame:
    """Full history from nightly snapshots, every night merged in order.

    Equivalent to an initial load of the first night followed by
    ``scd2_merge`` of each later night at its own timestamp. Rows doubled
    within a night count once. Surrogate keys are ranked by (first night,
    alternate key), which is "previous maximum plus rank among newcomers".
    """
    src = snapshots.select(F.col(night_col).alias("_night"), *spec.stored(snapshots))
    src = src.dropDuplicates([spec.alternate_key, "_night"])
    per_key = Window.partitionBy(spec.alternate_key).orderBy("_night")
    values = compared_values(src, spec)
    names = [f"_cv{i}" for i in range(len(values))]
    src = src.select("*", *[c.alias(n) for c, n in zip(values, names)])
    first = F.row_number().over(per_key) == 1
    change = F.lit(False)
    for n in names:
        change = change | ~F.col(n).eqNullSafe(F.lag(n).over(per_key))
    starts = src.withColumn("_starts", first | change).filter("_starts")
    versions = (
        starts.withColumn("Version", F.row_number().over(per_key).cast("long"))
        .withColumn("EndDate", F.lead("_night").over(per_key))
        .withColumn("_first", F.min("_night").over(Window.partitionBy(spec.alternate_key)))
    )
    firsts = versions.filter(F.col("Version") == 1).select(spec.alternate_key, "_first")
    keyed = dense_rank_keys(firsts, ["_first", spec.alternate_key], spec.key_name, unique=True)
    keyed = keyed.select(F.col(spec.alternate_key).alias("_k"), spec.key_name)
    out = versions.join(keyed, versions[spec.alternate_key] == keyed["_k"])
    return out.select(
        F.col(spec.key_name).cast("long"), spec.alternate_key, *spec.tracked,
        F.col("_night").cast("timestamp_ntz").alias("StartDate"),
        F.col("EndDate").cast("timestamp_ntz"),
        F.when(F.col("EndDate").isNull(), 1).otherwise(0).alias("IsCurrent"),
        "Version",
    )


def scd2_splice(history: DataFrame, snapshots: DataFrame, spec: Scd2Spec, at, night_col: str = "SnapshotAt") -> DataFrame:
    """``history`` with the extract of the night ``at``, which it lacks, put in its place in time.

    A history is a short list of snapshots: the start of each version. Where
    the late extract shows other values than were in force then, it may start
    a version, and so may the night that next shows the member. Merging these
    few rows anew splits and joins the versions concerned. The result is that
    of merging all nights in order, except that members keep their surrogate
    keys and new ones are numbered after them.

    ``snapshots`` holds the late extract and those of all later nights. Only
    members that the late extract changes are touched.
    """
    ts, alternate = ntz_literal(at), spec.alternate_key
    columns = ["_night", alternate, *spec.tracked]
    rows = snapshots.select(F.col(night_col).alias("_night"), *spec.stored(snapshots)).dropDuplicates(["_night", alternate]).select(*columns)
    in_force = history.filter((F.col("StartDate") <= ts) & (F.col("EndDate").isNull() | (F.col("EndDate") > ts)))
    old = in_force.select(F.col(alternate).alias("_alt"), *[F.col(c).alias(f"_old_{c}") for c in spec.tracked])
    joined = rows.filter(F.col("_night") == ts).join(old, F.col(alternate) == F.col("_alt"), "left")
    same = F.lit(True)
    for new, before in zip(compared_values(joined, spec), compared_values(joined, spec, "_old_")):
        same = same & new.eqNullSafe(before)
    changed = joined.filter(F.col("_alt").isNull() | ~same).select(*columns)
    touched = changed.select(F.col(alternate).alias("_touched"))
    of_touched = F.col(alternate) == F.col("_touched")

    following = rows.filter(F.col("_night") > ts).join(touched, of_touched, "left_semi")
    following = following.groupBy(alternate).agg(F.min_by(F.struct(*columns), "_night").alias("_next")).select("_next.*")
    starts = history.join(touched, of_touched, "left_semi").select(F.col("StartDate").alias("_night"), *columns[1:])
    following = following.join(starts, ["_night", alternate], "left_anti").select(*columns)
    short = starts.unionByName(following).unionByName(changed)
    merged = scd2_replay(short, replace(spec, stored=lambda df: [F.col(c) for c in columns[1:]]), "_night").drop(spec.key_name)

    known = history.select(F.col(alternate).alias("_k"), spec.key_name).distinct()
    keyed = merged.join(known, F.col(alternate) == F.col("_k"), "left").drop("_k")
    new = keyed.filter(F.col(spec.key_name).isNull()).drop(spec.key_name)
    new = dense_rank_keys(new, [alternate], spec.key_name, start=max_key(history, spec.key_name) + 1)
    kept = history.join(touched, of_touched, "left_anti")
    return kept.unionByName(keyed.filter(F.col(spec.key_name).isNotNull())).unionByName(new).select(*spec.columns)


def history_differences(before: DataFrame, after: DataFrame, spec: Scd2Spec) -> DataFrame:
    """History rows found in only one of two states, surrogate keys aside: Change is 'removed' or 'added'."""
    columns = [c for c in spec.columns if c != spec.key_name]
    sides = before.select(*columns), after.select(*columns)
    changes = (("removed", sides[0].exceptAll(sides[1])), ("added", sides[1].exceptAll(sides[0])))
    out = [rows.select(F.lit(name).alias("Change"), spec.alternate_key, "Version", *spec.tracked, "StartDate", "EndDate", "IsCurrent") for name, rows in changes]
    return out[0].unionByName(out[1])


def history_integrity(history: DataFrame, alternate_key: str) -> DataFrame:
    """Per key: versions, max version, current and open rows, gaps, first start.

    A gap is a version v > 1 whose StartDate differs from the EndDate of
    version v - 1, or whose version v - 1 is missing.
    """
    per_key = Window.partitionBy(alternate_key).orderBy("Version")
    prev = history.select(
        alternate_key, "Version", "StartDate", "EndDate", "IsCurrent",
        F.lag("Version").over(per_key).alias("_pv"),
        F.lag("EndDate").over(per_key).alias("_pe"),
    )
    gap = (F.col("Version") > 1) & (
        F.col("_pv").isNull()
        | (F.col("_pv") != F.col("Version") - 1)
        | ~F.col("StartDate").eqNullSafe(F.col("_pe"))
    )
    return prev.groupBy(alternate_key).agg(
        F.count(F.lit(1)).cast("long").alias("Versions"),
        F.max("Version").cast("long").alias("MaxVersion"),
        F.count_if(F.col("IsCurrent") == 1).cast("long").alias("CurrentRows"),
        F.count_if(F.col("EndDate").isNull()).cast("long").alias("OpenRows"),
        F.count_if(gap).cast("long").alias("Gaps"),
        F.min(F.when(F.col("Version") == 1, F.col("StartDate"))).alias("FirstStart"),
    )


def history_from_events(baseline: DataFrame, events: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Every version of every member, from a first state and the clean changes after it.

    A baseline row is version 1 from no position. An insert or update starts
    a version unless the member's current one holds the same ``tracked``
    values (null-safely); a delete ends the current version. Whatever an
    event finds is what the member's previous event left, so one window over
    each member's events in log order replaces a loop over the log.
    """
    first = baseline.select(
        key, *tracked, F.lit(None).cast("string").alias("FromLSN"), F.lit(None).cast("string").alias("FromSeqVal"),
        F.lit(0).alias("_op"), F.lit(True).alias("_live"),
    )
    later = events.select(
        key, *tracked, F.col("StartLSN").alias("FromLSN"), F.col("SeqVal").alias("FromSeqVal"),
        F.col("Operation").cast("int").alias("_op"), (F.col("Operation") != 1).alias("_live"),
    )
    in_order = Window.partitionBy(key).orderBy(F.col("FromLSN").asc_nulls_first(), "FromSeqVal", "_op")
    was_live = F.coalesce(F.lag("_live").over(in_order), F.lit(False))
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(c).eqNullSafe(F.lag(c).over(in_order))
    marks = first.unionByName(later).select(
        "*", F.when(F.col("_live"), ~was_live | differs).otherwise(was_live).alias("_marks")
    ).filter("_marks")
    spans = marks.select(
        "*", F.count_if("_live").over(in_order).alias("Version"),
        F.lead("FromLSN").over(in_order).alias("ToLSN"), F.lead("FromSeqVal").over(in_order).alias("ToSeqVal"),
    )
    return spans.filter("_live").select(
        key, "Version", *tracked, "FromLSN", "FromSeqVal", "ToLSN", "ToSeqVal",
        F.when(F.col("ToLSN").isNull(), 1).otherwise(0).alias("IsCurrent"),
    )


def nightly_column_diffs(
    snapshots: DataFrame, alternate_key: str, columns: Mapping[str, Sequence[str]], night_col: str = "SnapshotAt"
) -> DataFrame:
    """Per night and column, the members whose value differs from the night they were last seen.

    ``columns`` names the compared columns behind each reported name. A
    member's last appearance equals its current version in every compared
    column, so no history is needed. Each night gives one row per reported
    name; on the first night every count is 0.
    """
    in_order = Window.partitionBy(alternate_key).orderBy(night_col)
    once = snapshots.dropDuplicates([alternate_key, night_col])
    seen = F.lag(F.lit(True)).over(in_order).isNotNull()
    flags = []
    for name, compared in columns.items():
        differs = F.lit(False)
        for c in compared:
            differs = differs | ~F.col(c).eqNullSafe(F.lag(c).over(in_order))
        flags.append((seen & differs).alias(f"_diff_{name}"))
    counts = once.select(night_col, *flags).groupBy(night_col).agg(
        *[F.count_if(f"_diff_{name}").alias(name) for name in columns]
    )
    return counts.unpivot([night_col], list(columns), "ColumnName", "ChangedRows")


def with_version_in_force(rows: DataFrame, history: DataFrame, on: str, alternate_key: str, at: str, values: Mapping[str, str]) -> DataFrame:
    """Rows with ``values`` (history column to output name) of the version in force at the time ``at``.

    Times before a member's first version take that version; a missing time
    or an unknown member gives NULLs. Versions of a member never overlap, so
    no row is repeated.
    """
    versions = history.select(
        F.col(alternate_key).alias("_member"), F.when(F.col("Version") > 1, F.col("StartDate")).alias("_from"),
        F.col("EndDate").alias("_to"), *[F.col(c).alias(name) for c, name in values.items()],
    )
    in_force = (F.col("_from").isNull() | (F.col(at) >= F.col("_from"))) & (F.col("_to").isNull() | (F.col(at) < F.col("_to")))
    matched = (F.col(on) == F.col("_member")) & F.col(at).isNotNull() & in_force
    return rows.join(versions, matched, "left").drop("_member", "_from", "_to")
