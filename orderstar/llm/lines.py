"""Repeated lines, counted in levelled sorted runs of line hashes.

An index of lines is a list of runs: tables of (line hash, number of
documents), sorted by hash. Each batch of documents adds a run of its own;
when a level holds as many runs as the fan-out allows, they are merged into
one run of the next level, so that n batches leave about log(n) runs to
read. A batch is cleaned by joining its lines with the runs, sort-merged on
the hash. An index can be kept in a folder, so that tables that come later are
cleaned against everything before them without reading old documents again.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.storage import written

BLANKS = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_keys(text: Column) -> Column:
    """128-bit hashes of the lines of ``text``: edge white space and the case of A-Z do not count.

    Null is one empty line. Lines without any other character have no key
    (null), so they never count as repeated.
    """
    trimmed = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.translate(F.btrim(line, F.lit(BLANKS)), _UPPER, _LOWER))
    return F.transform(trimmed, lambda key: F.when(key != "", F.struct(F.xxhash64(key).alias("a"), F.xxhash64(key, F.lit(1)).alias("b"))))


def _merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, runs).groupBy("a", "b").agg(F.sum("documents").alias("documents"))


_RUN = "a long, b long, documents long"
_SAVED = "Version long, Level int, Run string"


@dataclass
class LineIndex:
    """Runs of line hashes by level; ``levels[0]`` holds the latest batches.

    With a ``folder``, runs are written there; see ``load`` and ``save``.
    """

    fan_out: int = 4
    levels: list[list[DataFrame]] = field(default_factory=lambda: [[]])
    folder: str | None = None
    version: int = 0

    @classmethod
    def load(cls, spark: SparkSession, folder: str, fan_out: int = 4) -> LineIndex:
        """The index last saved in ``folder``, or an empty one that can be saved there."""
        spark.createDataFrame([], _SAVED).write.mode("ignore").parquet(f"{folder}/saved")
        saved = spark.read.schema(_SAVED).parquet(f"{folder}/saved")
        version = saved.agg(F.max("Version")).first()[0] or 0
        index = cls(fan_out, folder=folder, version=version)
        for _, level, run in saved.filter(F.col("Version") == version).orderBy("Level", "Run").collect():  # about log(batches) rows
            index.levels += [[] for _ in range(level + 1 - len(index.levels))]
            index.levels[level].append(spark.read.schema(_RUN).parquet(f"{folder}/{run}"))
        return index

    def save(self, spark: SparkSession) -> None:
        """Make the present runs the ones that ``load`` finds.

        What was added since the last save takes effect at once or, if the job
        stops before, not at all; it can then be added again.
        """
        self.version += 1
        runs = [(self.version, level, run.inputFiles()[0].rsplit("/", 2)[-2]) for level, held in enumerate(self.levels) for run in held]
        # One file, which appears whole or not at all.
        spark.createDataFrame(runs, _SAVED).coalesce(1).write.mode("append").parquet(f"{self.folder}/saved")

    def add(self, keyed: DataFrame) -> None:
        """Add a batch: one row per document with its ``keys`` (see ``line_keys``).

        A line counts once per document. Batches must not share documents.
        """
        each = keyed.select(F.explode(F.array_distinct("keys")).alias("key")).filter("key is not null")
        self._put(0, each.groupBy("key.a", "key.b").agg(F.count("*").alias("documents")))

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(written(run.sortWithinPartitions("a", "b"), f"lines-{level}", inside=self.folder))
        if len(self.levels[level]) >= self.fan_out:
            runs, self.levels[level] = self.levels[level], []
            self._put(level + 1, _merged(runs))

    def repeated(self, documents: int = 1) -> DataFrame:
        """Hashes (a, b) of the lines found in at least so many documents."""
        return _merged([run for level in self.levels for run in level]).filter(F.col("documents") >= documents).select("a", "b")


def drop_repeated_lines(
    docs: DataFrame, documents: int = 10, batches: int = 4, id_col: str = "doc_id", text_col: str = "text", index: LineIndex | None = None,
) -> DataFrame:
    """``docs`` without the lines found in at least ``documents`` documents, anywhere in the table.

    Adds n_lines (before) and n_dropped. All occurrences go; the other lines
    stay in order, joined by line feeds. Null texts become empty ones, which
    have one line. Blank lines always stay. Every row is a document of its
    own, also if rows or ids repeat. With an ``index`` of earlier tables, their
    documents count too, and ``docs`` are added to it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    row = [F.xxhash64(F.col(id_col), text).alias("__r1"), F.xxhash64(text, F.col(id_col)).alias("__r2")]
    keyed = written(
        docs.select(*row, line_keys(text).alias("keys"), F.pmod(F.xxhash64(id_col), F.lit(batches)).cast("int").alias("batch")),
        "line-keys", ["batch"],
    )
    index = index or LineIndex()
    for batch in range(batches):
        index.add(keyed.filter(F.col("batch") == batch))
    # An anti-join that keeps positions: lines without a partner in the runs stay.
    # Blank lines get a key of their own, so that they do not gather in one task.
    each = keyed.select("__r1", "__r2", F.posexplode("keys").alias("at", "key")).select(
        "__r1", "__r2", "at", F.coalesce("key.a", F.xxhash64("__r1", "at")).alias("a"), F.coalesce("key.b", "__r2").alias("b")
    )
    # Written, so that adaptive execution can split a line that is in very many documents.
    seen = written(index.repeated(documents).withColumn("gone", F.lit(True)), "repeated-lines")
    marked = each.join(seen.hint("merge"), ["a", "b"], "left").select("__r1", "__r2", F.struct("at", F.col("gone").isNull().alias("keep")).alias("mark"))
    keep = marked.groupBy("__r1", "__r2").agg(F.sort_array(F.collect_set("mark"))["keep"].alias("__keep")).filter(~F.forall("__keep", lambda k: k))
    lines = F.split(text, "\n")
    left = F.filter(lines, lambda _, i: F.get("__keep", i))
    return (
        docs.select("*", *row).join(keep, ["__r1", "__r2"], "left")
        .select(
            *[c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")], F.when(F.col("__keep").isNull(), text).otherwise(F.array_join(left, "\n")).alias(text_col),
            F.size(lines).cast("long").alias("n_lines"),
            F.coalesce(F.size(F.filter("__keep", lambda k: ~k)), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )
