"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote and returns the columns of
documents; the last returns where each document's tokens lie.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import jaccard, lines, packing, passages, quality
from orderstar.llm.storage import remainder, written
from orderstar.sources.tables import SourceTables


def _apart(docs: DataFrame) -> DataFrame:
    """Id and text, with all other columns in one, so that none can clash with those of an operator."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"))


def _together(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the length that the text has now."""
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return changed.select(*[new.get(c, F.col("_row").getField(c)).alias(c) for c in docs.columns])


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject; all, if there is nothing to learn from."""
    labels = SourceTables(spark, sf_dir).labels.filter(remainder("doc_id", 4) != 2)
    trees = quality.train(docs, labels)
    if trees is None:
        return docs
    scored = quality.score(_apart(docs), trees, keep_text=True).filter(F.col("score") >= quality.GOOD)
    return scored.select(*[F.col("text") if c == "text" else F.col("_row").getField(c).alias(c) for c in docs.columns])


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines found in ten documents or more."""
    return _together(lines.drop_repeated_lines(_apart(docs)), docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of similar ones.

    A hash of the text tells documents apart that share an id or have none;
    those without an id come last. Rows that share both count as one document.
    """
    key = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    keyed = docs.select(key.alias("_key"), "text", F.struct(*docs.columns).alias("_row"))
    found = jaccard.similar_documents(keyed.select("_key", "text"), id_col="_key")
    first = found.filter(F.col("_key") == F.col("class_id")).select("_key")
    return keyed.select("_key", "_row").join(first, "_key", "left_semi").dropDuplicates(["_key"]).select("_row.*")


def unrepeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds already."""
    return _together(passages.drop_repeated_passages(_apart(docs)), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the tokens of each document lie in sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_quality),
    ("line dedup", unrepeated_lines),
    ("n-gram Jaccard join", one_of_similar),
    ("substring dedup", unrepeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read back by the next."""
    docs = SourceTables(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
