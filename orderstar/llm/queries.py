"""The text operators applied to whole tables: (spark, folder of tables) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import alignment, bpe, fingerprints, infill, jaccard, language, lines, packing, passages, phrases, quality, search, toxicity
from orderstar.llm.storage import remainder
from orderstar.sources.tables import SourceTables


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fingerprint_edits(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    found = fingerprints.compare_with_spliced(SourceTables(spark, base).documents)
    return found.select(
        "doc_id", "n_chars", "edited_sha256", F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next",
    )


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out of training."""
    docs = SourceTables(spark, base).documents.select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 5) == 0
    model = language.train(docs.filter(~held_out))
    return language.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Classes of documents that share at least 0.8 of their word 5-grams, and the links of each document."""
    return jaccard.similar_documents(SourceTables(spark, base).documents)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2048 tokens."""
    return packing.pack(SourceTables(spark, base).documents, _tokenizer("word_bpe_49k.json"))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out of training."""
    tables = SourceTables(spark, base)
    held_out = remainder("doc_id", 5) == 0
    lexicon = toxicity.train(tables.documents, tables.labels.filter(~held_out))
    scored = toxicity.score(tables.documents.select("doc_id", held_out.alias("held_out"), "text"), lexicon)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document; a quarter of the labels is held out of training."""
    tables = SourceTables(spark, base)
    held_out = remainder("doc_id", 4) == 2
    trees = quality.train(tables.documents, tables.labels.filter(~held_out))
    scored = quality.score(tables.documents.select("doc_id", held_out.alias("held_out"), "text"), trees)
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int"))


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes decoded from them."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode(SourceTables(spark, base).documents.select("doc_id", "text"), ranks)
    hashed = encoded.withColumn("ids_sha256", F.sha2("token_ids", 256))
    return bpe.decode(hashed, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text_bytes", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five vectors with the greatest inner product to each fiftieth vector."""
    return search.top_k(SourceTables(spark, base).embeddings, F.col("vec_id") % 50 == 0)


def without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines of each document are found in ten documents or more, and a digest of the rest."""
    found = lines.drop_repeated_lines(SourceTables(spark, base).documents)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def without_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that an earlier document holds already."""
    return passages.drop_repeated_passages(SourceTables(spark, base).documents.select("doc_id", "text"))


def infill_examples(spark: SparkSession, base: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of it and of the text rebuilt from it."""
    made = infill.rearrange(SourceTables(spark, base).documents)
    digest = [F.sha2(text.cast("binary"), 256) for text in (F.col("output"), infill.restore(F.col("output"), F.col("form")))]
    return made.select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        digest[0].alias("output_sha256"), digest[1].alias("restored_sha256"),
    )


def tokenizer_links(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are in the corpus."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    found = alignment.align(SourceTables(spark, base).documents, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"), groups=digest)
    return alignment.support(*found).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def benchmark_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """The words of every document that repeat ten words in a row of a benchmark item, and the items found."""
    tables = SourceTables(spark, base)
    found = phrases.overlaps(tables.documents, tables.benchmark)
    names = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
