"""The corpus pipeline over the small tables, stage by stage."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from orderstar.llm.storage import written
from tests.llm.test_text_operators import prose


def test_each_stage_keeps_the_columns_and_takes_effect(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, counts = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, small), "stage")
        counts.append(docs.count())
        if name != "packing":
            assert docs.columns == columns
    assert counts[0] < 200 and counts[1] == counts[0] and counts[2] <= counts[1] and counts[3] == counts[2]
    assert docs.select("doc_id").distinct().count() == counts[3]


def test_one_of_similar_with_missing_and_repeated_ids(spark):
    text = prose(1, 150)
    rows = [(1, text), (1, text), (1, text + " End."), (2, text), (None, text + " More."), (None, prose(2, 150)), (3, prose(3, 150)), (3, prose(4, 150)), (4, None)]
    found = [tuple(r) for r in corpus_pipeline.one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()]
    assert [i for i, _ in found].count(1) == 1
    assert {r for r in found if r[0] != 1} == {*rows[5:]} and len(found) == 5


def test_documents_below_the_quality_limit_go(spark, small, monkeypatch):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    monkeypatch.setattr(corpus_pipeline.quality, "train", lambda *_: "trees")
    monkeypatch.setattr(corpus_pipeline.quality, "score", lambda docs, *_, **__: docs.withColumn("score", F.col("doc_id") * 0.1 + 0.55))
    assert [r.doc_id for r in corpus_pipeline.good_quality(spark, docs, small).collect()] == [2]
    monkeypatch.setattr(corpus_pipeline.quality, "train", lambda *_: None)
    assert corpus_pipeline.good_quality(spark, docs, small).count() == 2


def test_stages_take_any_columns_and_empty_tables(spark, small):
    names = ["score", "n_lines", "n_dropped", "n_removed", "_row", "_key", "class_id", "label", "toxic"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([prose(1, 200), prose(2, 200), None, ""])], "doc_id long, text string")
    docs = rows.withColumns({n: F.lit(n) for n in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for table in (docs, docs.limit(0)):
            found = stage(spark, table, small)
            assert found.columns == docs.columns
            assert all(r[n] == n for r in found.collect() for n in names)
    assert corpus_pipeline.packed(spark, docs.limit(0), small).count() == 0
