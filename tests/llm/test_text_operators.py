"""The text operators on small made-up tables, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderstar.llm import bpe, fingerprints, jaccard, language, lines, packing, passages, quality, search, toxicity

SCHEMA = "doc_id long, text string, _id int, node string"  # the last two clash with names used inside
WORDS = [a + b + c for a in ("ka", "lo", "mi", "su", "te") for b in ("ra", "ne", "vo", "di") for c in ("n", "sh", "t", "x")]


def prose(seed: int, n: int) -> str:
    """Made-up sentences of eight words."""
    pick = random.Random(seed)
    said = [pick.choice(WORDS) for _ in range(n)]
    return " ".join(w.capitalize() if i % 8 == 0 else w + "." * (i % 8 == 7) for i, w in enumerate(said))


@pytest.fixture(scope="module")
def rows():
    """Null, empty, blank, short, long, repeated and null-keyed rows, made up for these tests."""
    long_text = prose(1, 30_000)
    texts = [None, "", " \n\t", "a", "É", "...", prose(2, 60), prose(2, 60), prose(3, 200), long_text, "x" * 70_000, "one two\n\nthree \n"]
    return [(i, t, 1, "n") for i, t in enumerate(texts)] + [(None, prose(4, 40), None, None), (3, "a", 1, "n"), (3, prose(5, 90), 1, "n")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_spliced_texts_follow_descending_ids(spark, docs, empty):
    texts = {i: prose(i, 50 + i) for i in range(40)}
    found = fingerprints.compare_with_spliced(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(found) == 40
    for r in found:
        own, after = texts[r.doc_id], texts[(r.doc_id - 1) % 40]
        cut = len(own) // 3
        assert r.edited_sha256 == hashlib.sha256((own[: len(own) - cut] + after[:cut]).encode()).hexdigest()
        assert r.near_next < 0.2 < r.near_edited < 0.9
    assert fingerprints.compare_with_spliced(docs).count() == docs.count()
    assert fingerprints.compare_with_spliced(empty).count() == 0


def test_closed_syncmers_match_their_definition_and_ignore_context():
    text = prose(7, 60)
    k, s = fingerprints.KMER, fingerprints.INNER
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    order = {}
    for i in range(len(text) - s + 1):
        value = np.zeros(1, np.uint64)
        for c in codes[i : i + s]:
            value = value * np.uint64(0x100000001B3) + c
        order[i] = int(fingerprints.mix(value)[0])
    expected = [i for i in range(len(text) - k + 1) if min(order[i + j] for j in range(k - s + 1)) in (order[i], order[i + k - s])]
    at = fingerprints.syncmers(codes, np.array([0, len(text)]))[1]
    assert at.tolist() == expected
    moved = np.frombuffer(("Before it. " + text).encode("utf-32-le"), np.uint32)
    assert set(at + 11) <= set(fingerprints.syncmers(moved, np.array([0, len(moved)]))[1].tolist())


def test_equal_texts_have_equal_fingerprints(docs):
    found = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint(docs).collect()}
    assert found[6] == found[7] != found[8]
    assert found[0] == found[1] == b"" != found[4]
    assert fingerprints.anchors(docs).filter("doc_id = 0").count() == 0


def test_language_of_held_out_texts(spark, docs, empty):
    # Two made-up languages that differ in their endings.
    said = [(i, prose(i, 30) if i % 2 else prose(i, 30).replace("a", "ø"), "aa" if i % 2 else "oo") for i in range(60)]
    table = spark.createDataFrame(said, "doc_id long, text string, lang string")
    model = language.train(table.filter("doc_id < 40"))
    found = {r.doc_id: r for r in language.predict(table.select("doc_id", "text"), model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in said)
    odd = {r.doc_id: r for r in language.predict(docs.filter("doc_id in (0, 1, 2, 4, 5)"), model).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2, 5)] == ["und"] * 4 and odd[4].lang_pred != "und"
    untrained = language.train(empty.withColumn("lang", F.lit("aa")))
    assert {r.lang_pred for r in language.predict(docs, untrained).collect()} == {"und"}


def test_similar_documents_match_brute_force(spark, docs, empty):
    pick, texts = random.Random(5), {}
    for i in range(120):
        words = prose(i // 6, 150).split()
        for _ in range(pick.choice([0, 1, 2, 3, 8])):
            words[pick.randrange(len(words))] = "changed"
        texts[i] = " ".join(words)
    sets = {i: {tuple(t.split()[j : j + 5]) for j in range(len(t.split()) - 4)} for i, t in texts.items()}
    linked = {(a, b) for a in sets for b in sets if a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert len(linked) > 100
    found = {r.doc_id: r for r in jaccard.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert all(found[a].class_id == found[b].class_id for a, b in linked)
    assert {i: r.n_links for i, r in found.items()} == {i: sum(a == i for a, _ in linked) for i in texts}
    odd = {(r.doc_id, r.class_id, r.n_links) for r in jaccard.similar_documents(docs).collect()}
    assert {(6, 6, 1), (7, 6, 1), (0, 0, 0), (1, 1, 0), (3, 3, 1), (None, None, 0)} <= odd
    assert jaccard.similar_documents(empty).count() == 0


def test_a_group_larger_than_one_block_counts_every_link_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 20)
    base = prose(9, 400).split()
    near = [(i, " ".join([*base[:i], f"w{i}", *base[i:]])) for i in range(60)]
    found = jaccard.similar_documents(spark.createDataFrame(near, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 59)}


def test_packing_keeps_every_token_once(docs, rows, empty):
    from tokenizers import Tokenizer

    file = tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    found = packing.pack(docs.filter("doc_id <> 3"), file).collect()
    for i, text, *_ in rows:
        if i not in (None, 3):
            ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
            at = 0
            for p in sorted((r for r in found if r.doc_id == i), key=lambda r: r.start):
                assert (p.start, p.doc_tokens) == (at, len(ids))
                assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
                at += p.length
            assert at == len(ids)
    by_sequence: dict = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert all(n == 2048 for s, n in by_sequence.items() if s < len(by_sequence) - 1)
    assert packing.pack(docs, file).count() >= docs.count() and packing.pack(empty, file).count() == 0


def test_toxicity_folds_disguises_and_spares_exceptions():
    lexicon = toxicity.Lexicon({"idiot": 4.0, "trash": 4.0}, ("trash can",))
    # Made up for the test: plain, in digits, with Cyrillic letters, inflected, harmless, inside a word, empty.
    said = ["you idiot", "you 1d10t", "you іdіоt", "Idiotic!", "put it in the trash can", "nonidiot", ""]
    assert [w > 0 for w in toxicity.weigh(said, lexicon)] == [True, True, True, True, False, False, False]
    assert toxicity.weigh(["idiot " + "word " * 5000], lexicon) < toxicity.weigh(["idiot"], lexicon)


def test_toxicity_learns_unknown_stems(spark, docs, empty):
    texts = [(i, prose(i, 40) + (f" grobz{WORDS[i % 80]}" if i % 4 == 0 else "")) for i in range(200)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = table.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    lexicon = toxicity.train(table, labels.filter("doc_id < 120"))
    found = {r.doc_id: r.score for r in toxicity.score(table, lexicon).collect()}
    assert all((found[i] >= 0.5) == (i % 4 == 0) for i in range(200))
    bare = toxicity.train(empty, labels.limit(0))
    assert all(0 <= r.score <= 1 for r in toxicity.score(docs, bare).collect())


def test_toxicity_learns_harmless_phrases(spark):
    # "grobz" is the made-up insult; a "grobz lamp" and a "grobzet" are harmless.
    said = [(i, prose(i, 40) + (" grobz." if i % 8 < 2 else {2: " grobz lamp here", 3: " grobzet"}.get(i % 40, ""))) for i in range(800)]
    table = spark.createDataFrame(said, "doc_id long, text string")
    lexicon = toxicity.train(table, table.select("doc_id", (F.col("doc_id") % 8 < 2).cast("int").alias("toxic")).filter("doc_id < 600"))
    assert "grobz lamp" in lexicon.exceptions
    found = {r.doc_id: r.score for r in toxicity.score(table, lexicon).collect()}
    assert all((found[i] >= 0.5) == (i % 8 < 2) for i in range(600, 800))


def test_toxicity_learns_short_words_whole(spark):
    # "gob" is the made-up insult; "gobelin" is harmless.
    said = [(i, prose(i, 40) + (" gob", " gobelin", "", "")[i % 4]) for i in range(200)]
    table = spark.createDataFrame(said, "doc_id long, text string")
    lexicon = toxicity.train(table, table.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).filter("doc_id < 120"))
    found = {r.doc_id: r.score for r in toxicity.score(table, lexicon).collect()}
    assert all(found[i] >= 0.5 if i % 4 == 0 else found[i] == 0 for i in range(200))
    assert toxicity.weigh(["gob"], lexicon) > 0


def test_quality_tells_junk_from_prose(spark, docs, empty):
    texts = [(i, prose(i, 60 + i) if i % 3 else "### $$$ " * (20 + i)) for i in range(150)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = table.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    trees = quality.train(table, labels.filter("doc_id < 100"))
    found = {r.doc_id: r.score for r in quality.score(table, trees).collect()}
    assert all((found[i] >= 0.7) == (i % 3 != 0) for i in range(100, 150))
    assert all(0 <= r.score <= 1 for r in quality.score(docs, trees).collect())
    assert quality.train(empty, labels.limit(0)) is None
    assert {r.score for r in quality.score(docs, None).collect()} == {0.5}


def test_a_smaller_sample_leaves_quality_scores_the_same(spark):
    # Nine of ten labels are good, whatever the text.
    table = spark.createDataFrame([(i, prose(i // 10 % 2, 30), int(i % 10 > 0)) for i in range(2000)], "doc_id long, text string, quality int")
    for rows in (10_000, 200):
        trees = quality.train(table.select("doc_id", "text"), table.select("doc_id", "quality"), rows_per_class=rows)
        assert all(0.85 < r.score < 0.95 for r in quality.score(table.select("doc_id", "text"), trees).collect())


def test_a_smaller_sample_leaves_the_toxicity_cut_the_same(spark):
    # Said once, the made-up insult is in 40 toxic and 100 clean documents; said twice, in toxic ones alone.
    said = [(i, prose(i, 20) + " grobz" * (1 if i < 40 or 100 <= i < 200 else 2 if i < 100 else 0), int(i < 100)) for i in range(2000)]
    table = spark.createDataFrame(said, "doc_id long, text string, toxic int")
    for rows in (10_000, 200):
        lexicon = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"), rows_per_class=rows)
        found = {r.doc_id: r.score for r in toxicity.score(table.select("doc_id", "text"), lexicon).collect()}
        assert 0 < found[0] < 0.5 <= found[50]


def test_bpe_round_trip_and_cutting(docs, rows, empty):
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode(docs, ranks)
    found = {(r.doc_id, bytes(r.text_bytes).decode()) for r in bpe.decode(encoded, ranks).collect()}
    assert found == {(i, t or "") for i, t, *_ in rows}
    text = prose(3, 500) + "  \n  b " + "1" * 90 + "  c"
    whole = bpe._encoding(ranks, bpe.PATTERN).encode_ordinary(text)
    for size in (1, 7, 100):
        cut = bpe.pieces(text, size)
        assert "".join(cut) == text and len(cut) > 3
        assert [i for p in cut for i in bpe._encoding(ranks, bpe.PATTERN).encode_ordinary(p)] == whole
    assert bpe.encode(empty, ranks).count() == 0


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_ROWS", 60)
    monkeypatch.setattr(search, "_FIRST", 16)
    draw = np.random.default_rng(3)
    vectors = np.round(draw.normal(size=(300, 12)), 1)
    vectors[100:140] = vectors[100]  # ties
    held = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None), (401, [None] * 12), (402, [float("nan")] * 12), (403, [float("inf")] * 12), (None, [1.0] * 12)]
    found = search.top_k(spark.createDataFrame(held + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 25 == 0).collect()
    whole = np.floor(vectors * 256).astype(int)
    expected = set()
    for q in range(0, 300, 25):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found} == expected
    twice = spark.createDataFrame([*held, *held[:60], (50, [9.0] * 12)], "vec_id long, embedding array<double>")
    assert {tuple(r) for r in search.top_k(twice, F.col("vec_id") % 25 == 0).collect()} == expected
    few = spark.createDataFrame(held[:3], "vec_id long, embedding array<double>")
    assert search.top_k(few, F.col("vec_id") == 0).count() == 2
    assert search.top_k(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_score_bounds_alone_leave_terms_out(monkeypatch):
    monkeypatch.setattr(search, "_FIRST", 50)
    draw = np.random.default_rng(4)
    for shift in (0, -300, 300):  # mixed, all negative and all positive weights
        vectors = np.round(draw.normal(size=(400, 30)) * np.geomspace(100, 1, 30)) + shift
        vectors[7:90] = vectors[7]
        postings = search.Postings(np.arange(400), vectors)
        for own in range(0, 400, 10):
            for query in (vectors[own], vectors[own, :9], np.append(vectors[own], 5.0)):
                width = min(len(query), 30)
                scores = vectors[:, :width] @ query[:width]
                best = [i for i in np.lexsort((np.arange(400), -scores)) if i != own][:5]
                ids, found = postings.best(query, own, 5)
                assert ids.tolist() == best and found.tolist() == scores[best].tolist()


def test_repeated_lines_go_everywhere(spark, docs, empty):
    texts = [(i, f"Own line {i}\n  COMMON line\t\n\nlast{i % 3}") for i in range(12)]
    found = {r.doc_id: r for r in lines.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"), documents=5).collect()}
    assert found[0].text == "Own line 0\n\nlast0" and (found[0].n_lines, found[0].n_dropped) == (4, 1)
    odd = {(r.doc_id, r.text) for r in lines.drop_repeated_lines(docs, documents=2).collect()}
    assert {(0, ""), (6, ""), (7, ""), (11, "one two\n\nthree \n"), (3, "")} <= odd
    assert lines.drop_repeated_lines(empty).count() == 0


def test_line_runs_are_merged_by_level(spark):
    index = lines.LineIndex(fan_out=2)
    for batch in range(5):
        table = spark.createDataFrame([(batch, f"common\nown{batch}")], "doc_id long, text string")
        index.add(table.select(lines.line_keys(F.col("text")).alias("keys")))
    assert [len(level) for level in index.levels] == [1, 0, 1]
    assert index.repeated(5).count() == 1 and index.repeated(1).count() == 6


def test_a_saved_line_index_counts_earlier_tables(spark, tmp_path):
    texts = [(i, f"common\nown {i}\npair {i // 2}\nhalf {i % 2}") for i in range(18)]
    whole = spark.createDataFrame(texts, "doc_id long, text string")
    tables = [whole.filter(F.col("doc_id").between(first, first + 5)) for first in (0, 6, 12)]
    for table in tables[:2]:
        index = lines.LineIndex.load(spark, str(tmp_path), fan_out=2)
        lines.drop_repeated_lines(table, 9, 1, index=index)
        index.save(spark)
    stopped = lines.LineIndex.load(spark, str(tmp_path), fan_out=2)
    lines.drop_repeated_lines(tables[2], 9, 1, index=stopped)  # never saved
    index = lines.LineIndex.load(spark, str(tmp_path), fan_out=2)
    assert [len(level) for level in index.levels] == [0, 1] and index.version == 2
    found = lines.drop_repeated_lines(tables[2], 9, 1, index=index)
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in lines.drop_repeated_lines(whole, 9).filter("doc_id >= 12").collect()}
    assert {r.text for r in found.collect()} == {f"own {i}\npair {i // 2}" for i in range(12, 18)}


def test_passages_without_capitals_or_marks_share_a_span_anywhere():
    pick = random.Random(1)
    said = lambda n: " ".join(pick.choices(WORDS, k=n))
    for _ in range(400):
        passage = said(51)
        row, *_, value = passages.sentence_spans([f"{said(pick.randrange(20, 80))} {passage} {said(40)}" for _ in range(2)])
        assert set(value[row == 0]) & set(value[row == 1])


def test_repeated_passages_stay_once(spark, docs, empty):
    passage = prose(77, 56)
    texts = {1: prose(1, 80), 2: prose(2, 20)[:-1] + " " + passage + " " + prose(3, 24), 5: prose(4, 43) + " " + passage + " and " + prose(5, 30), 6: prose(1, 80)}
    found = {r.doc_id: r for r in passages.drop_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found[1].text == texts[1] and found[2].text == texts[2]
    assert found[6].text == "" and found[6].n_removed == len(texts[6])
    assert found[5].text == prose(4, 43) + " and " + prose(5, 30)
    odd = passages.drop_repeated_passages(docs)
    assert odd.columns == ["doc_id", "_id", "node", "text", "n_removed"] and odd.count() == docs.count()
    assert passages.drop_repeated_passages(empty).count() == 0
