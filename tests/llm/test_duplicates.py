"""Near duplicates, repeated passages and benchmark hits against brute force on small tables."""

import hashlib
import random

from pyspark.sql import functions as F

from navspark.llm import neardup
from navspark.llm.decontaminate import benchmark_hits
from navspark.llm.graph import connected_components
from navspark.llm.neardup import near_duplicates
from navspark.llm.passages import repeated_passages
from navspark.llm.text import without_ranges
from tests.llm import brute

SCHEMA = "doc_id long, text string, component_id string, items int, spans int"


def _documents(rng: random.Random) -> dict[int, str | None]:
    """Unusual texts, copies, chains of edited copies, and passages inside other texts."""
    texts = [*brute.ODD_TEXTS, *brute.ODD_TEXTS]
    for _ in range(6):
        base = brute.prose(rng, 120)
        texts += [base, base.upper(), *(brute.edited(rng, base, k) for k in (1, 2, 3, 6, 12))]
    passage = brute.prose(rng, 70)
    texts += [f"{brute.prose(rng, rng.randint(0, 90))}\n{passage} {brute.prose(rng, 40)}" for _ in range(8)]
    return dict(enumerate(texts, 100))


def _frame(spark, docs):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in docs.items()], SCHEMA)


def test_classes_equal_those_over_all_pairs(spark):
    docs = _documents(random.Random(5))
    got = {r["doc_id"]: r for r in near_duplicates(_frame(spark, docs), min_percent=85).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == brute.classes(docs, 85)
    assert all(r["n_shingles"] == len(brute.shingles(docs[i])) and r["kept"] == (r["component_id"] == i) for i, r in got.items())


def test_edited_copies_of_one_text_are_not_all_compared(spark, monkeypatch):
    rng = random.Random(11)
    base = brute.prose(rng, 150)
    texts = [base, *(brute.edited(rng, base, k) for k in [1, 2] * 30 + [4, 5] * 60)]
    texts += [brute.edited(rng, t, 1) for t in texts[-15:]]
    docs, compared, verified = dict(enumerate(texts)), [], neardup._verified

    def counted(texts, pairs, *args):
        compared.append(pairs.count())
        return verified(texts, pairs, *args)

    monkeypatch.setattr(neardup, "_verified", counted)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(_frame(spark, docs), min_percent=80).collect()}
    assert got == brute.classes(docs, 80) and len(set(got.values())) > 50
    assert compared[-1] < 2 * len(docs)


def test_classes_in_crowded_buckets_equal_those_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neardup, "CROWDED", 2)
    docs = _documents(random.Random(12))
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(_frame(spark, docs), min_percent=85).collect()}
    assert got == brute.classes(docs, 85)


def test_passages_cover_words_that_earlier_documents_hold(spark):
    docs = _documents(random.Random(6))
    found = {i: set() for i in docs}
    rows = repeated_passages(_frame(spark, docs), min_words=50).collect()
    for r in rows:
        found[r["doc_id"]].update(range(r["first_word"], r["first_word"] + r["n_words"]))
        cut = docs[r["doc_id"]].encode()[r["start_byte"] : r["end_byte"]].decode()
        assert len(brute.words(cut)) == r["n_words"] and r["kept_in"] < r["doc_id"]
    assert found == brute.shared_words(docs, 50)


def test_passage_whose_parts_stand_in_earlier_documents(spark):
    rng = random.Random(9)
    passage = brute.prose(rng, 60).split(" ")
    parts = {1: passage[:40], 2: passage[20:], 5: passage, 9: passage}
    docs = {i: " ".join([brute.prose(rng, 30), *words, brute.prose(rng, 30)]) for i, words in parts.items()}
    found = repeated_passages(_frame(spark, docs), min_words=50).collect()
    assert [(r["doc_id"], r["first_word"], r["n_words"], r["kept_in"]) for r in found] == [(9, 30, 60, 5)]


def test_benchmark_hits_in_one_pass_and_in_blocks(spark):
    rng = random.Random(7)
    items = {"1": brute.prose(rng, 30), "2": brute.prose(rng, 4), "10": brute.prose(rng, 12), "3": "", "4": None, "5": "one"}
    docs = dict(enumerate([*brute.ODD_TEXTS, items["1"], f"x {items['10'].upper()}, {items['2']}!", f"{items['1']} {items['10']}", brute.prose(rng, 50)]))
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    want = {i: brute.benchmark_hits(t, items) for i, t in docs.items()}
    repeated = spark.createDataFrame([(None, items["1"]), (7, items["10"]), (7, "x"), (None, items["1"])], "doc_id long, text string")
    for block in (10_000, 100):
        got = benchmark_hits(_frame(spark, docs), benchmark, max_block_bytes=block).collect()
        assert {r["doc_id"]: (sum(s["last"] - s["first"] for s in r["spans"]), len(r["items"]), hashlib.sha256(",".join(r["items"]).encode()).hexdigest()) for r in got} == want
        assert all(r["n_words"] == len(brute.words(docs[r["doc_id"]], brute.PLAIN)) for r in got)
        rows = benchmark_hits(repeated, benchmark, max_block_bytes=block).select("doc_id", "n_words", "items").collect()
        assert sorted(rows, key=str) == [(7, 1, []), (7, 12, ["10"]), (None, 30, ["1"]), (None, 30, ["1"])]


def test_empty_tables(spark):
    empty = _frame(spark, {1: "a"}).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(empty).count() == repeated_passages(empty).count() == benchmark_hits(empty, benchmark).count() == 0
    assert benchmark_hits(_frame(spark, {1: "a b"}), benchmark).select("n_words", F.size("spans")).collect() == [(2, 0)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2), (201, 200), (200, 201)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}


def test_cutting_ranges(spark):
    docs = spark.createDataFrame([(1, "aé b c", "x", 6), (2, "gone", None, 4), (3, None, "y", None)], "doc_id long, text string, ranges string, n_chars int")
    ranges = spark.createDataFrame([(1, [4, 5, 0, 1, 4, 6]), (2, [0, 4])], "doc_id long, ranges array<long>")
    assert sorted(without_ranges(docs, ranges).collect()) == [(1, "é c", "x", 3), (3, None, "y", None)]
