"""Stages of the corpus pipeline on small tables."""

import random

import pytest

import corpus_pipeline
from tests.llm import brute

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _frame(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", len(text or "")) for i, text, lang in rows], SCHEMA)


def test_texts_in_a_language_without_labels_go(spark):
    rng = random.Random(8)
    stems = {"aa": ["lor", "men", "ti", "qua"], "bb": ["krz", "owy", "szc", "ny"], "left out": ["dhu", "bög", "fex", "jiv"]}

    def text(lang: str) -> str:
        # Made-up languages; one word in four of the one left out is also a word of another, as between real ones.
        kinds = [lang if lang != "left out" or k % 4 else "aa" for k in range(60)]
        return " ".join("".join(rng.choices(stems[kind], k=3)) for kind in kinds)

    labelled = [(i, text(k), k) for i, k in enumerate(["aa", "bb"] * 30)]
    known = [(100 + i, text(k), None) for i, k in enumerate(["aa", "bb"] * 10)]
    foreign = [(200 + i, text("left out"), None) for i in range(20)]
    kept = corpus_pipeline.known_language(spark, _frame(spark, [*labelled, *known, *foreign]), "")
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _, _ in labelled + known}


@pytest.mark.parametrize("ids", [(None, None, 7, 7, 8), (1, 2, 3, 4, 5)])
def test_rows_with_null_and_repeated_ids(spark, tmp_path, ids):
    rng = random.Random(11)
    item, passage, one, other = (brute.prose(rng, n) for n in (20, 60, 80, 90))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [one, f"{other} {passage}", one, f"{passage} {brute.prose(rng, 150)}", f"{item} {brute.prose(rng, 70)}"]
    docs = _frame(spark, [(i, text, "aa") for i, text in zip(ids, texts)])

    def after(stage):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns[:5] == docs.columns
        return sorted(((r["doc_id"], len(r["text"].split())) for r in out.collect()), key=str)

    def rows(*sizes):
        return sorted(((i, n) for i, n in zip(ids, sizes) if n), key=str)

    assert after(corpus_pipeline.known_language) == rows(80, 150, 80, 210, 90)
    assert after(corpus_pipeline.one_of_each) == rows(80, 150, 0, 210, 90)
    assert after(corpus_pipeline.passages_once) == rows(80, 150, 0, 150, 90)
    assert after(corpus_pipeline.without_benchmark) == rows(80, 150, 80, 210, 70)
    assert len(after(corpus_pipeline.mixed)) == 5
