"""The additive quality model on made-up texts that it did not learn from."""

import random

import numpy as np
import pyarrow as pa

from navspark.llm import quality_model as model
from navspark.llm.text import blocks
from tests.llm import brute


def junk(rng):
    words = brute.prose(rng, 60).split()
    return " ".join(w + rng.choice(["$$$", "###"]) for w in words) if rng.random() < 0.5 else " ".join(words[:6] * 10).upper()


def test_tells_junk_on_held_out_texts(spark):
    rng = random.Random(2)
    texts = [brute.prose(rng, rng.randint(5, 90)) if i % 4 else junk(rng) for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(900, 1), (901, None), (None, 1)], "doc_id long, quality int")
    learned = model.learn_quality(docs, labels)
    asked = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate([*texts[300:], *brute.ODD_TEXTS])], "doc_id long, text string, score double")
    scores = {r["doc_id"]: r["score"] for r in model.score_quality(asked, learned).collect()}
    assert len(scores) == 100 + len(brute.ODD_TEXTS) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 4 > 0) for i in range(100)]) > 0.97
    assert model.learn_quality(docs, labels.limit(0)).tables == {} == model.learn_quality(docs, labels.where("quality = 1")).tables


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(1)
    values = rng.random((4000, 4))
    labels = ((values[:, 0] > 0.6) == (values[:, 1] > 0.3)).astype(float)
    learned = model.fit(values[:3000], labels[:3000])
    assert (0, 1) in learned.tables
    assert np.mean((model.score_features(values[3000:], learned) > 0.5) == labels[3000:]) > 0.95


def test_features_count_by_text():
    texts = ["One one two! two!\nx\nx", "", None, "\n", "a b c a b c", "ÄÖ 12 $%"]
    (block,) = blocks(pa.array(texts))
    rows = [dict(zip(model.FEATURES, r)) for r in model.text_features(block)]
    assert [round(np.expm1(r["words"])) for r in rows] == [6, 0, 0, 0, 6, 3]
    assert not any(v for i in (1, 2, 3) for v in rows[i].values())
    assert (rows[0]["exclamations"], rows[0]["doubled_words"], rows[0]["distinct_words"]) == (2 / 6, 3 / 6, 3 / 6)
    assert np.isclose(rows[0]["repeated_lines"], 1 / 3) and np.isclose(rows[4]["repeated_triples"], 1 / 4)
    assert np.isclose(rows[5]["beyond_ascii"], 4 / 8) and rows[5]["digits"] == rows[5]["symbols"] == 2 / 3
