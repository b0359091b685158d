"""Toxicity by multiple-instance learning.

Only whole documents carry a label, yet a single sentence can make one toxic.
Each sentence gets a probability from the words in it, and a document is
toxic if at least one sentence is (noisy-or). Document labels alone train the
sentence scores, which then point at the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navspark.llm.text import ALPHANUMERIC, Block, Words, blocks, find_words, hash_words, lists, mix

FEATURE_BITS = 20
PREFIX_BYTES = (5, 7)
"""Besides a word as a whole, its beginnings of these lengths count, so that unseen forms of a word are told too."""
MAX_TRAINING_DOCS = 6000
"""Labelled documents that the model is fitted on, about; more are thinned by a hash of their id."""
MIN_DOCS = 3
"""A word counts from so many training documents on."""
STEPS = 150
MIN_LIFT = 5.0
"""... and if it is so many times as frequent in toxic documents as in others."""
PENALTY = 0.3
_FEATURE = (1 << FEATURE_BITS) - 1
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[*b".!?\n"]] = True


@dataclass
class ToxicityModel:
    """A weight for each hashed word, and what every sentence starts from."""

    weights: np.ndarray
    bias: float


def _sentences(block: Block, words: Words) -> np.ndarray:
    """The number of the sentence that each word of the block stands in; a new text starts a new one."""
    ends = np.concatenate([[0], np.cumsum(_SENTENCE_END[block.data])])[words.starts]
    fresh = np.diff(ends, prepend=-1) > 0
    starts = words.rows[:-1]
    fresh[starts[np.diff(words.rows) > 0]] = True
    return np.cumsum(fresh) - 1


def _features(block: Block, words: Words, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (sentence, feature) pairs as one integer each, in order, and per text the index of its first.
    ``used`` says which features to take; by default all."""
    sentence = _sentences(block, words)
    found = []
    for k, size in enumerate((None, *PREFIX_BYTES)):
        ends = words.ends if size is None else np.minimum(words.ends, words.starts + size)
        hashes = hash_words(block, Words(words.starts, ends, words.rows))
        if size is not None:
            hashes = mix(hashes + np.uint64(k))
        feature = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        at = slice(None) if used is None else np.flatnonzero(used[feature])
        found.append(sentence[at] << FEATURE_BITS | feature[at])
    pairs = np.unique(np.concatenate(found))
    first_sentence = np.append(sentence, sentence[-1] + 1 if len(sentence) else 0)[words.rows]
    return pairs, np.searchsorted(pairs, first_sentence << FEATURE_BITS)


def _example_reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document, its distinct (sentence, feature) pairs."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            words = find_words(block, ALPHANUMERIC)
            pairs, edges = _features(block, words)
            rows = [pairs[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(rows)), lists(rows, pa.int64())], names=["label", "pairs"])


def fit(labels: np.ndarray, pairs: list[np.ndarray]) -> ToxicityModel:
    """Maximise the likelihood of the document labels under noisy-or of sentence scores."""
    weights, toxic = np.zeros(1 << FEATURE_BITS, np.float32), labels.astype(bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(weights, 30.0 if toxic.any() else -30.0)
    # Features no more frequent in toxic documents than in others can't point at a toxic sentence.
    frequency = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for kind, own in zip(toxic.astype(int), pairs):
        frequency[kind, np.unique(own & _FEATURE)] += 1
    used = (frequency.sum(axis=0) >= MIN_DOCS) & (frequency[1] * float((~toxic).sum()) > MIN_LIFT * toxic.sum() * frequency[0])
    rows, features, counts = [], [], []
    for own in pairs:
        of_sentence = np.cumsum(np.diff(own >> FEATURE_BITS, prepend=-1) != 0) - 1
        keep = used[own & _FEATURE]
        rows.append(of_sentence[keep] + sum(counts[-1:]))
        features.append((own & _FEATURE)[keep])
        counts.append(sum(counts[-1:]) + (int(of_sentence[-1]) + 1 if len(own) else 0))
    n_sentences, row = counts[-1], np.concatenate(rows)
    doc_of = np.repeat(np.arange(len(pairs)), np.diff(counts, prepend=0))
    names, column = np.unique(np.concatenate(features), return_inverse=True)
    w, bias, moments = np.zeros(len(names)), -5.0, np.zeros((2, len(names) + 1))
    for step in range(1, STEPS + 1):
        z = bias + np.bincount(row, w[column], n_sentences)
        none = np.bincount(doc_of, np.logaddexp(0, z), len(toxic))
        pull = np.where(toxic, -1 / np.maximum(np.expm1(np.minimum(none, 50)), 1e-6), 1.0)
        slope = pull[doc_of] / (1 + np.exp(-np.clip(z, -30, 30)))
        gradient = np.append(np.bincount(column, slope[row], len(names)) + PENALTY * w, slope.sum())
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient**2 - moments[1])
        change = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        w -= change[:-1]
        bias -= change[-1]
    weights[names] = w
    return ToxicityModel(weights, float(bias))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_docs: int = MAX_TRAINING_DOCS
) -> ToxicityModel:
    """Fit sentence scores to document labels (1 toxic, 0 not).

    Documents without a text or label are passed over. Without any label of
    one kind, every document gets the other.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    share = max_docs / max(1, known.count())
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).dropna()
    table = texts.join(known, "id").select("label", "text").mapInArrow(_example_reader, "label int, pairs array<long>").toArrow()
    table = table.combine_chunks()
    column = table.column("pairs").combine_chunks() if table.num_rows else None
    offsets, values = (column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)) if column is not None else (np.zeros(1, int), None)
    pairs = [values[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    return fit(np.array(table.column("label").to_pylist(), int), pairs)


def _scorer(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: ToxicityModel = shared.value
        used = model.weights != 0
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = find_words(block, ALPHANUMERIC)
                sentence, (pairs, _) = _sentences(block, words), _features(block, words, used)
                n = int(sentence[-1]) + 1 if len(sentence) else 0
                z = model.bias + np.bincount(pairs >> FEATURE_BITS, model.weights[pairs & _FEATURE], n)
                none = np.concatenate([[0], np.cumsum(np.logaddexp(0, z))])
                edges = np.append(sentence, n)[words.rows]
                scores = -np.expm1(-np.diff(none[edges]))
                scores[np.diff(words.rows) == 0] = 0
                firsts = np.searchsorted(sentence, np.arange(n + 1))
                spans = []
                for start, a, b in zip(block.offsets.tolist(), edges[:-1].tolist(), edges[1:].tolist()):
                    at = a + np.flatnonzero(z[a:b] >= 0)
                    spans.append(np.stack([words.starts[firsts[at]] - start, words.ends[firsts[at + 1] - 1] - start], axis=1).ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(scores)), pa.array(scores.clip(0, 1)), lists(spans, pa.int64())],
                    names=["doc_id", "score", "offending"],
                )

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each whole text is toxic, and the sentences that make it so.

    Returns ``doc_id``, ``score`` and ``offending``: start and end, in turn, of
    each sentence that is toxic with a probability of half or more, in bytes of
    the UTF-8 text. Null, empty and wordless texts score 0. Other columns of
    ``docs`` are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_scorer(shared), f"doc_id {kind}, score double, offending array<long>")
