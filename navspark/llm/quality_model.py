"""A quality classifier that can be read: additive lookup tables over text features.

The model is a generalised additive model with pairwise interactions. Shallow
trees are boosted on one feature after the other, in cycles, so what is learned
stays apart by feature: the trees of a feature add up to a table with one value
per bin. The pairs of features that explain most of what is left get tables of
their own. A text's score is the sum of the values in its bins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navspark.llm.text import NOT_SPACE, Block, blocks, find_words, hash_windows, hash_words, mix

FEATURES = (
    "words", "bytes_per_word", "longest_word", "short_words", "words_per_line", "distinct_words", "doubled_words", "repeated_triples", "repeated_lines",
    "capitals", "digits", "stops", "exclamations", "symbols", "beyond_ascii",
)
MAX_TRAINING_DOCS = 20_000
"""Labelled documents that the model is fitted on, about; more are thinned by a hash of their id."""
BINS = 32
CYCLES = 120
LEARNING_RATE = 0.1
PAIRS = 8
"""Pairs of features that get a table."""
MIN_LEAF = 2.0
"""Weight, in documents about which the model is undecided (a quarter each), that a leaf holds at least."""
RIDGE = 1.0

_KINDS = ("other", "lower", "capital", "digit", "stop", "exclamation", "symbol", "beyond")
_KIND = np.zeros(256, np.uint8)
_KIND[0x61:0x7B], _KIND[0x41:0x5B], _KIND[0x30:0x3A], _KIND[0x80:] = 1, 2, 3, 7
_KIND[[*b".,;:?'\"()-"]], _KIND[[*b"!"]], _KIND[[*b"#$%&*+/<=>@[\\]^_`{|}~"]] = 4, 5, 6
_NOT_NEWLINE = np.ones(256, bool)
_NOT_NEWLINE[0x0A] = False


@dataclass
class QualityModel:
    """``edges`` between the bins of each feature, and ``tables``: one or two features, and a value per bin or pair of bins."""

    bias: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]


def _distinct(rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many different hashes each row has."""
    _, first = np.unique(hashes + mix(rows.astype(np.uint64)), return_index=True)
    return np.bincount(rows[first], minlength=n)


def text_features(block: Block) -> np.ndarray:
    """The ``FEATURES`` of each text of a block, one row per text; all are 0 for a text without words."""
    words, lines = find_words(block, NOT_SPACE), find_words(block, _NOT_NEWLINE)
    n = len(block.offsets) - 1
    n_words, n_lines = np.diff(words.rows), np.diff(lines.rows)
    row_of = np.repeat(np.arange(n), n_words)
    sizes, hashes = words.ends - words.starts, hash_words(block, words)
    longest = np.zeros(n)
    filled = n_words > 0
    if filled.any():
        longest[filled] = np.maximum.reduceat(sizes, words.rows[:-1][filled])
    triples = hash_windows(hashes, 3)
    inside = row_of[: len(triples)] == row_of[2:] if len(triples) else np.zeros(0, bool)
    triple_rows = row_of[: len(triples)][inside]
    n_triples = np.bincount(triple_rows, minlength=n)
    kinds = np.stack([np.bincount(_KIND[block.data[a:b]], minlength=len(_KINDS)) for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())])
    letters = np.maximum(1, kinds[:, 1] + kinds[:, 2])
    many = np.maximum(1, n_words)
    out = np.stack(
        [
            np.log1p(n_words),
            np.bincount(row_of, sizes, n) / many,
            np.log1p(longest),
            np.bincount(row_of, sizes <= 3, n) / many,
            np.log1p(n_words / np.maximum(1, n_lines)),
            _distinct(row_of, hashes, n) / many,
            np.bincount(row_of[1:][(hashes[1:] == hashes[:-1]) & (row_of[1:] == row_of[:-1])], minlength=n) / many,
            1 - _distinct(triple_rows, triples[inside], n) / np.maximum(1, n_triples),
            1 - _distinct(np.repeat(np.arange(n), n_lines), hash_words(block, lines, lower=False), n) / np.maximum(1, n_lines),
            kinds[:, 2] / letters,
            *(kinds[:, k] / many for k in (3, 4, 5, 6)),
            kinds[:, 7] / np.maximum(1, kinds[:, 1:].sum(axis=1)),
        ],
        axis=1,
    )
    return np.where(filled[:, None], out, 0.0)


def _best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """What the best cut of a row of bins gains, and before which bin it is; 0 if no cut is allowed."""
    left, heavy = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    right, rest = slope.sum() - left, weight.sum() - heavy
    gain = left**2 / (heavy + RIDGE) + right**2 / (rest + RIDGE) - slope.sum() ** 2 / (weight.sum() + RIDGE)
    gain = np.where((heavy >= MIN_LEAF / 4) & (rest >= MIN_LEAF / 4), gain, 0.0)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def grow(slope: np.ndarray, weight: np.ndarray, depth: int) -> tuple[np.ndarray, float]:
    """A tree of ``depth`` over bins: its value in every bin, and what it gains.

    ``slope`` and ``weight`` are the sums, by bin, of the first and second
    derivatives of the loss, with an axis per feature.
    """
    flat = np.full(slope.shape, -slope.sum() / (weight.sum() + RIDGE))
    if depth == 0:
        return flat, 0.0
    others = [tuple(a for a in range(slope.ndim) if a != axis) for axis in range(slope.ndim)]
    (gain, cut), axis = max((_best_cut(slope.sum(axis=o), weight.sum(axis=o)), axis) for axis, o in enumerate(others))
    if gain <= 0:
        return flat, 0.0
    halves = [grow(s, w, depth - 1) for s, w in zip(np.split(slope, [cut], axis), np.split(weight, [cut], axis))]
    return np.concatenate([values for values, _ in halves], axis), gain + sum(g for _, g in halves)


def _to_bins(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, v, "right") for e, v in zip(edges, values.T)])


def fit(values: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Boost the tables on feature ``values`` (a row per document) and labels (1 good, 0 not).

    With labels of one kind only, or none, every text gets their share.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    if not len(labels) or labels.min() == labels.max():
        return QualityModel(bias, [np.empty(0)] * values.shape[1], {})
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) for v in values.T]
    bins, shape = _to_bins(values, edges), [len(e) + 1 for e in edges]
    tables = {(f,): np.zeros(shape[f]) for f in range(len(edges))}
    z = np.full(len(labels), bias)

    def derivatives(features: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-z))
        size = [shape[f] for f in features]
        cell = np.ravel_multi_index([bins[f] for f in features], size)
        return tuple(np.bincount(cell, x, int(np.prod(size))).reshape(size) for x in (p - labels, p * (1 - p)))

    def boost() -> None:
        for _ in range(CYCLES):
            for features, table in tables.items():
                step = LEARNING_RATE * grow(*derivatives(features), 1 + len(features))[0]
                table += step
                z[:] += step[tuple(bins[f] for f in features)]

    boost()
    gains = {pair: grow(*derivatives(pair), 3)[1] for pair in combinations(range(len(edges)), 2)}
    tables |= {pair: np.zeros([shape[f] for f in pair]) for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]}
    boost()
    return QualityModel(bias, edges, tables)


def score_features(values: np.ndarray, model: QualityModel) -> np.ndarray:
    """The probability that each text is good: its bins' values added up."""
    bins, z = _to_bins(values, model.edges), np.full(len(values), model.bias)
    for features, table in model.tables.items():
        z += table[tuple(bins[f] for f in features)]
    return 1 / (1 + np.exp(-z))


def _example_reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            values = text_features(block)
            columns = [batch.column(0).slice(block.first, len(values)), *map(pa.array, np.ascontiguousarray(values.T))]
            yield pa.RecordBatch.from_arrays(columns, names=["label", *FEATURES])


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_docs: int = MAX_TRAINING_DOCS
) -> QualityModel:
    """Fit the model to labelled documents (1 good, 0 not), about ``max_docs`` of them at most.

    Documents without a text or label are passed over.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    share = max_docs / max(1, known.count())
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).dropna()
    row = "label int, " + ", ".join(f"{name} double" for name in FEATURES)
    table = texts.join(known, "id").select("label", "text").mapInArrow(_example_reader, row).toPandas()
    # The order of rows, and with it that of sums, must not depend on how tasks were dealt.
    table = table.sort_values(["label", *FEATURES])
    return fit(table[list(FEATURES)].to_numpy(float), (table["label"].to_numpy() > 0).astype(float))


def _scorer(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                scores = score_features(text_features(block), shared.value)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(scores)), pa.array(scores)], names=["doc_id", "score"])

    return score


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of each whole text: how likely it is good.

    Null, empty and wordless texts all get the score of a text whose features
    are 0. Other columns of ``docs`` are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_scorer(shared), f"doc_id {kind}, score double")
