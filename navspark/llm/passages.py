"""Passages that repeat across documents, found by content-defined chunks.

A rolling gear hash runs over the words of each document, and a chunk starts
where the hash is the least of its neighbourhood. Cut points therefore depend
on the words around them alone: text inserted before a passage moves its
chunks and does not change them. Chunks are matched by digest. Where enough
neighbouring chunks of a document stand in others too, every window of words
there is looked up by its hash, which gives the exact passages and the first
document that holds each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from navspark.llm.storage import discard, stored
from navspark.llm.text import NOT_SPACE, blocks, find_words, hash_windows, hash_words, lists, mix

REACH = 3
"""A chunk starts at a word whose rolling hash is the least within so many words on either side."""
GEAR_WORDS = 4
"""Words that the rolling hash covers: each word shifts the earlier ones 16 bits up and out."""
ANCHOR_WORDS = 16
"""Neighbouring repeated chunks count from so many words on; shorter ones are chance or set phrases."""
MAX_CHUNK_WORDS = 24
"""Longer chunks are cut, so that a word or two repeated many times match in any number."""
_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)
_FACTOR = np.uint64(0xD1342543DE82EF95)


def chunk_starts(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Indexes of the words at which chunks start, over all texts of a block; a text's first word is one."""
    n_rows = len(rows) - 1
    # Texts stand apart by REACH empty words, so that none touches its neighbour's hash.
    place = np.arange(len(hashes)) + REACH * (1 + np.repeat(np.arange(n_rows), np.diff(rows)))
    gear = np.zeros(len(hashes) + REACH * (n_rows + 1), np.uint64)
    gear[place] = hashes
    rolled = gear.copy()
    for k in range(1, GEAR_WORDS):
        rolled[k:] += gear[:-k] << np.uint64(16 * k)
    ranked = np.full(len(gear), _TOP)
    ranked[place] = mix(rolled[place])
    least = np.ones(len(ranked), bool)
    for k in range(1, REACH + 1):
        least[k:] &= ranked[k:] < ranked[:-k]
        least[:-k] &= ranked[:-k] <= ranked[k:]
    # Where a few words start to repeat over and over, no hash is the least; a chunk starts there too.
    for k in range(1, REACH + 1):
        again = np.zeros(len(ranked) + 1, bool)
        again[1 : -k] = ranked[:-k] == ranked[k:]
        least |= again[1:] & ~again[:-1]
    starts = least[place]
    starts[rows[:-1][np.diff(rows) > 0]] = True
    starts = np.flatnonzero(starts)
    parts = -(-np.diff(np.append(starts, len(hashes))) // MAX_CHUNK_WORDS)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.repeat(starts, parts) + part * MAX_CHUNK_WORDS


def sequence_digests(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each run of words from ``starts`` to ``ends``."""
    out = np.zeros(len(starts), np.uint64)
    lengths, k = ends - starts, 0
    left = np.arange(len(starts))
    while len(left):
        out[left] = out[left] * _FACTOR + hashes[starts[left] + k]
        k += 1
        left = left[lengths[left] > k]
    return mix(out + lengths.astype(np.uint64))


def _chunker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            words = find_words(block, NOT_SPACE)
            hashes = hash_words(block, words)
            starts = chunk_starts(hashes, words.rows)
            ends = np.append(starts[1:], len(hashes))
            digests = sequence_digests(hashes, starts, ends).view(np.int64)
            edges = np.searchsorted(starts, words.rows)
            of_row = [slice(a, b) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
            firsts = [(starts[x] - w).astype(np.int32) for x, w in zip(of_row, words.rows.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.first, len(of_row)),
                    pa.array(np.diff(words.rows), pa.int64()),
                    lists([digests[x] for x in of_row], pa.int64()),
                    lists(firsts, pa.int32()),
                ],
                names=["doc_id", "n_words", "digests", "firsts"],
            )


def _runs(min_run: int):
    """From a document's repeated chunks: the word ranges (start and end in turn) of neighbouring ones that have
    at least ``min_run`` words together."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for n_words, firsts, repeats in zip(*batch.columns[1:]):
                at = np.sort(repeats.values.to_numpy())
                edges = np.append(firsts.values.to_numpy(), n_words.as_py())
                breaks = np.flatnonzero(np.diff(at) > 1)
                runs = np.stack([edges[at[np.append(0, breaks + 1)]], edges[at[np.append(breaks, len(at) - 1)] + 1]], axis=1)
                found.append(runs[runs[:, 1] - runs[:, 0] >= min_run].ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists(found, pa.int32())], names=["doc_id", "runs"])

    return find


def windows_at(runs: np.ndarray, n_words: int, min_words: int, min_run: int) -> np.ndarray:
    """First words of all windows of ``min_words`` words that have ``min_run`` words or more in one of the runs."""
    n = n_words - min_words + 1
    if n <= 0:
        return np.empty(0, np.int64)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.clip(runs[::2] + min_run - min_words, 0, n), 1)
    np.add.at(change, np.clip(runs[1::2] - min_run + 1, 0, n), -1)
    return np.flatnonzero(np.cumsum(change[:-1]) > 0)


def _windows(min_words: int, min_run: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs = batch.column(0).to_numpy(), batch.column(2)
            for block in blocks(batch.column(1)):
                words = find_words(block, NOT_SPACE)
                hashes = hash_windows(hash_words(block, words), min_words).view(np.int64)
                of_row = [
                    a + windows_at(runs[block.first + i].values.to_numpy(), b - a, min_words, min_run)
                    for i, (a, b) in enumerate(zip(words.rows[:-1].tolist(), words.rows[1:].tolist()))
                ]
                at, row = np.concatenate(of_row), np.repeat(np.arange(len(of_row)), [len(x) for x in of_row])
                columns = hashes[at], ids[block.first + row], (at - words.rows[row]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["window", "doc_id", "word"])

    return find


_FOUND = "doc_id long, first_word long, n_words long, start_byte long, end_byte long, kept_in long"


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of each text, given as first word, number of words and first holder in turn, with their bytes."""
    for batch in batches:
        ids, passages = batch.column(0).to_numpy(), batch.column(2)
        for block in blocks(batch.column(1)):
            words = find_words(block, NOT_SPACE)
            own = [passages[block.first + i].values.to_numpy().reshape(-1, 3) for i in range(len(block.offsets) - 1)]
            row = np.repeat(np.arange(len(own)), [len(x) for x in own])
            first, size, kept_in = np.concatenate(own).T
            at = words.rows[row] + first
            columns = ids[block.first + row], first, size, words.starts[at] - block.offsets[row], words.ends[at + size - 1] - block.offsets[row], kept_in
            names = ["doc_id", "first_word", "n_words", "start_byte", "end_byte", "kept_in"]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=names)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document holds too.

    Words are runs of characters other than ASCII white space, with A-Z read
    as a-z; the earlier document is the one with the smaller id. Returns one
    row per repeated passage and earliest holder: ``doc_id``, ``first_word``,
    ``n_words``, ``start_byte`` and ``end_byte`` (of the UTF-8 text, end not
    included) and ``kept_in``, the first document that holds the passage's
    runs of ``min_words`` words. Where these have different first holders,
    each has a row, and the passages overlap. Cutting all of them out leaves
    every passage in the first document that holds it. Repeats inside one
    document are not reported. Null, empty and wordless texts and an empty
    table give no rows; other columns are ignored, whatever their names. Ids
    must be unique and not null.

    A shared passage of 51 words is missed in about one case of 2,500, when
    too few chunks lie inside it; longer ones much less often.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    min_run = min(min_words, ANCHOR_WORDS)
    chunks = stored(
        texts.mapInArrow(_chunker, "doc_id long, n_words long, digests array<long>, firsts array<int>").where("n_words > 0"), "chunks"
    )
    single = chunks.select("doc_id", F.posexplode("digests").alias("pos", "digest"))
    held = single.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first <> last")
    repeats = single.join(held.select("digest"), "digest")
    by_doc = repeats.groupBy("doc_id").agg(F.collect_list("pos").alias("repeats"))
    runs = chunks.join(by_doc, "doc_id").select("doc_id", "n_words", "firsts", "repeats").mapInArrow(_runs(min_run), "doc_id long, runs array<int>")
    runs = stored(runs.where(F.size("runs") > 0), "runs")
    discard(chunks)
    # There is a row for each word of a repeated region, so these rows hold no more than the search needs.
    windows = texts.join(runs, "doc_id").select("doc_id", "text", "runs")
    windows = stored(windows.mapInArrow(_windows(min_words, min_run), "window long, doc_id long, word int"), "windows")
    # Counts shuffle in less space than last holders. A window repeated in one document alone has that one as its first.
    firsts = windows.groupBy("window").agg(F.min("doc_id").alias("kept_in"), F.count("*").alias("times")).where("times > 1").drop("times")
    later = windows.join(stored(firsts, "holders"), "window").where("doc_id <> kept_in")
    # Windows that overlap or touch make one passage.
    in_order = Window.partitionBy("doc_id", "kept_in").orderBy("word")
    apart = F.coalesce(F.col("word") - F.lag("word").over(in_order) > min_words, F.lit(False)).cast("int")
    passages = later.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(in_order)).groupBy("doc_id", "kept_in", "passage")
    size = F.max("word") - F.min("word") + min_words
    found = passages.agg(F.array(F.min("word").cast("long"), size.cast("long"), F.col("kept_in")).alias("passage_of"))
    by_doc = found.groupBy("doc_id").agg(F.flatten(F.collect_list("passage_of")).alias("passages"))
    return texts.join(by_doc, "doc_id").select("doc_id", "text", "passages").mapInArrow(_placed, _FOUND)
