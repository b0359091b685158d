"""Benchmark decontamination: find and cut test passages in training text.

The windows of all benchmark items are hashed into a small set that every
task gets; tasks slide over the words of whole documents and look each window
up. A hit counts only after its words equal the item's. The set is sent out
in blocks of bounded size, so a large benchmark costs more passes over the
documents and never more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navspark.llm.storage import stored
from navspark.llm.text import ALPHANUMERIC, LOWER_ASCII, Block, Words, blocks, find_words, hash_windows, hash_words, lists

WINDOW_WORDS = 10
MAX_BLOCK_BYTES = 16_000_000
"""Benchmark text sent to the tasks at once; more is scanned for in further passes. What is sent takes about five
times as much, and 13 times if all words have a single letter."""
_FILTER_BITS = 20


class Windows(NamedTuple):
    """Benchmark windows of one length, in the order of their hashes.

    Window ``k`` reads ``text[starts[k] : ends[k]]`` and stands in the items
    ``items[firsts[k] : firsts[k + 1]]``, given by their place in ``names``.
    ``text`` and ``names`` are shared by the windows of all lengths.
    """

    length: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    items: np.ndarray
    seen: np.ndarray
    text: np.ndarray
    names: list[str]


def _normal(block: Block, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words of a block in lower case, each with a space after it, and where each starts (one more than words)."""
    starts = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])
    source = np.arange(starts[-1]) + np.repeat(words.starts - starts[:-1], np.diff(starts))
    text = LOWER_ASCII[block.data[np.minimum(source, len(block.data) - 1)]] if len(source) else np.empty(0, np.uint8)
    text[starts[1:] - 1] = 0x20
    return text, starts


def benchmark_windows(items: list[tuple[str, str]], length: int = WINDOW_WORDS) -> list[Windows]:
    """The windows of ``(item id, text)`` pairs, by length. An item with fewer
    words than ``length`` is one window; one without words has none.

    They take 24 bytes for each word of the items, besides the text."""
    names = sorted({name for name, _ in items})
    place = {name: k for k, name in enumerate(names)}
    found: dict[int, list[tuple[np.ndarray, ...]]] = {}
    texts, size = [], 0
    for block in blocks(pa.array([t for _, t in items], pa.large_string())):
        words = find_words(block, ALPHANUMERIC)
        hashes = hash_words(block, words)
        text, at = _normal(block, words)
        counts = np.diff(words.rows)
        item = np.array([place[name] for name, _ in items[block.first : block.first + len(counts)]], np.int32)
        for n in np.unique(np.minimum(counts, length)).tolist():
            if n:
                own = np.flatnonzero(np.minimum(counts, length) == n)
                per_item = counts[own] - n + 1
                first = np.repeat(words.rows[own] - np.cumsum(per_item) + per_item, per_item) + np.arange(per_item.sum())
                found.setdefault(n, []).append((hash_windows(hashes, n)[first], size + at[first], size + at[first + n] - 1, np.repeat(item[own], per_item)))
        texts.append(text)
        size += len(text)
    joined = np.concatenate(texts) if texts else np.empty(0, np.uint8)
    out = []
    for n, parts in sorted(found.items()):
        hashes, starts, ends, item = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(hashes, kind="stable")
        hashes, starts, ends, item = hashes[order], starts[order], ends[order], item[order]
        fresh = np.diff(hashes, prepend=hashes[:1] + np.uint64(1)) != 0
        for k in np.flatnonzero(~fresh).tolist():  # windows that stand in several places, unless two texts share a hash
            fresh[k] = not np.array_equal(joined[starts[k] : ends[k]], joined[starts[k - 1] : ends[k - 1]])
        firsts = np.flatnonzero(fresh)
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        places = (x.astype(np.uint32) for x in (starts[firsts], ends[firsts], np.append(firsts, len(item))))
        out.append(Windows(n, hashes[firsts], *places, item, seen, joined, names))
    return out


def _hits(block: Block, words: Words, hashes: np.ndarray, tables: list[Windows]) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Row, first word, length and items of every benchmark window that occurs in the block."""
    row_of = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    for table in tables:
        windows = hash_windows(hashes, table.length)
        at = np.flatnonzero(table.seen[windows >> np.uint64(64 - _FILTER_BITS)])
        at = at[row_of[at] == row_of[at + table.length - 1]]
        first = np.searchsorted(table.hashes, windows[at])
        near = first < len(table.hashes)
        near[near] = table.hashes[first[near]] == windows[at[near]]
        for i, k in zip(at[near].tolist(), first[near].tolist()):
            own = slice(i, i + table.length)
            text = _normal(block, Words(words.starts[own], words.ends[own], words.rows))[0][:-1]
            while k < len(table.hashes) and table.hashes[k] == windows[i]:
                if np.array_equal(table.text[table.starts[k] : table.ends[k]], text):
                    yield int(row_of[i]), i, table.length, table.items[table.firsts[k] : table.firsts[k + 1]]
                k += 1


def _scanner(shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: list[Windows] = shared.value
        names = tables[0].names if tables else []
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = find_words(block, ALPHANUMERIC)
                n = len(block.offsets) - 1
                covered = np.zeros(len(words.starts) + 1, np.int32)
                items: list[set[int]] = [set() for _ in range(n)]
                for row, i, length, held in _hits(block, words, hash_words(block, words), tables):
                    covered[i] += 1
                    covered[i + length] -= 1
                    items[row].update(held.tolist())
                hit = np.cumsum(covered[:-1]) > 0
                spans = []
                for a, b, start in zip(words.rows[:-1].tolist(), words.rows[1:].tolist(), block.offsets.tolist()):
                    edges = np.diff(np.concatenate([[False], hit[a:b], [False]]).astype(np.int8))
                    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
                    bytes_ = words.starts[a + first] - start, words.ends[a + last - 1] - start
                    spans.append(np.stack([first, last, *bytes_], axis=1).ravel())
                ids = pa.array([[names[k] for k in sorted(x)] for x in items], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, n), pa.array(np.diff(words.rows), pa.int64()), lists(spans, pa.int64()), ids],
                    names=["doc_id", "n_words", "spans", "items"],
                )

    return scan


def _item_blocks(items: DataFrame, max_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items, read one partition at a time, in blocks of bounded size."""
    block, held = [], 0
    for item, text in items.toLocalIterator():
        if block and held + len(text) > max_bytes:
            yield block
            block, held = [], 0
        block.append((item, text))
        held += len(text)
    yield block


_SPAN = "struct<first:bigint,last:bigint,start:bigint,end:bigint>"

_AS_SPANS = f"""
  cast(if(size(spans) = 0, array(), transform(sequence(0, size(spans) - 4, 4),
    i -> struct(spans[i], spans[i + 1], spans[i + 2], spans[i + 3]))) as array<{_SPAN}>)
"""

_JOIN_SPANS = f"""
  aggregate(array_sort(spans), cast(array() as array<{_SPAN}>), (done, x) ->
    if(size(done) > 0 and x.first <= element_at(done, -1).last,
       concat(slice(done, 1, size(done) - 1), array(named_struct(
         'first', element_at(done, -1).first, 'last', greatest(element_at(done, -1).last, x.last),
         'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, x.end)))),
       concat(done, array(x))))
"""


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Where benchmark passages occur in each document.

    Words are runs of ASCII letters and digits and of characters beyond ASCII,
    with A-Z read as a-z. A window is ``window_words`` consecutive words of an
    item; an item of fewer words is one window. Returns one row per document:
    ``doc_id``, ``n_words``, ``spans`` (what windows cover, as a list of
    structs: words ``first`` to ``last`` and UTF-8 bytes ``start`` to ``end``,
    ends not included) and ``items`` (sorted ids, as text, of the items with
    a window in it). Null, empty and wordless texts have no words and no
    spans; so has every document when the benchmark is empty. Items without
    an id or text are passed over; repeated items count once. Rows with a null
    or repeated ``doc_id`` are documents of their own. Other columns are
    ignored, whatever their names.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text")).dropna()
    item_blocks = _item_blocks(items, max_block_bytes)
    first, second = next(item_blocks), next(item_blocks, None)
    if second is None:
        return _scan(texts, first, window_words).withColumn("spans", F.expr(_AS_SPANS))
    # Several passes find their way back to a document by a number that is stored with it.
    numbered = stored(texts.withColumn("row", F.monotonically_increasing_id()), "numbered_texts")
    by_row = numbered.select(F.col("row").alias("doc_id"), "text")
    every = _scan(by_row, first, window_words)
    for block in chain([second], item_blocks):
        every = every.unionByName(_scan(by_row, block, window_words).where(F.size("spans") > 0))
    joined = (
        every.withColumn("spans", F.expr(_AS_SPANS))
        .groupBy(F.col("doc_id").alias("row"))
        .agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
        .select("row", "n_words", F.expr(_JOIN_SPANS).alias("spans"), F.array_sort(F.array_distinct("items")).alias("items"))
    )
    return numbered.select("row", "doc_id").join(joined, "row").drop("row")


def _scan(texts: DataFrame, items: list[tuple[str, str]], window_words: int) -> DataFrame:
    """One pass over ``texts`` (``doc_id``, ``text``) for the windows of ``items``; spans are flat lists of four numbers each."""
    shared = texts.sparkSession.sparkContext.broadcast(benchmark_windows(items, window_words))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_scanner(shared), f"doc_id {kind}, n_words long, spans array<long>, items array<string>")
