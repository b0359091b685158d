"""Words and word-window hashes of whole texts, computed over Arrow buffers.

Tasks read the bytes of a batch's texts in place and find words with numpy,
so no Python object is made per word. Temporary arrays cover a bounded slice
of the batch at a time, whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 21
"""Texts are taken in blocks of about this many bytes; a longer text is a block of its own."""
SLICE_BYTES = 1 << 18
"""Word hashes are computed over slices of about this many bytes."""

_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)
MASK64 = (1 << 64) - 1

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

NOT_SPACE = np.ones(256, dtype=bool)
"""Word bytes when words are what stands between ASCII white space."""
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

ALPHANUMERIC = np.zeros(256, dtype=bool)
"""Word bytes when words are ASCII letters and digits and everything beyond ASCII."""
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True


class Block(NamedTuple):
    """Consecutive rows of a batch: the bytes of their texts and, per row, where they start (one offset more than rows)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of all words of a block and, per row, the index of its first word (one more than rows)."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that close values become unrelated ones."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def random_values(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values, the same in every task."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed * 1_000_003)) * np.uint64(_STEP))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a batch in blocks of rows; a null text counts as an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield Block(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def find_words(block: Block, word_bytes: np.ndarray) -> Words:
    """All words of a block: the longest runs of ``word_bytes`` inside each text."""
    n = len(block.data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = word_bytes[block.data]
    texts = block.offsets[1:-1]
    texts = texts[(texts > 0) & (texts < n)]
    begins = inside[1:-1] & ~inside[:-2]
    begins[texts] = inside[1:-1][texts]
    finishes = inside[1:-1] & ~inside[2:]
    finishes[texts - 1] = inside[1:-1][texts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


@lru_cache(maxsize=8)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    out = []
    for factor in (_STEP, pow(_STEP, -1, 1 << 64)):
        powers = np.full(n, factor, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = random_values(256, 11)
    return values[LOWER_ASCII] if lower else values


def hash_words(block: Block, words: Words, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z read as a-z when ``lower`` is set."""
    out = np.empty(len(words.starts), np.uint64)
    values = _byte_values(lower)
    a = 0
    while a < len(out):
        base = words.starts[a]
        b = max(a + 1, int(np.searchsorted(words.ends, base + SLICE_BYTES, "right")))
        part = block.data[base : words.ends[b - 1]]
        size = 1 << max(10, int(len(part)).bit_length())
        up, down = _powers(size)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * up[: len(part)], out=sums[1:])
        s = words.starts[a:b] - base
        out[a:b] = (sums[words.ends[a:b] - base] - sums[s]) * down[s]
        a = b
    return mix(out)


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each window of ``length`` consecutive words, for every start that has so many words after it."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, step = hashes[:n].copy(), 1
    for j in range(1, length):
        step = step * int(_WORD_STEP) & MASK64
        total += hashes[j : j + n] * np.uint64(step)
    return mix(total + np.uint64(length))


def shingles_by_row(hashes: np.ndarray, rows: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Each text's distinct window hashes, sorted. A text with fewer words than ``length`` has its whole
    sequence as one; a text without words has none."""
    windows = hash_windows(hashes, length)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= length:
            yield np.unique(windows[a : b - length + 1])
        else:
            yield hash_windows(hashes[a:b], b - a) if b > a else np.empty(0, np.uint64)


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from one numpy array per row."""
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def _cutter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the byte ranges listed beside them (start and end in turn, in any order, possibly overlapping)."""
    for batch in batches:
        texts = []
        for text, ranges in zip(batch.column(1), batch.column(2).to_pylist()):
            data, out, at = text.as_buffer().to_pybytes(), [], 0
            for start, end in sorted(zip(ranges[::2], ranges[1::2])):
                out.append(data[at : max(start, at)])
                at = max(at, end)
            texts.append(b"".join([*out, data[at:]]).decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])


def without_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``n_chars`` and any other columns) with byte ranges cut out of its texts.

    ``ranges`` has one row per document to change: ``doc_id`` and ``ranges``,
    an array of start and end in turn. ``n_chars`` follows the new text.
    Changed documents without a word left go; all others stay as they are.
    """
    marked = docs.select("doc_id", "text").join(ranges, "doc_id").select("doc_id", "text", "ranges")
    changed = marked.mapInArrow(_cutter, "doc_id long, text string")
    left = changed["text"]
    joined = docs.join(changed, docs["doc_id"] == changed["doc_id"], "left").where(left.isNull() | left.rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": left, "n_chars": F.length(left)}
    return joined.select(*[F.coalesce(new[c].cast(docs.schema[c].dataType), docs[c]).alias(c) if c in new else docs[c] for c in docs.columns])
