"""How the tokens of two tokenizers correspond, over a whole corpus.

Both encode the same bytes, so the places where a token of each ends cut a text
into groups that mean the same. Tokens are linked where their bytes overlap.
Tasks work on Arrow arrays: lists of tokens are flattened, running sums of their
lengths give the byte at which each ends, and a hash join on these ends brings the
two sides together. Links are counted per batch and the counts added up by Spark.

How often a pair of tokens is linked in the corpus is then looked up for each
link. The most frequent pairs, a bounded number, go to every task, which covers
almost all links. Spark joins the links of the others to their counts.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navspark.llm.storage import stored
from navspark.llm.text import Block, blocks

MAX_VOCABULARY_BYTES = 64_000_000
FREQUENT_PAIRS = 1 << 19
"""Pairs whose counts are sent to every executor, at most."""
BLOCK_BYTES = 1 << 19
KNOWN_WORDS = 1 << 18
SPACE = "▁"
"""How pieces write a space."""


class Side(NamedTuple):
    """A tokenizer: from texts that start with a space to the ids of each, and the bytes of each id."""

    encode: Callable[[list[str]], Iterable[list[int]]]
    token_bytes: pa.Array


class Links(NamedTuple):
    """All pairs of overlapping tokens in the order of the text. Per pair, the byte at which the overlap ends, and
    whether the token of either side ends there too."""

    first: np.ndarray
    second: np.ndarray
    ends: np.ndarray
    ends_first: np.ndarray
    ends_second: np.ndarray


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible ones stand for themselves, the others
    are numbered from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_side(definition: bytes) -> Side:
    """A byte-level BPE tokenizer from its JSON file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = True
    letters = _byte_of_letter()
    tokens = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for token, i in tokenizer.get_vocab().items():
        tokens[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()

    return Side(lambda texts: (e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)), _checked(tokens))


def piece_side(model: bytes) -> Side:
    """A tokenizer of pieces, which puts a space before a text itself."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [(i, processor.id_to_piece(i)) for i in range(processor.get_piece_size())]
    tokens = [bytes([int(p[3:-1], 16)]) if processor.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in pieces]
    return Side(lambda texts: processor.encode([t[1:] for t in texts], num_threads=1), _checked(tokens))


def _checked(tokens: list[bytes]) -> pa.Array:
    if any(re.search(rb"[!-~] ", token) for token in tokens):
        raise ValueError("a vocabulary with tokens that reach over several words can't be encoded word by word")
    return pa.array(tokens, pa.binary())


def _ids_of(side: Side, texts: list[str]) -> tuple[pa.ListArray, np.ndarray]:
    """The token ids of each text as a list, and whether their bytes make up the text."""
    found, sizes = array("i"), np.zeros(len(texts) + 1, np.int32)
    for k, ids in enumerate(side.encode(texts)):
        found.extend(ids)
        sizes[k + 1] = len(ids)
    ids = pa.array(np.array(found, np.int32))
    offsets = pa.array(np.cumsum(sizes, dtype=np.int32))
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, side.token_bytes.take(ids)), b"")
    return pa.ListArray.from_arrays(offsets, ids), pc.equal(joined, pa.array(texts, pa.binary())).to_numpy(zero_copy_only=False)


class WordEncoder:
    """Both tokenizers, with the words that a worker has met so far, up to ``KNOWN_WORDS`` of them."""

    def __init__(self, first: bytes, second: bytes):
        self.sides = byte_level_side(first), piece_side(second)
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids = [pa.array([], pa.list_(pa.int32()))] * 2
        self.fits = np.zeros(0, bool)

    def encode(self, words: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
        """The ids of each word on both sides, and whether both make up the word."""
        texts = words.to_pylist()
        new = [t for t in texts if t not in self.rows]
        if len(self.rows) + len(new) > KNOWN_WORDS:
            self._forget()
            new = texts
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            encoded = [_ids_of(side, new) for side in self.sides]
            self.ids = [pa.concat_arrays([known, ids]) for known, (ids, _) in zip(self.ids, encoded)]
            self.fits = np.concatenate([self.fits, encoded[0][1] & encoded[1][1]])
        at = np.fromiter(map(self.rows.__getitem__, texts), np.int64, len(texts))
        return [ids.take(pa.array(at)) for ids in self.ids], self.fits[at]


@lru_cache(maxsize=1)
def _encoder(first: bytes, second: bytes) -> WordEncoder:
    return WordEncoder(first, second)


def _chunks(block: Block) -> tuple[pa.Array, np.ndarray]:
    """The texts of a block cut before spaces between two words, and the row of each piece.

    No token reaches from a word over the space after it, so equal pieces have
    equal tokens wherever they stand, and each needs to be encoded only once.
    """
    data = block.data
    cut = np.zeros(len(data), bool)
    cut[1:-1] = (data[1:-1] == 0x20) & (data[:-2] > 0x20) & (data[:-2] < 0x7F) & (data[2:] > 0x20)
    cut[block.offsets[:-1]] = True
    starts = np.flatnonzero(cut)
    offsets = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    return pieces, np.searchsorted(block.offsets, starts, "right") - 1


def link(first: pa.Array, second: pa.Array, first_bytes: pa.Array, second_bytes: pa.Array) -> Links:
    """Link two encodings of the same bytes, given as token ids with the bytes of each id.

    Every end of a token of either side ends exactly one overlap: that of the
    two tokens which reach up to it or beyond it.
    """
    sides = []
    for name, ids, table in (("first", first, first_bytes), ("second", second, second_bytes)):
        ends = pc.cumulative_sum(pc.binary_length(table).cast(pa.int64()).take(ids))
        sides.append(pa.table({"end": ends, name: ids}))
    both = sides[0].join(sides[1], "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    tokens = [pc.fill_null_backward(both[c]).to_numpy() for c in ("first", "second")]
    return Links(*tokens, both["end"].to_numpy(), *(pc.is_valid(both[c]).to_numpy() for c in ("first", "second")))


@lru_cache(maxsize=2)
def _written_ids(n_first: int, n_second: int) -> pa.Array:
    """All ids of the first side with a comma, then with a bar; all of the second with a comma, then with a semicolon."""
    return pa.array([f"{i}{mark}" for n, marks in ((n_first, ",|"), (n_second, ",;")) for mark in marks for i in range(n)])


def _group_digests(links: Links, edges: np.ndarray, n_first: int, n_second: int) -> list[str]:
    """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``; ``edges`` are the links at which texts start."""
    closes = links.ends_first & links.ends_second
    group = np.cumsum(closes) - closes
    of_first, of_second = group[links.ends_first], group[links.ends_second]
    n_groups = int(closes.sum())
    # Inside a group, the first side's ids come before the second's.
    earlier_second = np.cumsum(np.bincount(of_second, minlength=n_groups)) - np.bincount(of_second, minlength=n_groups)
    earlier_first = np.cumsum(np.bincount(of_first, minlength=n_groups))
    order = np.empty(len(of_first) + len(of_second), np.int64)
    order[np.arange(len(of_first)) + earlier_second[of_first]] = (links.first + n_first * closes)[links.ends_first]
    order[np.arange(len(of_second)) + earlier_first[of_second]] = (2 * n_first + links.second + n_second * closes)[links.ends_second]
    written = _written_ids(n_first, n_second).take(pa.array(order)).cast(pa.large_string())
    _, offsets, data = written.buffers()
    offsets = np.frombuffer(offsets, np.int64) if offsets else np.zeros(1, np.int64)
    tokens = np.concatenate([[0], np.cumsum(links.ends_first.astype(np.int64) + links.ends_second)])
    at = offsets[tokens[edges]].tolist()
    return [hashlib.sha256(memoryview(data)[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(at[:-1], at[1:])]


def _align(block: Block, encoder: WordEncoder) -> list[pa.Array]:
    """The columns of ``_ALIGNED`` for the texts of a block, which start with a space."""
    pieces, row_of = _chunks(block)
    coded = pieces.dictionary_encode()
    ids, fits = encoder.encode(coded.dictionary)
    index, sizes = coded.indices.to_numpy(), np.diff(block.offsets)
    whole = sizes > 1
    whole[row_of[~fits[index]]] = False
    kept = pa.array(index[whole[row_of]])
    links = link(*(pc.list_flatten(x.take(kept)) for x in ids), *(side.token_bytes for side in encoder.sides))
    edges = np.concatenate([[0], np.searchsorted(links.ends, np.cumsum(np.where(whole, sizes, 0)), "right")])

    def count(flags: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.concatenate([[0], np.cumsum(flags)])[edges]).astype(np.int64))

    digests = _group_digests(links, edges, *(len(side.token_bytes) for side in encoder.sides))
    offsets = pa.array(edges.astype(np.int32))
    tokens = [pa.ListArray.from_arrays(offsets, pa.array(t, pa.int32())) for t in (links.first, links.second)]
    pairs = pa.table({"first": links.first, "second": links.second}).group_by(["first", "second"], use_threads=False).aggregate([([], "count_all")])
    once = pa.array(np.minimum(np.arange(len(edges)), 1) * len(pairs), pa.int32())
    counted = [pa.ListArray.from_arrays(once, pairs[c].combine_chunks()) for c in ("first", "second", "count_all")]
    counts = [links.ends_first, links.ends_second, links.ends_first & links.ends_second, np.ones(len(links.ends), bool)]
    return [*map(count, counts), pa.array(digests, pa.string()), *tokens, *counted]


_ALIGNED = {
    **dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), "long"),
    "groups_sha256": "string",
    **dict.fromkeys(("first", "second", "pair_first", "pair_second"), "array<int>"),
    "pair_count": "array<long>",
}
"""Figures of a text and its links. The first text of each block also has the number of links per pair of ids in it."""


def _aligner(shared):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(*shared.value)
        for batch in batches:
            texts = pc.binary_join_element_wise("", batch.column(1).fill_null(""), " ")
            for block in blocks(texts, BLOCK_BYTES):
                columns = _align(block, encoder)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(columns[0])), *columns], names=["doc_id", *_ALIGNED])

    return align


def _vocabulary(path: str | None, name: str) -> bytes:
    path = path or os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    with open(path, "rb") as file:
        return file.read()


def _code(first: str, second: str) -> Column:
    """A pair of ids as one number."""
    return F.shiftleft(F.col(first).cast("long"), 32).bitwiseOR(F.col(second).cast("long")).alias("code")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``code`` of each pair, ``n`` (links of the corpus that hold it) and ``best`` (no pair of its second id has more)."""
    partial = aligned.select(F.explode(F.arrays_zip("pair_first", "pair_second", "pair_count")).alias("p")).select("p.*")
    counts = stored(partial.groupBy("pair_first", "pair_second").agg(F.sum("pair_count").alias("n")), "pairs")
    most = counts.groupBy("pair_second").agg(F.max("n").alias("most"))
    return counts.join(most, "pair_second").select(_code("pair_first", "pair_second"), "n", (F.col("n") == F.col("most")).alias("best"))


def _least_frequent(pairs: DataFrame, limit: int) -> int:
    """The lowest power of two that at most ``limit`` pairs are as frequent as."""
    powers = pairs.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().collect()
    least, held = 1 << 62, 0
    for power, n in sorted(powers, reverse=True):
        held += n
        if held > limit:
            break
        least = 1 << power
    return least


def align_tokens(
    docs: DataFrame,
    byte_vocabulary: str | None = None,
    piece_model: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_pairs: int = FREQUENT_PAIRS,
) -> DataFrame:
    """How each text's tokens of a byte-level vocabulary (A) correspond to those of a piece model (B).

    Both encode the text with a space before it. The files are, by default,
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that
    ``TOKENIZER_DIR`` names. Returns per document ``doc_id``, ``n_a``, ``n_b``
    (tokens), ``n_groups`` (between places where tokens of both end), ``n_links``
    (overlapping tokens), ``n_best`` (links whose pair is the most frequent of
    its B id in the corpus, equals included), ``count_sum`` (frequencies of its
    links' pairs added up) and ``groups_sha256`` of the groups' ids, written
    ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts have no tokens, nor have texts that a tokenizer
    doesn't reproduce byte for byte: their figures are 0 and the digest is ''.
    Rows with the same or no id are documents of their own. Other columns are
    ignored, whatever their names.
    """
    spark = docs.sparkSession
    files = _vocabulary(byte_vocabulary, "byte_bpe_50k.json"), _vocabulary(piece_model, "piece_bpe_32k.model")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{name} {of}" for name, of in _ALIGNED.items())
    aligned = texts.mapInArrow(_aligner(spark.sparkContext.broadcast(files)), f"doc_id {kind}, {columns}")
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    pairs = stored(pair_counts(aligned), "pair_counts")
    least = _least_frequent(pairs, frequent_pairs)
    frequent, rare = F.broadcast(pairs.where(F.col("n") >= least)), pairs.where(F.col("n") < least)
    links = aligned.select("row", F.explode(F.arrays_zip("first", "second")).alias("link")).select("row", _code("link.first", "link.second"))
    counted = [links.join(frequent, "code")]
    if not rare.isEmpty():
        counted.append(links.join(frequent, "code", "left_anti").join(rare, "code"))
    sums = [x.groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum")) for x in counted]
    total = reduce(DataFrame.unionByName, sums).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n_best", "count_sum")))
    looked = aligned.join(total, "row", "left").fillna(0, ["n_best", "count_sum"])
    return looked.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
