"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one would give other tokens than the document has. So
each text is encoded once, every token's byte span follows from the length of
its bytes, and the spans are joined to the sections that they fall in. A token
across a boundary goes to one section by a stated rule, so the counts of a
document's sections add up to its tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navspark.llm.text import blocks

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-level BPE vocabularies of this kind split a text before merging bytes."""
RULES = ("first", "last", "most")
MAX_VOCABULARY_BYTES = 64_000_000
PIECE_CHARS = 100_000
"""A match of the word pattern longer than this is encoded in pieces of this length, which bounds the time it takes."""


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str):
    """The encoder and the length in bytes of every token."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    sizes[list(table.values())] = [len(token) for token in table]
    return tiktoken.Encoding("sections", pat_str=pattern, mergeable_ranks=table, special_tokens={}), sizes


def token_ends(text: str, ranks: bytes, pattern: str = WORD_PATTERN) -> np.ndarray:
    """The byte of the UTF-8 text at which each of its tokens ends."""
    encoding, sizes = _encoding(ranks, pattern)
    tokens = [t for piece in _pieces(text, pattern) for t in encoding.encode_ordinary(piece)]
    return np.cumsum(sizes[np.array(tokens, np.int64)])


def _pieces(text: str, pattern: str) -> list[str]:
    """The text, with each overlong match of the word pattern cut and everything else left whole."""
    if len(text) <= PIECE_CHARS or max(map(len, text.split()), default=0) <= PIECE_CHARS:
        return [text]
    pieces, at = [], 0
    for start, end in (match.span() for match in regex.finditer(pattern, text)):
        if end - start > PIECE_CHARS:
            pieces += [text[at:start], *(text[k : min(k + PIECE_CHARS, end)] for k in range(start, end, PIECE_CHARS))]
            at = end
    return [*pieces, text[at:]]


def allocate(ends: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section, for sections that start at ``starts`` (the first at 0) and end where the next one starts.

    A token across boundaries goes to the section of its ``first`` or ``last``
    byte, or to the one with the ``most`` of its bytes, the earlier of equals.
    """
    begins = np.concatenate([[0], ends])[:-1]
    first, last = (np.searchsorted(starts, at, "right") - 1 for at in (begins, ends - 1))
    chosen = last if rule == "last" else first
    if rule == "most":
        chosen = first.copy()
        for i in np.flatnonzero(first != last).tolist():
            edges = np.concatenate([[begins[i]], starts[first[i] + 1 : last[i] + 1], [ends[i]]])
            chosen[i] = first[i] + int(np.argmax(np.diff(edges)))
    return np.bincount(chosen, minlength=len(starts))


def _counter(shared, pattern: str, rule: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                rows, out = [], []
                for i, (a, b) in enumerate(zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())):
                    data = block.data[a:b]
                    starts = np.concatenate([[0], np.flatnonzero(data == 0x0A) + 1])
                    starts = starts[starts < max(1, len(data))]
                    tokens = allocate(token_ends(data.tobytes().decode(), shared.value, pattern), starts, rule)
                    rows.append(np.full(len(starts), block.first + i))
                    out.append(np.stack([np.arange(len(starts)), starts, np.append(starts[1:], len(data)), tokens]))
                columns = np.ascontiguousarray(np.concatenate(out, axis=1))
                ids = batch.column(0).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=["doc_id", "section", "start_byte", "end_byte", "n_tokens"])

    return count


def section_tokens(
    docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text", rule: str = "first", pattern: str = WORD_PATTERN
) -> DataFrame:
    """Tokens of each line of each document, with the document encoded as a whole.

    ``vocabulary`` is a rank file (a base64 token and its rank per line),
    by default ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR``
    names. A section is a line with the newline that ends it. Returns
    ``doc_id``, ``section`` (from 0), ``start_byte`` and ``end_byte`` of the
    UTF-8 text, and ``n_tokens``. ``rule`` says where a token across a boundary
    counts, see ``allocate``. Null and empty texts are one section without
    tokens. Other columns are ignored, whatever their names.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_counter(shared, pattern, rule), f"doc_id {kind}, section long, start_byte long, end_byte long, n_tokens long")
