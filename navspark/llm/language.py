"""Language identification with language-bitmask n-gram filters.

One table answers for all languages at once: each slot holds a bitmask with a
bit per language, in as many 64-bit words as they need, and the masks at an n-gram's slots, and-ed together, are
the languages that contain it. This is one Bloom filter per language, stored
bit-sliced. A text goes to the language that contains the largest share of its
n-grams after the share expected from false positives is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navspark.llm.text import blocks

SLOT_BITS = 18
PROBES = 2
MIN_SHARE = 2e-5
"""An n-gram counts for a language from this share of the language's n-grams on, so at most 50,000 do."""
MIN_RATIO = 0.2
"""It must also be this common there, measured by the language in which it is most common."""
MAX_TRAINING_DOCS = 2000
"""Labelled documents that a language is learned from, about; more are thinned by a hash of their id."""
UNDETERMINED = "und"
ROWS_AT_ONCE = 1000
"""Rows that are filtered at a time, so that copies of texts stay small."""
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = [b if chr(b).isalpha() else 0x20 for b in range(128)]
"""Bytes of a lower-case text with everything in ASCII but letters read as a space."""


@dataclass
class LanguageFilter:
    """The languages, most common first, the bitmasks (a row of slots per 64 languages), and per language the share of
    n-grams found by chance."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, four-byte n-grams as integers and their offsets by row, for each block of texts."""
    for block in blocks(pc.utf8_lower(texts)):
        data = _PLAIN[block.data].astype(np.uint32)
        if len(data) < 4:
            yield block.first, np.empty(0, np.uint32), np.zeros(len(block.offsets), np.int64)
            continue
        grams = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
        inside = np.ones(len(grams), bool)
        for k in (1, 2, 3):
            edges = block.offsets[1:-1] - k
            inside[edges[(edges >= 0) & (edges < len(grams))]] = False
        inside &= (grams & np.uint32(0xFFFF)) != 0x2020
        counts = np.concatenate([[0], np.cumsum(inside)])
        yield block.first, grams[inside], counts[np.minimum(block.offsets, len(grams))]


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    for factor in _FACTORS[:PROBES]:
        h = grams * factor
        yield ((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - SLOT_BITS)


def _gram_counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang = batch.column(0).to_pylist()
        for first, grams, offsets in _grams(batch.column(1)):
            counts: dict[str, list[np.ndarray]] = {}
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                counts.setdefault(lang[first + i], []).append(grams[a:b])
            for name, parts in counts.items():
                values, n = np.unique(np.concatenate(parts), return_counts=True)
                columns = [pa.array([name] * len(values), pa.string()), pa.array(values.astype(np.int64)), pa.array(n.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])


def learn_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_docs: int = MAX_TRAINING_DOCS
) -> LanguageFilter:
    """Learn the filter from labelled documents.

    Rows without a text or label are passed over. A language with more than
    ``max_docs`` documents is learned from about so many of them, chosen by a
    hash of the id.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").collect()}
    languages = list(sizes)
    masks, chance = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.uint64), np.zeros(len(languages))
    if languages:
        share = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(max_docs / n))])
        chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
        counts = labelled.where(chosen).select("lang", "text").mapInArrow(_gram_counter, "lang string, gram long, n long")
        counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        common = counts.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total")).where(F.col("share") >= MIN_SHARE)
        table = common.select("lang", "gram", "share").toPandas()
        table = table[table["share"] >= MIN_RATIO * table.groupby("gram")["share"].transform("max")]
        grams = dict(list(table.groupby("lang")["gram"]))
        for k, name in enumerate(languages):
            part, bit = masks[k // 64], np.uint64(k % 64)
            for slots in _slots(grams[name].to_numpy().astype(np.uint32)) if name in grams else ():
                part[slots] |= np.uint64(1) << bit
            chance[k] = np.mean(part >> bit & np.uint64(1)) ** PROBES
    return LanguageFilter(languages, masks, chance)


def _identified(texts: pa.Array, model: LanguageFilter) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, number of the language (-1: undetermined) and score by row, for each block of texts."""
    has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    for first, grams, offsets in _grams(texts):
        n_rows = len(offsets) - 1
        places, size = list(_slots(grams)), np.diff(offsets)
        shares = np.zeros((len(model.languages), n_rows))
        for k in range(len(model.languages)):
            if k % 64 == 0:
                found = np.bitwise_and.reduce([model.masks[k // 64][slots] for slots in places])
            hits = np.concatenate([[0], np.cumsum((found >> np.uint64(k % 64) & np.uint64(1)).astype(np.int32), dtype=np.int64)])
            raw = np.diff(hits[offsets]) / np.maximum(size, 1)
            shares[k] = np.maximum(0, (raw - model.chance[k]) / max(1e-9, 1 - model.chance[k]))
        known = has_letter[first : first + n_rows] & (len(model.languages) > 0)
        best = shares.argmax(axis=0) if model.languages else np.zeros(n_rows, int)
        yield first, np.where(known, best, -1), np.where(known, np.minimum(shares.max(axis=0, initial=0), 1.0), 0.0)


def _identifier(shared):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageFilter = shared.value
        for batch in batches:
            for first, language, score in _identified(batch.column(1), model):
                names = [model.languages[k] if k >= 0 else UNDETERMINED for k in language.tolist()]
                columns = [batch.column(0).slice(first, len(names)), pa.array(names, pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    return identify


def in_known_languages(docs: DataFrame, model: LanguageFilter, min_score: float, short_chars: int, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in one of the model's languages, with all their columns.

    Null texts and those without a letter go. So do texts that score less than
    ``min_score``, unless they have fewer than ``short_chars`` characters:
    these have too few n-grams for a score to tell anything. Each text is
    scored once, in the step that drops it, so no text is shuffled.
    """
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, ROWS_AT_ONCE) for b in batches for start in range(0, b.num_rows, ROWS_AT_ONCE)):
            texts = batch.column(at)
            short = pc.less(pc.fill_null(pc.utf8_length(texts), 0), short_chars).to_numpy(zero_copy_only=False)
            for first, language, score in _identified(texts, shared.value):
                stays = (language >= 0) & ((score >= min_score) | short[first : first + len(score)])
                yield batch.slice(first, len(score)).filter(pa.array(stays))

    return docs.mapInArrow(keep, docs.schema)


def identify_languages(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of each whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score``: the share of the text's
    n-grams that the language contains, false positives taken off. A null
    text and one without a letter are ``und`` with score 0, as is every text
    when no language was learned. A text too short for an n-gram, or unlike all
    languages, gets the most common language with score 0. Other columns of
    ``docs`` are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_identifier(shared), f"doc_id {kind}, lang_pred string, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """The fifth of all documents that models are measured on and never learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0
