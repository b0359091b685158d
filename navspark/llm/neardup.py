"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct five-word shingles. Two documents are
linked when their sets overlap enough (Jaccard similarity). Candidates come
from hash tables whose keys combine one hash of a first small collection with
one of a second: ``side * side`` tables cost only ``2 * side * rows`` minhashes
per document instead of ``2 * rows * side * side``. Every candidate is then
checked on the full sets, so a link is never a guess.

Large groups stay cheap. Documents with equal sets are collapsed before any
table is built. Members of a bucket are compared with one hub, not with each
other; a bucket is looked at again only while its members still lie in
different components, and after a few hubs what is left is compared in full.
In a crowded bucket, only members that share enough of their differences from
the hub are compared, since no others can be alike.
The hub is the member that shares most buckets with most documents, which is
where edited copies of one text put their original.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navspark.llm.graph import connected_components
from navspark.llm.storage import stored
from navspark.llm.text import NOT_SPACE, blocks, find_words, hash_words, lists, mix, random_values, shingles_by_row

MISSES = 8e-4
"""How often a pair at the threshold may find no common hash in one of the two collections, about; it sets their size."""
ROWS = 3
"""Minhashes in each hash, so that a table's key holds twice as many."""
HUB_ROUNDS = 1
"""Times that a bucket's members are compared with one hub before what is left is compared in full."""
CROWDED = 50
"""Members from which on a bucket's remaining pairs are found by their differences from the hub."""
MARKS = 256
"""Further minhashes of which ``MARK_BITS`` bits each are kept, to tell apart a bucket's members that are not alike."""
MARK_BITS = 3
_PIECE = 2048


def min_hashes(shingles: np.ndarray, salts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each salt and odd factor (32 bits), the least hash over the shingles; at least one shingle."""
    best, short = None, (shingles >> np.uint64(32)).astype(np.uint32)
    for a in range(0, len(short), _PIECE):
        part = ((short[None, a : a + _PIECE] ^ salts[:, None]) * factors[:, None]).min(axis=1)
        best = part if best is None else np.minimum(best, part)
    return best


def collection_size(min_percent: int, rows: int = ROWS, misses: float = MISSES) -> int:
    """Hashes of ``rows`` minhashes that each collection needs; every pair of hashes across the two keys one table."""
    equal = min(0.999, min_percent / 100) ** rows
    return max(1, round(np.log(misses) / np.log(1 - equal)))


def most_differing_marks(min_percent: int) -> int:
    """How many of the kept marks two documents of ``min_percent`` % similarity may differ in.

    Where minhashes differ, their marks are equal once in ``2 ** MARK_BITS``
    cases. The bound lies 4.2 standard deviations above the mean, so about one
    pair in 10,000 at the threshold itself is over it, and hardly any that is
    more alike.
    """
    p = (1 - min_percent / 100) * (1 - 0.5**MARK_BITS)
    return int(np.ceil(MARKS * p + 4.2 * np.sqrt(MARKS * p * (1 - p))))


_PLANES = [[f"marks_{bit}_{part}" for bit in range(MARK_BITS)] for part in range(MARKS // 64)]
"""Columns that hold the marks: per 64 marks, one long for each of their bits."""
_MARKS = [name for part in _PLANES for name in part]


def _sketcher(shingle_words: int, side: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 2 * side * rows
        salts = (random_values(n + MARKS, 1) >> np.uint64(32)).astype(np.uint32)
        factors = (random_values(n + MARKS, 2) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        order = random_values(rows, 3) | np.uint64(1)
        planes = np.arange(MARK_BITS, dtype=np.uint64)[:, None]
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = find_words(block, NOT_SPACE)
                rows_out = len(block.offsets) - 1
                sizes, sums = np.zeros(rows_out, np.int64), np.zeros((2, rows_out), np.uint64)
                marks, keys = np.zeros((rows_out, MARKS // 64, MARK_BITS, 64), np.uint8), [np.empty(0, np.int64)] * rows_out
                for i, s in enumerate(shingles_by_row(hash_words(block, words), words.rows, shingle_words)):
                    if len(s):
                        sizes[i], sums[0, i], sums[1, i] = len(s), s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s))
                        least = min_hashes(s, salts, factors).astype(np.uint64)
                        keys[i] = mix((least[:n].reshape(2 * side, rows) * order).sum(axis=1, dtype=np.uint64)).view(np.int64)
                        marks[i] = (mix(least[n:]).reshape(-1, 1, 64) >> planes) & np.uint64(1)
                packed = np.packbits(marks, axis=3).view(np.int64).reshape(rows_out, len(_MARKS))
                longs = [sizes, *sums.view(np.int64), *np.ascontiguousarray(packed.T)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, rows_out), *map(pa.array, longs), lists(keys, pa.int64())],
                    names=["doc_id", "n_shingles", "set_sum", "set_fold", *_MARKS, "hashes"],
                )

    return sketch


def _shingle_sets(shingle_words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = find_words(block, NOT_SPACE)
                found = [s.view(np.int64) for s in shingles_by_row(hash_words(block, words), words.rows, shingle_words)]
                ids = batch.column(0).slice(block.first, len(found))
                yield pa.RecordBatch.from_arrays([ids, lists(found, pa.int64())], names=["doc_id", "shingles"])

    return sets


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes of the common part and of the union of two shingle sets per row."""
    for batch in batches:
        sets = [(c.offsets.to_numpy(), c.values.to_numpy(zero_copy_only=False)) for c in batch.columns[2:]]
        common, total = [], []
        for i in range(batch.num_rows):
            one, other = (values[offsets[i] : offsets[i + 1]] for offsets, values in sets)
            common.append(len(np.intersect1d(one, other, assume_unique=True)))
            total.append(len(one) + len(other) - common[-1])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(common, pa.int64()), pa.array(total, pa.int64())], names=["a", "b", "common", "total"]
        )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_percent: int = 80,
    shingle_words: int = 5,
    rows: int = ROWS,
    misses: float = MISSES,
) -> DataFrame:
    """Class of each document under links of at least ``min_percent`` % similarity.

    Words are runs of characters other than ASCII white space, with A-Z read
    as a-z. Returns one row per document: ``doc_id``, ``n_shingles`` (size of
    its set), ``component_id`` (the smallest id it can reach over links, itself
    included) and ``kept`` (it is that document). Other columns of ``docs``
    are ignored, whatever their names. Documents with fewer words than a
    shingle have their whole sequence as their only shingle. Null, empty and
    wordless texts have no shingles and are linked with nothing, not even
    each other. An empty table gives an empty result. Ids must be unique and
    not null.

    A pair at the threshold shares no bucket, and may be missed, in about
    ``2 * misses`` of cases, which is 1 in 600; more similar ones much less often.
    """
    side = collection_size(min_percent, rows, misses)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(
        texts.mapInArrow(
            _sketcher(shingle_words, side, rows),
            ", ".join(f"{c} long" for c in ("doc_id", "n_shingles", "set_sum", "set_fold", *_MARKS)) + ", hashes array<long>",
        ),
        "sketches",
    )
    same = ["n_shingles", "set_sum", "set_fold"]
    filled = sketches.where("n_shingles > 0")
    groups = filled.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    repeated = groups.where("copies > 1").drop("copies")
    copies = stored(
        filled.select("doc_id", *same).join(repeated, same).where("doc_id <> first_id").select("doc_id", "first_id"), "copies"
    )
    distinct = filled.join(copies, "doc_id", "left_anti")
    links = _links(texts, distinct, min_percent, shingle_words, side)
    classes = connected_components(links).select(F.col("id").alias("first_id"), F.col("component"))
    copied = copies.join(classes, "first_id", "left").select("doc_id", F.coalesce("component", "first_id").alias("component"))
    moved = copied.unionByName(classes.select(F.col("first_id").alias("doc_id"), "component"))
    component = F.coalesce("component", "doc_id")
    return sketches.join(moved, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


_MEMBER = ("doc_id", "n_shingles", *_MARKS, "earlier", "part")


def _links(texts: DataFrame, distinct: DataFrame, min_percent: int, shingle_words: int, side: int) -> DataFrame:
    """Verified links that connect all documents which share a bucket and are similar enough."""
    members = _bucket_members(distinct, side)
    no_pairs = texts.sparkSession.createDataFrame([], "a long, b long")
    tested, links = no_pairs, no_pairs
    for round_no in range(HUB_ROUNDS + 1):
        # Later hubs are other members, in an order of their own.
        order = F.struct(F.xxhash64("doc_id", F.lit(round_no))) if round_no else F.struct(-F.col("reach"), "doc_id")
        hubs = (
            members.groupBy("bucket")
            .agg(F.min("part").alias("low"), F.max("part").alias("high"), F.min_by(F.struct(*_MEMBER), order).alias("hub"))
            .where("low <> high")
            .select("bucket", *[F.col(f"hub.{c}").alias(f"other_{c}") for c in _MEMBER])
        )
        alike = _may_be_alike(min_percent)
        if round_no < HUB_ROUNDS:
            pairs = members.join(hubs, "bucket").where(alike)
        else:
            held = members.join(hubs.select("bucket"), "bucket")
            hub = F.min_by("doc_id", F.struct(-F.col("reach"), "doc_id")).alias("hub")
            sizes = stored(held.groupBy("bucket").agg(F.count("*").alias("n"), hub), "sizes")
            pairs = _remaining_pairs(members, sizes.where(F.col("n") < CROWDED).select("bucket"), min_percent, alike)
            pairs = pairs.select("doc_id", "other_doc_id")
            crowds = members.join(sizes.where(F.col("n") >= CROWDED), "bucket")
            crowds = stored(crowds.select("hub", "doc_id", "part").distinct(), "crowds")
            if not crowds.isEmpty():
                pairs = pairs.unionByName(_pairs_by_differences(texts, crowds, min_percent, shingle_words))
        pairs = pairs.select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b"))
        pairs = stored(pairs.distinct().join(tested, ["a", "b"], "left_anti"), "pairs")
        if pairs.isEmpty():
            continue
        tested = tested.unionByName(pairs)
        links = links.unionByName(_verified(texts, pairs, min_percent, shingle_words))
        if round_no < HUB_ROUNDS:
            parts = connected_components(links).select(F.col("id").alias("doc_id"), F.col("component"))
            members = stored(
                members.join(hubs.select("bucket"), "bucket")
                .join(parts, "doc_id", "left")
                .withColumn("part", F.coalesce("component", "doc_id"))
                .select("bucket", "reach", *_MEMBER),
                "buckets",
            )
    return links


def _bucket_members(distinct: DataFrame, side: int) -> DataFrame:
    """One row per document and bucket that it shares with another.

    ``reach`` is the number of members in all of a document's buckets, and
    ``earlier`` holds the hashes of lower number than the bucket's two: two
    members with one of those in common have met in an earlier bucket.
    """
    first, second = F.slice("hashes", 1, side), F.slice("hashes", side + 1, side)
    tables = F.flatten(F.transform(first, lambda x, i: F.transform(second, lambda y, j: F.xxhash64(x, y, i * side + j))))
    # Only ids and keys are shuffled for all documents; the rest joins those that share a bucket.
    keyed = distinct.select("doc_id", F.posexplode(tables).alias("at", "bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    found = stored(keyed.join(shared, "bucket"), "shared")
    reach = found.groupBy("doc_id").agg(F.sum("members").alias("reach"))
    known = distinct.select("doc_id", "n_shingles", *_MARKS, "hashes").join(reach, "doc_id")
    i, j = F.floor(F.col("at") / side).cast("int"), F.col("at") % side
    earlier = F.concat(F.slice("hashes", F.lit(1), i), F.slice("hashes", F.lit(side + 1), j))
    columns = [earlier.alias(c) if c == "earlier" else F.col("doc_id").alias(c) if c == "part" else F.col(c) for c in _MEMBER]
    return stored(found.drop("members").join(known, "doc_id").select("bucket", "reach", *columns), "buckets")


def _may_be_alike(min_percent: int) -> Column:
    """Whether a member and the ``other_`` one lie in different components and have sizes and marks as close as
    similar documents have."""
    near_size = F.least("n_shingles", "other_n_shingles") * 100 >= F.greatest("n_shingles", "other_n_shingles") * min_percent
    differing = F.lit(0)
    for planes in _PLANES:
        unlike = [F.col(c).bitwiseXOR(F.col(f"other_{c}")) for c in planes]
        differing += F.bit_count(reduce(Column.bitwiseOR, unlike))
    return (F.col("part") != F.col("other_part")) & near_size & (differing <= most_differing_marks(min_percent))


def _remaining_pairs(members: DataFrame, buckets: DataFrame, min_percent: int, alike: Column) -> DataFrame:
    """All pairs across components inside the buckets, each in the first bucket that it shares: every member outside
    a bucket's largest component meets the members of about its size."""
    held = members.join(buckets, "bucket")
    sizes = held.groupBy("bucket", "part").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max_by("part", F.struct("n", "part")).alias("largest"))
    # Sizes within min_percent of each other fall into the same or adjoining steps.
    step = F.floor(F.log(F.col("n_shingles").cast("double")) / -np.log(min_percent / 100 - 1e-6)).cast("int")
    few = held.withColumn("step", F.explode(F.array(step - 1, step, step + 1)))
    few = few.join(largest, "bucket").where("part <> largest")
    few = few.select("bucket", "step", "largest", *[F.col(c).alias(f"other_{c}") for c in _MEMBER])
    once = (F.col("part") == F.col("largest")) | (F.col("doc_id") < F.col("other_doc_id"))
    return held.withColumn("step", step).join(few, ["bucket", "step"]).where(once & alike & ~F.arrays_overlap("earlier", "other_earlier"))


def _pairs_by_differences(texts: DataFrame, crowds: DataFrame, min_percent: int, shingle_words: int) -> DataFrame:
    """Pairs of different components around one hub that can be similar enough; none that is gets lost.

    ``crowds`` has ``hub``, ``doc_id`` and ``part``. Two sets differ in what only one of them has changed against the
    hub's, so similar ones share at least ``(d + d' - (n + n') * (100 - p) / (100 + p)) / 2`` of their ``d`` and ``d'``
    differences, with ``n`` and ``n'`` shingles and ``p`` the least percentage. That is above zero unless both are
    similar to the hub, which connects them. Differences are put in order, the rarest first. The first one
    that a pair shares must leave enough of them from there on, on both sides.
    """
    wanted = crowds.select("doc_id").unionByName(crowds.select(F.col("hub").alias("doc_id"))).distinct()
    sets = _stored_sets(texts, wanted, shingle_words)
    both = crowds.join(sets, "doc_id").join(sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("of_hub")), "hub")
    changes = F.concat(F.array_except("shingles", "of_hub"), F.array_except("of_hub", "shingles"))
    n, of_hub = F.size("shingles").cast("long"), F.size("of_hub").cast("long")
    near, far = 100 - min_percent, 100 + min_percent
    changed = both.select("hub", "doc_id", "part", n.alias("n"), of_hub.alias("n_hub"), changes.alias("changes"))
    # ``slack`` is how much a member adds to twice the number of differences to share, times ``far``.
    changed = changed.withColumn("d", F.size("changes").cast("long")).withColumn("slack", F.col("d") * far - F.col("n") * near)
    changed = stored(changed.withColumn("apart", F.col("slack") > F.col("n_hub") * near), "changes")
    to_hub = changed.where("not apart and doc_id <> hub").select("doc_id", F.col("hub").alias("other_doc_id"))
    each = changed.select("hub", "doc_id", "part", "n_hub", "slack", "apart", F.explode("changes").alias("change"))
    common = each.groupBy("hub", "change").agg(F.count("*").alias("holders")).where("holders > 1")
    left = F.row_number().over(Window.partitionBy("hub", "doc_id").orderBy(F.desc("holders"), "change"))
    ranked = stored(each.join(common, ["hub", "change"]).withColumn("left", left.cast("long") * 2 * far), "common")
    # One of a pair is not similar to the hub, which sets the least that the other has to share.
    other = ranked.where(F.col("left") > F.col("slack") + F.col("n_hub") * near)
    other = other.select("hub", "change", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "part", "slack", "left")])
    enough = F.least("left", "other_left") >= F.col("slack") + F.col("other_slack")
    met = ranked.where("apart").join(other, ["hub", "change"]).where(enough & (F.col("part") != F.col("other_part")))
    return to_hub.unionByName(met.select("doc_id", "other_doc_id"))


def _stored_sets(texts: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    found = texts.join(wanted, "doc_id", "left_semi").mapInArrow(_shingle_sets(shingle_words), "doc_id long, shingles array<long>")
    return stored(found, "shingles")


def _verified(texts: DataFrame, pairs: DataFrame, min_percent: int, shingle_words: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    wanted = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    sets = _stored_sets(texts, wanted, shingle_words)
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b")
    counted = both.mapInArrow(_overlaps, "a long, b long, common long, total long")
    return stored(counted.where(F.col("common") * 100 >= F.col("total") * min_percent).select("a", "b"), "links")
