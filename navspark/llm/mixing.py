"""Mixing sources to target weights by Pareto order sampling.

Every source has a target size in words. A document is first given the whole
copies that its expected number of copies is certain to hold. What is left is a
probability, higher for longer documents, and a sample of fixed size is drawn
with it: documents are ranked by the odds of a random number divided by the odds
of their inclusion, and taken in that order until their source's target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from navspark.llm.storage import stored

BUCKETS = 4096
"""Parts that each source's ranking is cut into. Only the part in which the target is met has to be sorted."""
MIDDLING_WORDS = 200
"""A document of so many words is halfway between the least and the most preferred ones."""
PREFERENCE_STEPS = 1000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    spaced = F.regexp_replace(text, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\z", "")
    return F.when(F.coalesce(spaced, F.lit("")) == "", 0).otherwise(F.size(F.split(spaced, r"[\x20\x09-\x0D]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), percent: int = 150, most_times: int = 2) -> DataFrame:
    """A target for each source of ``sizes`` (``source``, ``source_size``; one row each).

    Sources by code point, null last, take ``weights`` in turn and share
    ``percent`` % of all sizes by them. No target exceeds ``most_times`` its
    source's size; the excess is shared again by weight among the others
    until none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    weighed = sizes.select("source", "source_size", weight.alias("weight"), (most_times * F.col("source_size")).cast("double").alias("most"))
    # Sources that reach their limit are those with the least room for their weight, so
    # one pass in that order finds the common share per weight of all others.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    wanted = F.least(F.sum("source_size").over(every) * percent / 100, F.sum("most").over(every))
    left = wanted - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    share = left / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    shared = weighed.withColumn("share", share).withColumn("level", F.when(F.col("share") * F.col("weight") <= F.col("most"), F.col("share")))
    level = F.max("level").over(every)
    return shared.select("source", "source_size", F.least("most", F.coalesce(level * F.col("weight"), F.col("most"))).alias("target"))


def preference(size: Column, middling_words: int = MIDDLING_WORDS) -> Column:
    """How much a document is preferred for its length, from 0 to ``PREFERENCE_STEPS``; whole, so that sums are exact."""
    return F.floor(PREFERENCE_STEPS * size / (size + middling_words))


def inclusion_chance(share: Column, liking: Column, mean_liking: Column) -> Column:
    """A chance for each document such that the expected words are ``share`` of all words of its source.

    It lies between ``share`` squared and as far above ``share``. ``mean_liking``
    is the mean over the words of the source, so the differences cancel out.
    """
    return share + share * (1 - share) * (liking - mean_liking) / PREFERENCE_STEPS


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (3, 1, 2),
    percent: int = 150,
    most_times: int = 2,
    seed: int = 0,
    middling_words: int = MIDDLING_WORDS,
) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns one row per document: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (of its source, see ``source_targets``) and
    ``copies``. Copies differ by at most one within a source; longer documents
    are likelier to get the additional one (see ``preference``). The words
    taken from a source differ from its target by half a document at most.
    The choice depends on ``seed``, ids and texts alone, so a rerun gives the
    same mix. Null and repeated ids are rows of their own. Null, empty and
    wordless texts have size 0 and no copies. A null source is a source like
    any other. Other columns are ignored.
    """
    text = F.col(text_col)
    # A uniform number in (0, 1) from the id and the text.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), text, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), word_count(text).alias("size"), uniform.alias("u"))
    sized = stored(sized, "sizes")
    liking = preference(F.col("size"), middling_words)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * liking).alias("liked"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sizes, weights, percent, most_times).withColumnRenamed("source", "named")
    targets = targets.join(sizes.select("source", "liked"), F.col("source").eqNullSafe(F.col("named"))).select(
        "named", "source_size", "target", F.floor(share).alias("whole"), (share - F.floor(share)).alias("share"), F.coalesce(F.try_divide("liked", "source_size"), F.lit(0.0)).alias("mean_liking")
    )
    targets = stored(targets, "targets")

    chance = inclusion_chance(F.col("share"), liking, F.col("mean_liking"))
    rank = (F.col("u") / (1 - F.col("u"))) / (chance / (1 - chance))
    # Sources whose target is a multiple of their size need no sample, and documents without words take no part in one.
    ranked = sized.join(targets, F.col("source").eqNullSafe(F.col("named"))).withColumn("rank", F.when((F.col("share") > 0) & (F.col("size") > 0), rank))
    # rank / (1 + rank) puts the ranks into (0, 1) in order.
    ranked = ranked.withColumn("bucket", F.floor(F.col("rank") / (1 + F.col("rank")) * BUCKETS))
    wanted = F.col("target") - F.col("whole") * F.col("source_size")

    totals = ranked.where("rank is not null").groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first(wanted).alias("wanted"))
    so_far = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = totals.withColumn("end", F.sum("words").over(so_far)).where("end > wanted").groupBy("source")
    cuts = cuts.agg(F.min("bucket").alias("cut"), F.min_by(F.col("end") - F.col("words"), "bucket").alias("offset"))
    cuts = stored(cuts.withColumnRenamed("source", "cut_source"), "cuts")

    placed = ranked.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
    in_cut = F.coalesce(F.col("bucket") == F.col("cut"), F.lit(False))
    clear = F.col("rank").isNotNull() & (F.col("cut").isNull() | (F.col("bucket") < F.col("cut")))
    within = Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("offset") + F.sum("size").over(within) - F.col("size") / 2
    decided = placed.where(~in_cut).withColumn("extra", clear).unionByName(placed.where(in_cut).withColumn("extra", middle <= wanted))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("extra").cast("long")).otherwise(0).cast("long")
    return decided.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))
