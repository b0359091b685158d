"""Corpus jobs over a folder of ``<table>.parquet`` tables, one function of ``(spark, tables_dir)`` each."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navspark.llm.alignment import align_tokens
from navspark.llm.clusters import cluster_vectors
from navspark.llm.decontaminate import benchmark_hits
from navspark.llm.language import held_out, identify_languages, learn_languages
from navspark.llm.mixing import mix_sources
from navspark.llm.neardup import near_duplicates
from navspark.llm.passages import repeated_passages
from navspark.llm.quality import apply_quality_rules
from navspark.llm.quality_model import learn_quality, score_quality
from navspark.llm.storage import stored
from navspark.llm.tokens import section_tokens
from navspark.llm.toxicity import learn_toxicity, score_toxicity
from navspark.llm.warc import archive_records, register
from navspark.session import new_run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document at 85 % shingle similarity."""
    return near_duplicates(_table(spark, tables_dir, "documents"), min_percent=85)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    hits = benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    n_hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.last - s.first)")
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.transform("spans", lambda s: F.struct(s["start"], s["end"])).alias("hit_bytes"),
    )


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds too."""
    return repeated_passages(_table(spark, tables_dir, "documents"), min_words=50)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled ones, and where."""
    docs = _table(spark, tables_dir, "documents")
    model = learn_toxicity(docs, _table(spark, tables_dir, "labels").where(~held_out()))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", predicted, "offending")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics of every document and whether it passes all rules."""
    judged = apply_quality_rules(_table(spark, tables_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "failed_rule")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from every document."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC records, repeated payloads once, and list what the archives hold."""
    register(spark)
    folder = new_run_dir(spark, "archives")
    archive_records(_table(spark, tables_dir, "pages")).write.format("warc").mode("append").save(folder)
    index = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long"
    page = {c: F.substring_index(c, ":", -1).cast("long") for c in ("record_id", "refers_to")}
    return spark.read.format("warc").schema(index).load(folder).select(
        page["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type", page["refers_to"].alias("refers_to")
    )


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, and how close its members are."""
    found = cluster_vectors(_table(spark, tables_dir, "embeddings"))
    members = stored(found.members, "clusters")
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(found.centroids.tolist())]
    # One row per centroid, so the window and the broadcast are as small.
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    named = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return members.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def scored_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is good, learned from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = learn_quality(docs, _table(spark, tables_dir, "labels").where(~held_out()))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", predicted)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return align_tokens(_table(spark, tables_dir, "documents"))
