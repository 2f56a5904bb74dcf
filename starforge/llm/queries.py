"""The corpus operators applied to the tables of a folder.

Each function takes (spark, folder) and reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import language_id, toxicity, url_rules
from starforge.llm.byte_pairs import BytePairCodec
from starforge.llm.clustering import cluster_vectors
from starforge.llm.decontaminate import find_leaks
from starforge.llm.near_duplicates import near_duplicates
from starforge.llm.quality import score_quality
from starforge.llm.ranked_search import best_documents
from starforge.llm.repeated_spans import remove_repeats
from starforge.llm.sharding import balanced_shards


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> Column:
    """Marks the fifth of the documents whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, and the one to keep of each."""
    return near_duplicates(_table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    codec = BytePairCodec(spark)
    return (_table(spark, folder, "documents")
            .select("doc_id", codec.encode(F.col("text")).alias("ids"))
            .select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document.

    The model learns from four fifths of the labelled documents, chosen by a checksum of the
    id; ``held_out`` marks the rest, which shows its accuracy.
    """
    held_out = _held_out()
    docs = _table(spark, folder, "documents")
    model = language_id.train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"))


URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to take by their URL alone.

    The last number of a page's path is the id of the document it was made from, whose quality
    and toxicity labels, where present, teach the path templates.
    """
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).otherwise(0)).alias("bad"))
    number = F.regexp_extract(url_rules.host_and_path(F.col("url"))[1], r"(\d{1,18})\D*$", 1)
    pages = (_table(spark, folder, "pages")
             .select("page_id", "url", F.try_to_number(number, F.lit("9" * 18)).cast("long").alias("doc_id")))
    return url_rules.judge(pages.join(labels, "doc_id", "left"), URL_RULES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document and whether to keep it.

    Labels of toxic documents are learned from, but for a fifth of the documents; those of quality aren't.
    """
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~_held_out()))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards whose row counts are at most one apart."""
    return balanced_shards(_table(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def repeated_spans_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings that earlier documents hold."""
    return remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every usable embedding."""
    return cluster_vectors(_table(spark, folder, "embeddings"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic.

    The labels of the documents marked ``held_out`` aren't learned from, which shows the accuracy.
    """
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~_held_out()))
    return (docs.select("doc_id", _held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
