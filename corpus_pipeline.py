"""Prepares the documents table for training, stage by stage.

Each stage takes (spark, docs, folder) and works on all that the one before it kept. ``run`` writes
every stage's result to the shared checkpoint folder and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import language_id
from starforge.llm.byte_pairs import BytePairCodec
from starforge.llm.decontaminate import find_leaks
from starforge.llm.near_duplicates import near_duplicates
from starforge.llm.repeated_spans import remove_repeats
from starforge.session import new_work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sets ``lang`` to the predicted language; texts in no language, or not clearly in one, go."""
    model = language_id.train(docs)
    found = docs.withColumn("found", model.predict(F.col("text")))
    return (found.where("not found.ambiguous")
            .withColumn("lang", F.col("found.lang")).select(*COLUMNS))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles stays."""
    kept = near_duplicates(docs, shingle_words=5).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*COLUMNS)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Strings that repeat across documents stay in the first one only; emptied documents go."""
    kept = remove_repeats(docs, as_text=True).select("doc_id", F.col("kept").alias("text"))
    return (docs.drop("text").join(kept, "doc_id").withColumn("n_chars", F.char_length("text").cast("long"))
            .where(F.col("text").rlike(r"\S")).select(*COLUMNS))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    leaks = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks, "doc_id", "left_anti").select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the token ids of each text, four little-endian bytes per id, and their number."""
    ids = BytePairCodec(spark).encode(F.col("text"))
    return docs.withColumn("token_ids", ids).withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated spans", cut_repeated_spans),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
