"""From raw documents to token files, in five stages.

``run(spark, root)`` applies the stages to ``<root>/documents.parquet``. Each
stage's result is written to the shared folder and read again, so a lost
executor costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailspark.llm import decontaminate, jobs, language, mixing, near_dedup
from trailspark.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that belong to none of the labelled languages."""
    return language.keep_identified(docs, language.train(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of ``benchmark``."""
    return decontaminate.decontaminate(docs, jobs.table(spark, root, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that small sources are lifted."""
    return mixing.mix_sources(docs).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token files and return what they hold for each document."""
    return jobs.tokenize(spark, docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The last stage's result over the documents under ``root``."""
    docs = jobs.table(spark, root, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
