"""One job per operator, over the tables of a folder.

Each takes ``(spark, root)``, reads whole tables under ``root`` and returns a
DataFrame with a row per document or page.
"""

from __future__ import annotations

import os
import zlib
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.llm import (decontaminate, domain_scores, exact_dedup, hard_negatives, host_rules, language, mixing,
                            near_dedup, quality, token_files, toxicity, url_filter, whitening)
from trailspark.session import scratch_path, ship_with_tasks

ship_with_tasks(__name__)

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
#: Sources whose documents stand for the target domain.
TARGET_SOURCES = ("src1", "src2", "src3")
#: Rules for page URLs: host, path, verdict.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
TOXIC_FROM = 0.7


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)), F.lit(0))


def tokenize(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token ids to files in the shared folder and read
    them back: place, number and checksum of each document's ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(docs, path, Path(folder, TOKENIZER).read_text(encoding="utf-8"), END_ID)
    return token_files.read_token_files(spark, path, lambda ids: (zlib.crc32(ids.tobytes()),), "ids_crc32 bigint")


def token_output(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, written to and read from files."""
    return tokenize(spark, table(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with identical text; the largest id stays."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents"), keep="largest")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in each document."""
    found = decontaminate.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", F.col("n_hit").cast("bigint").alias("n_hit"),
                        F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from three quarters of them."""
    docs = table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language.train(docs.filter(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality, learned from two thirds of the labels."""
    docs = table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = quality.train(docs, table(spark, root, "labels").filter(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Classes of near-duplicate documents."""
    return near_dedup.near_duplicates(table(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents as a mixture in which small sources are lifted."""
    return mixing.mix_sources(table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages' URLs are allowed."""
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in URL_RULES])))
    return url_filter.judge_urls(table(spark, root, "pages"), rules)


def domain_differences(spark: SparkSession, root: str) -> DataFrame:
    """How much each document resembles the target sources' texts."""
    docs = table(spark, root, "documents")
    return domain_scores.score_domain(docs, F.col("source").isin(*TARGET_SOURCES))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity, learned from two thirds of the labels."""
    docs = table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.train(docs, table(spark, root, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "passages")


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth of the ``embeddings``."""
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def host_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Documents that pass the basic rules and come from a sound source."""
    judged = host_rules.judge_hosts(table(spark, root, "documents"))
    failed = F.col("short") | F.col("repeats")
    return judged.select("doc_id", *host_rules.MEASURES, failed.alias("base_failed"),
                         (~failed & F.col("host_kept")).alias("kept"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ``embeddings`` along their eight widest uncorrelated directions. A
    deviation that 64 bits cannot hold is null."""
    found = whitening.whiten_table(table(spark, root, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))
