"""Exact de-duplication by sorting contents.

Sampled splitters deal the texts out by range, an external sort places equal
texts next to each other, and comparing neighbours in full finds the copies.
All of it is Spark's own range exchange, sort and window.

Range keys are a short prefix and a hash of the text, so the sampled
splitters stay small however long texts are; the sort and the comparison use
the whole text. A text with more copies than a small share of all rows is cut
into pieces of bounded size that sort separately; one more aggregate over
those pieces' summaries joins them up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailspark.session import scratch_path

#: At most this many texts can be hot, so the list of them is safe to broadcast.
MOST_HOT = 4096
PREFIX = 32


def exact_duplicates(docs: DataFrame, normalised: Column | None = None, doc_id: str = "doc_id",
                     text: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept,
    text_sha256``.

    Texts are equal when ``normalised`` (default: the text itself) is
    identical; null counts as empty. ``keep`` says whether the smallest or
    the largest id of a group stays. Of repeated rows with the id that stays,
    one is kept; a null id stays only if its group has no other. Other
    columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    best, pick = (F.max, "desc_nulls_last") if keep == "largest" else (F.min, "asc_nulls_last")
    rows = docs.select(F.col(doc_id).alias("doc_id"),
                       F.coalesce(F.col(text) if normalised is None else normalised, F.lit("")).alias("body"))
    rows = rows.withColumn("hash", F.xxhash64("body"))
    most = max(1000, docs.count() // MOST_HOT)  # rows of one text that may sort together
    hot = (rows.groupBy("hash").count().filter(F.col("count") > most)
           .select("hash", F.ceil(F.col("count") / most).alias("pieces")))
    dealt = (rows.join(F.broadcast(hot), "hash", "left")
             .withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.coalesce("pieces", F.lit(1))))
             .withColumn("prefix", F.substring("body", 1, PREFIX))
             .repartitionByRange("prefix", "hash", "piece"))
    group = Window.partitionBy("prefix", "hash", "piece", "body")
    ordered = group.orderBy(getattr(F.col("doc_id"), pick)())
    path = scratch_path(spark, "copies")
    (dealt.select("doc_id", "pieces", F.sha2("body", 256).alias("text_sha256"),
                  F.row_number().over(ordered).alias("place"), best("doc_id").over(group).alias("best"),
                  F.count("*").over(group).alias("copies")).write.parquet(path))
    found = spark.read.parquet(path)
    joined = (found.filter("pieces is not null and place = 1").groupBy("text_sha256")
              .agg(best("best").alias("all_best"), F.sum("copies").alias("all_copies")))
    keep_id = F.when(F.col("all_copies").isNull(), F.col("best")).otherwise(F.col("all_best"))
    return found.join(F.broadcast(joined), "text_sha256", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("all_copies", "copies").alias("group_size"),
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"), "text_sha256")
