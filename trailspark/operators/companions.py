"""Who travelled together: users seen at the same places at the same times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailspark.functions.geo import grid_cell
from trailspark.functions.timecalc import epoch_seconds
from trailspark.session import scratch_path

SLOT_SECONDS = 300
CELLS_PER_DEGREE = 500


def _slot_start(slot: Column) -> Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=slot * SLOT_SECONDS)


def travel_companions(positions: DataFrame, min_slots: int = 6, min_cells: int = 5) -> DataFrame:
    """Pairs of users who met in at least ``min_slots`` five-minute slots and
    ``min_cells`` grid cells on one day.

    ``positions`` holds ``user_id, date_time, lat, lon``. Two users meet in a
    slot and cell when both have a position there. Returns ``user_a, user_b``
    (in string order), ``day, slots, cells, first_slot, last_slot``.

    Crowded cells (a station, a campus) never produce pairs by themselves:
    a pair shares ``min_cells`` cells, so it also meets outside the
    ``min_cells - 1`` most crowded cells of either user's day. Only meetings
    there propose a pair; all of its meetings are counted afterwards.
    """
    spark = positions.sparkSession
    path = scratch_path(spark, "presence")
    positions.select(
        "user_id", F.to_date("date_time").alias("day"),
        F.floor(epoch_seconds(F.col("date_time")) / SLOT_SECONDS).alias("slot"),
        grid_cell(F.col("lat"), CELLS_PER_DEGREE).alias("cy"),
        grid_cell(F.col("lon"), CELLS_PER_DEGREE).alias("cx")).distinct().write.parquet(path)
    seen = spark.read.parquet(path)

    crowds = seen.groupBy("day", "cy", "cx").agg(
        F.count(F.lit(1)).alias("crowd"), F.min("user_id").alias("one"), F.max("user_id").alias("other"))
    visits = seen.select("user_id", "day", "cy", "cx").distinct().join(
        crowds.where("one != other").drop("one", "other"), ["day", "cy", "cx"])
    order = Window.partitionBy("user_id", "day").orderBy(F.desc("crowd"), "cy", "cx")
    quiet = visits.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") >= min_cells).select("user_id", "day", "cy", "cx")
    proposing = seen.join(quiet, ["user_id", "day", "cy", "cx"])
    meet = ["day", "slot", "cy", "cx"]
    pairs = proposing.withColumnRenamed("user_id", "user_a").join(
        proposing.withColumnRenamed("user_id", "user_b"), meet).where("user_a < user_b") \
        .select("user_a", "user_b", "day").distinct()

    meetings = pairs.join(seen.withColumnRenamed("user_id", "user_a"), ["user_a", "day"]).join(
        seen.withColumnRenamed("user_id", "user_b"), ["user_b", *meet])
    return meetings.groupBy("user_a", "user_b", "day").agg(
        F.countDistinct("slot").alias("slots"), F.countDistinct("cy", "cx").alias("cells"),
        F.min("slot").alias("first"), F.max("slot").alias("last")).where(
        (F.col("slots") >= min_slots) & (F.col("cells") >= min_cells)).select(
        "user_a", "user_b", "day", "slots", "cells",
        _slot_start(F.col("first")).alias("first_slot"), _slot_start(F.col("last")).alias("last_slot"))
