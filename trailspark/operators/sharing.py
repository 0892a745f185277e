"""A copy of the trackpoints that can be given to others.

Who someone is shows in where their trips begin and end and in places that
hardly anyone else passes. Both are left out, and users go by names that were
drawn at random.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.functions.geo import grid_cell, haversine_km
from trailspark.operators.movement import POINT_ORDER, split_trips
from trailspark.session import scratch_path


def random_names(trackpoints: DataFrame) -> DataFrame:
    """``user_id, person``: a random name for every user. Nothing leads from
    one to the other but this table, so store it once and keep it apart."""
    return trackpoints.select("user_id").distinct().withColumn("person", F.uuid())


def trim_trips(trackpoints: DataFrame, trim_m: float = 200.0) -> DataFrame:
    """``user_id, date_time, lat, lon`` of points further than ``trim_m`` from
    both the first and the last point of their own trip."""
    points = split_trips(trackpoints.select("user_id", *POINT_ORDER, "lat", "lon"))
    place = F.struct(*POINT_ORDER, "lat", "lon")
    ends = points.groupBy("user_id", "_trip").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    far = [haversine_km(F.col("lat"), F.col("lon"), F.col(f"{end}.lat"), F.col(f"{end}.lon")) * 1000 > trim_m
           for end in ("first", "last")]
    return points.join(ends, ["user_id", "_trip"]).where(far[0] & far[1]).select("user_id", "date_time", "lat", "lon")


def shareable_points(trackpoints: DataFrame, names: DataFrame, trim_m: float = 200.0,
                     min_users: int = 5) -> DataFrame:
    """``person, date_time, lat, lon`` of trimmed trips, in cells of a hundredth
    of a degree where points of at least ``min_users`` users are left after
    trimming. ``names`` is a stored table like :func:`random_names`."""
    spark = trackpoints.sparkSession
    path = scratch_path(spark, "trimmed")
    trim_trips(trackpoints, trim_m).withColumn("row", grid_cell(F.col("lat"))).withColumn(
        "col", grid_cell(F.col("lon"))).write.parquet(path)
    trimmed = spark.read.parquet(path)
    shared = trimmed.select("row", "col", "user_id").distinct().groupBy("row", "col").count().where(
        F.col("count") >= min_users)
    return trimmed.join(shared, ["row", "col"], "left_semi").join(names, "user_id").select(
        "person", "date_time", "lat", "lon")
