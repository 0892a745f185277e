"""Jobs for places, trips and tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.operators import cleaning, density, places, routines, sharing, smoothing, trips
from trailspark.plans.dataset import Dataset, materialize
from trailspark.sources import storage


def stay_points(spark: SparkSession, root: str) -> DataFrame:
    """Places where a user stayed within 200 m for at least 20 minutes."""
    return places.stay_points(materialize(Dataset.at(spark, root)).trackpoints).drop("first_lat", "first_lon")


def _placed_stays(spark: SparkSession, root: str) -> DataFrame:
    """Stays with their places, found in uploaded trajectories and, apart from
    them, in the logs of all-day loggers whose user is known."""
    d = Dataset.at(spark, root)
    logs = d.landing.day_logs.join(d.landing.user_dirs, "user_dir", "left_semi").select(
        F.col("user_dir").alias("user_id"), F.lit("day_logs").alias("source_file"),
        F.col("fix_id").alias("line_no"), F.col("fix_time").alias("date_time"), "lat", "lon")
    return places.with_places(places.stay_points(materialize(d).trackpoints).unionByName(places.stay_points(logs)))


def place_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Frequently visited places merged from all users' stay points."""
    return places.place_clusters(_placed_stays(spark, root))


def place_flows(spark: SparkSession, root: str) -> DataFrame:
    """People's movements between frequently visited places."""
    return places.place_flows(_placed_stays(spark, root))


def simplify_trajectories(spark: SparkSession, root: str) -> DataFrame:
    """Each activity's path reduced to the points needed within 10 m."""
    return places.simplify_trajectories(materialize(Dataset.at(spark, root)).trackpoints)


def place_importance(spark: SparkSession, root: str) -> DataFrame:
    """Visited places ranked by how central they are in people's movements."""
    placed = _placed_stays(spark, root)
    return routines.place_importance(places.place_clusters(placed), places.place_flows(placed))


def frequent_routes(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of places that are followed on at least three user-days."""
    return routines.frequent_routes(_placed_stays(spark, root))


def adaptive_density(spark: SparkSession, root: str) -> DataFrame:
    """Points and users per cell, in cells of at most a thousand points."""
    return density.adaptive_density(materialize(Dataset.at(spark, root)).trackpoints)


def similar_trips(spark: SparkSession, root: str) -> DataFrame:
    """For every logged trip the one most like it within 500 metres."""
    land = Dataset.at(spark, root).landing
    return trips.similar_trips(trips.movement_trips(trips.logged_fixes(land.user_dirs, land.day_logs)))


def smoothed_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Clean trackpoints without GPS jitter."""
    checked = cleaning.check_trackpoints(materialize(Dataset.at(spark, root)).trackpoints)
    return smoothing.smoothed_tracks(checked.where(F.col("reason").isNull()))


def shareable_trackpoints(spark: SparkSession, root: str) -> DataFrame:
    """Points that can be given to others, stored as the table ``points``
    of the database ``shareable``. Who is who is in the table ``persons`` of the
    load's own database. Every run draws new names."""
    points = materialize(Dataset.at(spark, root)).trackpoints
    storage.write_table(sharing.random_names(points), "persons")
    shared = sharing.shareable_points(points, storage.read_table(spark, "persons"))
    # In order of the random names, so that the files' order tells nothing either.
    storage.write_table(shared.repartitionByRange("person", "date_time").sortWithinPartitions("person", "date_time"),
                        "points", "shareable")
    return storage.read_table(spark, "points", "shareable")
