"""The eleven fixed questions, answered in order over the stored tables.

``run_exercises`` loads the landing tables into the catalog (replacing any
earlier load), reads the stored users, activities and trackpoints back, and
answers each question with its operator. Answers stay distributed: every
result row becomes one output row ``task, question, row`` with the row as
JSON, so no answer is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.operators import activities as act
from trailspark.operators import movement, quality
from trailspark.plans.dataset import Dataset, load_dataset
from trailspark.sources import storage

QUESTIONS = (
    "Rows per table",
    "Average activities per user",
    "Top 20 users by activities",
    "Users who took a taxi",
    "Activities per mode",
    "Year with most activities, and is it also the year with most hours",
    "Kilometres user 112 walked in 2008",
    "Top 20 users by altitude gained on foot",
    "Activities with a recording gap, per user",
    "Users seen at the city-centre spot",
    "Most used mode per user",
)


def answers(users: DataFrame, activities: DataFrame, trackpoints: DataFrame) -> list[DataFrame]:
    """The eleven answers, in task order."""
    counts = (users.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("User").alias("table_name"), "row_count")
        .unionByName(activities.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("Activity").alias("table_name"), "row_count"))
        .unionByName(trackpoints.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("Trackpoint").alias("table_name"), "row_count")))
    return [
        counts,
        act.avg_activities_per_user(activities),
        act.top_users_by_activities(activities),
        act.users_by_mode(activities, "taxi"),
        act.mode_counts(activities),
        act.compare_top_years(activities),
        movement.distance_travelled(trackpoints, activities, "112", "walk", 2008),
        movement.top_altitude_gain(users, trackpoints, activities),
        quality.invalid_activity_counts(trackpoints),
        movement.users_near(trackpoints),
        act.top_mode_per_user(activities),
    ]


def run_exercises(spark: SparkSession, root: str) -> DataFrame:
    """Load, then answer the eleven questions: ``task, question, row``."""
    load_dataset(Dataset.at(spark, root))
    users, activities, trackpoints = storage.read_tables(spark)
    out = None
    for i, (question, df) in enumerate(zip(QUESTIONS, answers(users, activities, trackpoints)), 1):
        rows = df.select(F.lit(i).alias("task"), F.lit(question).alias("question"),
                         F.to_json(F.struct(*df.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out
