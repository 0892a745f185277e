"""Questions about the activities table alone.

``A`` is an activities DataFrame ``id, user_id, transportation_mode,
start_date_time, end_date_time, line_no``; ``U`` a users DataFrame ``id,
has_labels``. Modes compare and group ignoring case. Rankings break ties by
ascending key so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailspark.functions.timecalc import seconds_between, whole_hours_between
from trailspark.operators.sequence import running_aggregate


def _mode() -> F.Column:
    return F.lower(F.col("transportation_mode"))


def _ranked(df: DataFrame, order: list, n: int | None) -> DataFrame:
    """First ``n`` rows of ``df`` in ``order`` with a 1-based ``rank``.
    The limit runs as a top-k; ranking then touches at most ``n`` rows."""
    top = df.orderBy(*order)
    if n is not None:
        top = top.limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def labeled_users(users: DataFrame) -> DataFrame:
    """Users flagged as having labels, whatever their activities."""
    return users.where(F.col("has_labels")).select("id", "has_labels")


def user_activities(activities: DataFrame, user_id: str = "000") -> DataFrame:
    """One user's activities in start order with a 1-based ``position``."""
    mine = activities.where(F.col("user_id") == user_id)
    mine = running_aggregate(mine, ["user_id"], [F.asc("start_date_time"), F.asc("line_no")],
                             F.lit(1).cast("long"), "sum", "position", time_col="start_date_time")
    return mine.select(
        F.col("position").cast("int").alias("position"), "id", "user_id",
        "transportation_mode", "start_date_time", "end_date_time", "line_no")


def activity_counts(activities: DataFrame) -> DataFrame:
    """Activities per user; users without activities are absent."""
    return activities.groupBy("user_id").agg(F.count(F.lit(1)).alias("activity_count"))


def avg_activities_per_user(activities: DataFrame) -> DataFrame:
    """Mean activities per user that has any; NULL on empty input."""
    return activity_counts(activities).agg(
        F.avg("activity_count").cast("double").alias("avg_activities"))


def top_users_by_activities(activities: DataFrame, n: int | None = 20) -> DataFrame:
    """The ``n`` users with most activities (all when ``n`` is None)."""
    counts = activity_counts(activities)
    out = _ranked(counts, [F.desc("activity_count"), F.asc("user_id")], n)
    return out.select("rank", "user_id", "activity_count")


def users_by_mode(activities: DataFrame, mode: str = "taxi") -> DataFrame:
    """Distinct users with an activity of ``mode``, ignoring case."""
    return (activities.where(_mode() == mode.lower())
            .select("user_id").distinct())


def mode_counts(activities: DataFrame) -> DataFrame:
    """Activities per lower-cased mode."""
    return activities.groupBy(_mode().alias("transportation_mode")).agg(
        F.count(F.lit(1)).alias("activity_count"))


def user_mode_counts(activities: DataFrame) -> DataFrame:
    """Activities per user and lower-cased mode."""
    return activities.groupBy("user_id", _mode().alias("transportation_mode")).agg(
        F.count(F.lit(1)).alias("activity_count"))


def top_mode_per_user(activities: DataFrame) -> DataFrame:
    """Each user's most frequent mode, ties to the alphabetically first.
    Picked with an aggregate (min of ``(-count, mode)``), not a window."""
    best = user_mode_counts(activities).groupBy("user_id").agg(
        F.min(F.struct((-F.col("activity_count")).alias("neg"),
                       F.col("transportation_mode").alias("mode"))).alias("b"))
    return best.select("user_id", F.col("b.mode").alias("transportation_mode"),
                       (-F.col("b.neg")).alias("activity_count"))


def _hours() -> F.Column:
    return whole_hours_between(F.col("start_date_time"), F.col("end_date_time"))


def activities_per_year(activities: DataFrame) -> DataFrame:
    """Activities per calendar year of their start."""
    return activities.groupBy(F.year("start_date_time").alias("year")).agg(
        F.count(F.lit(1)).alias("activity_count"))


def hours_per_year(activities: DataFrame) -> DataFrame:
    """Whole hours per activity, truncated toward zero, summed per start year."""
    return activities.groupBy(F.year("start_date_time").alias("year")).agg(
        F.sum(_hours()).cast("long").alias("hours"))


def year_mode_hours(activities: DataFrame) -> DataFrame:
    """Activity counts and whole hours per start year and lower-cased mode."""
    return activities.groupBy(F.year("start_date_time").alias("year"),
                              _mode().alias("transportation_mode")).agg(
        F.count(F.lit(1)).alias("activity_count"),
        F.sum(_hours()).cast("long").alias("hours"))


def hourly_mode_starts(activities: DataFrame) -> DataFrame:
    """Activities per lower-cased mode and hour of day of their start."""
    return activities.groupBy(_mode().alias("transportation_mode"),
                              F.hour("start_date_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("activity_count"))


def _year_stats(activities: DataFrame) -> DataFrame:
    return activities.groupBy(F.year("start_date_time").alias("year")).agg(
        F.count(F.lit(1)).alias("activity_count"), F.sum(_hours()).cast("long").alias("hours"))


def year_with_most_activities(activities: DataFrame) -> DataFrame:
    """The start year with most activities, earliest on ties; no row when empty."""
    return activities_per_year(activities).orderBy(
        F.desc("activity_count"), F.asc("year")).limit(1)


def year_with_most_hours(activities: DataFrame) -> DataFrame:
    """The start year with most whole hours, earliest on ties; no row when empty."""
    return hours_per_year(activities).orderBy(F.desc("hours"), F.asc("year")).limit(1)


def compare_top_years(activities: DataFrame) -> DataFrame:
    """Whether the year with most activities is also the year with most hours.
    Both winners come out of one aggregate over the per-year table."""
    years = _year_stats(activities)
    best = years.agg(
        F.max(F.struct(F.col("activity_count"), (-F.col("year")).alias("ny"))).alias("a"),
        F.max(F.struct(F.col("hours"), (-F.col("year")).alias("ny"))).alias("h"))
    out = best.select(
        (-F.col("a.ny")).cast("int").alias("activities_year"),
        F.col("a.activity_count").alias("activity_count"),
        (-F.col("h.ny")).cast("int").alias("hours_year"),
        F.col("h.hours").alias("hours"))
    return out.where(F.col("activities_year").isNotNull()).withColumn(
        "same_year", F.col("activities_year") == F.col("hours_year"))


def inverted_labels(activities: DataFrame) -> DataFrame:
    """Activities whose end is not after their start."""
    return activities.where(F.col("end_date_time") <= F.col("start_date_time")).select(
        "user_id", "line_no", "transportation_mode", "start_date_time", "end_date_time")


def overlapping_labels(activities: DataFrame) -> DataFrame:
    """Pairs of one user's proper activities whose intervals overlap.

    Output-sensitive: activities are numbered per user in ``(start, line)``
    order. An activity ``a`` overlaps exactly the later-numbered activities
    that start before ``a`` ends, which form a contiguous run of numbers
    ``pos(a)+1 .. starts_before(a.end)``. The run is computed with a running
    count over starts and ends, exploded, and matched to the partner by an
    equi-join on ``(user_id, pos)``. Only overlapping pairs are produced.
    """
    acts = activities.where(F.col("start_date_time") < F.col("end_date_time")).select(
        "user_id", "line_no", "start_date_time", "end_date_time")
    acts = running_aggregate(acts, ["user_id"], [F.asc("start_date_time"), F.asc("line_no")],
                             F.lit(1).cast("long"), "sum", "pos", time_col="start_date_time")
    acts = acts.withColumn("pos", F.col("pos").cast("int"))
    # Starts strictly before each end: sort ends ahead of starts at equal times.
    events = (acts.select("user_id", F.col("start_date_time").alias("t"), F.lit(1).alias("kind"),
                          F.lit(None).cast("int").alias("pos"))
              .unionByName(acts.select("user_id", F.col("end_date_time").alias("t"),
                                       F.lit(0).alias("kind"), "pos")))
    ends = running_aggregate(events, ["user_id"], [F.asc("t"), F.asc("kind")],
                             F.col("kind").cast("long"), "sum", "started", time_col="t")
    ends = ends.where(F.col("kind") == 0).select("user_id", "pos", "started")
    runs = acts.join(ends, ["user_id", "pos"])
    partners = F.when(F.col("started") > F.col("pos"),
                      F.sequence(F.col("pos") + 1, F.col("started").cast("int")))
    pairs = runs.select("user_id", F.col("line_no").alias("la"),
                        F.col("start_date_time").alias("sa"), F.col("end_date_time").alias("ea"),
                        F.explode(partners).alias("pb"))
    other = acts.select("user_id", F.col("pos").alias("pb"), F.col("line_no").alias("lb"),
                        F.col("start_date_time").alias("sb"), F.col("end_date_time").alias("eb"))
    both = pairs.join(other, ["user_id", "pb"])
    overlap = seconds_between(F.greatest("sa", "sb"), F.least("ea", "eb"))
    return both.select(
        "user_id", F.least("la", "lb").alias("line_no_a"), F.greatest("la", "lb").alias("line_no_b"),
        overlap.alias("overlap_seconds"))
