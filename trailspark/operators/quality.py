"""Data-quality and summary questions over users, activities and trackpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.functions.geo import haversine_km
from trailspark.functions.timecalc import whole_minutes_between
from trailspark.operators.movement import POINT_ORDER, labelled
from trailspark.operators.sequence import with_previous

GAP_COLUMNS = ["user_id", "source_file", "line_no", "activity_line_no", "date_time",
               "prev_date_time", "gap_minutes"]


def time_gaps(trackpoints: DataFrame, min_gap_minutes: int = 5) -> DataFrame:
    """Consecutive points of one activity at least ``min_gap_minutes`` whole
    minutes apart (truncated toward zero). Unlabelled points never qualify and
    other users never hide a gap."""
    pts = labelled(trackpoints).select("user_id", "source_file", "line_no",
                                       "activity_line_no", "date_time")
    pts = with_previous(pts, ["user_id", "activity_line_no"], POINT_ORDER, ["date_time"])
    gap = whole_minutes_between(F.col("prev1_date_time"), F.col("date_time"))
    out = pts.withColumn("gap_minutes", gap.cast("int")).withColumnRenamed(
        "prev1_date_time", "prev_date_time")
    return out.where(F.col("gap_minutes") >= int(min_gap_minutes)).select(*GAP_COLUMNS)


def time_gaps_timeline(trackpoints: DataFrame, min_gap_minutes: int = 5) -> DataFrame:
    """As-written gap detection: the predecessor is the previous point of one
    order over all users' points (time, unlabelled first, user, activity,
    file, line); it must be in the same activity and the absolute whole-minute
    difference must exceed ``min_gap_minutes - 1``."""
    pts = trackpoints.select("user_id", "source_file", "line_no", "activity_id",
                             "activity_line_no", "date_time",
                             F.col("activity_id").isNotNull().alias("_labelled"))
    order = ["date_time", "_labelled", "user_id", "activity_line_no", "source_file", "line_no"]
    pts = with_previous(pts, [], order, ["activity_id", "date_time"])
    diff = F.abs(whole_minutes_between(F.col("prev1_date_time"), F.col("date_time")))
    out = pts.where(F.col("activity_id").isNotNull()
                    & (F.col("prev1_activity_id") == F.col("activity_id")))
    out = out.withColumn("gap_minutes", diff.cast("int")).withColumnRenamed(
        "prev1_date_time", "prev_date_time")
    return out.where(F.col("gap_minutes") > int(min_gap_minutes) - 1).select(*GAP_COLUMNS)


def _gaps(trackpoints: DataFrame, scope: str, min_gap_minutes: int) -> DataFrame:
    if scope == "activity":
        return time_gaps(trackpoints, min_gap_minutes)
    if scope == "timeline":
        return time_gaps_timeline(trackpoints, min_gap_minutes)
    raise ValueError(f"scope must be 'activity' or 'timeline', not {scope!r}")


def invalid_activity_counts(trackpoints: DataFrame, min_gap_minutes: int = 5,
                            scope: str = "activity") -> DataFrame:
    """Per user, activities with at least one recording gap."""
    acts = _gaps(trackpoints, scope, min_gap_minutes).select(
        "user_id", "activity_line_no").distinct()
    return acts.groupBy("user_id").agg(F.count(F.lit(1)).alias("invalid_count"))


def users_with_gaps(trackpoints: DataFrame, min_gap_minutes: int = 5,
                    scope: str = "activity") -> DataFrame:
    """Users having at least one activity with a recording gap."""
    return _gaps(trackpoints, scope, min_gap_minutes).select("user_id").distinct()


def next_points(trackpoints: DataFrame) -> DataFrame:
    """Each labelled point with the next point of its activity and the whole
    minutes to it (NULL at an activity's last point)."""
    pts = labelled(trackpoints).select("user_id", "source_file", "line_no",
                                       "activity_line_no", "date_time")
    pts = with_previous(pts, ["user_id", "activity_line_no"], POINT_ORDER,
                        ["date_time"], descending=True)
    minutes = whole_minutes_between(F.col("date_time"), F.col("prev1_date_time"))
    return pts.select("user_id", "source_file", "line_no", "activity_line_no", "date_time",
                      F.col("prev1_date_time").alias("next_date_time"),
                      minutes.cast("int").alias("minutes_to_next"))


def labeled_trackpoints(trackpoints: DataFrame) -> DataFrame:
    """The points that fall in an activity."""
    return labelled(trackpoints).select("user_id", "source_file", "line_no", "date_time",
                                        "activity_line_no")


def label_coverage(trackpoints: DataFrame) -> DataFrame:
    """Share of each user's points that carry an activity."""
    out = trackpoints.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("points"), F.count("activity_id").alias("labelled_points"))
    return out.withColumn("labelled_share",
                          F.col("labelled_points").cast("double") / F.col("points"))


def empty_labels(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Activities no point is labelled with."""
    used = labelled(trackpoints).select(
        "user_id", F.col("activity_line_no").alias("line_no")).distinct()
    out = activities.join(used, ["user_id", "line_no"], "left_anti")
    return out.select("user_id", "line_no", "transportation_mode", "start_date_time",
                      "end_date_time",
                      (F.col("end_date_time") <= F.col("start_date_time")).alias("inverted"))


def duplicate_points(trackpoints: DataFrame) -> DataFrame:
    """Groups of a user's points with equal time, position and altitude."""
    out = trackpoints.groupBy("user_id", "date_time", "lat", "lon", "altitude").agg(
        F.count(F.lit(1)).alias("copies"))
    return out.where(F.col("copies") >= 2)


def daily_user_summary(trackpoints: DataFrame) -> DataFrame:
    """Per user and calendar day: points, labelled points, first and last
    time and distinct activities seen. Activities are counted from a
    per-(user, day, activity) pre-aggregate rather than a distinct count."""
    per_act = trackpoints.groupBy(
        "user_id", F.to_date("date_time").alias("day"), "activity_line_no").agg(
        F.count(F.lit(1)).alias("n"), F.count("activity_id").alias("nl"),
        F.min("date_time").alias("lo"), F.max("date_time").alias("hi"))
    return per_act.groupBy("user_id", "day").agg(
        F.sum("n").alias("points"), F.sum("nl").alias("labelled_points"),
        F.min("lo").alias("first_time"), F.max("hi").alias("last_time"),
        F.count("activity_line_no").alias("activities"))


def user_activity_span(users: DataFrame, trackpoints: DataFrame,
                       activities: DataFrame) -> DataFrame:
    """Per user (all of them): points, first and last time, active days and
    activities."""
    per_day = trackpoints.groupBy("user_id", F.to_date("date_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("date_time").alias("lo"),
        F.max("date_time").alias("hi"))
    per_user = per_day.groupBy("user_id").agg(
        F.sum("n").alias("points"), F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"), F.count(F.lit(1)).alias("active_days"))
    acts = activities.groupBy("user_id").agg(F.count(F.lit(1)).alias("activities"))
    out = (users.select(F.col("id").alias("user_id"))
           .join(per_user, "user_id", "left").join(acts, "user_id", "left"))
    return out.select("user_id", F.coalesce("points", F.lit(0)).cast("long").alias("points"),
                      "first_seen", "last_seen",
                      F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
                      F.coalesce("activities", F.lit(0)).cast("long").alias("activities"))


def activity_stats(activities: DataFrame, trackpoints: DataFrame,
                   min_gap_minutes: int = 5) -> DataFrame:
    """Per activity: points, first and last point, kilometres, climb (known
    altitudes only, within the activity) and recording gaps."""
    keys = ["user_id", "activity_line_no"]
    pts = with_previous(labelled(trackpoints).select(*keys, *POINT_ORDER, "lat", "lon"),
                        keys, POINT_ORDER, ["date_time", "lat", "lon"])
    km = haversine_km(F.col("prev1_lat"), F.col("prev1_lon"), F.col("lat"), F.col("lon"))
    gap = whole_minutes_between(F.col("prev1_date_time"), F.col("date_time"))
    seg = pts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("point_count"), F.min("date_time").alias("first_point"),
        F.max("date_time").alias("last_point"), F.coalesce(F.sum(km), F.lit(0.0)).alias("distance_km"),
        F.count_if(gap >= int(min_gap_minutes)).alias("gap_count"))
    alt = labelled(trackpoints).where(F.col("altitude") != -777).select(
        "user_id", "activity_line_no", "source_file", "line_no", "date_time", "altitude")
    alt = with_previous(alt, keys, POINT_ORDER, ["altitude"])
    climb = alt.groupBy(*keys).agg(F.sum(F.greatest(
        F.col("altitude") - F.col("prev1_altitude"), F.lit(0))).alias("altitude_gain"))
    acts = activities.select("user_id", F.col("line_no").alias("activity_line_no"),
                             F.lower("transportation_mode").alias("transportation_mode"),
                             "start_date_time", "end_date_time")
    out = acts.join(seg, keys, "left").join(climb, keys, "left")
    return out.select(
        "user_id", F.col("activity_line_no").alias("line_no"), "transportation_mode",
        "start_date_time", "end_date_time",
        F.coalesce("point_count", F.lit(0)).cast("long").alias("point_count"),
        "first_point", "last_point",
        F.coalesce("distance_km", F.lit(0.0)).alias("distance_km"),
        F.coalesce("altitude_gain", F.lit(0)).cast("long").alias("altitude_gain"),
        F.coalesce("gap_count", F.lit(0)).cast("long").alias("gap_count"))


# ------------------------------------------------------------- integrity

INTEGRITY_RULES = [
    "users.id null or repeated",
    "activities.id null or repeated",
    "trackpoints.id null or repeated",
    "activities.user_id not in users",
    "trackpoints.user_id not in users",
    "trackpoints.activity_id not in activities",
    "string over 30 characters",
]


def _null_or_repeated(df: DataFrame, col: str, rule: str) -> DataFrame:
    per_key = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(F.col(col).isNull() | (F.col("n") > 1), F.col("n")).otherwise(F.lit(0))
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("violations")) \
        .select(F.lit(rule).alias("rule"), "violations")


def _orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, rule: str) -> DataFrame:
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    orphans = child.select(fk).where(F.col(fk).isNotNull()).join(
        keys, F.col(fk) == F.col("_pk"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(rule).alias("rule"), "violations")


def check_integrity(users: DataFrame, activities: DataFrame,
                    trackpoints: DataFrame, max_len: int = 30) -> DataFrame:
    """Violations of the stored tables' key and length rules, one row per
    rule (0 when clean). NULL foreign keys are allowed; for repeated keys
    every row of the key counts."""
    def too_long(c):
        return F.coalesce(F.length(c) > max_len, F.lit(False))

    long_rows = (users.where(too_long(F.col("id"))).select(F.lit(1).alias("x"))
                 .unionByName(activities.where(too_long(F.col("user_id"))
                                               | too_long(F.col("transportation_mode")))
                              .select(F.lit(1).alias("x")))
                 .unionByName(trackpoints.where(too_long(F.col("user_id")))
                              .select(F.lit(1).alias("x"))))
    parts = [
        _null_or_repeated(users, "id", INTEGRITY_RULES[0]),
        _null_or_repeated(activities, "id", INTEGRITY_RULES[1]),
        _null_or_repeated(trackpoints, "id", INTEGRITY_RULES[2]),
        _orphans(activities, "user_id", users, "id", INTEGRITY_RULES[3]),
        _orphans(trackpoints, "user_id", users, "id", INTEGRITY_RULES[4]),
        _orphans(trackpoints, "activity_id", activities, "id", INTEGRITY_RULES[5]),
        long_rows.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(INTEGRITY_RULES[6]).alias("rule"), "violations"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
