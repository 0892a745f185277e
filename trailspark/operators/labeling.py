"""Matching GPS points and time probes to activities.

``label_trackpoints`` is an interval join: a point gets the activity of its
user with ``start <= t < end``; when several match, the earliest start wins,
then the lowest line number. Spark has no range-join strategy, and joining
every point with every activity of its user is quadratic for users with
many labels. Instead each user's activities are first cut into disjoint
*pieces* (a piece is the part of an activity that no earlier-starting
activity covers). A point then falls in at most one piece, so the join is an
equi-join on ``(user_id, day)`` against the pieces exploded over the days
they touch, with the exact time test as a residual and no de-duplication.
Pieces are disjoint per user, so the exploded rows of a user are bounded by
its number of pieces plus the days it spans.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailspark.operators.sequence import apply_sorted_groups, fill_forward, running_aggregate
from trailspark.session import ship_with_tasks

ship_with_tasks(__name__)


def _minus_one_micro(c):
    """The instant just before ``c`` (for the last day a half-open range touches)."""
    return c - F.expr("INTERVAL 1 MICROSECOND")


def _activity_order():
    return [F.asc("start_date_time"), F.asc("line_no")]


def _earlier_max_end(activities: DataFrame) -> DataFrame:
    """Adds ``prev_end``: latest end among the user's activities ordered
    before this one by ``(start_date_time, line_no)``."""
    return running_aggregate(activities, ["user_id"], _activity_order(), F.col("end_date_time"),
                             "max", "prev_end", inclusive=False, time_col="start_date_time")


def activity_ranks(activities: DataFrame, out_col: str = "rank") -> DataFrame:
    """Adds the 0-based position of each activity in its user's
    ``(start_date_time, line_no)`` order."""
    ranked = running_aggregate(activities, ["user_id"], _activity_order(), F.lit(1).cast("long"),
                               "sum", out_col, time_col="start_date_time")
    return ranked.withColumn(out_col, (F.col(out_col) - 1).cast("int"))


def half_open_pieces(activities: DataFrame) -> DataFrame:
    """Disjoint pieces ``[piece_start, piece_end)`` of each user's activities,
    exploded by day: ``user_id, day, piece_start, piece_end, activity_id,
    activity_line_no``. Activities ending at or before their start never
    match and are left out."""
    acts = activities.where(F.col("start_date_time") < F.col("end_date_time"))
    acts = _earlier_max_end(acts.select(
        "user_id", "id", "line_no", "start_date_time", "end_date_time"))
    piece_start = F.greatest("start_date_time", F.coalesce("prev_end", "start_date_time"))
    pieces = (acts.withColumn("piece_start", piece_start)
              .where(F.col("piece_start") < F.col("end_date_time")))
    days = F.sequence(F.to_date("piece_start"),
                      F.to_date(_minus_one_micro(F.col("end_date_time"))))
    return pieces.select(
        "user_id", F.explode(days).alias("day"), "piece_start",
        F.col("end_date_time").alias("piece_end"),
        F.col("id").alias("activity_id"), F.col("line_no").alias("activity_line_no"))


def label_trackpoints(points: DataFrame, activities: DataFrame) -> DataFrame:
    """Left interval join: ``points`` plus ``activity_id`` and
    ``activity_line_no`` (NULL when no activity of the user covers the
    point). One output row per input point."""
    pieces = half_open_pieces(activities)
    p = points.withColumn("_day", F.to_date("date_time"))
    cond = ((p["user_id"] == pieces["user_id"]) & (p["_day"] == pieces["day"])
            & (pieces["piece_start"] <= p["date_time"])
            & (p["date_time"] < pieces["piece_end"]))
    joined = p.join(pieces, cond, "left")
    return joined.select(p["*"], pieces["activity_id"], pieces["activity_line_no"]).drop("_day")


# ---------------------------------------------------------------- probes

def _closed_pieces(activities: DataFrame, keys: list[str]) -> DataFrame:
    """Closed intervals ``[start, end]`` cut into pieces that are disjoint
    within ``keys``: of each activity, the part after the ends of all that come
    before it in the order of start, user and line. A piece begins at ``since``,
    that moment itself included if ``turn`` is 0 and not if it is 2."""
    acts = activities.where(F.col("start_date_time") <= F.col("end_date_time"))
    acts = running_aggregate(
        acts, keys, [F.asc("start_date_time"), F.asc("user_id"), F.asc("line_no")],
        F.col("end_date_time"), "max", "prev_end", inclusive=False, time_col="start_date_time")
    acts = acts.where(F.col("prev_end").isNull() | (F.col("prev_end") < F.col("end_date_time")))
    late = F.coalesce(F.col("prev_end") >= F.col("start_date_time"), F.lit(False))
    return acts.select(*keys, F.when(late, F.col("prev_end")).otherwise(F.col("start_date_time")).alias("since"),
                       F.when(late, 2).otherwise(0).alias("turn"), "end_date_time",
                       F.struct("user_id", "line_no", "transportation_mode").alias("activity"))


def _in_pieces(probes: DataFrame, activities: DataFrame, keys: list[str]) -> DataFrame:
    """Probes with the activity of the last piece begun before them, if it has
    not ended. Pieces and probes stand in one time line, so an activity costs
    one row however long it lasts."""
    pieces = _closed_pieces(activities, keys)
    marks = pieces.select(*keys, F.col("since").alias("date_time"), "turn",
                          F.struct("since", "turn", "end_date_time", "activity").alias("piece"))
    asked = probes.select(*keys, F.col("probe_time").alias("date_time"), F.lit(1).alias("turn"), "probe_id")
    line = fill_forward(marks.unionByName(asked, allowMissingColumns=True), keys,
                        [F.asc("date_time"), F.asc("turn")], "piece", "begun")
    return line.where((F.col("turn") == 1) & (F.col("date_time") <= F.col("begun.end_date_time"))).select(
        "probe_id", F.col("begun.activity.user_id").alias("activity_user_id"),
        F.col("begun.activity.line_no").alias("activity_line_no"), "begun.activity.transportation_mode")


def activity_at(probes: DataFrame, activities: DataFrame, match_user: bool = True) -> DataFrame:
    """For each probe ``(probe_id, user_dir, probe_time)`` the activity with
    ``start <= probe_time <= end`` of that user (any user when ``user_dir``
    is NULL, or for every probe when ``match_user`` is False) with the
    earliest start, then lowest user id, then lowest line.

    Returns ``probe_id, activity_user_id, activity_line_no,
    transportation_mode``, NULLs when nothing matches. Activities are cut into
    disjoint pieces, per user and over all users, so a probe has at most one
    candidate and no ranking is needed.
    """
    user = F.col("user_dir") if match_user else F.lit(None).cast("string")
    asked = probes.select("probe_id", user.alias("user_id"), "probe_time")
    found = _in_pieces(asked.where(F.col("user_id").isNotNull()), activities, ["user_id"]).unionByName(
        _in_pieces(asked.where(F.col("user_id").isNull()), activities, []))
    return probes.select("probe_id").join(found, "probe_id", "left")


# ------------------------------------------------------ catch-up cursor

_CATCHUP_POINT_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("activity_line_no", T.LongType()),
])


def _catchup_file(rows: pd.DataFrame) -> pd.DataFrame:
    """Run the per-file cursor over one file: activity rows (``kind`` 0, in
    rank order) followed by point rows (``kind`` 1, in line order)."""
    acts = rows[rows["kind"] == 0]
    points = rows[rows["kind"] == 1]
    t = points["date_time"].to_numpy(dtype="datetime64[us]").astype("int64")
    k = len(acts)
    starts = acts["start_date_time"].to_numpy(dtype="datetime64[us]").astype("int64")
    ends = acts["end_date_time"].to_numpy(dtype="datetime64[us]").astype("int64")
    lines = acts["act_line"].to_numpy(dtype="int64")
    n = len(t)
    label = np.full(n, -1, dtype="int64")
    if k and n:
        if np.all(t[1:] >= t[:-1]):
            # In time order the cursor is c(i) = min(c(i-1) + 1, e(i)), with
            # e(i) the number of activities finished (running max of
            # start/end) at t(i); that recurrence has a closed form.
            finish = np.maximum.accumulate(np.maximum(starts, ends))
            e = np.searchsorted(finish, t, side="right")
            i = np.arange(1, n + 1)
            c = i + np.minimum(0, np.minimum.accumulate(e - i))
            ok = c < k
            ok[ok] = starts[c[ok]] <= t[ok]
            label[ok] = lines[c[ok]]
        else:
            c = 0
            for idx in range(n):
                ti = t[idx]
                if c >= k or starts[c] > ti:
                    continue
                if ends[c] > ti:
                    label[idx] = lines[c]
                    continue
                c += 1
                if c < k and starts[c] <= ti:
                    label[idx] = lines[c]
    out = points[["source_file", "line_no", "user_id", "date_time"]].copy()
    out["line_no"] = out["line_no"].astype("int32")
    out["activity_line_no"] = pd.array(np.where(label >= 0, label, 0), dtype="Int64")
    out.loc[label < 0, "activity_line_no"] = pd.NA
    return out


def label_trackpoints_catchup(points: DataFrame, activities: DataFrame) -> DataFrame:
    """As-written labelling: within each file, in line order, a cursor over
    the user's activities (sorted by start, then line) advances at most one
    activity per point and labels without checking the end after advancing.

    Work is grouped by file. The cursor cannot pass more activities than the
    file has points, so each file needs only its user's first ``n + 1``
    activities; they are attached with an equi-join on ``(user_id, rank)``
    and streamed ahead of the file's points through one sorted pass. A file
    holds at most a few thousand points (larger files are skipped at load),
    so every group is small.

    The ranks that files ask for can be as many as there are points, made from
    one small row per file. The join is therefore always a sorted one: sized by
    the files, these rows would seem fit to be sent to every task.
    """
    pts = points.select("source_file", "line_no", "user_id", "date_time")
    ranked = activity_ranks(activities.select(
        "user_id", "line_no", "start_date_time", "end_date_time")).withColumnRenamed(
        "line_no", "act_line")
    files = pts.groupBy("source_file", "user_id").agg(F.count(F.lit(1)).alias("n"))
    known = activities.groupBy("user_id").agg(F.count(F.lit(1)).alias("k"))
    slots = files.join(known, "user_id").select(
        "source_file", "user_id",
        F.explode(F.sequence(F.lit(0), F.least(F.col("n"), F.col("k") - 1).cast("int"))).alias("rank"))
    attached = slots.hint("merge").join(ranked, ["user_id", "rank"], "inner").select(
        "source_file", F.lit(0).alias("kind"), F.col("rank").alias("pos"), "user_id",
        F.lit(None).cast("timestamp_ntz").alias("date_time"), "act_line",
        "start_date_time", "end_date_time")
    point_rows = pts.select(
        "source_file", F.lit(1).alias("kind"), F.col("line_no").cast("long").alias("pos"),
        "user_id", "date_time", F.lit(None).cast("long").alias("act_line"),
        F.lit(None).cast("timestamp_ntz").alias("start_date_time"),
        F.lit(None).cast("timestamp_ntz").alias("end_date_time"))
    rows = attached.unionByName(point_rows).withColumn("line_no", F.col("pos"))
    return apply_sorted_groups(rows, ["source_file"], ["kind", "pos"], _catchup_file,
                               _CATCHUP_POINT_SCHEMA)
