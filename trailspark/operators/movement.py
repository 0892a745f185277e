"""Movement questions over labelled trackpoints.

``T`` is a trackpoints DataFrame as the load produces it (``user_id,
source_file, line_no, date_time, lat, lon, altitude, activity_id,
activity_line_no, ...``); ``A`` the activities; an activity is identified by
``(user_id, activity_line_no)``. Each user's points are ordered by
``date_time, source_file, line_no``. Predecessors come from
:func:`trailspark.operators.sequence.with_previous`, which never sends a
whole user to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailspark.functions.geo import grid_cell, haversine_km, in_box
from trailspark.functions.timecalc import seconds_between
from trailspark.operators.activities import _ranked
from trailspark.operators.sequence import with_previous, with_runs

# Order of a user's points: time, then file and line for equal times.
POINT_ORDER = ("date_time", "source_file", "line_no")


def point_order(descending: bool = False) -> list[Column]:
    return [F.desc(c) if descending else F.asc(c) for c in POINT_ORDER]


def labelled(trackpoints: DataFrame) -> DataFrame:
    return trackpoints.where(F.col("activity_id").isNotNull())


def _activity_modes(activities: DataFrame) -> DataFrame:
    """``user_id, activity_line_no, mode, start_date_time`` of every activity."""
    return activities.select(
        "user_id", F.col("line_no").alias("activity_line_no"),
        F.lower("transportation_mode").alias("mode"), "start_date_time")


def with_activity(points: DataFrame, activities: DataFrame) -> DataFrame:
    """Attach the lower-cased mode and start of each point's activity."""
    return points.join(_activity_modes(activities), ["user_id", "activity_line_no"], "inner")


# ------------------------------------------------------------ distances

def segments(trackpoints: DataFrame) -> DataFrame:
    """Labelled points with ``prev_date_time`` and ``segment_km`` from the
    user's previous labelled point when it lies in the same activity."""
    pts = labelled(trackpoints).select(
        "user_id", "source_file", "line_no", "activity_id", "activity_line_no",
        "date_time", "lat", "lon")
    pts = with_previous(pts, ["user_id"], POINT_ORDER,
                        ["lat", "lon", "activity_id", "date_time"])
    same = F.col("prev1_activity_id") == F.col("activity_id")
    km = haversine_km(F.col("prev1_lat"), F.col("prev1_lon"), F.col("lat"), F.col("lon"))
    return pts.select(
        "source_file", "line_no", "user_id", "activity_line_no", "activity_id", "date_time",
        F.when(same, F.col("prev1_date_time")).alias("prev_date_time"),
        F.when(same, km).alias("segment_km"))


def segment_distances(trackpoints: DataFrame) -> DataFrame:
    """Distance in km from each labelled point to its activity's previous point."""
    return segments(trackpoints).select(
        "source_file", "line_no", "user_id", "activity_line_no", "date_time", "segment_km")


def mode_trackpoints(trackpoints: DataFrame, activities: DataFrame, mode: str = "walk",
                     user_id: str | None = None, year: int | None = None) -> DataFrame:
    """Points of activities of ``mode``, optionally of one user and one start
    year (the activity's year, not the point's)."""
    acts = _activity_modes(activities).where(F.col("mode") == mode.lower())
    pts = labelled(trackpoints)
    if user_id is not None:
        acts = acts.where(F.col("user_id") == user_id)
        pts = pts.where(F.col("user_id") == user_id)
    if year is not None:
        acts = acts.where(F.year("start_date_time") == int(year))
    return pts.join(acts.select("user_id", "activity_line_no"),
                    ["user_id", "activity_line_no"], "left_semi").select(
        "user_id", "source_file", "line_no", "activity_line_no", "lat", "lon",
        "altitude", "date_time", "activity_id")


def distance_travelled(trackpoints: DataFrame, activities: DataFrame,
                       user_id: str | None = "112", mode: str = "walk",
                       year: int | None = 2008) -> DataFrame:
    """Kilometres ``user_id`` covered in activities of ``mode`` started in
    ``year``: one row, 0.0 when nothing matches. ``user_id=None`` gives one
    row per user with such points."""
    pts = mode_trackpoints(trackpoints, activities, mode, user_id, year)
    km = segments(pts)
    if user_id is None:
        return km.groupBy("user_id").agg(
            F.coalesce(F.sum("segment_km"), F.lit(0.0)).alias("distance_km"))
    total = km.agg(F.sum("segment_km").alias("s"))
    return total.select(F.lit(user_id).alias("user_id"),
                        F.coalesce(F.col("s"), F.lit(0.0)).alias("distance_km"))


def distance_per_user_mode(trackpoints: DataFrame, activities: DataFrame) -> DataFrame:
    """Kilometres per user and lower-cased mode over all years."""
    km = with_activity(segments(trackpoints), activities)
    return km.groupBy("user_id", F.col("mode").alias("transportation_mode")).agg(
        F.coalesce(F.sum("segment_km"), F.lit(0.0)).alias("distance_km"))


def daily_distance(trackpoints: DataFrame) -> DataFrame:
    """Kilometres each user covered per calendar day (of the point closing
    each segment) within activities, with the activities seen that day."""
    seg = segments(trackpoints)
    per_act = seg.groupBy("user_id", F.to_date("date_time").alias("day"), "activity_line_no").agg(
        F.coalesce(F.sum("segment_km"), F.lit(0.0)).alias("km"))
    return per_act.groupBy("user_id", "day").agg(
        F.sum("km").alias("distance_km"), F.count(F.lit(1)).alias("activities"))


def monthly_active_users(trackpoints: DataFrame) -> DataFrame:
    """Per calendar month of ``date_time``: users with any point, and points.
    Counted per (month, user) first, so no distinct count is needed."""
    per_user = trackpoints.groupBy(
        F.date_trunc("month", "date_time").cast("date").alias("month"), "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("month").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").alias("points"))


def top_users_by_distance(trackpoints: DataFrame, activities: DataFrame,
                          n: int | None = 20, mode: str = "walk") -> DataFrame:
    """The ``n`` users with most kilometres in ``mode``."""
    per = distance_per_user_mode(trackpoints, activities).where(
        F.col("transportation_mode") == mode.lower())
    out = _ranked(per, [F.desc("distance_km"), F.asc("user_id")], n)
    return out.select("rank", "user_id", "distance_km")


def mode_distance_per_year(trackpoints: DataFrame, activities: DataFrame) -> DataFrame:
    """Kilometres and activities with points per start year and mode.
    Summed per activity first, so no distinct count is needed."""
    km = segments(trackpoints).groupBy("user_id", "activity_line_no").agg(
        F.coalesce(F.sum("segment_km"), F.lit(0.0)).alias("km"))
    per = km.join(_activity_modes(activities), ["user_id", "activity_line_no"])
    return per.groupBy(F.year("start_date_time").alias("year"),
                       F.col("mode").alias("transportation_mode")).agg(
        F.sum("km").alias("distance_km"), F.count(F.lit(1)).alias("activities"))


def _moving_segments(trackpoints: DataFrame, activities: DataFrame) -> DataFrame:
    seg = segments(trackpoints).where(
        F.col("segment_km").isNotNull() & (F.col("prev_date_time") < F.col("date_time")))
    seg = seg.withColumn("hours", seconds_between(F.col("prev_date_time"),
                                                  F.col("date_time")) / 3600.0)
    return with_activity(seg, activities)


def mode_speed_summary(trackpoints: DataFrame, activities: DataFrame) -> DataFrame:
    """Moving segments, kilometres, hours and mean speed per mode."""
    seg = _moving_segments(trackpoints, activities)
    out = seg.groupBy(F.col("mode").alias("transportation_mode")).agg(
        F.count(F.lit(1)).alias("segments"), F.sum("segment_km").alias("distance_km"),
        F.sum("hours").alias("hours"))
    return out.withColumn("avg_speed_kmh", F.col("distance_km") / F.col("hours"))


def approx_speed_quantiles(trackpoints: DataFrame, activities: DataFrame,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile segment speed per mode,
    from a mergeable quantile sketch (rank error about n / accuracy)."""
    seg = _moving_segments(trackpoints, activities).withColumn(
        "speed", F.col("segment_km") / F.col("hours"))
    q = seg.groupBy(F.col("mode").alias("transportation_mode")).agg(
        F.count(F.lit(1)).alias("segments"),
        F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("transportation_mode", "segments", F.col("q")[0].alias("p50_kmh"),
                    F.col("q")[1].alias("p90_kmh"), F.col("q")[2].alias("p99_kmh"))


def speed_outliers(trackpoints: DataFrame, max_kmh: float = 500.0) -> DataFrame:
    """Points implying more than ``max_kmh`` from the user's previous point
    (labelled or not) recorded strictly earlier."""
    pts = trackpoints.select("user_id", "source_file", "line_no", "date_time", "lat", "lon")
    pts = with_previous(pts, ["user_id"], POINT_ORDER, ["date_time", "lat", "lon"])
    pts = pts.where(F.col("prev1_date_time") < F.col("date_time"))
    km = haversine_km(F.col("prev1_lat"), F.col("prev1_lon"), F.col("lat"), F.col("lon"))
    hours = seconds_between(F.col("prev1_date_time"), F.col("date_time")) / 3600.0
    out = pts.select("user_id", "source_file", "line_no", "date_time",
                     F.col("prev1_date_time").alias("prev_date_time"),
                     km.alias("distance_km"), (km / hours).alias("speed_kmh"))
    return out.where(F.col("speed_kmh") > float(max_kmh))


def split_trips(trackpoints: DataFrame, min_gap_seconds: int = 300) -> DataFrame:
    """Each point with its user's previous one, ``_start``, whether it begins
    a trip, and ``_trip``, the order columns of the point that does. Trips end
    at recording gaps of at least ``min_gap_seconds``."""
    gap = seconds_between(F.col("prev1_date_time"), F.col("date_time")) >= int(min_gap_seconds)
    values = [c for c in ("date_time", "lat", "lon", "altitude") if c in trackpoints.columns]
    pts = with_runs(trackpoints, ["user_id"], POINT_ORDER, values, gap, "_trip")
    return pts.withColumn("_start", F.col("_trip") == F.struct(*POINT_ORDER))


def trip_segments(trackpoints: DataFrame, min_gap_seconds: int = 300) -> DataFrame:
    """Split each user's points into trips at recording gaps of at least
    ``min_gap_seconds``; per trip its start, end, points, labelled points and
    kilometres between consecutive points."""
    pts = split_trips(trackpoints.select("user_id", "source_file", "line_no", "date_time", "lat", "lon",
                                         "activity_id"), min_gap_seconds)
    km = F.when(~F.col("_start"), haversine_km(F.col("prev1_lat"), F.col("prev1_lon"),
                                               F.col("lat"), F.col("lon")))
    trips = pts.groupBy("user_id", "_trip").agg(
        F.min("date_time").alias("trip_start"), F.max("date_time").alias("trip_end"),
        F.count(F.lit(1)).alias("points"), F.count("activity_id").alias("labelled_points"),
        F.coalesce(F.sum(km), F.lit(0.0)).alias("distance_km"))
    return trips.drop("_trip")


# ------------------------------------------------------------- altitude

def altitude_steps(trackpoints: DataFrame, activities: DataFrame,
                   mode: str = "walk") -> DataFrame:
    """Climb from the previous known-altitude point of the same activity,
    over points of activities of ``mode`` with altitude other than -777."""
    pts = mode_trackpoints(trackpoints, activities, mode).where(F.col("altitude") != -777)
    pts = with_previous(pts, ["user_id"], POINT_ORDER, ["altitude", "activity_id"])
    gain = F.when(F.col("prev1_activity_id") == F.col("activity_id"),
                  F.greatest(F.col("altitude") - F.col("prev1_altitude"), F.lit(0)))
    return pts.select("source_file", "line_no", "user_id", "activity_line_no", "altitude",
                      gain.cast("int").alias("gain"))


def altitude_gain(users: DataFrame, trackpoints: DataFrame, activities: DataFrame,
                  mode: str = "walk") -> DataFrame:
    """Total climb per user in ``mode``; every user listed, 0 without climbs."""
    per = altitude_steps(trackpoints, activities, mode).groupBy("user_id").agg(
        F.sum("gain").alias("g"))
    out = users.select(F.col("id").alias("user_id")).join(per, "user_id", "left")
    return out.select("user_id", F.coalesce(F.col("g"), F.lit(0)).cast("long").alias("altitude_gain"))


def top_altitude_gain(users: DataFrame, trackpoints: DataFrame, activities: DataFrame,
                      n: int | None = 20, mode: str = "walk") -> DataFrame:
    """The ``n`` users who climbed most; zero-gain users fill remaining places."""
    out = _ranked(altitude_gain(users, trackpoints, activities, mode),
                  [F.desc("altitude_gain"), F.asc("user_id")], n)
    return out.select("rank", "user_id", "altitude_gain")


def altitude_gain_timeline(trackpoints: DataFrame, activities: DataFrame,
                           mode: str = "walk") -> DataFrame:
    """As-written altitude gain over one time order of all users' points of
    ``mode``: after an activity change the previous altitude is reset to 9999,
    so the first climb of each later run is lost. The whole-table order runs
    per hour bucket with stitched edges (two predecessors are needed)."""
    pts = mode_trackpoints(trackpoints, activities, mode).where(F.col("altitude") != -777)
    order = ["date_time", "user_id", "activity_line_no", "source_file", "line_no"]
    pts = with_previous(pts, [], order, ["altitude", "activity_id"], n=2)
    reset = F.col("prev2_activity_id").isNotNull() & (
        F.col("prev2_activity_id") != F.col("prev1_activity_id"))
    prev_alt = F.when(F.col("prev1_activity_id").isNull(), F.lit(9999)) \
        .when(reset, F.lit(9999)).otherwise(F.col("prev1_altitude"))
    gained = F.when((F.col("prev1_activity_id") == F.col("activity_id"))
                    & (F.col("altitude") > prev_alt), F.col("altitude") - prev_alt) \
        .otherwise(F.lit(0))
    return pts.groupBy("user_id").agg(F.sum(gained).cast("long").alias("altitude_gain"))


# ---------------------------------------------------------------- places

def users_near(trackpoints: DataFrame, lat: float = 39.916, lon: float = 116.397,
               tol: float = 0.001) -> DataFrame:
    """Distinct users with any point in the box ``|dlat| <= tol, |dlon| <= tol``."""
    return trackpoints.where(in_box(F.col("lat"), F.col("lon"), lat, lon, tol)) \
        .select("user_id").distinct()


SPOT_CELLS_PER_DEGREE = 100
DEFAULT_SPOT_TOL = 0.001


def _spot_cells(spots: DataFrame) -> DataFrame:
    """Each spot exploded over the grid cells its box can touch (one cell of
    padding on each side absorbs rounding), for an equi-join on the cell."""
    k = float(SPOT_CELLS_PER_DEGREE)
    tol = F.coalesce(F.col("tol_deg"), F.lit(DEFAULT_SPOT_TOL))
    s = spots.select("spot_id", "spot_name", F.col("lat").alias("s_lat"),
                     F.col("lon").alias("s_lon"), tol.alias("s_tol"))
    lat_cells = F.sequence(F.floor((F.col("s_lat") - F.col("s_tol")) * k).cast("int") - 1,
                           F.floor((F.col("s_lat") + F.col("s_tol")) * k).cast("int") + 1)
    lon_cells = F.sequence(F.floor((F.col("s_lon") - F.col("s_tol")) * k).cast("int") - 1,
                           F.floor((F.col("s_lon") + F.col("s_tol")) * k).cast("int") + 1)
    return (s.withColumn("cell_lat", F.explode(lat_cells))
            .withColumn("cell_lon", F.explode(lon_cells)))


def points_in_spots(trackpoints: DataFrame, spots: DataFrame) -> DataFrame:
    """Every (spot, point) with the point inside the spot's box."""
    cells = _spot_cells(spots)
    pts = trackpoints.select(
        "user_id", "date_time", "lat", "lon",
        grid_cell(F.col("lat"), SPOT_CELLS_PER_DEGREE).alias("cell_lat"),
        grid_cell(F.col("lon"), SPOT_CELLS_PER_DEGREE).alias("cell_lon"))
    joined = pts.join(cells, ["cell_lat", "cell_lon"])
    inside = in_box(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon"), F.col("s_tol"))
    return joined.where(inside).select("spot_id", "spot_name", "user_id", "date_time")


def spot_visitors(trackpoints: DataFrame, spots: DataFrame) -> DataFrame:
    """Per spot: distinct users and points inside its box (0 when none)."""
    per_user = points_in_spots(trackpoints, spots).groupBy("spot_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    per_spot = per_user.groupBy("spot_id").agg(
        F.count(F.lit(1)).alias("user_count"), F.sum("n").alias("point_count"))
    out = spots.select("spot_id", "spot_name").join(per_spot, "spot_id", "left")
    return out.select("spot_id", "spot_name",
                      F.coalesce("user_count", F.lit(0)).cast("long").alias("user_count"),
                      F.coalesce("point_count", F.lit(0)).cast("long").alias("point_count"))


def spot_user_points(trackpoints: DataFrame, spots: DataFrame) -> DataFrame:
    """Per spot and user: points inside its box and their first and last time."""
    return points_in_spots(trackpoints, spots).groupBy("spot_id", "user_id").agg(
        F.count(F.lit(1)).alias("point_count"), F.min("date_time").alias("first_seen"),
        F.max("date_time").alias("last_seen"))


def grid_density(trackpoints: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Points and distinct users per grid cell (0.01 degree by default).
    Counted per (cell, user) first, so distinct users need no extra pass."""
    per_user = trackpoints.groupBy(
        grid_cell(F.col("lat"), cells_per_degree).alias("cell_lat"),
        grid_cell(F.col("lon"), cells_per_degree).alias("cell_lon"), "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("cell_lat", "cell_lon").agg(
        F.sum("n").alias("point_count"), F.count(F.lit(1)).alias("user_count"))


def approx_distinct_users_per_cell(trackpoints: DataFrame, cells_per_degree: int = 100,
                                   log2_registers: int = 14) -> DataFrame:
    """Approximate distinct users per grid cell; point counts are exact.

    Each cell keeps a HyperLogLog sketch that lists its users while they are
    few, so sparse cells are exact, and errs by under 1% (one standard
    deviation) beyond."""
    return trackpoints.groupBy(
        grid_cell(F.col("lat"), cells_per_degree).alias("cell_lat"),
        grid_cell(F.col("lon"), cells_per_degree).alias("cell_lon")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_registers)).cast("double")
        .alias("user_count_estimate"),
        F.count(F.lit(1)).alias("point_count"))
