"""Door-to-door trips in the logs of all-day loggers, and trips that are alike.

A trip is an unbroken run of movement. Two trips are as far apart as two
people who walk along them, each at a pace of their choice and never back, must
at least be at some moment (the discrete Frechet distance). So it compares
courses in order and direction, not only places.

The nearest trip is found without comparing all pairs. Trips within reach of
each other begin within reach and end within reach, so they meet in a join on
grid cells of both ends. There, cheap lower bounds order the candidates, and the
full distance is computed only for those that may still be the nearest.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailspark.functions.geo import EARTH_RADIUS_KM, haversine_km
from trailspark.functions.timecalc import seconds_between
from trailspark.operators.sequence import fill_forward, with_previous
from trailspark.session import partitions, scratch_path, ship_with_tasks

ship_with_tasks(__name__)

_R_M = EARTH_RADIUS_KM * 1000.0
#: Trips on each side of one spot that are compared at once, pairs that are
#: bounded together, and distances computed together.
TOGETHER, PAIRS, BATCH = 2000, 1_000_000, 256
#: Side of a grid cell in metres: wide enough that few trips reach into several.
GRID_M = 2000.0


def logged_fixes(user_dirs: DataFrame, day_logs: DataFrame) -> DataFrame:
    """Fixes of known users: ``user_id, date_time, lat, lon``. Of those that a
    user has at one time, the one with the lowest id counts."""
    known = day_logs.join(user_dirs.select("user_dir"), "user_dir", "left_semi")
    return known.groupBy(F.col("user_dir").alias("user_id"), F.col("fix_time").alias("date_time")).agg(
        F.min(F.struct("fix_id", "lat", "lon")).alias("fix")).select("user_id", "date_time", "fix.lat", "fix.lon")


def movement_trips(fixes: DataFrame, max_gap_seconds: int = 600, min_metres_per_second: float = 1.0,
                   min_span_m: float = 500.0) -> DataFrame:
    """``user_id, trip_start, trip_end, fixes, distance_km, track`` per trip.

    Two consecutive fixes of a user make a movement when they are at most
    ``max_gap_seconds`` apart and the speed between them is high enough. A
    trip is a longest run of movements whose ends lie at least ``min_span_m``
    apart. ``track`` holds its fixes as ``(date_time, lat, lon)`` in order.
    """
    steps = with_previous(fixes, ["user_id"], ["date_time"], ["date_time", "lat", "lon"])
    km = haversine_km(F.col("prev1_lat"), F.col("prev1_lon"), F.col("lat"), F.col("lon"))
    seconds = seconds_between(F.col("prev1_date_time"), F.col("date_time"))
    moving = F.coalesce((seconds <= max_gap_seconds) & (km * 1000 / seconds >= min_metres_per_second), F.lit(False))
    steps = steps.withColumn("_km", F.when(moving, km)).withColumn(
        "_marker", F.when(F.col("_km").isNull(), F.col("date_time")))
    runs = fill_forward(steps, ["user_id"], [F.col("date_time")], "_marker", "trip_start")
    trips = runs.groupBy("user_id", "trip_start").agg(
        F.max("date_time").alias("trip_end"), F.count(F.lit(1)).alias("fixes"), F.sum("_km").alias("distance_km"),
        F.array_sort(F.collect_list(F.struct("date_time", "lat", "lon"))).alias("track"))
    first, last = F.col("track")[0], F.element_at("track", -1)
    span = haversine_km(first["lat"], first["lon"], last["lat"], last["lon"]) * 1000
    return trips.where((F.col("fixes") > 1) & (span >= min_span_m))


# ------------------------------------------------------------ similar trips

def frechet_m(tracks: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Discrete Frechet distance in metres between each of ``tracks`` and the
    one of ``others`` at the same place; tracks are arrays of two rows, latitudes
    and longitudes in radians. Goes through the tables of position pairs diagonal
    by diagonal, so memory grows with a track's length, not with its square.
    Shorter tracks wait at their last position, which changes no distance."""
    def level(side: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        longest = max(t.shape[1] for t in side)
        lat, lon = (np.stack([np.pad(t[row], (0, longest - t.shape[1]), "edge") for t in side], axis=1) for row in (0, 1))
        return lat, lon

    (lat, lon), (their_lat, their_lon) = level(tracks), level(others)
    m, k = len(lat), len(their_lat)
    cos, their_cos = np.cos(lat), np.cos(their_lat)
    last = before_last = np.full((m + 1, len(tracks)), np.inf)
    for t in range(m + k - 1):
        low, high = max(0, t - k + 1), min(m - 1, t)
        mine, theirs = slice(low, high + 1), slice(t - high, t - low + 1)
        reach = (np.sin((their_lat[theirs][::-1] - lat[mine]) / 2) ** 2
                 + their_cos[theirs][::-1] * cos[mine] * np.sin((their_lon[theirs][::-1] - lon[mine]) / 2) ** 2)
        if t:
            came = np.minimum(np.minimum(last[low:high + 1], last[low + 1:high + 2]), before_last[low:high + 1])
            reach = np.maximum(reach, came)
        now = np.full_like(last, np.inf)
        now[low + 1:high + 2] = reach
        last, before_last = now, last
    return 2 * _R_M * np.arcsin(np.minimum(1.0, np.sqrt(last[m])))


def _bounds(ends: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """What the distances between the trips ``i`` and ``j`` are at least. The
    rows of ``ends`` are latitude and longitude of the first and of the last
    position, greatest and least latitude."""
    def apart(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
        p, q = lat[i], lat[j]
        h = np.sin((q - p) / 2) ** 2 + np.cos(p) * np.cos(q) * np.sin((lon[j] - lon[i]) / 2) ** 2
        return 2 * _R_M * np.arcsin(np.minimum(1.0, np.sqrt(h)))

    sides = [_R_M * np.abs(side[j] - side[i]) for side in ends[4:]]
    return np.maximum.reduce([apart(*ends[:2]), apart(*ends[2:4]), *sides]) * (1 - 1e-9)


def _candidates(spots: np.ndarray, asks: np.ndarray):
    """Pairs of a trip that asks and a known one in the same spot, at most about
    ``PAIRS`` at a time, all pairs of a trip together."""
    asking, known = np.flatnonzero(asks), np.flatnonzero(~asks)
    known = known[np.argsort(spots[known], kind="stable")]
    first, end = (np.searchsorted(spots[known], spots[asking], side) for side in ("left", "right"))
    asking, first, many = (a[end > first] for a in (asking, first, end - first))
    upto = np.cumsum(many)
    for part in np.split(np.arange(len(asking)), np.flatnonzero(np.diff(upto // PAIRS)) + 1):
        n = many[part]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(asking[part], n), known[np.repeat(first[part], n) + within]


def _nearest(max_m: float):
    def run(trips: pd.DataFrame) -> pd.DataFrame:
        tracks = [np.stack([a, b]) for a, b in zip(trips["lats"], trips["lons"])]
        ends = np.array([(*t[:, 0], *t[:, -1], t[0].max(), t[0].min()) for t in tracks]).T
        sizes = np.array([t.shape[1] for t in tracks])
        who = trips.groupby(["user_id", "trip_start"], sort=True).ngroup().to_numpy()
        best, found = np.full(len(trips), max_m), []
        for i, j in _candidates(trips["spot"].to_numpy(), trips["asks"].to_numpy()):
            bound = _bounds(ends, i, j)
            near = (bound <= max_m) & (who[i] != who[j])
            i, j, bound = i[near], j[near], bound[near]
            order = np.lexsort((bound, i))
            i, j, bound = i[order], j[order], bound[order]
            place = np.arange(len(i)) - np.searchsorted(i, i)
            done, turn = 0, 1
            # The likeliest candidate of every trip, then the next two, four, ...
            while len(i) and done <= place.max():
                some = np.flatnonzero((place >= done) & (place < done + turn) & (bound <= best[i]))
                some = some[np.lexsort((sizes[j[some]], sizes[i[some]]))]
                for at in range(0, len(some), BATCH):
                    a, b = i[some[at:at + BATCH]], j[some[at:at + BATCH]]
                    metres = frechet_m([tracks[x] for x in a], [tracks[x] for x in b])
                    np.minimum.at(best, a, metres)
                    found.append(np.array([a, metres, who[b], b]))
                done, turn = done + turn, 2 * turn
        a, metres, other, b = np.concatenate([np.empty((4, 0)), *found], axis=1)
        order = np.lexsort((other, metres, a))
        order = order[metres[order] <= max_m]
        order = order[np.unique(a[order], return_index=True)[1]]
        own, others = (trips.iloc[x[order].astype("int64")].reset_index(drop=True) for x in (a, b))
        return pd.DataFrame({"user_id": own["user_id"], "trip_start": own["trip_start"], "other_user_id": others["user_id"],
                             "other_start": others["trip_start"], "distance_m": metres[order]})
    return run


def _cells(lat: Column, lon: Column, reach_m: float) -> Column:
    """The grid cells that hold the places within ``reach_m`` of a point; with
    a reach of 0, the point's own cell. Cells lie in bands of latitude, each
    cut into as many cells as keep them from being narrower than the band."""
    size = F.lit(GRID_M / _R_M)
    y, half = F.radians(lat), reach_m / _R_M

    def in_band(band: Column) -> Column:
        narrow = F.greatest(F.cos(F.greatest(F.abs(band), F.abs(band + 1)) * size), F.lit(1e-9))
        count = F.greatest(F.floor(2 * math.pi * narrow / size), F.lit(1))
        wide = 2 * F.asin(F.least(F.lit(1.0), math.sin(half / 2) / F.sqrt(F.greatest(F.cos(y), F.lit(1e-9)) * narrow)))
        place = [F.floor((F.radians(lon) + side) / (2 * math.pi) * count) for side in (-wide, wide)]
        return F.transform(F.sequence(*place), lambda cell: F.xxhash64(band, F.pmod(cell, count)))

    bands = F.sequence(F.floor((y - half) / size), F.floor((y + half) / size))
    return F.array_distinct(F.flatten(F.transform(bands, in_band)))


def similar_trips(trips: DataFrame, max_m: float = 500.0) -> DataFrame:
    """For each trip of :func:`movement_trips` the nearest other one within
    ``max_m`` metres: ``user_id, trip_start, other_user_id, other_start,
    distance_m``. Trips without one are absent; ties go to the lower user id,
    then the earlier start.

    Cells of both ends that many trips share are cut into pieces, and every
    piece meets every other, so no task holds a whole crowd. Most cells hold few
    trips, so a call of the comparison takes many of them at once.
    """
    spark = trips.sparkSession
    lats, lons = (F.transform("track", lambda p: F.radians(p[c])) for c in ("lat", "lon"))
    first, last = F.col("track")[0], F.element_at("track", -1)

    def ends(reach: float) -> list[Column]:
        return [_cells(p["lat"], p["lon"], reach) for p in (first, last)]

    path = scratch_path(spark, "trips")
    home, near = ends(0.0), ends(max_m)
    trips.select("user_id", "trip_start", lats.alias("lats"), lons.alias("lons"),
                 F.xxhash64(home[0][0], home[1][0]).alias("home"),
                 F.flatten(F.transform(near[0], lambda a: F.transform(near[1], lambda b: F.xxhash64(a, b)))).alias("near")
                 ).write.parquet(path)
    crowded = spark.read.parquet(path).groupBy(F.col("home").alias("cell")).count().where(F.col("count") > TOGETHER).select(
        "cell", F.ceil(F.col("count") / TOGETHER).alias("pieces"))

    def dealt(cell: Column, asks: bool) -> DataFrame:
        """Each trip in one piece of its side, once for every piece of the other."""
        pieces = F.coalesce("pieces", F.lit(1).cast("bigint"))
        side = spark.read.parquet(path).select(cell.alias("cell"), "user_id", "trip_start", "lats", "lons")
        met = side.join(crowded, "cell", "left").select(
            "*", F.pmod(F.xxhash64("user_id", "trip_start"), pieces).alias("own"),
            F.explode(F.sequence(F.lit(0).cast("bigint"), pieces - 1)).alias("other"))
        return met.select(F.xxhash64("cell", *(("own", "other") if asks else ("other", "own"))).alias("spot"),
                          F.lit(asks).alias("asks"), "user_id", "trip_start", "lats", "lons")

    sides = dealt(F.explode("near"), True).unionByName(dealt(F.col("home"), False))
    tasks = max(partitions(sides), -(-spark.read.parquet(path).count() // TOGETHER))
    best = sides.withColumn("share", F.pmod("spot", F.lit(4 * tasks))).repartition(tasks, "share").groupBy(
        "share").applyInPandas(
        _nearest(max_m), "user_id string, trip_start timestamp_ntz, other_user_id string, "
                         "other_start timestamp_ntz, distance_m double")
    return best.groupBy("user_id", "trip_start").agg(
        F.min(F.struct("distance_m", "other_user_id", "other_start")).alias("best")).select(
        "user_id", "trip_start", "best.other_user_id", "best.other_start", "best.distance_m")
