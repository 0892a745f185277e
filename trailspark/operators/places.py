"""Places: stay points, frequently visited places and simplified paths.

Stay points follow the classic sequential rule (a user stays while every
point is within ``dist_m`` of the first, for at least ``min_minutes``). The
rule is sequential per user, but it cannot carry across two consecutive
points more than ``2 * dist_m`` apart (no point can be within ``dist_m`` of
both), so each user's time line is cut at such jumps and every piece is
scanned independently, in parallel and in constant memory, however long it is.

Places are found by grid density: stays are counted per cell, cells with
enough stays are merged with their dense neighbours by iterative minimum
label propagation (connected components), with lineage cut by checkpoints.
No pair of stays is ever enumerated.

Paths are simplified per activity with Douglas-Peucker, run on time chunks
of each activity (an hour by default) whose end points are always kept, so
every original point stays within the tolerance of the simplified path.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailspark.functions.geo import EARTH_RADIUS_KM, grid_cell, haversine_km
from trailspark.functions.timecalc import seconds_between
from trailspark.operators.graph import connected_components
from trailspark.operators.movement import POINT_ORDER, point_order
from trailspark.operators.sequence import (apply_sorted_groups, fill_forward, scan_sorted_groups,
                                           with_previous)
from trailspark.session import scratch_path, ship_with_tasks

ship_with_tasks(__name__)

_R_M = EARTH_RADIUS_KM * 1000.0

STAY_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("arrive", T.TimestampNTZType()),
    T.StructField("leave", T.TimestampNTZType()),
    T.StructField("points", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("first_lat", T.DoubleType()),
    T.StructField("first_lon", T.DoubleType()),
])


def _haversine_m(lat0, lon0, lat, lon):
    p0, p = np.radians(lat0), np.radians(lat)
    dp = p - p0
    dl = np.radians(lon) - np.radians(lon0)
    a = np.sin(dp / 2) ** 2 + np.cos(p0) * np.cos(p) * np.sin(dl / 2) ** 2
    return 2 * _R_M * np.arcsin(np.minimum(1.0, np.sqrt(a)))


class StayScan:
    """Finds the stays of one piece, given its points block by block in time
    order.

    A stay is certain once it has lasted ``min_minutes``. From then on only
    its sums are kept; before, the points of the last ``min_minutes`` are.
    """

    def __init__(self, dist_m: float, min_minutes: float):
        self.dist_m, self.min_us = dist_m, int(min_minutes * 60e6)
        self.user = self.stay = None
        self.held = np.empty((3, 0))  # time, latitude, longitude

    def _first_beyond(self, lat0, lon0, lat, lon, i: int, stop: int) -> int:
        """The first of the points ``i`` to ``stop`` that is too far from a place."""
        step = 64
        while i < stop:
            end = min(stop, i + step)
            beyond = np.nonzero(_haversine_m(lat0, lon0, lat[i:end], lon[i:end]) > self.dist_m)[0]
            if beyond.size:
                return i + int(beyond[0])
            i, step = end, step * 2
        return stop

    def __call__(self, block: pd.DataFrame | None) -> list[tuple]:
        new = np.empty((3, 0))
        if block is not None:
            self.user = block["user_id"].iat[0]
            # Microseconds since 1970 stay exact in a double until the year 2255.
            new = np.stack([block["date_time"].to_numpy("datetime64[us]").astype("int64").astype("float64"),
                            block["lat"].to_numpy("float64"), block["lon"].to_numpy("float64")])
        t, lat, lon = points = np.concatenate([self.held, new], axis=1)
        n = len(t)
        # Point i can start a stay only if the first point at least min_minutes
        # later and the point half-way to it lie within reach: this rejects
        # almost every moving point at once.
        reach = np.searchsorted(t, t + self.min_us, side="left")
        decided = int(np.searchsorted(reach, n, side="left"))
        i = np.arange(decided)
        far = reach[:decided]
        may = _haversine_m(lat[i], lon[i], lat[far], lon[far]) <= self.dist_m
        may &= _haversine_m(lat[i], lon[i], lat[(i + far) // 2], lon[(i + far) // 2]) <= self.dist_m
        starts = np.nonzero(may)[0]
        out, i = [], 0
        while True:
            if self.stay is None:
                k = np.searchsorted(starts, i)
                if k == len(starts):
                    i = max(i, decided)
                    break
                i = int(starts[k])
                if self._first_beyond(lat[i], lon[i], lat, lon, i, reach[i] + 1) <= reach[i]:
                    i += 1
                    continue
                self.stay = (t[i], lat[i], lon[i], t[i], 0, 0.0, 0.0)
            arrive, lat0, lon0, leave, count, lats, lons = self.stay
            end = self._first_beyond(lat0, lon0, lat, lon, i, n)
            if end > i:
                leave, count = t[end - 1], count + end - i
                lats, lons = lats + lat[i:end].sum(), lons + lon[i:end].sum()
            self.stay, i = (arrive, lat0, lon0, leave, count, lats, lons), end
            if end == n and block is not None:
                break
            out.append((self.user, pd.Timestamp(int(arrive), unit="us"), pd.Timestamp(int(leave), unit="us"),
                        count, lats / count, lons / count, lat0, lon0))
            self.stay = None
        self.held = points[:, i:].copy()
        return out


def stay_points(trackpoints: DataFrame, dist_m: float = 200.0,
                min_minutes: float = 20.0) -> DataFrame:
    """Stays: ``user_id, arrive, leave, points, lat, lon`` (means of the
    stay's points) and ``first_lat, first_lon`` (where it began). Each user's
    points are ordered by time, file and line."""
    pts = trackpoints.select("user_id", "source_file", "line_no", "date_time", "lat", "lon")
    pts = with_previous(pts, ["user_id"], POINT_ORDER, ["lat", "lon"])
    jump = haversine_km(F.col("prev1_lat"), F.col("prev1_lon"), F.col("lat"), F.col("lon"))
    starts = F.col("prev1_lat").isNull() | (jump * 1000.0 > 2.0 * dist_m)
    pts = pts.withColumn("_marker", F.when(starts, F.struct(
        *[F.col(c) for c in ("date_time", "source_file", "line_no")])))
    pts = fill_forward(pts, ["user_id"], point_order(), "_marker", "_piece")
    pts = pts.select("user_id", "source_file", "line_no", "date_time", "lat", "lon",
                     F.col("_piece.date_time").alias("_pt"),
                     F.col("_piece.source_file").alias("_pf"),
                     F.col("_piece.line_no").alias("_pl"))

    return scan_sorted_groups(pts, ["user_id", "_pt", "_pf", "_pl"],
                              ["date_time", "source_file", "line_no"],
                              lambda: StayScan(dist_m, min_minutes), STAY_SCHEMA)


# ----------------------------------------------------------- place clusters

def with_places(stays: DataFrame, cells_per_degree: int = 500, min_stays: int = 5) -> DataFrame:
    """Stays with the frequently visited place they lie in.

    A stay lies in the grid cell where it began; a cell with at least
    ``min_stays`` stays is dense. Dense cells touching each
    other (8-neighbourhood) are merged into one place, which is named by its
    smallest member cell in ``cell_lat`` and ``cell_lon`` (NULL for a stay in
    no place); ``cy`` and ``cx`` are the stay's own cell. The stays are
    computed once and stored, however far a place extends.
    """
    spark = stays.sparkSession
    path = scratch_path(spark, "stays")
    stays.select(
        "user_id", "arrive", "leave", "lat", "lon",
        *[grid_cell(F.col(c), cells_per_degree).cast("long").alias(cell)
          for c, cell in (("first_lat", "cy"), ("first_lon", "cx"))]).write.parquet(path)
    binned = spark.read.parquet(path)
    cells = binned.groupBy("cy", "cx").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= min_stays).select("cy", "cx")

    def number(cy: Column, cx: Column) -> Column:
        """A cell as one number, in the order of (cy, cx)."""
        return F.shiftleft(cy, 32) + cx + (1 << 31)

    # Half of a cell's neighbours; the others have this cell among theirs.
    ahead = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                      for dy, dx in ((0, 1), (1, -1), (1, 0), (1, 1))])
    nb = cells.select("cy", "cx", F.explode(ahead).alias("o")).select(
        number(F.col("cy"), F.col("cx")).alias("src"),
        (F.col("cy") + F.col("o.dy")).alias("cy"), (F.col("cx") + F.col("o.dx")).alias("cx"))
    edges = nb.join(cells, ["cy", "cx"]).select("src", number(F.col("cy"), F.col("cx")).alias("dst"))
    merged = connected_components(edges)
    code = F.coalesce("component", "node")
    labels = cells.withColumn("node", number(F.col("cy"), F.col("cx"))).join(merged, "node", "left").select(
        "cy", "cx", F.shiftright(code, 32).cast("int").alias("cell_lat"),
        (code.bitwiseAND((1 << 32) - 1) - (1 << 31)).cast("int").alias("cell_lon"))
    return binned.join(labels, ["cy", "cx"], "left")


def place_clusters(placed: DataFrame) -> DataFrame:
    """Frequently visited places, one row per place of :func:`with_places`:
    ``cell_lat, cell_lon, cells, stays, users``."""
    return placed.where(F.col("cell_lat").isNotNull()).groupBy("cell_lat", "cell_lon").agg(
        F.countDistinct("cy", "cx").alias("cells"), F.count(F.lit(1)).alias("stays"),
        F.countDistinct("user_id").alias("users"))


def place_flows(placed: DataFrame, max_hours: float = 3.0) -> DataFrame:
    """Movements between places, from the stays of :func:`with_places`.

    A user moves when two stays that follow each other lie in different
    places and the second begins at most ``max_hours`` after the first ends;
    a longer break is a gap in the recording. A stay in no place between two
    places breaks the move. One row per ordered pair of places: ``moves``,
    distinct ``users`` and ``mean_minutes`` on the way."""
    steps = with_previous(placed, ["user_id"], ["arrive", "leave", "lat", "lon"],
                          ["leave", "cell_lat", "cell_lon"], time_col="arrive", bucket_unit="day")
    away = seconds_between(F.col("prev1_leave"), F.col("arrive"))
    moved = (F.col("prev1_cell_lat") != F.col("cell_lat")) | (F.col("prev1_cell_lon") != F.col("cell_lon"))
    return steps.where(moved & away.between(0, max_hours * 3600)).groupBy(
        F.col("prev1_cell_lat").alias("from_cell_lat"), F.col("prev1_cell_lon").alias("from_cell_lon"),
        F.col("cell_lat").alias("to_cell_lat"), F.col("cell_lon").alias("to_cell_lon")).agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("user_id").alias("users"),
        (F.avg(away) / 60).alias("mean_minutes"))


# ------------------------------------------------------------ simplification

SIMPLIFIED_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("activity_line_no", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])


def _douglas_peucker(x: np.ndarray, y: np.ndarray, tol: float) -> np.ndarray:
    keep = np.zeros(len(x), dtype=bool)
    if len(x) == 0:
        return keep
    keep[0] = keep[-1] = True
    stack = [(0, len(x) - 1)]
    while stack:
        a, b = stack.pop()
        if b - a < 2:
            continue
        dx, dy = x[b] - x[a], y[b] - y[a]
        px, py = x[a + 1:b] - x[a], y[a + 1:b] - y[a]
        seg2 = dx * dx + dy * dy
        if seg2 == 0.0:
            d = np.hypot(px, py)
        else:
            u = np.clip((px * dx + py * dy) / seg2, 0.0, 1.0)
            d = np.hypot(px - u * dx, py - u * dy)
        k = int(np.argmax(d))
        if d[k] > tol:
            m = a + 1 + k
            keep[m] = True
            stack.append((a, m))
            stack.append((m, b))
    return keep


def _simplify_chunk(pdf: pd.DataFrame, tol_m: float) -> pd.DataFrame:
    pdf = pdf.sort_values(["date_time", "source_file", "line_no"], kind="stable")
    lat = pdf["lat"].to_numpy(dtype="float64")
    lon = pdf["lon"].to_numpy(dtype="float64")
    phi0 = math.radians(float(lat.mean())) if len(lat) else 0.0
    x = np.radians(lon) * _R_M * math.cos(phi0)
    y = np.radians(lat) * _R_M
    keep = _douglas_peucker(x, y, tol_m)
    return pdf.loc[keep, [f.name for f in SIMPLIFIED_SCHEMA.fields]]


def simplify_trajectories(trackpoints: DataFrame, tol_m: float = 10.0,
                          chunk: str = "hour") -> DataFrame:
    """Points kept by Douglas-Peucker (tolerance ``tol_m`` metres) of every
    activity's path, processed per ``(activity, time chunk)``."""
    pts = trackpoints.where(F.col("activity_id").isNotNull()).select(
        "user_id", "activity_line_no", "source_file", "line_no", "date_time", "lat", "lon",
        F.date_trunc(chunk, "date_time").alias("_chunk"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _simplify_chunk(pdf, tol_m)

    return apply_sorted_groups(pts, ["user_id", "activity_line_no", "_chunk"],
                               ["date_time", "source_file", "line_no"], run, SIMPLIFIED_SCHEMA)
