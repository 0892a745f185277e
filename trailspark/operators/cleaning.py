"""Clean trackpoints for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailspark.functions.geo import haversine_km
from trailspark.functions.timecalc import seconds_between

UNKNOWN_ALTITUDE = -777


def check_trackpoints(trackpoints: DataFrame, max_kmh: float = 1200.0) -> DataFrame:
    """Trackpoints with ``reason``: why a point is unfit, or NULL if it is fit.

    Each file is judged on its own, in order of time and line. Of points with
    one time only the first is fit, the others are a ``repeat``. Of the rest,
    a point is a ``spike`` when one would have to travel faster than
    ``max_kmh`` both to it and on from it, but not straight from its
    predecessor to its successor. Steady fast travel stays. Unknown
    altitudes (-777) become NULL.

    A file holds at most a few thousand points, so a window per file is small.
    """
    order = [F.col("date_time"), F.col("line_no")]
    in_file = Window.partitionBy("source_file").orderBy(*order)
    repeat = F.coalesce(F.lag("date_time").over(in_file) == F.col("date_time"), F.lit(False))
    fit = Window.partitionBy("source_file", "_repeat").orderBy(*order)
    here = F.struct("date_time", "lat", "lon")
    points = trackpoints.withColumn("_repeat", repeat).withColumn("_here", here) \
        .withColumn("_before", F.lag("_here").over(fit)).withColumn("_after", F.lead("_here").over(fit))

    def too_fast(a: str, b: str):
        km = haversine_km(F.col(f"{a}.lat"), F.col(f"{a}.lon"), F.col(f"{b}.lat"), F.col(f"{b}.lon"))
        return km * 3600 > max_kmh * seconds_between(F.col(f"{a}.date_time"), F.col(f"{b}.date_time"))

    spike = too_fast("_before", "_here") & too_fast("_here", "_after") & ~too_fast("_before", "_after")
    return points.withColumn("reason", F.when(F.col("_repeat"), "repeat").when(spike, "spike")) \
        .withColumn("altitude", F.when(F.col("altitude") != UNKNOWN_ALTITUDE, F.col("altitude"))) \
        .drop("_repeat", "_here", "_before", "_after")
