"""Tracks without GPS jitter.

Every point moves to where the whole track, before and after it, suggests that
it was. Of all possible tracks the one is chosen that stays close to the
recorded positions and changes its velocity little. Steady motion is therefore
left as it is, and a track's mean position too.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from trailspark.operators.sequence import apply_sorted_groups
from trailspark.session import ship_with_tasks

ship_with_tasks(__name__)

SMOOTHED = "source_file string, line_no int, user_id string, date_time timestamp_ntz, lat double, lon double"


def smooth(seconds: np.ndarray, positions: np.ndarray, stiffness: float) -> np.ndarray:
    """The positions ``s`` (a row per moment) with the least sum of
    ``(s - positions)**2`` and, for every inner point, ``stiffness`` times its
    squared change of velocity by the time it takes.

    The minimum solves linear equations in which a point meets only two
    neighbours on each side, so one pass forth and one back is enough."""
    n = len(seconds)
    if n < 3:
        return positions
    rate = 1 / np.diff(seconds)
    weight = 2 * stiffness / (seconds[2:] - seconds[:-2])
    before, after = rate[:-1], rate[1:]
    here = -before - after
    main, next1, next2 = np.ones(n), np.zeros(n), np.zeros(n)
    for k, part in enumerate((before, here, after)):
        main[k:n - 2 + k] += weight * part ** 2
    next1[:-2] += weight * before * here
    next1[1:-1] += weight * here * after
    next2[:-2] = weight * before * after
    start = positions[0]
    main, next1, next2 = main.tolist(), next1.tolist(), next2.tolist()
    lat, lon = (positions - start).T.tolist()
    # Plain numbers, since this runs for every point: the values of the two points before.
    main1 = main2 = 1.0
    link1 = far1 = far2 = lat1 = lat2 = lon1 = lon2 = 0.0
    for i in range(n):
        share2, share1 = far2 / main2, link1 / main1
        main1, main2 = main[i] - share2 * far2 - share1 * link1, main1
        lat1, lat2 = lat[i] - share2 * lat2 - share1 * lat1, lat1
        lon1, lon2 = lon[i] - share2 * lon2 - share1 * lon1, lon1
        link1, far1, far2 = next1[i] - share1 * far1, next2[i], far1
        main[i], next1[i], lat[i], lon[i] = main1, link1, lat1, lon1
    lat1 = lat2 = lon1 = lon2 = 0.0
    for i in range(n - 1, -1, -1):
        link, far, whole = next1[i], next2[i], main[i]
        lat1, lat2 = (lat[i] - link * lat1 - far * lat2) / whole, lat1
        lon1, lon2 = (lon[i] - link * lon1 - far * lon2) / whole, lon1
        lat[i], lon[i] = lat1, lon1
    return np.array([lat, lon]).T + start


def smoothed_tracks(points: DataFrame, stiffness: float = 1000.0) -> DataFrame:
    """``points`` (clean trackpoints: no two of a file at one time) with
    smoothed ``lat`` and ``lon``; each file is a track. Files hold at most a
    few thousand points, and tasks handle one at a time."""
    def run(track: pd.DataFrame) -> pd.DataFrame:
        seconds = track["date_time"].to_numpy("datetime64[us]").astype("int64") / 1e6
        found = smooth(seconds - seconds[0], track[["lat", "lon"]].to_numpy("float64"), stiffness)
        return track.assign(lat=found[:, 0], lon=found[:, 1])

    columns = [part.split()[0] for part in SMOOTHED.split(", ")]
    return apply_sorted_groups(points.select(*columns), ["source_file"], ["date_time", "line_no"], run, SMOOTHED)
