"""Stages of a trip that changes between transportation modes.

A traveller's mode is hidden; what shows is how they move. A hidden Markov
model learns from trips of known mode how often each kind of movement occurs in
each mode, and how long people keep one. The Viterbi algorithm then finds the
most likely sequence of modes for a whole trip, so one slow moment in a bus
does not make a walk.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.functions.geo import EARTH_RADIUS_KM
from trailspark.operators.sequence import apply_sorted_groups
from trailspark.session import ship_with_tasks

ship_with_tasks(__name__)

#: Limits between kinds of movement: mean speed around a point, highest speed
#: around it (both in km/h), and share of time at rest.
SPEEDS = (1, 2.5, 4, 5, 6, 7.5, 10, 13, 16, 20, 25, 30, 36, 43, 52, 65, 80, 110, 160)
PEAKS = (8, 20, 40, 60, 90)
RESTS = (0.02, 0.15, 0.4)
KINDS = (len(SPEEDS) + 1) * (len(PEAKS) + 1) * (len(RESTS) + 1)
#: Points before and after that tell how a traveller moves at a point.
AROUND = 10


def kinds_of_movement(track: pd.DataFrame) -> np.ndarray:
    """For each point of a track, in order, which of ``KINDS`` it shows."""
    n = len(track)
    seconds = track["date_time"].to_numpy("datetime64[us]").astype("int64") / 1e6
    lat, lon = (np.radians(track[c].to_numpy("float64")) for c in ("lat", "lon"))
    h = np.sin(np.diff(lat) / 2) ** 2 + np.cos(lat[1:]) * np.cos(lat[:-1]) * np.sin(np.diff(lon) / 2) ** 2
    km, hours = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(h))), np.maximum(np.diff(seconds), 1) / 3600
    speed = km / hours
    first, last = np.maximum(np.arange(n) - AROUND, 0), np.minimum(np.arange(n) + AROUND, n - 1)

    def between(steps: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(steps)])
        return sums[last] - sums[first]

    time = np.maximum(between(hours), 1e-9)
    # A single wild position makes two fast steps: the third fastest is real.
    padded = np.concatenate([np.zeros(AROUND), speed, np.zeros(AROUND + 1)])
    peak = np.partition(np.lib.stride_tricks.sliding_window_view(padded, 2 * AROUND), -3, axis=1)[:n, -3]
    found = np.searchsorted(SPEEDS, between(km) / time), np.searchsorted(PEAKS, peak), np.searchsorted(
        RESTS, between(hours * (speed < 2)) / time)
    return np.ravel_multi_index(found, (len(SPEEDS) + 1, len(PEAKS) + 1, len(RESTS) + 1))


@dataclass
class StageModel:
    """What was learned, as natural logarithms: a table of fixed size."""

    modes: list[str]
    shares: np.ndarray  # of each mode among all points
    movement: np.ndarray  # of each kind of movement (row) within a mode
    change: float  # of changing mode from one point to the next


def learn_stages(points: DataFrame, keys: Sequence[str], order: Sequence[str], mode: str = "mode") -> StageModel:
    """Learn from trips (groups of ``keys``) of one known ``mode`` each."""
    def count(track: pd.DataFrame) -> pd.DataFrame:
        kinds, many = np.unique(kinds_of_movement(track), return_counts=True)
        return pd.DataFrame({"mode": track[mode].iat[0], "kind": kinds, "points": many, "trip": [1] + [0] * (len(kinds) - 1)})

    # As many rows as there are modes and kinds of movement.
    counts = apply_sorted_groups(points, keys, order, count, "mode string, kind int, points bigint, trip int") \
        .groupBy("mode", "kind").agg(F.sum("points").alias("points"), F.sum("trip").alias("trips")).toPandas()
    modes = sorted(counts["mode"].unique())
    table = np.zeros((KINDS, len(modes)))
    table[counts["kind"], np.searchsorted(modes, counts["mode"])] = counts["points"]
    # Kinds of movement that a mode has not shown are as common as they are at large, but rare.
    overall = (table.sum(axis=1, keepdims=True) + 1) / (table.sum() + KINDS)
    movement = (table + 20 * overall) / (table.sum(axis=0) + 20)
    shares = table.sum(axis=0) / max(1.0, table.sum())
    return StageModel(modes, np.log(shares), np.log(movement), float(np.log(counts["trips"].sum() / max(1.0, table.sum()))))


def most_likely_modes(kinds: np.ndarray, model: StageModel) -> np.ndarray:
    """The mode of every point, as an index, in the most likely sequence."""
    # Neighbouring points share much of what they show, so each counts in part.
    evidence = model.movement[kinds] / AROUND
    score, came = model.shares + evidence[0], np.zeros((len(kinds), len(model.modes)), int)
    keep = np.arange(len(model.modes))
    for i in range(1, len(kinds)):
        best = int(score.argmax())
        changed = score[best] + model.change + model.shares
        came[i] = np.where(changed > score, best, keep)
        score = np.maximum(changed, score) + evidence[i]
    out = np.empty(len(kinds), int)
    out[-1] = score.argmax()
    for i in range(len(kinds) - 1, 0, -1):
        out[i - 1] = came[i, out[i]]
    return out


def trip_stages(points: DataFrame, keys: Sequence[str], order: Sequence[str], model: StageModel) -> DataFrame:
    """The ``keys`` of each trip with ``stage`` (from 1), ``first_point`` and
    ``last_point`` (counted from 1 along the trip) and ``mode``. Stages cover
    a trip's points in order; neighbouring ones differ in mode."""
    keys = list(keys)

    def split(track: pd.DataFrame) -> pd.DataFrame:
        modes = most_likely_modes(kinds_of_movement(track), model)
        starts = np.flatnonzero(np.concatenate([[True], modes[1:] != modes[:-1]]))
        out = pd.DataFrame({k: track[k].iat[0] for k in keys}, index=range(len(starts)))
        return out.assign(stage=np.arange(1, len(starts) + 1), first_point=starts + 1,
                          last_point=np.append(starts[1:], len(modes)), mode=[model.modes[m] for m in modes[starts]])

    types = dict(points.dtypes)
    schema = ", ".join(f"{k} {types[k]}" for k in keys) + ", stage int, first_point bigint, last_point bigint, mode string"
    return apply_sorted_groups(points, keys, order, split, schema)
