"""Trips, the nearest trip and smoothed tracks against plain versions. All
positions are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trailspark.operators import smoothing, trips

START = dt.datetime(2010, 5, 1, 8)
TRIPS = ("user_id string, trip_start timestamp_ntz, "
         "track array<struct<date_time: timestamp_ntz, lat: double, lon: double>>")


def _metres(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371000.0 * math.asin(min(1.0, math.sqrt(h)))


def _frechet(a, b):
    reach = {}
    for i, p in enumerate(a):
        for j, q in enumerate(b):
            before = [reach[k] for k in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if k in reach]
            reach[i, j] = max(_metres(p, q), min(before, default=0.0))
    return reach[len(a) - 1, len(b) - 1]


def _courses(rng, count, lat, lon):
    """Routes between two towns, walked with some jitter, and their returns."""
    ways = [[(lat + 0.002 * k, lon + 0.003 * math.sin(k * bend)) for k in range(12)] for bend in (0, 0.5, 1)]
    for i in range(count):
        way = [(a + rng.uniform(-9e-4, 9e-4), b + rng.uniform(-9e-4, 9e-4)) for a, b in rng.choice(ways)]
        way = [p for p in way if rng.random() < 0.8] or way
        yield way[::-1] if i % 3 == 0 else way


@pytest.mark.parametrize("together", [2000, 7])
def test_nearest_trip_matches_all_pairs(spark, monkeypatch, together):
    monkeypatch.setattr(trips, "TOGETHER", together)
    rng = random.Random(8)
    # The last three lie at the date line, near a pole and on the equator.
    rows = [(f"u{i % 5}", START + dt.timedelta(hours=i), way) for i, way in enumerate(
        [w for lat, lon, n in ((39.9, 116.3, 40), (39.91, 179.999, 12), (89.9, 10.0, 12), (-0.01, -0.001, 12))
         for w in _courses(rng, n, lat, lon)])]
    rows += [("copy", START, rows[0][2]), ("copy", START + dt.timedelta(hours=1), rows[0][2])]
    data = spark.createDataFrame([(u, t, [(t, a, (b + 180) % 360 - 180) for a, b in way]) for u, t, way in rows], TRIPS)
    got = {(r.user_id, r.trip_start): (r.other_user_id, r.other_start, r.distance_m)
           for r in trips.similar_trips(data).collect()}
    for user, start, way in rows:
        near = min((round(_frechet(way, other), 6), u, t) for u, t, other in rows if (u, t) != (user, start))
        if near[0] > 500:
            assert (user, start) not in got
        else:
            assert got[user, start][:2] == near[1:] and got[user, start][2] == pytest.approx(near[0], abs=1e-5)
    assert len(got) > 40


def test_one_call_compares_the_trips_of_many_cells():
    # In each of 300 cells two trips, 10 micro-radians apart, and one that only asks.
    rows = [(spot, asks, f"u{who}", START + dt.timedelta(hours=spot), np.array([0.0, 1e-3]) + who * 1e-5,
             np.array([0.0, 0.0])) for spot in range(300) for who in range(3) for asks in (True, False) if asks or who < 2]
    got = trips._nearest(500.0)(pd.DataFrame(rows, columns=["spot", "asks", "user_id", "trip_start", "lats", "lons"]))
    assert len(got) == 900 and (got["trip_start"] == got["other_start"]).all()
    assert set(zip(got["user_id"], got["other_user_id"])) == {("u0", "u1"), ("u1", "u0"), ("u2", "u1")}
    assert np.allclose(got["distance_m"], 63.71)


def test_trips_are_runs_of_movement(spark):
    steps = [(0, 0.0), (60, 0.001), (120, 0.008), (180, 0.008), (780, 0.02), (1381, 0.03), (1400, 0.04), (1420, 0.0301)]
    logs = [(i, "a", START + dt.timedelta(seconds=s), x, 0.0) for i, (s, x) in enumerate(steps)]
    logs += [(90, "a", START + dt.timedelta(seconds=60), 5.0, 5.0), (91, "nobody", START, 0.0, 0.0)]
    users = spark.createDataFrame([("a",), ("b",)], "user_dir string")
    logs = spark.createDataFrame(logs, "fix_id long, user_dir string, fix_time timestamp_ntz, lat double, lon double")
    got = trips.movement_trips(trips.logged_fixes(users, logs)).orderBy("trip_start").collect()
    seconds = [((r.trip_start - START).total_seconds(), (r.trip_end - START).total_seconds(), r.fixes) for r in got]
    assert seconds == [(0, 120, 3), (180, 780, 2)]  # the last run comes back to where it began
    assert got[0].distance_km == pytest.approx(_metres((0, 0), (0.008, 0)) / 1000)


def _dense(seconds, positions, stiffness=1000.0):
    n, rows = len(seconds), []
    for i in range(1, n - 1):
        a, b = seconds[i] - seconds[i - 1], seconds[i + 1] - seconds[i]
        row = np.zeros(n)
        row[i - 1:i + 2] = 1 / a, -1 / a - 1 / b, 1 / b
        rows.append(row * math.sqrt(2 * stiffness / (a + b)))
    d = np.array(rows).reshape(-1, n)
    return np.linalg.solve(np.eye(n) + d.T @ d, positions)


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 60])
def test_smoothing_solves_the_stated_problem(n):
    rng = np.random.default_rng(n)
    seconds = np.cumsum(rng.integers(1, 9, n)).astype(float)
    positions = rng.normal(size=(n, 2)) * 1e-3 + [39.9, 116.3]
    got = smoothing.smooth(seconds, positions, 1000.0)
    assert np.allclose(got, _dense(seconds, positions), atol=1e-11)
    assert np.allclose(got.mean(axis=0), positions.mean(axis=0), atol=1e-11)
    steady = np.outer(seconds, [1e-5, -2e-5]) + [39.9, 116.3]
    assert np.allclose(smoothing.smooth(seconds, steady, 1000.0), steady, atol=1e-11)


def test_smoothing_brings_noisy_tracks_closer(spark):
    rng = np.random.default_rng(1)
    rows, real = [], {}
    for f in range(5):
        t = np.cumsum(rng.integers(1, 6, 300))
        for k, s in enumerate(t.tolist()):
            real[f"f{f}", k] = place = (39.9 + 2e-3 * math.sin(s / 300), 116.3 + 1e-5 * s)
            noisy = [float(x + rng.normal() * 5e-5) for x in place]
            rows.append((f"f{f}", k, "u", START + dt.timedelta(seconds=s), *noisy))
    data = spark.createDataFrame(rows, smoothing.SMOOTHED).orderBy(F.rand(3))
    got = smoothing.smoothed_tracks(data).collect()
    assert len(got) == len(rows)

    def error(found):
        return sum(_metres(real[r[0], r[1]], r[4:6]) for r in found)
    assert error(got) < 0.5 * error(rows)
