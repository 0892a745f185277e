"""Changes of mode are found in made-up trips that walk, ride and walk."""

from __future__ import annotations

import datetime as dt
import random

from trailspark.operators import stages

SCHEMA = "trip string, n int, date_time timestamp_ntz, lat double, lon double, mode string"
SPEEDS = {"walk": 5.0, "bike": 16.0, "bus": 30.0, "train": 120.0}  # km/h
START = dt.datetime(2010, 1, 1)


def _trip(name, parts, rng):
    """Points of a trip; ``parts`` are modes and their numbers of points."""
    when, lat, rows = START, 39.9, []
    for mode, points in parts:
        for _ in range(points):
            seconds = rng.choice([2, 5, 10])
            speed = SPEEDS[mode] * rng.uniform(0.7, 1.3) * (mode != "bus" or rng.random() > 0.2)
            when, lat = when + dt.timedelta(seconds=seconds), lat + speed * seconds / 3600 / 111.2
            rows.append((name, len(rows), when, lat + rng.gauss(0, 1e-5), 116.3, mode))
    return rows


def test_switches_are_found(spark):
    rng = random.Random(6)
    known = [r for k in range(40) for r in _trip(f"k{k}", [(rng.choice(list(SPEEDS)), rng.randint(60, 200))], rng)]
    mixed = {f"m{k}": list(zip(rng.sample(list(SPEEDS), 3), [rng.randint(60, 150) for _ in range(3)])) for k in range(12)}
    trips = [r for name, parts in mixed.items() for r in _trip(name, parts, rng)] + _trip("one", [("walk", 1)], rng)
    model = stages.learn_stages(spark.createDataFrame(known, SCHEMA), ["trip"], ["n"])
    got = stages.trip_stages(spark.createDataFrame(trips, SCHEMA).drop("mode"), ["trip"], ["n"], model).collect()
    found = {}
    for r in sorted(got, key=lambda r: r.stage):
        before = found.setdefault(r.trip, [])
        assert r.stage == len(before) + 1 and r.first_point == (before[-1].last_point + 1 if before else 1)
        assert not before or before[-1].mode != r.mode
        before.append(r)
    assert [(r.mode, r.last_point) for r in found.pop("one")][0][1] == 1
    for name, parts in mixed.items():
        assert [r.mode for r in found[name]] == [mode for mode, _ in parts]
        assert found[name][-1].last_point == sum(n for _, n in parts)
        assert abs(found[name][0].last_point - parts[0][1]) <= 12
