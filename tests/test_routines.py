"""Routes and the importance of places against plain versions. All stays and
moves are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from trailspark.operators import routines

PLACED = ("user_id string, arrive timestamp_ntz, leave timestamp_ntz, lat double, lon double, "
          "cell_lat int, cell_lon int")


def _visits(seed=5):
    rng = random.Random(seed)
    rows, days = [], defaultdict(list)
    for user, day in itertools.product("abcd", range(6)):
        for hour in range(rng.randrange(8)):
            at = dt.datetime(2010, 3, 1 + day, 8 + hour)
            place = rng.choice([1, 2, 3, None])
            rows.append((user, at, at + dt.timedelta(minutes=30), 1.0, 1.0, place, place and -place))
            if place and days[user, day][-1:] != [place]:
                days[user, day].append(place)
    rng.shuffle(rows)
    return rows, days


def test_frequent_routes_match_all_subsequences(spark):
    rows, days = _visits()
    followers = defaultdict(set)
    for key, visited in days.items():
        for size in range(2, len(visited) + 1):
            for route in itertools.combinations(visited, size):
                followers[route].add(key)
    want = {(">".join(f"{p}:{-p}" for p in route), len(route), len(keys), len({user for user, _ in keys}))
            for route, keys in followers.items() if len(keys) >= 3}
    got = [tuple(r) for r in routines.frequent_routes(spark.createDataFrame(rows, PLACED)).collect()]
    assert len(got) == len(want) > 10 and set(got) == want
    assert max(places for _, places, _, _ in got) > 2


def test_no_stays_give_no_routes(spark):
    assert routines.frequent_routes(spark.createDataFrame([], PLACED)).count() == 0


@pytest.mark.parametrize("moves", [[], [(0, 1, 3), (1, 0, 1), (1, 2, 1), (3, 2, 5), (2, 3, 2), (4, 0, 9)]])
def test_importance_matches_a_dense_solution(spark, moves):
    n = 7  # places 5 and 6 have no moves at all
    step = np.zeros((n, n))
    for a, b, count in moves:
        step[b, a] = count
    leaving = step.sum(axis=0)
    step = np.where(leaving > 0, 0.85 * step / np.maximum(leaving, 1) + 0.15 / n, 1 / n)
    want = np.full(n, 1 / n)
    for _ in range(500):
        want = step @ want
    cells = spark.createDataFrame([(i, -i) for i in range(n)], "cell_lat int, cell_lon int")
    flows = spark.createDataFrame([(a, -a, b, -b, c) for a, b, c in moves],
                                  "from_cell_lat int, from_cell_lon int, to_cell_lat int, to_cell_lon int, moves long")
    got = {r.cell_lat: r.score for r in routines.place_importance(cells, flows).collect()}
    assert [got[i] for i in range(n)] == pytest.approx(want.tolist(), abs=1e-8)
    assert sum(got.values()) == pytest.approx(1)
