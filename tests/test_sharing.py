"""Shareable points equal a plain version and don't lead back to their users."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import asin, cos, floor, radians, sin, sqrt

import pytest

from conftest import data_dir
from trailspark.operators.sharing import shareable_points
from trailspark.plans.dataset import Dataset, materialize
from trailspark.plans.places_jobs import shareable_trackpoints


def _metres(a, b):
    p, q = radians(a.lat), radians(b.lat)
    return 2 * 6371000 * asin(min(1, sqrt(
        sin((q - p) / 2) ** 2 + cos(p) * cos(q) * sin(radians(b.lon - a.lon) / 2) ** 2)))


def _plain(points, min_users):
    trips, last = [], None
    for p in sorted(points, key=lambda p: (p.user_id, p.date_time, p.source_file, p.line_no)):
        if last is None or p.user_id != last.user_id or (p.date_time - last.date_time).total_seconds() >= 300:
            trips.append([])
        trips[-1].append(p)
        last = p
    left = [p for t in trips for p in t if _metres(p, t[0]) > 200 and _metres(p, t[-1]) > 200]
    users = defaultdict(set)
    for p in left:
        users[floor(p.lat * 100), floor(p.lon * 100)].add(p.user_id)
    return [p for p in left if len(users[floor(p.lat * 100), floor(p.lon * 100)]) >= min_users]


@pytest.mark.parametrize("min_users", [1, 2, 5])
def test_equals_a_plain_version(spark, min_users):
    points = materialize(Dataset.at(spark, data_dir("sf0.001"))).trackpoints
    names = points.select("user_id").distinct().selectExpr("user_id", "concat('n', user_id) AS person")
    want = Counter(("n" + p.user_id, p.date_time, p.lat, p.lon) for p in _plain(points.collect(), min_users))
    got = Counter(map(tuple, shareable_points(points, names, min_users=min_users).collect()))
    assert got == want and (want or min_users > 1)
