"""Stay points against a brute-force scan; simplification keeps every point
within tolerance; place clusters equal connected components of dense cells."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from trailspark.operators import density, places

SCHEMA = ("user_id string, source_file string, line_no int, date_time timestamp_ntz, "
          "lat double, lon double, activity_id long, activity_line_no long")


def _hav_m(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371000.0 * math.asin(min(1.0, math.sqrt(h)))


def _walk(seed, users=3, n=400):
    """Made-up tracks mixing standing still, wandering and jumps."""
    rnd = random.Random(seed)
    rows = []
    for u in range(users):
        lat, lon = 39.9, 116.3
        when = dt.datetime(2010, 1, 1)
        for i in range(n):
            mode = rnd.random()
            if mode < 0.5:
                lat += rnd.uniform(-3e-4, 3e-4)
            elif mode < 0.95:
                lat += rnd.uniform(-2e-3, 2e-3)
                lon += rnd.uniform(-2e-3, 2e-3)
            else:
                lat += rnd.uniform(-0.05, 0.05)
            when += dt.timedelta(seconds=rnd.choice([5, 30, 60, 600]))
            rows.append((f"{u:03d}", f"f{u}", i + 7, when, lat, lon, 1, 2))
    return rows


def _brute_stays(rows, dist_m=200.0, min_minutes=20.0):
    out = []
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], []).append(r)
    for user, ps in by_user.items():
        ps.sort(key=lambda r: (r[3], r[1], r[2]))
        i, n = 0, len(ps)
        while i < n:
            j = i
            while j + 1 < n and _hav_m((ps[i][4], ps[i][5]), (ps[j + 1][4], ps[j + 1][5])) <= dist_m:
                j += 1
            if (ps[j][3] - ps[i][3]).total_seconds() >= min_minutes * 60:
                out.append((user, ps[i][3], ps[j][3], j - i + 1))
                i = j + 1
            else:
                i += 1
    return sorted(out)


def test_stay_points_match_a_sequential_scan(spark):
    rows = _walk(1)
    got = places.stay_points(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.user_id, r.arrive, r.leave, r.points) for r in got) == _brute_stays(rows)
    assert len(got) > 0


def _seg_dist(p, a, b):
    # Local planar approximation in metres, as the simplifier uses.
    k = math.cos(math.radians(a[0]))
    ax, ay = math.radians(a[1]) * 6371000 * k, math.radians(a[0]) * 6371000
    bx, by = math.radians(b[1]) * 6371000 * k, math.radians(b[0]) * 6371000
    px, py = math.radians(p[1]) * 6371000 * k, math.radians(p[0]) * 6371000
    dx, dy = bx - ax, by - ay
    if dx == dy == 0:
        return math.hypot(px - ax, py - ay)
    u = max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / (dx * dx + dy * dy)))
    return math.hypot(px - ax - u * dx, py - ay - u * dy)


def test_simplified_path_stays_within_tolerance(spark):
    rows = _walk(2, users=2, n=300)
    kept = places.simplify_trajectories(spark.createDataFrame(rows, SCHEMA), tol_m=15.0).collect()
    keep = {(r.source_file, r.line_no) for r in kept}
    assert 0 < len(keep) < len(rows)
    for f in {r[1] for r in rows}:
        ps = sorted((r for r in rows if r[1] == f), key=lambda r: (r[3], r[2]))
        idx = [i for i, r in enumerate(ps) if (r[1], r[2]) in keep]
        for a, b in zip(idx, idx[1:]):
            for p in ps[a + 1:b]:
                assert _seg_dist((p[4], p[5]), (ps[a][4], ps[a][5]), (ps[b][4], ps[b][5])) <= 15.0 + 0.5


STAYS = ("user_id string, arrive timestamp_ntz, leave timestamp_ntz, points long, lat double, lon double, "
         "first_lat double, first_lon double")


def _stay(user, cell_lat, cell_lon, start=0, minutes=30, night=dt.datetime(2010, 1, 1, 22)):
    """A made-up stay that begins in a cell and has its mean in the next."""
    arrive = night + dt.timedelta(minutes=start)
    at = [(c + 0.5) / 500 for c in (cell_lat + 1, cell_lon, cell_lat, cell_lon)]
    return (user, arrive, arrive + dt.timedelta(minutes=minutes), 3, *at)


def test_place_clusters_merge_touching_dense_cells(spark):
    # Two cells that touch at a corner, a lone one, and one with too few stays.
    stays = [_stay(u, a, b) for u, a, b in (("a", 100, 100), ("b", 100, 100), ("a", 101, 99), ("c", 101, 99),
                                            ("d", 300, 300), ("d", 300, 300), ("e", 500, 500))]
    placed = places.with_places(spark.createDataFrame(stays, STAYS), min_stays=2)
    assert sorted(tuple(r) for r in places.place_clusters(placed).collect()) == [(100, 100, 2, 4, 3), (300, 300, 1, 2, 1)]


def test_long_chain_of_cells_is_one_place(spark):
    stays = [_stay(u, -1, i - 500) for i in range(1000) for u in "ab"]
    placed = places.with_places(spark.createDataFrame(stays, STAYS), min_stays=2)
    assert [tuple(r) for r in places.place_clusters(placed).collect()] == [(-1, -500, 1000, 2000, 2)]


def test_flows_count_direct_moves_between_places(spark):
    # Cells 100, 200 and 300 are places, 400 is visited once.
    visits = [("a", 0, 100), ("a", 60, 200), ("a", 270, 100),     # both ways, over midnight
              ("a", 481, 300),                                    # a minute too late
              ("b", 0, 100), ("b", 40, 200),
              ("b", 80, 400), ("b", 120, 300), ("b", 160, 300)]   # broken by a stay elsewhere
    df = spark.createDataFrame([_stay(u, c, c, start) for u, start, c in visits], STAYS)
    got = sorted(tuple(r) for r in places.place_flows(places.with_places(df, min_stays=2)).collect())
    assert got == [(100, 100, 200, 200, 2, 2, 20.0), (200, 200, 100, 100, 1, 1, 180.0)]


def test_density_splits_crowded_cells_without_a_row_per_level(spark):
    rnd = random.Random(3)
    # Made-up points: a crowd in one spot, a town around it and some far away.
    rows = [(f"u{i % 7}", 40.0, 116.0) for i in range(30)] + [
        (f"u{i % 5}", 40 + rnd.gauss(0, 0.01), 116 + rnd.gauss(0, 0.01)) for i in range(300)] + [
        ("far", rnd.uniform(-95, 95), rnd.uniform(-185, 185)) for _ in range(60)]
    got = density.adaptive_density(spark.createDataFrame(rows, "user_id string, lat double, lon double"), 10)
    assert "explode" not in got._jdf.queryExecution().optimizedPlan().toString()
    cells = {}
    for user, lat, lon in rows:
        if -90 <= lat < 90 and -180 <= lon < 180:
            for n in range(21):
                cell = n, int((lat + 90) / 180 * 2 ** n), int((lon + 180) / 360 * 2 ** n)
                cells.setdefault(cell, []).append(user)
    want = {(n, r, c, len(us), len(set(us))) for (n, r, c), us in cells.items()
            if (n == 20 or len(us) <= 10) and (n == 0 or len(cells[n - 1, r // 2, c // 2]) > 10)}
    assert {tuple(r) for r in got.collect()} == want
