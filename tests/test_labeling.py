"""Labelling: interval join, as-written catch-up cursor and time probes,
on a hand-worked day and against brute-force versions on random input."""

from __future__ import annotations

import datetime as dt
import random

from trailspark.operators import labeling

D = dt.datetime(2008, 3, 1)
ACT_SCHEMA = ("id long, user_id string, transportation_mode string, "
              "start_date_time timestamp_ntz, end_date_time timestamp_ntz, line_no long")
PT_SCHEMA = "user_id string, source_file string, line_no int, date_time timestamp_ntz"


def t(h, m, s=0):
    return D + dt.timedelta(hours=h, minutes=m, seconds=s)


ACTS = [(1, "010", "walk", t(8, 0), t(8, 10), 2), (2, "010", "walk", t(8, 10), t(8, 20), 3),
        (3, "010", "bus", t(9, 0), t(9, 10), 4), (4, "010", "car", t(10, 0), t(10, 30), 5)]
POINTS = [("010", "a", 7, t(7, 59)), ("010", "a", 8, t(8, 0)), ("010", "a", 9, t(8, 9, 59)),
          ("010", "a", 10, t(8, 10)), ("010", "a", 11, t(8, 20)),
          ("010", "b", 7, t(10, 0)), ("010", "b", 8, t(10, 0, 6)), ("010", "b", 9, t(10, 0, 12)),
          ("010", "b", 10, t(10, 0, 18))]
# Expected activity line per (file, line): half-open join, catch-up cursor.
HALF_OPEN = {7: None, 8: 2, 9: 2, 10: 3, 11: None}
CATCHUP_B = {7: 3, 8: 4, 9: 5, 10: 5}


def test_half_open_join_on_the_worked_day(spark):
    acts = spark.createDataFrame(ACTS, ACT_SCHEMA)
    pts = spark.createDataFrame(POINTS, PT_SCHEMA)
    got = {(r.source_file, r.line_no): r.activity_line_no
           for r in labeling.label_trackpoints(pts, acts).collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == "a"} == HALF_OPEN
    assert {k[1]: v for k, v in got.items() if k[0] == "b"} == {7: 5, 8: 5, 9: 5, 10: 5}


def test_catchup_cursor_lags_at_file_start(spark):
    acts = spark.createDataFrame(ACTS, ACT_SCHEMA)
    pts = spark.createDataFrame(POINTS, PT_SCHEMA)
    got = {(r.source_file, r.line_no): r.activity_line_no
           for r in labeling.label_trackpoints_catchup(pts, acts).collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == "a"} == HALF_OPEN
    assert {k[1]: v for k, v in got.items() if k[0] == "b"} == CATCHUP_B


def _random_case(seed, users=3, acts_per_user=12, files=8, pts_per_file=25, shuffle=0.2):
    """Random made-up labels (some inverted, one repeated) and files (some
    out of time order) for brute-force comparisons."""
    rnd = random.Random(seed)
    acts, pts = [], []
    aid = 1
    for u in range(users):
        user = f"{u:03d}"
        for k in range(acts_per_user):
            s = D + dt.timedelta(minutes=rnd.randint(0, 600))
            e = s + dt.timedelta(minutes=rnd.randint(-20, 90))  # some inverted
            acts.append((aid, user, "walk", s, e, k + 2))
            aid += 1
        acts.append((aid, user, "walk", acts[-1][3], acts[-1][4], acts_per_user + 2))  # copy
        aid += 1
        for f in range(files):
            base = D + dt.timedelta(minutes=rnd.randint(0, 650))
            times = sorted(base + dt.timedelta(seconds=rnd.randint(0, 4000)) for _ in range(pts_per_file))
            if rnd.random() < shuffle:
                rnd.shuffle(times)
            for i, tm in enumerate(times):
                pts.append((user, f"{user}/f{f}", i + 7, tm))
    return acts, pts


def _brute_half_open(acts, pts):
    out = {}
    for user, f, ln, tm in pts:
        cands = sorted((a[3], a[5]) for a in acts
                       if a[1] == user and a[3] <= tm < a[4])
        out[(f, ln)] = cands[0][1] if cands else None
    return out


def _brute_catchup(acts, pts):
    out = {}
    files = {}
    for p in pts:
        files.setdefault(p[1], []).append(p)
    for f, ps in files.items():
        ps.sort(key=lambda p: p[2])
        a = sorted((x for x in acts if x[1] == ps[0][0]), key=lambda x: (x[3], x[5]))
        c = 0
        for user, _, ln, tm in ps:
            lab = None
            if c < len(a) and not a[c][3] > tm:
                if a[c][4] > tm:
                    lab = a[c][5]
                else:
                    c += 1
                    if c < len(a) and not a[c][3] > tm:
                        lab = a[c][5]
            out[(f, ln)] = lab
    return out


def test_interval_join_matches_brute_force(spark):
    for seed in range(3):
        acts, pts = _random_case(seed)
        df = labeling.label_trackpoints(spark.createDataFrame(pts, PT_SCHEMA),
                                        spark.createDataFrame(acts, ACT_SCHEMA))
        got = {(r.source_file, r.line_no): r.activity_line_no for r in df.collect()}
        assert df.count() == len(pts)
        assert got == _brute_half_open(acts, pts)


def test_catchup_matches_brute_force_in_and_out_of_order(spark):
    for seed in range(3):
        acts, pts = _random_case(seed, shuffle=0.5)
        df = labeling.label_trackpoints_catchup(spark.createDataFrame(pts, PT_SCHEMA),
                                                spark.createDataFrame(acts, ACT_SCHEMA))
        got = {(r.source_file, r.line_no): r.activity_line_no for r in df.collect()}
        assert got == _brute_catchup(acts, pts)


def test_catchup_sends_no_row_per_point_to_every_task(spark):
    acts, pts = _random_case(1)
    df = labeling.label_trackpoints_catchup(spark.createDataFrame(pts, PT_SCHEMA),
                                            spark.createDataFrame(acts, ACT_SCHEMA))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    joins = [line for line in plan.splitlines() if "Join" in line and "rank#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_activity_at_matches_brute_force(spark):
    acts, _ = _random_case(5)
    rnd = random.Random(9)
    probes = []
    for i in range(300):
        user = rnd.choice(["000", "001", "002", None])
        when = D + dt.timedelta(minutes=rnd.randint(0, 700))
        probes.append((i, user, when))
    probes += [(1000 + i, a[1], a[4]) for i, a in enumerate(acts[:10])]  # closed end
    df = labeling.activity_at(
        spark.createDataFrame(probes, "probe_id long, user_dir string, probe_time timestamp_ntz"),
        spark.createDataFrame(acts, ACT_SCHEMA))
    got = {r.probe_id: (r.activity_user_id, r.activity_line_no) for r in df.collect()}
    want = {}
    for pid, user, when in probes:
        c = sorted((a[3], a[1], a[5]) for a in acts
                   if (user is None or a[1] == user) and a[3] <= when <= a[4])
        want[pid] = (c[0][1], c[0][2]) if c else (None, None)
    assert got == want


def test_probes_survive_a_label_without_end(spark):
    # A mistyped year makes an activity of eight thousand years.
    acts = spark.createDataFrame([*ACTS, (9, "020", "walk", t(9, 30), dt.datetime(9999, 12, 31), 2)], ACT_SCHEMA)
    probes = spark.createDataFrame([(1, None, t(10, 15)), (2, "020", dt.datetime(5000, 1, 1)), (3, "010", t(10, 15)),
                                    (4, None, t(8, 10)), (5, "020", t(9, 0)), (6, None, t(8, 30))],
                                   "probe_id int, user_dir string, probe_time timestamp_ntz")
    got = {r.probe_id: (r.activity_user_id, r.activity_line_no) for r in labeling.activity_at(probes, acts).collect()}
    assert got == {1: ("020", 2), 2: ("020", 2), 3: ("010", 5), 4: ("010", 2), 5: (None, None), 6: (None, None)}
