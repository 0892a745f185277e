"""Worked cases for distance, altitude, gaps, the spot box and activity
summaries, built from made-up landing rows."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from landing import label_line, plt_line, plt_text, write_landing
from trailspark.operators import activities as act
from trailspark.operators import movement, quality
from trailspark.plans.dataset import Dataset


def at(y, mo, d, h, mi, s=0):
    return dt.datetime(y, mo, d, h, mi, s)


def _data(spark, root):
    return Dataset.at(spark, root)


def test_distance_walked_sums_segments_within_walks(spark, scratch_dir):
    w1, w2 = at(2008, 5, 1, 8, 0), at(2008, 6, 1, 8, 0)
    old = at(2007, 12, 31, 23, 50)
    labels = {"112": [label_line(w1, w1 + dt.timedelta(hours=1), "walk"),
                      label_line(w2, w2 + dt.timedelta(hours=1), "Walk"),
                      label_line(old, old + dt.timedelta(hours=1), "walk")]}
    files = [("112", "a.plt", w1, plt_text([plt_line(0, 0, 1, w1 + dt.timedelta(minutes=1)),
                                            plt_line(0, 1, 1, w1 + dt.timedelta(minutes=2))])),
             ("112", "b.plt", w2, plt_text([plt_line(10, 0, 1, w2 + dt.timedelta(minutes=1)),
                                            plt_line(11, 0, 1, w2 + dt.timedelta(minutes=2))])),
             ("112", "c.plt", old, plt_text([plt_line(5, 5, 1, old + dt.timedelta(minutes=1)),
                                             plt_line(6, 6, 1, at(2008, 1, 1, 0, 5))]))]
    root = write_landing(f"{scratch_dir}/l", ["112", "113"], ["112"], labels, files)
    d = _data(spark, root)
    got = movement.distance_travelled(d.trackpoints, d.activities).collect()
    assert [r.user_id for r in got] == ["112"]
    assert got[0].distance_km == pytest.approx(222.389853, abs=1e-6)
    none = movement.distance_travelled(d.trackpoints, d.activities, user_id="113").collect()
    assert none[0].distance_km == 0.0


def test_altitude_gain_and_timeline_variant(spark, scratch_dir):
    w1, w2 = at(2009, 1, 1, 8, 0), at(2009, 1, 2, 8, 0)
    labels = {"010": [label_line(w1, w1 + dt.timedelta(hours=1), "walk"),
                      label_line(w2, w2 + dt.timedelta(hours=1), "walk")]}
    alts1, alts2 = [100, 110, -777, 105, 125], [500, 510, 530]
    files = [("010", "a.plt", w1, plt_text([plt_line(39.9, 116.3, a, w1 + dt.timedelta(minutes=i))
                                            for i, a in enumerate(alts1)])),
             ("010", "b.plt", w2, plt_text([plt_line(39.9, 116.3, a, w2 + dt.timedelta(minutes=i))
                                            for i, a in enumerate(alts2)]))]
    root = write_landing(f"{scratch_dir}/l", ["010", "020"], ["010"], labels, files)
    d = _data(spark, root)
    gain = {r.user_id: r.altitude_gain for r in
            movement.altitude_gain(d.users, d.trackpoints, d.activities).collect()}
    assert gain == {"010": 60, "020": 0}
    timeline = {r.user_id: r.altitude_gain for r in
                movement.altitude_gain_timeline(d.trackpoints, d.activities).collect()}
    assert timeline == {"010": 50}
    top = movement.top_altitude_gain(d.users, d.trackpoints, d.activities).collect()
    assert [(r.rank, r.user_id, r.altitude_gain) for r in top] == [(1, "010", 60), (2, "020", 0)]


def test_gaps_per_activity_and_on_one_timeline(spark, scratch_dir):
    day = dt.datetime(2010, 3, 1)
    lab = {"010": [label_line(day + dt.timedelta(hours=8), day + dt.timedelta(hours=8, minutes=30), "walk"),
                   label_line(day + dt.timedelta(hours=9), day + dt.timedelta(hours=9, minutes=30), "walk"),
                   label_line(day + dt.timedelta(hours=10), day + dt.timedelta(hours=10, minutes=30), "walk"),
                   label_line(day + dt.timedelta(hours=23), day + dt.timedelta(hours=25), "walk")]}

    def pts(*offsets):
        return plt_text([plt_line(39.9, 116.3, 1, day + o) for o in offsets])

    td = dt.timedelta
    files = [("010", "a.plt", day, pts(td(hours=8, seconds=30), td(hours=8, minutes=5, seconds=29))),
             ("010", "b.plt", day, pts(td(hours=9), td(hours=9, minutes=5))),
             ("010", "c.plt", day, pts(td(hours=10), td(hours=10, minutes=6))),
             ("020", "d.plt", day, pts(td(hours=10, minutes=3), td(hours=11))),
             ("010", "e.plt", day, pts(td(hours=23, minutes=58), td(hours=24, minutes=4)))]
    root = write_landing(f"{scratch_dir}/l", ["010", "020"], ["010"], lab, files)
    d = _data(spark, root)
    per = {r.user_id: r.invalid_count for r in quality.invalid_activity_counts(d.trackpoints).collect()}
    assert per == {"010": 3}
    line = {r.user_id: r.invalid_count for r in
            quality.invalid_activity_counts(d.trackpoints, scope="timeline").collect()}
    assert line == {"010": 2}
    nxt = {r.source_file.split("/")[-1]: r.minutes_to_next
           for r in quality.next_points(d.trackpoints).where("next_date_time is not null").collect()}
    assert nxt == {"a.plt": 4, "b.plt": 5, "c.plt": 6, "e.plt": 6}


def test_box_edges_follow_double_arithmetic(spark, scratch_dir):
    when = at(2009, 5, 1, 8, 0)
    inside = [(39.916, 116.397), (39.915, 116.397), (39.916, 116.398)]
    outside = [(39.917, 116.397), (39.916, 116.396)]
    files = [(f"{i:03d}", "p.plt", when, plt_text([plt_line(la, lo, 1, when)]))
             for i, (la, lo) in enumerate(inside + outside)]
    users = [f"{i:03d}" for i in range(5)]
    spots = [(1, "centre", 39.916, 116.397, None), (2, "far", 10.0, 10.0, 0.5)]
    root = write_landing(f"{scratch_dir}/l", users, [], {}, files, spots=spots)
    d = _data(spark, root)
    near = sorted(r.user_id for r in movement.users_near(d.trackpoints).collect())
    assert near == ["000", "001", "002"]
    vis = {r.spot_id: (r.user_count, r.point_count)
           for r in movement.spot_visitors(d.trackpoints, d.landing.spots).collect()}
    assert vis == {1: (3, 3), 2: (0, 0)}


def test_activity_summaries(spark):
    rows = [(1, "010", "walk", at(2008, 1, 1, 8, 0), at(2008, 1, 1, 8, 59, 59), 2),
            (2, "010", "walk", at(2008, 1, 2, 8, 0), at(2008, 1, 2, 8, 59, 59), 3),
            (3, "010", "taxi", at(2008, 12, 31, 23, 30), at(2009, 1, 1, 1, 29, 59), 4),
            (4, "020", "bus", at(2009, 5, 1, 8, 0), at(2009, 5, 1, 13, 0), 2),
            (5, "020", "Walk", at(2009, 5, 2, 8, 0), at(2009, 5, 2, 8, 30), 3)]
    a = spark.createDataFrame(rows, "id long, user_id string, transportation_mode string, "
                                    "start_date_time timestamp_ntz, end_date_time timestamp_ntz, line_no long")
    assert act.avg_activities_per_user(a).first().avg_activities == 2.5
    assert [r.user_id for r in act.users_by_mode(a, "Taxi").collect()] == ["010"]
    assert {r.transportation_mode: r.activity_count for r in act.mode_counts(a).collect()} == \
        {"walk": 3, "bus": 1, "taxi": 1}
    assert {r.year: r.activity_count for r in act.activities_per_year(a).collect()} == {2008: 3, 2009: 2}
    assert {r.year: r.hours for r in act.hours_per_year(a).collect()} == {2008: 1, 2009: 5}
    cmp = act.compare_top_years(a).first()
    assert (cmp.activities_year, cmp.hours_year, cmp.same_year) == (2008, 2009, False)
    top = {r.user_id: (r.transportation_mode, r.activity_count)
           for r in act.top_mode_per_user(a).collect()}
    assert top == {"010": ("walk", 2), "020": ("bus", 1)}
    empty = a.where("false")
    assert act.compare_top_years(empty).count() == 0
    assert act.avg_activities_per_user(empty).first().avg_activities is None


def test_sparse_cells_count_their_users_closely(spark):
    points = spark.range(200_000).select(
        (F.floor(F.col("id") / 10) % 200 / 100 + 0.005).alias("lat"),
        (F.floor(F.col("id") / 2000) / 100 + 0.005).alias("lon"),
        F.concat(F.lit("u"), F.xxhash64("id").cast("string")).alias("user_id"))
    cells = movement.approx_distinct_users_per_cell(points)
    assert cells.count() == 20_000
    assert cells.filter("abs(user_count_estimate - 10) > 0.5 or point_count <> 10").count() == 0
