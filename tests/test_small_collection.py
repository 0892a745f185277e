"""Answers worked out by hand on a made-up collection of three users."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from landing import label_line, plt_line, plt_text, write_landing
from trailspark.operators.activities import user_activities
from trailspark.plans import exercises, jobs
from trailspark.plans.dataset import Dataset

DAY = dt.datetime(2008, 3, 1)
STEP_KM = 0.11119492664455874  # a thousandth of a degree of latitude


def at(hour, minute):
    return DAY.replace(hour=hour, minute=minute)


@pytest.fixture()
def root(scratch_dir):
    walk = [plt_line(0.001 * i, 0, alt, at(8, m)) for i, (alt, m) in enumerate([(100, 0), (150, 1), (140, 9)])]
    taxi = [plt_line(1 + 0.01 * i, 0, -777, at(9, i)) for i in range(3)]
    labels = {"112": [label_line(at(8, 0), at(8, 10), "walk"), label_line(at(9, 0), at(9, 10), "Taxi"),
                      label_line(at(20, 0), at(21, 0), "walk")],
              "010": [label_line(at(7, 0), at(7, 30), "bus")]}
    files = [("112", "20080301080000.plt", DAY, plt_text(walk + taxi)),
             ("010", "20080301120000.plt", DAY, plt_text([plt_line(39.916, 116.397, 5, at(12, 0))]))]
    return write_landing(f"{scratch_dir}/landing", ["010", "020", "112"], ["112", "010"], labels, files)


def test_eleven_questions(spark, root):
    answers = {}
    for r in exercises.run_exercises(spark, root).collect():
        answers.setdefault(r.task, []).append(tuple(json.loads(r.row).values()))
    km = answers.pop(7)
    assert km == [("112", pytest.approx(2 * STEP_KM))]
    assert {task: sorted(rows) for task, rows in answers.items()} == {
        1: [("Activity", 4), ("Trackpoint", 7), ("User", 3)],
        2: [(2.0,)],
        3: [(1, "112", 3), (2, "010", 1)],
        4: [("112",)],
        5: [("bus", 1), ("taxi", 1), ("walk", 2)],
        6: [(2008, 4, 2008, 1, True)],
        8: [(1, "112", 50), (2, "010", 0), (3, "020", 0)],
        9: [("112", 1)],
        10: [("010",)],
        11: [("010", "bus", 1), ("112", "walk", 2)],
    }


def test_activity_stats(spark, root):
    got = {(r.user_id, r.line_no): r for r in jobs.activity_stats(spark, root).collect()}
    assert len(got) == 4
    walk, taxi, empty = got["112", 2], got["112", 3], got["112", 4]
    assert (walk.point_count, walk.altitude_gain, walk.gap_count) == (3, 50, 1)
    assert walk.distance_km == pytest.approx(2 * STEP_KM)
    assert (walk.first_point, walk.last_point) == (at(8, 0), at(8, 9))
    assert (taxi.transportation_mode, taxi.point_count, taxi.altitude_gain, taxi.gap_count) == ("taxi", 3, 0, 0)
    assert taxi.distance_km == pytest.approx(20 * STEP_KM)
    assert (empty.point_count, empty.distance_km, empty.first_point) == (0, 0.0, None)


def test_speed_quantiles_and_activities_of_a_user(spark, root):
    got = {r.transportation_mode: r for r in jobs.approx_speed_quantiles(spark, root).collect()}
    assert {mode: r.segments for mode, r in got.items()} == {"taxi": 2, "walk": 2}
    assert got["taxi"].p50_kmh == pytest.approx(10 * STEP_KM * 60)
    assert got["walk"].p50_kmh == pytest.approx(STEP_KM * 60 / 8)  # a step in eight minutes
    assert got["walk"].p99_kmh == pytest.approx(STEP_KM * 60)      # and one in a minute
    acts = Dataset.at(spark, root).activities
    assert {(r.user_id, r.line_no) for r in user_activities(acts, "112").collect()} == {
        ("112", 2), ("112", 3), ("112", 4)}
