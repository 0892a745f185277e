"""Hand-worked ingestion cases: users, label lines, trajectory files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from landing import label_line, plt_line, plt_text, write_landing
from trailspark.plans import jobs
from trailspark.plans.dataset import Dataset

T0 = dt.datetime(2008, 3, 1, 8, 0, 0)


def _points(n, start=T0, alt=100):
    return [plt_line(39.9 + i * 1e-5, 116.3, alt, start + dt.timedelta(seconds=i)) for i in range(n)]


def _root(scratch):
    files = [
        ("010", "full.plt", T0, plt_text(_points(2500))),
        ("010", "over.plt", T0, plt_text(_points(2501))),
        ("010", "blank_end.plt", T0, plt_text(_points(2500)) + "\n"),
        ("010", "unterminated.plt", T0, plt_text(_points(2500)) + _points(1)[0]),
        ("010", "header_only.plt", T0, plt_text([])),
        ("010", "empty.plt", T0, ""),
        ("010", "alts.plt", T0, plt_text([plt_line(39.9, 116.3, "492.7", T0),
                                          plt_line(39.9, 116.3, "-3.9", T0),
                                          plt_line(39.9, 116.3, "-777", T0)], crlf=True)),
        ("010", "bad.plt", T0, plt_text([plt_line("x", 116.3, 1, T0),
                                         "39.9,116.3,0,1,39508.5,2008-13-01,08:00:00",
                                         "39.9,116.3,0,1",
                                         "   ",
                                         "\t" + plt_line(39.9, 116.3, 5, T0) + " "])),
        # an older, partial upload of alts.plt: the newest upload wins
        ("010", "alts.plt", T0 - dt.timedelta(days=1), HEADER_PARTIAL),
        ("999", "nouser.plt", T0, plt_text(_points(3))),
    ]
    labels = {
        "010": [label_line(T0, T0 + dt.timedelta(minutes=10), "Walk"),
                "  " + label_line(T0, T0 + dt.timedelta(minutes=10), "Walk") + "\r",
                "",
                "2008/03/01 08:00:00\t2008/03/01 09:00:00",
                "2008/13/01 08:00:00\t2008/03/01 09:00:00\tbus"],
        "020": [label_line(T0, T0 + dt.timedelta(minutes=5), "bus")],
    }
    return write_landing(f"{scratch}/landing", users=["010", "020", "030"],
                         ids=["010\r", " 020", "", "777", "010"], labels=labels, files=files)


HEADER_PARTIAL = "header 1\nhead"


def test_users_flag_exact_ids(spark, scratch_dir):
    root = _root(scratch_dir)
    users = {r.id: r.has_labels for r in jobs.load_users(spark, root).collect()}
    assert users == {"010": True, "020": False, "030": False}


def test_activities_keep_repeats_and_quarantine_bad_lines(spark, scratch_dir):
    root = _root(scratch_dir)
    acts = jobs.load_activities(spark, root).collect()
    assert sorted(a.line_no for a in acts) == [2, 3]
    assert {a.transportation_mode for a in acts} == {"Walk"}
    assert len({a.id for a in acts}) == 2 and all(a.id > 0 for a in acts)
    bad = jobs.malformed_lines(spark, root).where("kind = 'labels'").collect()
    assert sorted(b.line_no for b in bad) == [5, 6]


def test_file_size_rule_and_parsing(spark, scratch_dir):
    root = _root(scratch_dir)
    pts = jobs.read_trajectories(spark, root)
    per_file = {r.source_file.split("/")[-1]: r["count"]
                for r in pts.groupBy("source_file").count().collect()}
    assert per_file == {"full.plt": 2500, "unterminated.plt": 2501, "alts.plt": 3, "bad.plt": 1}
    alts = sorted(r.altitude for r in pts.where("source_file like '%alts.plt'").collect())
    assert alts == [-777, -3, 492]
    skipped = {r.file_path.split("/")[-1]: r.newline_count
               for r in jobs.skipped_files(spark, root).collect()}
    assert skipped == {"over.plt": 2507, "blank_end.plt": 2507}


def test_malformed_point_lines_are_listed_with_raw_text(spark, scratch_dir):
    root = _root(scratch_dir)
    bad = jobs.malformed_lines(spark, root).where("kind = 'points'").orderBy("line_no").collect()
    assert [b.line_no for b in bad] == [7, 8, 9]
    assert bad[0].line.startswith("x,")


def test_file_quality_report_counts(spark, scratch_dir):
    root = _root(scratch_dir)
    rep = {r.file_path.split("/")[-1]: r for r in jobs.file_quality_report(spark, root).collect()}
    assert rep["alts.plt"].uploads == 2 and rep["alts.plt"].crlf
    assert (rep["bad.plt"].point_lines, rep["bad.plt"].malformed_lines,
            rep["bad.plt"].blank_lines) == (1, 3, 1)
    assert rep["over.plt"].skipped and rep["over.plt"].point_lines == 2501
    assert rep["empty.plt"].point_lines == 0 and rep["empty.plt"].first_time is None
    assert "nouser.plt" not in rep


def test_values_of_a_line_are_read_once(spark, scratch_dir):
    points = Dataset.at(spark, _root(scratch_dir)).points
    plan = points.where(F.col("lat") > 0)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 4
