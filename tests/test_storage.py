"""Stored tables: reruns replace, drops are repeatable, relabelling keeps
ids, the JDBC round trip is exact and integrity checks count bad rows."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir
from trailspark.operators import quality
from trailspark.plans import jobs
from trailspark.sources import ingest


def test_parsed_points_are_stored_compactly(spark, scratch_dir):
    text = "\n" * 6 + "39.9,116.3,0,100,39000.5,2009-01-01,10:00:00\n"  # made up for the test
    files = spark.createDataFrame([("Data/a/t.plt", "a", dt.datetime(2010, 1, 1), text)],
                                  "file_path string, user_dir string, modified_at timestamp_ntz, content string")
    parsed = ingest.parse_files(spark.createDataFrame([("a",)], "user_dir string"), files, f"{scratch_dir}/parsed")
    assert parsed.points.count() == 1
    assert all(name.endswith(".zstd.parquet") for name in parsed.points.inputFiles())


def test_jdbc_round_trip_is_exact(spark):
    out = jobs.jdbc_roundtrip(spark, data_dir("sf0.001")).collect()
    assert {r.table_name for r in out} == {"users", "activities", "trackpoints"}
    assert all(r.written_rows == r.read_rows and r.differing_rows == 0 for r in out)


def test_integrity_rules_count_offending_rows(spark):
    # Made-up tables with one violation of every rule.
    users = spark.createDataFrame([("a", True), ("a", False), ("x" * 31, False)],
                                  "id string, has_labels boolean")
    t = dt.datetime(2010, 1, 1)
    acts = spark.createDataFrame([(1, "a", "walk", t, t, 2), (2, "zz", "walk", t, t, 3)],
                                 "id long, user_id string, transportation_mode string, "
                                 "start_date_time timestamp_ntz, end_date_time timestamp_ntz, line_no long")
    pts = spark.createDataFrame([(1, 1, "a"), (1, None, "a"), (3, 9, "q")],
                                "id long, activity_id long, user_id string")
    got = {r.rule: r.violations for r in quality.check_integrity(users, acts, pts).collect()}
    assert got == {"users.id null or repeated": 2, "activities.id null or repeated": 0,
                   "trackpoints.id null or repeated": 2, "activities.user_id not in users": 1,
                   "trackpoints.user_id not in users": 1,
                   "trackpoints.activity_id not in activities": 1,
                   "string over 30 characters": 1}
