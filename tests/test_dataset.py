"""The stored load: reused, relabelled without parsing, and one move of text."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from landing import label_line, plt_line, plt_text, write_landing
from pyspark.sql import functions as F
from trailspark.operators.places import StayScan
from trailspark.plans.dataset import Dataset, materialize
from trailspark.sources import ingest

T0 = dt.datetime(2008, 3, 1, 8)


def _land(folder, mode_minutes, files=True):
    """Made-up input: ten points a minute apart, the first few labelled."""
    text = plt_text([plt_line(39.9, 116.3, 1, T0 + dt.timedelta(minutes=i)) for i in range(10)])
    return write_landing(folder, ["010"], ["010"],
                         {"010": [label_line(T0, T0 + dt.timedelta(minutes=mode_minutes), "walk")]},
                         [("010", "20080301080000.plt", T0, text)] if files else [])


def _replace_labels(root, scratch, minutes):
    other = _land(f"{scratch}/other", minutes)
    with open(f"{other}/label_lines.parquet", "rb") as new, open(f"{root}/label_lines.parquet", "wb") as old:
        old.write(new.read())


def test_changed_labels_parse_no_text(spark, scratch_dir, monkeypatch):
    root = _land(f"{scratch_dir}/landing", 3)
    first = {r.id: r.activity_line_no for r in materialize(Dataset.at(spark, root)).trackpoints.collect()}
    assert sorted(first.values(), key=str) == [2] * 3 + [None] * 7

    def no_parsing(*_):
        raise AssertionError("text was parsed again")

    monkeypatch.setattr(ingest, "parse_files", no_parsing)
    session = spark.newSession()
    assert materialize(Dataset.at(session, root)).trackpoints.count() == 10
    _replace_labels(root, scratch_dir, 6)
    again = {r.id: r.activity_line_no for r in materialize(Dataset.at(session, root)).trackpoints.collect()}
    assert again.keys() == first.keys()
    assert sorted(again.values(), key=str) == [2] * 6 + [None] * 4


def test_input_without_files_loads_no_points(spark, scratch_dir):
    loaded = materialize(Dataset.at(spark, _land(f"{scratch_dir}/landing", 3, files=False)))
    assert loaded.trackpoints.count() == loaded.skipped_files.count() == 0


@pytest.mark.parametrize("query", [ingest.read_trajectories, ingest.file_quality_report])
def test_text_moves_once_without_broadcasts(spark, scratch_dir, query):
    land = Dataset.at(spark, _land(f"{scratch_dir}/landing", 3)).landing
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = query(land.user_dirs, land.plt_files)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    nodes = [(m.end(), line) for line in plan.split("\n") if (m := re.match(r"[ :]*[+:]- ", line))]
    scans = [i for i, (_, line) in enumerate(nodes) if "FileScan" in line and "content#" in line]
    assert len(scans) == 1
    depth, moves = nodes[scans[0]][0], 0
    for indent, line in reversed(nodes[:scans[0]]):
        if indent < depth:  # a node above the scan of the text
            depth, moves = indent, moves + ("Exchange" in line)
    assert moves == 1, plan


def test_endless_stay_needs_little_memory():
    import numpy as np
    import pandas as pd

    scan, found, most = StayScan(200.0, 20.0), [], 0
    seconds = np.arange(10_000)
    for k in range(100):  # a million made-up points at one place, one a second
        times = pd.to_datetime(k * 10_000 + seconds, unit="s")
        found += scan(pd.DataFrame({"user_id": "a", "date_time": times, "lat": 39.9, "lon": 116.3}))
        most = max(most, scan.held.shape[1])
    found += scan(None)
    assert most <= 1200
    assert [(r[0], r[3], round(r[4], 6)) for r in found] == [("a", 1_000_000, 39.9)]
