"""The history of points equals a load of the uploads known at any moment."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from landing import plt_line, plt_text, write_landing
from trailspark.operators.history import point_history, points_as_of
from trailspark.sources.ingest import read_trajectories
from trailspark.sources.landing import Landing

DAY = dt.datetime(2009, 1, 1)


def _check(spark, land, moments):
    found = point_history(land.user_dirs, land.plt_files).cache()
    for moment in moments:
        at = F.lit(moment).cast("timestamp_ntz")
        want = read_trajectories(land.user_dirs, land.plt_files.where(F.col("modified_at") <= at))
        got = points_as_of(found, at).select(*want.columns)
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    return found


def test_stretches_of_equal_points(spark, scratch_dir):
    # Made-up uploads of one file: it grows, changes, is cut short, and comes back.
    a, b, c = (plt_line(39.9, 116.3 + k, 100, DAY + dt.timedelta(seconds=k)) for k in range(3))
    texts = [[a], [a, b], [c, b], [a], ["bad line", b], [a] * 2502, [a, b]]
    files = [("001", "x.plt", DAY + dt.timedelta(days=i), plt_text(t)) for i, t in enumerate(texts)]
    files += [files[1], ("ghost", "y.plt", DAY, plt_text([a]))]
    land = Landing(spark, write_landing(f"{scratch_dir}/land", ["001"], files=files))
    found = _check(spark, land, [DAY + dt.timedelta(hours=h) for h in (-1, 0, 12, 24, 36, 60, 84, 108, 132, 200)])
    days = {(r.line_no, r.lon, (r.valid_from - DAY).days, r.valid_to and (r.valid_to - DAY).days)
            for r in found.where("line_no < 10").collect()}
    assert days == {(7, 116.3, 0, 2), (7, 118.3, 2, 3), (7, 116.3, 3, 4), (7, 116.3, 6, None),
                    (8, 117.3, 1, 3), (8, 117.3, 4, 5), (8, 117.3, 6, None)}


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_any_moment_equals_a_load(spark, name):
    land = Landing(spark, data_dir(name))
    first, last = land.plt_files.agg(F.min("modified_at"), F.max("modified_at")).first()
    _check(spark, land, [first + (last - first) * share for share in (0, 0.4, 0.9, 1)])
