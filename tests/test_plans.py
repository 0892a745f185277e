"""Plan checks: jobs stay on the JVM (no Python evaluation) and never funnel
rows through a single partition. The only single-partition exchange allowed
carries a per-bucket summary (one row per hour or day of the time span),
whose size does not grow with the number of rows."""

from __future__ import annotations

import re

import pytest

from conftest import data_dir
from trailspark.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "FlatMapCoGroupsInPandas")
PER_KEY_JOBS = ["segment_distances", "time_gaps", "altitude_steps", "speed_outliers",
                "trip_segments", "next_points", "label_coverage", "grid_density",
                "users_near", "distance_per_user_mode", "activity_stats", "daily_user_summary",
                "overlapping_labels", "activity_at", "spot_visitors", "time_gaps_timeline"]
BUCKET_SUMMARY = re.compile(r"(Hash|Sort|ObjectHash)Aggregate\(keys?=\[_(ra_bucket|seq_bucket|seq_hour|ff_bucket)#\d+\]")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PER_KEY_JOBS)
def test_job_plan_is_jvm_only_and_partitioned(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert BUCKET_SUMMARY.search(lines[i + 1]), lines[i + 1]


def test_filters_reach_the_parquet_scan(spark):
    df = jobs.users_near(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(lat), IsNotNull(lon), GreaterThanOrEqual(lat" in plan
    assert "ReadSchema: struct<user_id:string,lat:double,lon:double>" in plan
