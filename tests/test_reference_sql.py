"""Every job with reference SQL returns exactly what the SQL states.

The SQL is written the plain way (range joins, unpartitioned windows), so it
checks the scalable Spark formulations independently. ``odd`` holds nulls,
repeated rows and repeated keys; ``sf0.01`` is a regular sample.
"""

from __future__ import annotations

import pytest

from compare import diff
from conftest import data_dir
from trailspark.plans import jobs, places_jobs
from trailspark.plans.reference_sql import reference_queries

QUERIES = reference_queries()
CORE = ["load_users", "malformed_lines", "file_quality_report", "read_trajectories",
        "table_counts", "top_users_by_activities", "compare_top_years", "overlapping_labels",
        "activity_at", "segment_distances", "distance_travelled", "top_altitude_gain",
        "altitude_gain_timeline", "time_gaps", "time_gaps_timeline", "next_points",
        "trip_segments", "spot_visitors", "daily_user_summary", "clean_trackpoints",
        "travel_companions", "adaptive_density"]


def _job(name):
    return getattr(jobs, name, None) or getattr(places_jobs, name, None) or getattr(jobs, f"{name}_job")


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_on_odd_rows(spark, name):
    root = data_dir("odd")
    assert diff(_job(name)(spark, root), root, QUERIES[name]) is None
