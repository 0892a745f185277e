"""Explicit schemas of the landing tables and of the stored tables."""

from pyspark.sql import types as T

# Raw landing data, as the load job receives it.
USER_DIRS = T.StructType([T.StructField("user_dir", T.StringType())])

LABELED_ID_LINES = T.StructType([T.StructField("id_line", T.StringType())])

LABEL_LINES = T.StructType([
    T.StructField("user_dir", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PLT_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("user_dir", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

TIME_PROBES = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("user_dir", T.StringType()),
    T.StructField("probe_time", T.TimestampNTZType()),
])

SPOTS = T.StructType([
    T.StructField("spot_id", T.LongType()),
    T.StructField("spot_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("tol_deg", T.DoubleType()),
])

DAY_LOGS = T.StructType([
    T.StructField("fix_id", T.LongType()),
    T.StructField("user_dir", T.StringType()),
    T.StructField("fix_time", T.TimestampNTZType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

LANDING = {
    "user_dirs": USER_DIRS,
    "labeled_id_lines": LABELED_ID_LINES,
    "label_lines": LABEL_LINES,
    "plt_files": PLT_FILES,
    "time_probes": TIME_PROBES,
    "spots": SPOTS,
    "day_logs": DAY_LOGS,
}

# Stored tables.
USERS = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("has_labels", T.BooleanType()),
])

ACTIVITIES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("user_id", T.StringType()),
    T.StructField("transportation_mode", T.StringType()),
    T.StructField("start_date_time", T.TimestampNTZType()),
    T.StructField("end_date_time", T.TimestampNTZType()),
    T.StructField("line_no", T.LongType()),
])

TRACKPOINTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("activity_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("altitude", T.IntegerType()),
    T.StructField("date_days", T.DoubleType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("activity_line_no", T.LongType()),
])

TRACKPOINT_COLUMNS = [f.name for f in TRACKPOINTS.fields]
ACTIVITY_COLUMNS = [f.name for f in ACTIVITIES.fields]

MALFORMED_LINES = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SKIPPED_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("user_dir", T.StringType()),
    T.StructField("newline_count", T.IntegerType()),
])

STORED = {
    "users": USERS,
    "activities": ACTIVITIES,
    "trackpoints": TRACKPOINTS,
    "malformed_lines": MALFORMED_LINES,
    "skipped_files": SKIPPED_FILES,
}
