"""End-to-end jobs: each takes ``(spark, root)``, where ``root`` is the folder
of the landing tables, and returns a DataFrame.

Questions about activities build them from the landing tables in the same
lazy plan (see :class:`trailspark.plans.dataset.Dataset`); questions about
trackpoints read the stored load of the same input
(:func:`trailspark.plans.dataset.materialize`). Each applies one operator
with its default parameters. Jobs that store tables (the load steps,
``load_dataset_job``, ``relabel_trackpoints_job``, ``drop_tables_job``) use
the session catalog database ``trajectories``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.operators import activities as act
from trailspark.operators import cleaning, companions, history, labeling, movement, quality
from trailspark.plans.dataset import Dataset, Loaded, load_dataset, materialize, relabel_trackpoints
from trailspark.session import scratch_path
from trailspark.sources import ingest, storage
from trailspark.sources.folder import land_folder


def _data(spark: SparkSession, root: str) -> Dataset:
    """The lazy load of the landing tables (for jobs about the load itself
    and for questions about activities alone)."""
    return Dataset.at(spark, root)


def _loaded(spark: SparkSession, root: str) -> Loaded:
    """The stored load of the landing tables, written once per input and
    reused, for questions about trackpoints."""
    return materialize(Dataset.at(spark, root))


# ----------------------------------------------------------- ingestion

def load_users(spark: SparkSession, root: str) -> DataFrame:
    """Users: one per folder of Data/, flagged when listed as labelled.
    Stores the ``users`` table and returns it."""
    storage.write_table(_data(spark, root).users, "users")
    return storage.read_table(spark, "users")


def load_activities(spark: SparkSession, root: str) -> DataFrame:
    """Activities: one per valid label line of each labelled user. Stores the
    ``activities`` table and the quarantine of malformed label lines
    (``malformed_label_lines``) and returns the stored activities."""
    d = _data(spark, root)
    storage.write_table(d.activities, "activities")
    storage.write_table(ingest.malformed_label_lines(d.users, d.landing.label_lines),
                        "malformed_label_lines")
    return storage.read_table(spark, "activities")


def read_trajectories(spark: SparkSession, root: str) -> DataFrame:
    """GPS points of the latest upload of every non-skipped trajectory file.
    Stores the list of skipped files (``skipped_files``) and the quarantine
    of malformed point lines (``malformed_point_lines``)."""
    d = _data(spark, root)
    parsed = ingest.parse_files(d.landing.user_dirs, d.landing.plt_files,
                                scratch_path(spark, "parsed"), d.max_newlines)
    storage.write_table(parsed.skipped_files, "skipped_files")
    storage.write_table(parsed.malformed_lines, "malformed_point_lines")
    return parsed.points


def skipped_files(spark: SparkSession, root: str) -> DataFrame:
    """Trajectory files skipped for holding too many lines (from the stored
    load of this input)."""
    return _loaded(spark, root).skipped_files


def malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every label and point line the load rejects (from the stored load of
    this input)."""
    return _loaded(spark, root).malformed_lines


def file_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per trajectory file: uploads, size, line endings and line counts."""
    d = _data(spark, root)
    return ingest.file_quality_report(d.landing.user_dirs, d.landing.plt_files)


def load_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole load, stored in the catalog; returns the trackpoints."""
    return load_dataset(_data(spark, root))


def folder_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every point below a collection's original folder, with its activity's
    mode and times (NULL without one)."""
    landed = scratch_path(spark, "landed")
    land_folder(spark, folder, landed)
    d = _loaded(spark, landed)
    acts = d.activities.select(F.col("id").alias("activity_id"), "transportation_mode",
                               "start_date_time", "end_date_time")
    return d.trackpoints.join(acts, "activity_id", "left").select(
        "source_file", "line_no", "user_id", "lat", "lon", "altitude", "date_days", "date_time",
        "transportation_mode", "start_date_time", "end_date_time")


def clean_trackpoints(spark: SparkSession, root: str) -> DataFrame:
    """Points fit for analysis: no repeated times, no position spikes, unknown
    altitudes NULL. Stores them and the rejected points with their reason."""
    storage.write_checked(cleaning.check_trackpoints(_loaded(spark, root).trackpoints))
    return storage.read_table(spark, storage.CLEAN_VIEW).select(
        "source_file", "line_no", "user_id", "activity_line_no", "date_time", "lat", "lon", "altitude")


def trackpoints_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every trajectory point, with the time it was valid.
    Stores the history, from which :func:`history.points_as_of` reads the
    points of any past moment."""
    land = _data(spark, root).landing
    storage.write_table(history.point_history(land.user_dirs, land.plt_files), storage.HISTORY)
    return storage.read_table(spark, storage.HISTORY)


def relabel_trackpoints_job(spark: SparkSession, root: str) -> DataFrame:
    """Relabel stored trackpoints against the current label files. Loads the
    tables first when no trackpoints of this landing folder are stored."""
    d = _data(spark, root)
    if storage.stored_source(spark, "trackpoints") != d.landing.root:
        load_dataset(d)
    return relabel_trackpoints(d)


def drop_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Drop the stored tables and view; returns what was dropped."""
    dropped = storage.drop_tables(spark)
    return spark.createDataFrame([(n,) for n in dropped], "dropped string")


def jdbc_roundtrip(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Write users, activities and trackpoints to a relational database
    (parents first), read them back, and report per table the rows written,
    the rows read and the rows that differ. Without ``url`` an in-process
    in-memory Derby database is used, visible only to this JVM."""
    import uuid

    d = _data(spark, root)
    url = url or f"jdbc:derby:memory:trailspark_{uuid.uuid4().hex[:8]};create=true"
    tables = {"users": d.users, "activities": d.activities, "trackpoints": d.trackpoints}
    storage.write_table(d.users, "jdbc_users")
    storage.write_table(d.activities, "jdbc_activities")
    storage.write_table(d.trackpoints, "jdbc_trackpoints")
    written = {n: storage.read_table(spark, f"jdbc_{n}") for n in tables}
    storage.write_jdbc(written, url)
    out = None
    for name, df in written.items():
        back = storage.read_jdbc(spark, url, name).select(*df.columns)
        back = back.select(*[F.col(f.name).cast(f.dataType) for f in df.schema.fields])
        row = spark.range(1).select(
            F.lit(name).alias("table_name"),
            F.lit(df.count()).alias("written_rows"),
            F.lit(back.count()).alias("read_rows"),
            F.lit(df.exceptAll(back).count() + back.exceptAll(df).count()).alias("differing_rows"))
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------- activities

def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each table the load produces."""
    d = _loaded(spark, root)
    parts = [(name, df) for name, df in
             (("User", d.users), ("Activity", d.activities), ("Trackpoint", d.trackpoints))]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def activity_counts(spark, root):
    """Activities per user."""
    return act.activity_counts(_data(spark, root).activities)


def avg_activities_per_user(spark, root):
    """Mean activities per user with any."""
    return act.avg_activities_per_user(_data(spark, root).activities)


def top_users_by_activities(spark, root):
    """The twenty users with most activities."""
    return act.top_users_by_activities(_data(spark, root).activities)


def users_by_mode(spark, root):
    """Users who took a taxi."""
    return act.users_by_mode(_data(spark, root).activities)


def mode_counts(spark, root):
    """Activities per mode."""
    return act.mode_counts(_data(spark, root).activities)


def activities_per_year(spark, root):
    """Activities per start year."""
    return act.activities_per_year(_data(spark, root).activities)


def hours_per_year(spark, root):
    """Whole activity hours per start year."""
    return act.hours_per_year(_data(spark, root).activities)


def year_with_most_activities(spark, root):
    """The year with most activities."""
    return act.year_with_most_activities(_data(spark, root).activities)


def year_with_most_hours(spark, root):
    """The year with most activity hours."""
    return act.year_with_most_hours(_data(spark, root).activities)


def compare_top_years(spark, root):
    """Is the busiest year by count also the busiest by hours?"""
    return act.compare_top_years(_data(spark, root).activities)


def user_mode_counts(spark, root):
    """Activities per user and mode."""
    return act.user_mode_counts(_data(spark, root).activities)


def top_mode_per_user(spark, root):
    """Each user's most used mode."""
    return act.top_mode_per_user(_data(spark, root).activities)


def year_mode_hours(spark, root):
    """Activities and hours per start year and mode."""
    return act.year_mode_hours(_data(spark, root).activities)


def hourly_mode_starts(spark, root):
    """Activities per mode and start hour."""
    return act.hourly_mode_starts(_data(spark, root).activities)


def inverted_labels(spark, root):
    """Activities whose end is not after their start."""
    return act.inverted_labels(_data(spark, root).activities)


def overlapping_labels(spark, root):
    """Overlapping pairs of one user's activities."""
    return act.overlapping_labels(_data(spark, root).activities)


def labeled_users(spark, root):
    """Users listed as labelled."""
    return act.labeled_users(_data(spark, root).users)


def user_activities(spark, root):
    """User 000's activities in start order."""
    return act.user_activities(_data(spark, root).activities)


def activity_at(spark, root):
    """Activity at each probe's user and instant."""
    d = _data(spark, root)
    return labeling.activity_at(d.landing.time_probes, d.activities)


def label_trackpoints_catchup(spark, root):
    """As-written per-file catch-up labelling (of the stored points)."""
    d = _loaded(spark, root)
    return labeling.label_trackpoints_catchup(d.trackpoints, d.activities)


# ------------------------------------------------------------ movement

def labeled_trackpoints(spark, root):
    """Points that fall in an activity."""
    return quality.labeled_trackpoints(_loaded(spark, root).trackpoints)


def mode_trackpoints(spark, root):
    """Points of walking activities."""
    d = _loaded(spark, root)
    return movement.mode_trackpoints(d.trackpoints, d.activities).drop("activity_id")


def segment_distances(spark, root):
    """Distance from each labelled point to the previous one of its activity."""
    return movement.segment_distances(_loaded(spark, root).trackpoints)


def distance_travelled(spark, root):
    """Kilometres user 112 walked in activities started in 2008."""
    d = _loaded(spark, root)
    return movement.distance_travelled(d.trackpoints, d.activities)


def distance_per_user_mode(spark, root):
    """Kilometres per user and mode."""
    d = _loaded(spark, root)
    return movement.distance_per_user_mode(d.trackpoints, d.activities)


def top_users_by_distance(spark, root):
    """The twenty users who walked furthest."""
    d = _loaded(spark, root)
    return movement.top_users_by_distance(d.trackpoints, d.activities)


def daily_distance(spark, root):
    """Kilometres per user and day within activities."""
    return movement.daily_distance(_loaded(spark, root).trackpoints)


def monthly_active_users(spark, root):
    """Users with points and points per calendar month."""
    return movement.monthly_active_users(_loaded(spark, root).trackpoints)


def mode_distance_per_year(spark, root):
    """Kilometres and activities per start year and mode."""
    d = _loaded(spark, root)
    return movement.mode_distance_per_year(d.trackpoints, d.activities)


def mode_speed_summary(spark, root):
    """Segments, kilometres, hours and mean speed per mode."""
    d = _loaded(spark, root)
    return movement.mode_speed_summary(d.trackpoints, d.activities)


def approx_speed_quantiles(spark, root):
    """Approximate speed percentiles per mode."""
    d = _loaded(spark, root)
    return movement.approx_speed_quantiles(d.trackpoints, d.activities)


def speed_outliers(spark, root):
    """Points implying more than 500 km/h."""
    return movement.speed_outliers(_loaded(spark, root).trackpoints)


def trip_segments(spark, root):
    """Trips split at recording gaps of five minutes."""
    return movement.trip_segments(_loaded(spark, root).trackpoints)


def altitude_steps(spark, root):
    """Climb per walking point."""
    d = _loaded(spark, root)
    return movement.altitude_steps(d.trackpoints, d.activities)


def altitude_gain(spark, root):
    """Total walking climb per user."""
    d = _loaded(spark, root)
    return movement.altitude_gain(d.users, d.trackpoints, d.activities)


def top_altitude_gain(spark, root):
    """The twenty users who climbed most on foot."""
    d = _loaded(spark, root)
    return movement.top_altitude_gain(d.users, d.trackpoints, d.activities)


def altitude_gain_timeline(spark, root):
    """As-written altitude gain over one time order of all users."""
    d = _loaded(spark, root)
    return movement.altitude_gain_timeline(d.trackpoints, d.activities)


def users_near(spark, root):
    """Users seen at the city-centre spot."""
    return movement.users_near(_loaded(spark, root).trackpoints)


def spot_visitors(spark, root):
    """Users and points inside each place of interest."""
    return movement.spot_visitors(_loaded(spark, root).trackpoints, _data(spark, root).landing.spots)


def spot_user_points(spark, root):
    """Points per place of interest and user."""
    return movement.spot_user_points(_loaded(spark, root).trackpoints, _data(spark, root).landing.spots)


def grid_density(spark, root):
    """Points and users per 0.01-degree cell."""
    return movement.grid_density(_loaded(spark, root).trackpoints)


def approx_distinct_users_per_cell(spark, root):
    """Approximate users per 0.01-degree cell."""
    return movement.approx_distinct_users_per_cell(_loaded(spark, root).trackpoints)


# ------------------------------------------------------------- quality

def time_gaps(spark, root):
    """Recording gaps of five minutes or more within activities."""
    return quality.time_gaps(_loaded(spark, root).trackpoints)


def time_gaps_timeline(spark, root):
    """As-written gap detection over one time order of all users."""
    return quality.time_gaps_timeline(_loaded(spark, root).trackpoints)


def invalid_activity_counts(spark, root):
    """Activities with a recording gap, per user."""
    return quality.invalid_activity_counts(_loaded(spark, root).trackpoints)


def users_with_gaps(spark, root):
    """Users with a recording gap."""
    return quality.users_with_gaps(_loaded(spark, root).trackpoints)


def next_points(spark, root):
    """Each labelled point with the next of its activity."""
    return quality.next_points(_loaded(spark, root).trackpoints)


def label_coverage(spark, root):
    """Share of each user's points that are labelled."""
    return quality.label_coverage(_loaded(spark, root).trackpoints)


def empty_labels(spark, root):
    """Activities no point falls in."""
    d = _loaded(spark, root)
    return quality.empty_labels(d.activities, d.trackpoints)


def duplicate_points(spark, root):
    """Repeated points of one user."""
    return quality.duplicate_points(_loaded(spark, root).trackpoints)


def daily_user_summary(spark, root):
    """Per user and day: points, labelled points, times, activities."""
    return quality.daily_user_summary(_loaded(spark, root).trackpoints)


def user_activity_span(spark, root):
    """Per user: points, time span, active days, activities."""
    d = _loaded(spark, root)
    return quality.user_activity_span(d.users, d.trackpoints, d.activities)


def activity_stats(spark, root):
    """Per activity: points, time, distance, climb and gaps."""
    d = _loaded(spark, root)
    return quality.activity_stats(d.activities, d.trackpoints)


def check_integrity(spark, root):
    """Key and length rule violations of the loaded tables."""
    d = _loaded(spark, root)
    return quality.check_integrity(d.users, d.activities, d.trackpoints)


def travel_companions(spark, root):
    """Pairs of users who travelled together on a day, from uploaded
    trajectories and all-day loggers."""
    d = _data(spark, root)
    logged = d.landing.day_logs.join(d.landing.user_dirs, "user_dir", "left_semi").select(
        F.col("user_dir").alias("user_id"), F.col("fix_time").alias("date_time"), "lat", "lon")
    points = materialize(d).trackpoints.select("user_id", "date_time", "lat", "lon")
    return companions.travel_companions(points.unionByName(logged))
