"""The load pipeline: from landing tables to users, activities and trackpoints.

:class:`Dataset` builds the three tables lazily from the landing tables, so
analytics can run straight from raw input in one plan. :func:`load_dataset`
runs the whole load and writes the tables (activities first, then points
labelled against the *written* activities, so every stored ``activity_id``
exists in the stored activities table).
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark import schemas
from trailspark.operators.labeling import label_trackpoints
from trailspark.session import partitions, pin_utc, store_root
from trailspark.sources import ingest, storage
from trailspark.sources.landing import Landing


def with_point_ids(points: DataFrame) -> DataFrame:
    """Give every point a unique positive ``id`` (no shuffle, no driver)."""
    return points.withColumn("id", F.monotonically_increasing_id() + 1)


def stored_columns(points: DataFrame) -> DataFrame:
    """Project labelled points with ids onto the stored trackpoints layout."""
    return points.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.TRACKPOINTS.fields])


@dataclass
class Dataset:
    """Users, activities and labelled trackpoints derived from landing tables."""

    landing: Landing
    max_newlines: int = ingest.MAX_NEWLINES

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Dataset":
        pin_utc(spark)
        return cls(Landing(spark, root))

    @property
    def spark(self) -> SparkSession:
        return self.landing.spark

    @cached_property
    def users(self) -> DataFrame:
        return ingest.load_users(self.landing.user_dirs, self.landing.labeled_id_lines)

    @cached_property
    def activities(self) -> DataFrame:
        return ingest.load_activities(self.users, self.landing.label_lines)

    @cached_property
    def points(self) -> DataFrame:
        """Parsed points before labelling."""
        return ingest.read_trajectories(self.landing.user_dirs, self.landing.plt_files,
                                        self.max_newlines)

    @cached_property
    def trackpoints(self) -> DataFrame:
        """Labelled points in the stored trackpoints layout."""
        return stored_columns(with_point_ids(label_trackpoints(self.points, self.activities)))


@dataclass(frozen=True)
class Loaded:
    """Stored users, activities and trackpoints of one load, with its
    quarantine (``malformed_lines``) and the files it skipped."""

    users: DataFrame
    activities: DataFrame
    trackpoints: DataFrame
    malformed_lines: DataFrame
    skipped_files: DataFrame


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _fingerprints(dataset: Dataset) -> tuple[str, str]:
    """Digests of the trajectory tables' files and of the label tables' files
    (path, size, modification time), those in nested folders included. Spark
    lists and digests the files, in one job."""
    root = dataset.landing.root.rstrip("/")
    files = dataset.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [f"{root}/{t}.parquet" for t in ("user_dirs", "plt_files", "labeled_id_lines", "label_lines")])
    labels = F.col("path").rlike(r"/label(ed_id)?_lines[.]parquet(/|$)")
    digests = [F.bit_xor(F.when(labels == of_labels, F.xxhash64(
        F.lit(salt), "path", "length", F.col("modificationTime").cast("double"))))
        for of_labels in (False, True) for salt in (1, 2)]
    a, b, c, d = files.agg(*digests).first()
    return tuple(hashlib.sha256(repr(part).encode()).hexdigest()[:16]
                 for part in ((dataset.max_newlines, a, b), (c, d)))


def _complete_load(fs, folder) -> str | None:
    """A finished load under ``folder``, if there is one."""
    if not fs.exists(folder):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(folder))
    return next((n for n in names if n.startswith("labels-")), None)


def _stored_load(dataset: Dataset) -> str:
    """Folder of the stored load of ``dataset``, written if it is missing.

    Loads are kept as ``<store>/files-<digest>/labels-<digest>``. When only
    label tables changed, the points of an earlier load of the same
    trajectory files are labelled anew and no text is parsed. Tables are
    written to a fresh folder and renamed into place, so a reader only ever
    sees a complete load; of two jobs that race, one removes its own copy.
    """
    spark, land = dataset.spark, dataset.landing
    texts, labels = _fingerprints(dataset)
    parent = f"{store_root(spark)}/files-{texts}"
    base = f"{parent}/labels-{labels}"
    fs, final = _fs(spark, base)
    if fs.exists(final):
        return base
    earlier = _complete_load(fs, _fs(spark, parent)[1])
    name = f"tmp-{uuid.uuid4().hex[:12]}"
    tmp = f"{parent}/{name}"
    dataset.users.write.parquet(f"{tmp}/users")
    dataset.activities.write.parquet(f"{tmp}/activities")
    acts = spark.read.schema(schemas.ACTIVITIES).parquet(f"{tmp}/activities")
    if earlier:
        old = _read_load(spark, f"{parent}/{earlier}")
        points = old.trackpoints.drop("activity_id", "activity_line_no")
        bad_points, skipped = old.malformed_lines.where(F.col("kind") == "points"), old.skipped_files
    else:
        parsed = ingest.parse_files(land.user_dirs, land.plt_files, f"{tmp}/parsed", dataset.max_newlines)
        points, bad_points, skipped = with_point_ids(parsed.points), parsed.malformed_lines, parsed.skipped_files
    skipped.write.parquet(f"{tmp}/skipped_files")
    ingest.malformed_label_lines(dataset.users, land.label_lines).unionByName(bad_points) \
        .write.parquet(f"{tmp}/malformed_lines")
    # Ranges of user and time, so that a question about one user or period
    # opens few files, and no user's points need fit one task.
    (stored_columns(label_trackpoints(points, acts)).repartitionByRange(partitions(land.plt_files), "user_id", "date_time")
     .sortWithinPartitions("user_id", "date_time").write.option("compression", "zstd").parquet(f"{tmp}/trackpoints"))
    if not earlier:
        fs.delete(_fs(spark, f"{tmp}/parsed")[1], True)
    # Some file systems move a folder into an existing one of the target's name.
    if fs.exists(final) or not fs.rename(_fs(spark, tmp)[1], final):
        fs.delete(_fs(spark, tmp)[1], True)
    elif fs.exists(_fs(spark, f"{base}/{name}")[1]):
        fs.delete(_fs(spark, f"{base}/{name}")[1], True)
    return base


def _read_load(spark: SparkSession, base: str) -> Loaded:
    return Loaded(**{name: spark.read.schema(schema).parquet(f"{base}/{name}")
                     for name, schema in schemas.STORED.items()})


def materialize(dataset: Dataset) -> Loaded:
    """The load of ``dataset``, stored once and reused by every later job and
    session on the same input."""
    return _read_load(dataset.spark, _stored_load(dataset))


def load_dataset(dataset: Dataset, database: str = storage.DEFAULT_DATABASE) -> DataFrame:
    """Run the whole load and make ``users``, ``activities``,
    ``trackpoints``, the quarantine tables and the per-user count view
    available in ``database``, replacing earlier ones. Returns the stored
    trackpoints.

    The catalog's tables are the files of the stored load (see
    :func:`materialize`), not copies; every activity id that a trackpoint
    refers to exists in the stored activities.
    """
    spark = dataset.spark
    base = _stored_load(dataset)
    for name in schemas.STORED:
        storage.register_table(spark, f"{base}/{name}", name, database)
    storage.set_source(spark, "trackpoints", dataset.landing.root, database)
    storage.create_count_view(spark, database)
    return storage.read_table(spark, "trackpoints", database)


def relabel_trackpoints(dataset: Dataset, database: str = storage.DEFAULT_DATABASE
                        ) -> DataFrame:
    """Re-assign ``activity_id`` and ``activity_line_no`` of the stored points
    after label files changed; every other column, ids included, is kept.

    The activities table is replaced with the current labels first; the
    points are then relabelled against the stored activities, written as a
    new table and swapped in by the catalog. Returns the updated points.
    """
    spark = dataset.spark
    storage.write_table(dataset.activities, "activities", database)
    acts = storage.read_table(spark, "activities", database)
    stored = storage.read_table(spark, "trackpoints", database)
    base = stored.drop("activity_id", "activity_line_no")
    storage.replace_table(stored_columns(label_trackpoints(base, acts)), "trackpoints", database)
    storage.set_source(spark, "trackpoints", dataset.landing.root, database)
    storage.create_count_view(spark, database)
    return storage.read_table(spark, "trackpoints", database)
