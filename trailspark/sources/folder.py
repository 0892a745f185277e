"""From a collection's original folders to landing tables.

The folder holds ``labeled_ids.txt`` and, for every user, ``Data/<user>/labels.txt``
(optional) and ``Data/<user>/Trajectory/*.plt``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark import schemas
from trailspark.session import partitions, pin_utc
from trailspark.sources.ingest import file_lines


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    """Whole label and trajectory files below ``Data/``, listed once for both."""
    return (spark.read.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "{labels.txt,*.plt}").text(f"{folder}/Data", wholetext=True))


def _columns(files: DataFrame) -> DataFrame:
    """``user_dir, file_name, modified_at, content`` of whole files."""
    return files.select(
        F.regexp_extract("_metadata.file_path", r".*/Data/([^/]+)/", 1).alias("user_dir"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("value").alias("content"))


def land_folder(spark: SparkSession, folder: str, target: str) -> None:
    """Write the landing tables of ``folder`` below ``target``, which must not
    hold any yet. Every entry of ``Data/`` is a user, also without files."""
    pin_utc(spark)
    folder = folder.rstrip("/")
    data = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/Data")
    fs = data.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    users = [(entry.getPath().getName(),) for entry in fs.listStatus(data)]
    texts = _texts(spark, folder)
    named = F.col("_metadata.file_name") == "labels.txt"
    labels = _columns(texts.where(named)).select("user_dir", "content")
    # Spark gives a task few files when they are small, and every task writes a file.
    tracks = _columns(texts.where(~named))
    tracks = tracks.coalesce(partitions(tracks))
    tables = {
        "user_dirs": spark.createDataFrame(users, schemas.USER_DIRS),
        "labeled_id_lines": spark.read.option("lineSep", "\n").text(f"{folder}/labeled_ids.txt")
        .withColumnRenamed("value", "id_line"),
        "label_lines": file_lines(labels).where("line is not null"),
        "plt_files": tracks.withColumn(
            "file_path", F.concat(F.lit("Data/"), "user_dir", F.lit("/Trajectory/"), "file_name")),
    }
    for name, df in tables.items():
        df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.LANDING[name]]).write.parquet(
            f"{target.rstrip('/')}/{name}.parquet")
