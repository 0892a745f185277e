"""Every version of every trajectory point, with the time it was valid.

A trajectory file can be uploaded again and again. Each upload is in force
until the next one of its path, so the points as they stood at any past moment
can be read back from one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailspark.functions.text import newline_count
from trailspark.session import partitions
from trailspark.sources.ingest import MAX_NEWLINES, classify_point_lines, file_lines

VALUES = ("lat", "lon", "altitude", "date_days", "date_time")


def point_history(user_dirs: DataFrame, plt_files: DataFrame, max_newlines: int = MAX_NEWLINES) -> DataFrame:
    """``user_id, source_file, line_no``, the point's values, ``valid_from``
    and ``valid_to``: a row per line and unbroken stretch of uploads in which
    the line gives the same point. ``valid_to`` is NULL for what still holds.

    An upload with more than ``max_newlines`` newlines has no points, and one
    landed twice counts once. Texts move once, to the other uploads of their
    path; all further steps stay there.
    """
    dealt = plt_files.join(user_dirs.select("user_dir"), "user_dir", "left_semi").repartition(
        partitions(plt_files), "file_path")
    of_path = Window.partitionBy("file_path").orderBy("modified_at")
    landed = dealt.withColumn("copy", F.lag("modified_at").over(of_path) == F.col("modified_at")).where(
        "copy is not true")
    uploads = landed.select(
        "file_path", "user_dir", F.struct(
            F.row_number().over(of_path).alias("number"), F.col("modified_at").alias("start"),
            F.lead("modified_at").over(of_path).alias("end")).alias("upload"), "content")
    lines = classify_point_lines(file_lines(uploads.where(newline_count(F.col("content")) <= max_newlines)))
    point = ["file_path", "user_dir", "line_no", *VALUES]
    # Numbers of consecutive uploads rise in step with the place among equal points.
    stretch = F.col("upload.number") - F.row_number().over(Window.partitionBy(*point).orderBy("upload.number"))
    return lines.where(F.col("kind") == "point").withColumn("stretch", stretch).groupBy(*point, "stretch").agg(
        F.min("upload.start").alias("valid_from"), F.max("upload").alias("last")).select(
        F.col("user_dir").alias("user_id"), F.col("file_path").alias("source_file"), "line_no", *VALUES,
        "valid_from", F.col("last.end").alias("valid_to"))


def points_as_of(history: DataFrame, moment: Column) -> DataFrame:
    """The points of :func:`point_history` as a load at ``moment`` would have
    read them."""
    valid = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.where(valid).drop("valid_from", "valid_to")
