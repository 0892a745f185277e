"""Ingestion: from raw landing rows to the users, activities and points tables.

Rules the load applies:

* A user is an entry of ``Data/``. It is flagged ``has_labels`` when some line
  of ``labeled_ids.txt``, with one trailing carriage return removed, equals
  the folder name exactly.
* Every valid label line of a flagged user is one activity. Line 1 of a
  labels file is its header; blank lines are skipped; a line with fewer than
  three tab-separated fields or an unparsable time is malformed and goes to
  quarantine. Label rows landed twice count once.
* Of every trajectory file only the latest upload counts. A file with more
  than ``max_newlines`` newline characters is skipped whole. After six header
  lines every non-blank line is a point ``lat,lon,_,altitude,days,date,time``;
  a line that does not parse is malformed and quarantined while the rest of
  the file still loads.

All parsing is done with Spark built-ins on exploded lines; nothing leaves
the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailspark.functions.text import drop_one_trailing_cr, newline_count, strip_ws
from trailspark.session import partitions

# The load skips any trajectory file holding more newline characters than
# this: six header lines plus 2,500 points.
MAX_NEWLINES = 2506
HEADER_LINES = 6
LABEL_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss"
POINT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# A decimal number as the point files write it: optional sign, digits with an
# optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _parse_time(text: Column, fmt: str) -> Column:
    """Zone-less timestamp of ``text`` in ``fmt``; NULL when it does not parse."""
    ok = F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(text, F.lit(fmt)))


def _number(text: Column) -> Column:
    """Double value of a decimal number; NULL for anything else."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


# ---------------------------------------------------------------- users

def listed_ids(labeled_id_lines: DataFrame) -> DataFrame:
    """Distinct ids of ``labeled_ids.txt``, one trailing CR removed, other
    white space kept (so ' 012' never matches '012')."""
    return (labeled_id_lines
            .select(drop_one_trailing_cr(F.col("id_line")).alias("listed_id"))
            .where(F.col("listed_id") != "")
            .distinct())


def load_users(user_dirs: DataFrame, labeled_id_lines: DataFrame) -> DataFrame:
    """One user per ``Data/`` entry: ``id, has_labels``."""
    ids = listed_ids(labeled_id_lines)
    return (user_dirs
            .join(ids, user_dirs["user_dir"] == ids["listed_id"], "left")
            .select(F.col("user_dir").alias("id"),
                    F.col("listed_id").isNotNull().alias("has_labels")))


def labeled_user_ids(users: DataFrame) -> DataFrame:
    """``user_dir`` of every user flagged as having labels."""
    return users.where(F.col("has_labels")).select(F.col("id").alias("user_dir"))


# ----------------------------------------------------------- activities

def parse_label_lines(users: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Classify every distinct label line of a flagged user.

    Returns ``user_dir, line_no, line, row_id, kind, start_date_time,
    end_date_time, transportation_mode`` where ``kind`` is ``header``,
    ``blank``, ``valid`` or ``malformed``. ``row_id`` is a positive number,
    unique per landed row, taken from the scan so it is stable when the plan
    is recomputed; copies of a line keep the smallest.
    """
    scanned = label_lines.withColumn("row_id", F.monotonically_increasing_id() + 1)
    flagged = scanned.join(labeled_user_ids(users), "user_dir", "left_semi")
    lines = (flagged.groupBy("user_dir", "line_no")
             .agg(F.min("row_id").alias("row_id"), F.first("line").alias("line")))
    text = strip_ws(F.col("line"))
    fields = F.split(text, "\t", -1)
    start = _parse_time(F.get(fields, 0), LABEL_TIME_FORMAT)
    end = _parse_time(F.get(fields, 1), LABEL_TIME_FORMAT)
    kind = (F.when(F.col("line_no") == 1, "header")
            .when(text == "", "blank")
            .when((F.size(fields) >= 3) & start.isNotNull() & end.isNotNull(), "valid")
            .otherwise("malformed"))
    return lines.select(
        "user_dir", "line_no", "line", "row_id", kind.alias("kind"),
        start.alias("start_date_time"), end.alias("end_date_time"),
        F.get(fields, 2).alias("transportation_mode"))


def load_activities(users: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Activities: ``id, user_id, transportation_mode, start_date_time,
    end_date_time, line_no``. One per valid label line, no de-duplication of
    equal text, inverted intervals kept."""
    parsed = parse_label_lines(users, label_lines)
    return parsed.where(F.col("kind") == "valid").select(
        F.col("row_id").alias("id"),
        F.col("user_dir").alias("user_id"),
        "transportation_mode", "start_date_time", "end_date_time", "line_no")


def malformed_label_lines(users: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Quarantine of label lines: ``kind, path, line_no, line``."""
    parsed = parse_label_lines(users, label_lines)
    return parsed.where(F.col("kind") == "malformed").select(
        F.lit("labels").alias("kind"),
        F.concat(F.lit("Data/"), F.col("user_dir"), F.lit("/labels.txt")).alias("path"),
        F.col("line_no").cast("long").alias("line_no"),
        "line")


# ---------------------------------------------------------- trajectories

def latest_uploads(user_dirs: DataFrame, plt_files: DataFrame,
                   max_newlines: int = MAX_NEWLINES) -> DataFrame:
    """The upload that counts for every trajectory file of a known user.

    Returns ``file_path, user_dir, modified_at, content, uploads,
    newline_count, crlf, skipped``. File contents are shuffled once, by path:
    the newest ``modified_at`` and the number of uploads come from the narrow
    key columns and meet the contents there. Identical copies collapse.
    """
    users = user_dirs.select("user_dir")
    keys = (plt_files.select("file_path", "user_dir", "modified_at")
            .join(users, "user_dir", "left_semi")
            .groupBy("file_path")
            .agg(F.max("modified_at").alias("latest_at"),
                 F.count(F.lit(1)).cast("int").alias("uploads")))
    # Parsing a file costs far more than its bytes suggest, so uploads are
    # spread over a number of partitions that follows the input's size (adaptive
    # execution would otherwise pack a few megabytes of text into one task). The join and the
    # window reuse this partitioning; the newest upload is picked by ">=",
    # as an equality would become a join key and move the contents again.
    newest = (plt_files.repartition(partitions(plt_files), "file_path").join(keys, "file_path")
              .where(F.col("modified_at") >= F.col("latest_at")))
    one = Window.partitionBy("file_path").orderBy("modified_at")
    newest = (newest.withColumn("_copy", F.row_number().over(one))
              .where(F.col("_copy") == 1).drop("_copy", "latest_at"))
    nl = newline_count(F.col("content"))
    return newest.select(
        "file_path", "user_dir", "modified_at", "content", "uploads",
        nl.alias("newline_count"),
        F.col("content").contains("\r\n").alias("crlf"),
        (nl > F.lit(max_newlines)).alias("skipped"))


def file_lines(files: DataFrame) -> DataFrame:
    """Explode ``content`` into numbered lines: the other columns of ``files``
    plus ``line_no, line``. Lines split at '\\n'; text after the last '\\n' is
    a line only when not empty. A file without text keeps one row with both
    columns NULL.

    The final empty piece is cut from the text before exploding, so nothing
    derived from the whole content is evaluated per line.
    """
    content = F.col("content")
    body = F.when(content.endswith("\n"), content.substr(F.lit(1), F.length(content) - 1)) \
        .otherwise(content)
    parts = F.when(content != "", F.split(body, "\n", -1))
    others = [c for c in files.columns if c != "content"]
    exploded = files.select(*others, F.posexplode_outer(parts).alias("_pos", "line"))
    return exploded.select(*others, (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def classify_point_lines(lines: DataFrame) -> DataFrame:
    """Parse exploded trajectory lines.

    Adds ``kind`` (``header``, ``blank``, ``point`` or ``malformed``; NULL
    where a file has no line) and the parsed ``lat, lon, altitude, date_days,
    date_time``.
    """
    # Each line is cut once and each value read once: an expression that is used
    # in several places, or that a later filter refers to, would be evaluated anew.
    cut = lines.withColumn("_fields", F.split(strip_ws(F.col("line")), ",", -1))
    f = F.col("_fields")
    values = F.struct(
        _number(F.get(f, 0)).alias("lat"), _number(F.get(f, 1)).alias("lon"),
        _number(F.get(f, 3)).try_cast("int").alias("altitude"), _number(F.get(f, 4)).alias("date_days"),
        _parse_time(F.concat_ws(" ", F.get(f, 5), F.get(f, 6)), POINT_TIME_FORMAT).alias("date_time"),
        F.size(f).alias("_size"), (F.get(f, 0) == "").alias("_empty"))
    parsed = cut.select(*lines.columns, F.inline(F.array(values)))
    valid = (F.col("_size") >= 7) & F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col(
        "altitude").isNotNull() & F.col("date_days").isNotNull() & F.col("date_time").isNotNull()
    kind = (F.when(F.col("line_no") <= HEADER_LINES, "header")
            .when((F.col("_size") == 1) & F.col("_empty"), "blank")
            .when(valid, "point").when(F.col("line").isNotNull(), "malformed"))
    return parsed.select(*lines.columns, kind.alias("kind"), "lat", "lon", "altitude", "date_days", "date_time")


PARSED = ("source_file string, user_id string, newline_count int, line_no int, line string, "
          "lat double, lon double, altitude int, date_days double, date_time timestamp_ntz, kind string")


@dataclass(frozen=True)
class ParsedFiles:
    """What one pass over all trajectory files found."""

    points: DataFrame
    malformed_lines: DataFrame
    skipped_files: DataFrame


def parse_files(user_dirs: DataFrame, plt_files: DataFrame, path: str,
                max_newlines: int = MAX_NEWLINES) -> ParsedFiles:
    """Parse the newest upload of every file once into the new folder
    ``path``, partitioned by kind of row, and return three views of it: the
    points (``user_id, source_file, line_no, lat, lon, altitude, date_days,
    date_time``), the quarantine of malformed lines (``kind, path, line_no,
    line``) and the files skipped for size (``file_path, user_dir,
    newline_count``). Raw text is kept for malformed lines only."""
    files = latest_uploads(user_dirs, plt_files, max_newlines)
    texts = files.select(
        F.col("file_path").alias("source_file"), F.col("user_dir").alias("user_id"), "newline_count",
        "skipped", F.when(~F.col("skipped"), F.col("content")).alias("content"))
    rows = classify_point_lines(file_lines(texts)).withColumn(
        "kind", F.when(F.col("skipped"), "skipped").otherwise(F.col("kind"))).where(
        F.col("kind").isin("point", "malformed", "skipped")).withColumn(
        "line", F.when(F.col("kind") == "malformed", F.col("line"))).drop("skipped")
    rows.write.partitionBy("kind").option("compression", "zstd").parquet(path)
    parsed = plt_files.sparkSession.read.schema(PARSED).parquet(path)
    return ParsedFiles(
        parsed.where(F.col("kind") == "point").select(
            "user_id", "source_file", "line_no", "lat", "lon", "altitude", "date_days", "date_time"),
        parsed.where(F.col("kind") == "malformed").select(
            F.lit("points").alias("kind"), F.col("source_file").alias("path"),
            F.col("line_no").cast("long").alias("line_no"), "line"),
        parsed.where(F.col("kind") == "skipped").select(
            F.col("source_file").alias("file_path"), F.col("user_id").alias("user_dir"), "newline_count"))


def read_trajectories(user_dirs: DataFrame, plt_files: DataFrame,
                      max_newlines: int = MAX_NEWLINES) -> DataFrame:
    """GPS points of the latest upload of every non-skipped file, in one lazy
    plan: ``user_id, source_file, line_no, lat, lon, altitude, date_days,
    date_time``."""
    files = latest_uploads(user_dirs, plt_files, max_newlines).where(~F.col("skipped"))
    parsed = classify_point_lines(file_lines(files.select("file_path", "user_dir", "content")))
    return parsed.where(F.col("kind") == "point").select(
        F.col("user_dir").alias("user_id"), F.col("file_path").alias("source_file"),
        "line_no", "lat", "lon", "altitude", "date_days", "date_time")


def file_quality_report(user_dirs: DataFrame, plt_files: DataFrame,
                        max_newlines: int = MAX_NEWLINES) -> DataFrame:
    """Per trajectory file: uploads, size, line endings, skip decision and the
    numbers of point, malformed and blank lines of its latest upload (also
    for skipped files), with the time range of its loadable points. The
    file's own columns travel with its lines, so its text is read once."""
    about = ["file_path", "user_dir", "uploads", "newline_count", "crlf", "skipped"]
    files = latest_uploads(user_dirs, plt_files, max_newlines)
    parsed = classify_point_lines(file_lines(files.select(*about, "content")))

    def lines(kind: str) -> Column:
        return F.count(F.when(F.col("kind") == kind, 1)).cast("int")

    when_ = F.when(F.col("kind") == "point", F.col("date_time"))
    return parsed.groupBy(*about).agg(
        lines("point").alias("point_lines"), lines("malformed").alias("malformed_lines"),
        lines("blank").alias("blank_lines"), F.min(when_).alias("first_time"),
        F.max(when_).alias("last_time"))
