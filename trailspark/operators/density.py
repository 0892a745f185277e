"""Point density on a grid that is fine where there are many points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailspark.session import partitions, scratch_path

TILE_LEVELS = 7


def _index(share: Column, level: int) -> Column:
    """Which of the 2**level cells of a range a share of it falls in."""
    return F.floor(share * F.lit(float(1 << level)))


def _split_around(cells: DataFrame, level: int, max_points: int, tasks: int | None = None) -> DataFrame:
    """``row, col, points`` of cells of ``level`` with ``depth``: how many of
    the larger cells around each hold more than ``max_points``.

    Cells are counted up within tiles that span ``TILE_LEVELS`` levels, so a
    tile has at most 4**TILE_LEVELS rows however many points it holds. The tiles
    themselves, one row each, are then counted up in the same way. ``tasks``
    share the first tiles.
    """
    if level == 0:
        return cells.withColumn("depth", F.lit(0))
    top = max(level - TILE_LEVELS, 0)
    tile = ["tile_row", "tile_col"]

    def around(n: int) -> list[Column]:
        return [F.shiftright(c, level - n) for c in ("row", "col")]

    tiled = cells.select("*", *[c.alias(name) for c, name in zip(around(top), tile)])
    tiles = tiled.groupBy(*[F.col(t).alias(c) for t, c in zip(tile, ("row", "col"))]).agg(
        F.sum("points").alias("points"))
    outer = _split_around(tiles, top, max_points).select(
        F.col("row").alias("tile_row"), F.col("col").alias("tile_col"), F.col("depth").alias("outer"))
    tiled = tiled.repartition(tasks, *tile) if tasks else tiled
    depth = F.col("outer")
    for n in range(top, level):
        cell = Window.partitionBy(*tile, *(around(n) if n > top else []))
        tiled = tiled.withColumn(f"split_{n}", (F.sum("points").over(cell) > max_points).cast("int"))
        depth = depth + F.col(f"split_{n}")
    return tiled.join(outer, tile).select("row", "col", "points", depth.alias("depth"))


def adaptive_density(points: DataFrame, max_points: int = 1000, finest: int = 20) -> DataFrame:
    """``level, cell_row, cell_col, points, users`` of every cell that holds a
    point and was not split.

    The world is one cell of level 0. A cell with more than ``max_points``
    points splits into four, down to level ``finest``. Points outside the
    valid ranges of latitude and longitude are left out.

    Points are counted once, per finest cell and user. The counts of larger
    cells are sums of these, so no cell, however crowded, is gathered.
    """
    spark = points.sparkSession
    path = scratch_path(spark, "cells")
    inside = points.where((F.col("lat") >= -90) & (F.col("lat") < 90) & (F.col("lon") >= -180) & (F.col("lon") < 180))
    (inside.groupBy(_index((F.col("lat") + 90) / 180, finest).alias("row"),
                    _index((F.col("lon") + 180) / 360, finest).alias("col"), "user_id")
     .agg(F.count(F.lit(1)).alias("points")).write.parquet(path))
    counted = spark.read.parquet(path)

    def around() -> list[Column]:
        """The cell of the row's level that holds its finest cell."""
        return [F.expr(f"shiftright({c}, {finest} - level)").alias(name) for c, name in
                (("row", "cell_row"), ("col", "cell_col"))]

    # The cells around a finest cell that are split are those of levels 0, 1, ...
    cells = counted.groupBy("row", "col").agg(F.sum("points").alias("points"))
    depth = _split_around(cells, finest, max_points, partitions(points)).select(
        "row", "col", F.col("depth").alias("level"))
    leaves = counted.join(depth, ["row", "col"]).select("level", *around(), "user_id", "points")
    cell = ["level", "cell_row", "cell_col"]
    return leaves.groupBy(*cell, "user_id").agg(F.sum("points").alias("points")).groupBy(*cell).agg(
        F.sum("points").alias("points"), F.count(F.lit(1)).alias("users"))
