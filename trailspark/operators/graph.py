"""Connected components of a graph held as a table of edges.

Alternates two steps that rewire every edge towards the smallest node in
reach, so the number of rounds grows with the logarithm of a component's
length, not with the length itself. A node may have any number of
neighbours: the smallest one is found by a map-side combined aggregate.
Each round is written to the shared checkpoint folder and read again, which
bounds lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.session import scratch_path


def _stored(spark: SparkSession, edges: DataFrame) -> DataFrame:
    path = scratch_path(spark, "edges")
    edges.write.parquet(path)
    return spark.read.schema("src bigint, dst bigint").parquet(path)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest one."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    return (both.filter("dst > src").join(least, "src")
            .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; edges
    run from the larger node to the smaller one."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    moved = edges.join(least, "src").filter("dst > least").select(F.col("dst").alias("src"), "least")
    return moved.union(least).select("src", F.col("least").alias("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """One row ``(node, component)`` per node of ``edges(src, dst)``, two
    bigint columns; ``component`` is the smallest node reachable. Nodes
    without edges, null ends and self-loops are left out."""
    spark = edges.sparkSession
    pairs = _stored(spark, edges.filter("src <> dst").select(
        F.greatest("src", "dst").cast("bigint").alias("src"),
        F.least("src", "dst").cast("bigint").alias("dst")).distinct())
    before = _fingerprint(pairs)
    while before[0]:
        pairs = _stored(spark, _small_star(_large_star(pairs)))
        after = _fingerprint(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select("dst").distinct().select("dst", F.col("dst").alias("component"))
    return pairs.union(roots).toDF("node", "component")
