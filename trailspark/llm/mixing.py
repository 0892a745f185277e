"""Mix sources to target weights by Poisson replication.

Every document is repeated a number of times drawn from a Poisson
distribution whose mean is its source's repetition rate. The draw inverts the
distribution at a hash of the document and a seed, so it needs no state, is
the same in every rerun and for every partitioning, and no source is gathered
anywhere. The copies are then shuffled globally.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailspark.session import scratch_path


def uniform(*columns, seed: int) -> Column:
    """A number in [0, 1) fixed by the columns' values and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def _log_factorial(k: Column) -> Column:
    """ln(k!), by Stirling's series from 20 on."""
    small, total = [0.0], 0.0
    for i in range(1, 20):
        total += math.log(i)
        small.append(total)
    series = (k * F.log(k) - k + F.log(2 * math.pi * k) / 2 + 1 / (12 * k) - 1 / (360 * F.pow(k, F.lit(3)))
              + 1 / (1260 * F.pow(k, F.lit(5))))
    return F.when(k < 20, F.get(F.array(*map(F.lit, small)), k.cast("int"))).otherwise(series)


def poisson_steps(rates: DataFrame) -> DataFrame:
    """``(source, first, steps)`` for every positive ``rate``: the cumulative
    Poisson distribution at ``first``, ``first`` + 1, ... as an array. What lies
    before and beyond has no weight, so its length grows with the rate's root."""
    room = 12 * F.sqrt("rate") + 20
    first = F.greatest(F.floor(F.col("rate") - room), F.lit(0))
    spots = rates.filter("rate > 0").select("source", "rate", first.alias("first"), F.explode(
        F.sequence(first, F.ceil(F.col("rate") + room))).alias("k"))
    k = F.col("k").cast("double")
    weight = F.exp(k * F.log("rate") - F.col("rate") - _log_factorial(k))
    summed = F.sum(weight).over(Window.partitionBy("source").orderBy("k"))
    return spots.withColumn("sum", summed).groupBy("source", "first").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("k", "sum"))), lambda s: s["sum"]).alias("steps"))


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 0.5,
                     size: float = 1.0, source: str = "source", text: str = "text") -> DataFrame:
    """``(source, chars, weight, rate)`` for every source.

    ``weights(source, weight)`` states the target shares; a source that it
    lacks gets none. Without it, a source's weight is its size to the power
    ``temperature``, which lifts small sources. Sizes are characters over all
    documents. ``size`` is the mixture's expected size in multiples of the
    input's.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.length(text), F.lit(0))).alias("chars"))
    if weights is None:
        sized = sizes.withColumn("weight", F.pow(F.col("chars").cast("double"), F.lit(temperature)))
    else:
        given = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").alias("weight"))
        sized = (sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
                 .withColumn("weight", F.coalesce(F.greatest("weight", F.lit(0.0)), F.lit(0.0))))
    # Sources without any text take no share.
    sized = sized.withColumn("weight", F.when(F.col("chars") > 0, F.col("weight")).otherwise(0.0))
    spark = docs.sparkSession
    path = scratch_path(spark, "sources")
    sized.write.parquet(path)
    sized = spark.read.parquet(path)
    chars, weight = sized.agg(F.sum("chars"), F.sum("weight")).first()
    scale = size * float(chars or 0) / float(weight or 1) if weight else 0.0
    return sized.withColumn("rate", F.when(F.col("chars") > 0, F.col("weight") * scale / F.col("chars"))
                            .otherwise(F.lit(size)))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 0.5,
                size: float = 1.0, seed: int = 17, doc_id: str = "doc_id", source: str = "source",
                text: str = "text") -> DataFrame:
    """``docs`` with each document repeated by its draw, in a random order.

    Returns the columns of ``docs`` and ``copy`` (1, 2, ... of a document;
    a column of that name is replaced). Documents that draw 0 do not appear.
    Null sources form a source of their own; repeated rows draw alike; rows
    without text are repeated at the mixture's overall size.
    """
    plan = poisson_steps(repetition_rates(docs, weights, temperature, size, source, text))
    columns = [F.col(f"row.{c}") for c in docs.columns if c.lower() != "copy"]
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("of"), F.col(doc_id).alias("id"),
                       F.xxhash64(text).alias("body"))
    below = F.size(F.filter("steps", lambda p: p <= uniform(F.col("id"), F.col("body"), seed=seed)))
    # Below the first step the distribution has no weight.
    drawn = rows.join(plan, F.col("of").eqNullSafe(F.col("source"))).withColumn("n", F.col("first") + below).filter("n > 0")
    return (drawn.select("row", "id", "body", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy"))
            .withColumn("order", F.xxhash64(F.lit(seed + 1), "id", "copy", "body"))
            .repartition("order").sortWithinPartitions("order").select(*columns, "copy"))
