"""Bucketed predecessor lookups equal plain window functions."""

from __future__ import annotations

import datetime as dt
import random
from unittest import mock

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from trailspark.operators.sequence import apply_sorted_groups, fill_forward, running_aggregate, with_previous, with_runs


def _rows(seed, n=600):
    """Random made-up rows with a hot key, equal times and hour edges."""
    rnd = random.Random(seed)
    base = dt.datetime(2009, 1, 1)
    rows = []
    for i in range(n):
        key = rnd.choice(["a", "b", "c"]) if rnd.random() < 0.9 else "hot"
        when = base + dt.timedelta(seconds=rnd.choice([0, 1, 30, 3599, 3600, 7200]) * rnd.randint(0, 40))
        rows.append((key, when, i, rnd.randint(-5, 5)))
    return rows


SCHEMA = "k string, date_time timestamp_ntz, seq int, v int"


def test_with_previous_equals_lag(spark):
    df = spark.createDataFrame(_rows(1), SCHEMA)
    order = [F.asc("date_time"), F.asc("seq")]
    for keys, n in ((["k"], 1), ([], 1), (["k"], 2), ([], 2)):
        w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(*order)
        want = df.select("seq", *[F.lag("v", k).over(w).alias(f"p{k}") for k in range(1, n + 1)])
        got = with_previous(df, keys, ["date_time", "seq"], ["v"], n=n).select(
            "seq", *[F.col(f"prev{k}_v").alias(f"p{k}") for k in range(1, n + 1)])
        assert sorted(got.collect()) == sorted(want.collect())


def test_with_previous_descending_is_lead(spark):
    df = spark.createDataFrame(_rows(2), SCHEMA)
    w = Window.partitionBy("k").orderBy("date_time", "seq")
    want = df.select("seq", F.lead("v").over(w).alias("x"))
    got = with_previous(df, ["k"], ["date_time", "seq"], ["v"], descending=True).select(
        "seq", F.col("prev1_v").alias("x"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_fill_forward_equals_last_ignore_nulls(spark):
    df = spark.createDataFrame(_rows(3), SCHEMA)
    df = df.withColumn("m", F.when(F.col("v") > 2, F.struct("date_time", "seq")))
    w = Window.partitionBy("k").orderBy("date_time", "seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("seq", F.last("m", ignorenulls=True).over(w).alias("x"))
    got = fill_forward(df, ["k"], [F.asc("date_time"), F.asc("seq")], "m", "x").select("seq", "x")
    assert sorted(got.collect()) == sorted(want.collect())


def test_runs_equal_plain_windows(spark):
    df = spark.createDataFrame(_rows(5), SCHEMA)
    w = Window.partitionBy("k").orderBy("date_time", "seq")
    marked = df.withColumn("p", F.lag("v").over(w)).withColumn(
        "m", F.when(F.row_number().over(w).eqNullSafe(1) | (F.col("p") > F.col("v") + 3), F.struct("date_time", "seq")))
    want = marked.select("seq", "p", F.last("m", ignorenulls=True).over(w).alias("run"))
    got = with_runs(df, ["k"], ["date_time", "seq"], ["v"], F.col("prev1_v") > F.col("v") + 3, "run")
    assert got.columns == [*df.columns, "prev1_v", "run"]
    assert sorted(got.select("seq", "prev1_v", "run").collect()) == sorted(want.collect())


def test_more_rows_are_dealt_to_more_tasks(spark, scratch_dir):
    spark.createDataFrame(_rows(6), SCHEMA).write.parquet(f"{scratch_dir}/rows")
    df = spark.read.parquet(f"{scratch_dir}/rows")
    few = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with mock.patch("trailspark.session.BYTES_PER_TASK", 100):
        for out in (with_previous(df, ["k"], ["date_time", "seq"], ["v"]),
                    fill_forward(df, ["k"], [F.asc("date_time"), F.asc("seq")], "v", "x"),
                    with_runs(df, ["k"], ["date_time", "seq"], ["v"], F.lit(False), "run")):
            assert out.rdd.getNumPartitions() > few


def test_running_aggregate_equals_window(spark):
    df = spark.createDataFrame(_rows(4), SCHEMA)
    order = [F.asc("date_time"), F.asc("seq")]
    for func, inclusive in (("sum", True), ("max", False), ("max", True), ("sum", False)):
        agg = F.sum if func == "sum" else F.max
        w = Window.partitionBy("k").orderBy(*order).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1)
        want = df.select("seq", agg("v").over(w).alias("x"))
        got = running_aggregate(df, ["k"], order, F.col("v"), func, "x",
                                inclusive=inclusive, bucket_unit="hour").select("seq", "x")
        assert sorted(got.collect()) == sorted(want.collect())


def test_sorted_groups_arrive_whole_across_batches(spark):
    from trailspark.operators.sequence import apply_sorted_groups

    # Made-up rows: one large group, many small ones and NULL keys.
    rows = [("big", i) for i in range(2500)] + [(f"g{i % 97}", i) for i in range(900)]
    rows += [(None, i) for i in range(30)]
    df = spark.createDataFrame(rows, "k string, v int")

    def summarise(pdf):
        import pandas as pd
        vals = pdf["v"].tolist()
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "n": [len(vals)],
                             "ordered": [vals == sorted(vals)]})

    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        got = apply_sorted_groups(df, ["k"], ["v"], summarise,
                                  "k string, n long, ordered boolean", num_partitions=3).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    counts = {r.k: r.n for r in got}
    assert len(got) == len(counts) == 99
    assert counts["big"] == 2500 and counts[None] == 30
    assert all(counts[f"g{i}"] == len(range(i, 900, 97)) for i in range(97))
    assert all(r.ordered for r in got)


def test_results_of_small_groups_return_together():
    data = mock.MagicMock()
    apply_sorted_groups(data, ["k"], ["v"], lambda g: g.assign(v=g["v"].sum()), "k long, v long", num_partitions=1)
    run = data.repartition.return_value.sortWithinPartitions.return_value.mapInPandas.call_args.args[0]
    rows = pd.DataFrame({"k": [i // 3 for i in range(300)], "v": 1})
    out = list(run(rows.iloc[i:i + 100] for i in range(0, 300, 100)))
    assert len(out) <= 4
    assert pd.concat(out).reset_index(drop=True).equals(rows.assign(v=3))
