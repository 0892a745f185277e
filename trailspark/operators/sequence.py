"""Predecessor lookups along a time order without one task per key.

A plain ``lag`` over ``Window.partitionBy(user)`` sends every point of a user
to one task, and a lag over the whole table runs in a single task. Both fail
when one key holds a large share of the rows. The helpers here split each
key's time line into buckets (an hour of ``date_time`` by default), run the
window per ``(key, bucket)``, and repair the first row of every bucket from a
small table with the last row of each bucket. That table's size depends on the
time span of the data, not on the number of rows.

The order must start with the time column the buckets are cut from, so that
bucket order agrees with row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailspark.session import partitions, ship_with_tasks

ship_with_tasks(__name__)

DEFAULT_BUCKET = "hour"


def _bucket(time_col: str, unit: str) -> Column:
    return F.date_trunc(unit, F.col(time_col))


def _pw(keys: Sequence[str], extra: Sequence[str] = ()) -> Window:
    cols = [*keys, *extra]
    return Window.partitionBy(*cols) if cols else Window.partitionBy()


def _dealt(df: DataFrame, *cols: str) -> DataFrame:
    """``df`` dealt out by ``cols`` to as many tasks as its size asks for, where
    the session's own number of shuffle partitions is too small for it."""
    parts = partitions(df)
    return df.repartition(parts, *cols) if parts > int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str], n: int = 1, time_col: str = "date_time",
                  bucket_unit: str = DEFAULT_BUCKET, descending: bool = False) -> DataFrame:
    """Add ``prev{k}_{v}`` (the value ``v`` of the k-th preceding row within
    the same ``keys`` in the order of the ``order`` columns) for k = 1..n and
    every ``v`` in ``values``.

    Equivalent to ``lag(v, k).over(Window.partitionBy(keys).orderBy(order))``
    (``descending`` reverses the order, which gives ``lead``). ``keys`` may be
    empty for one order over the whole table; key values must not be NULL
    and the order columns must identify a row.

    The row before each bucket comes from a per-bucket ``max(struct(order,
    values))`` aggregate over the input, which combines map-side, so besides
    the window only one row per key, bucket and input partition is shuffled.
    One order over the whole table uses minutes as buckets, which are linked
    within each hour first and then from hour to hour.
    """
    with_rows = _with_previous if n == 1 else partial(_with_several_previous, n=n)
    return with_rows(df, list(keys), list(order), list(values), time_col, bucket_unit, descending)


def _with_several_previous(df: DataFrame, keys: list, order: list, values: list, time_col: str,
                           bucket_unit: str, descending: bool, n: int) -> DataFrame:
    """The ``n`` rows before each, from one pass: those in its own bucket, and
    before them the last ``n`` rows of earlier buckets."""
    direction, of_last = (F.desc, F.min_by) if descending else (F.asc, F.max_by)
    b, h, row = "_seq_bucket", "_seq_hour", F.struct(*values)
    wb = _pw(keys, [b]).orderBy(*map(direction, order))

    def newest(*parts) -> Column:
        rows = F.concat(*parts)
        return F.slice(rows, F.greatest(F.size(rows) - n + 1, F.lit(1)), F.lit(n))

    def before(window) -> Column:
        return newest(F.flatten(F.collect_list("_seq_tail").over(window.rowsBetween(-n, -1))))

    out = _dealt(df.withColumn(b, _bucket(time_col, bucket_unit if keys else "minute")), *keys, b).withColumn(
        "_seq_in", F.array_compact(F.array(*[F.lag(row, k).over(wb) for k in range(n, 0, -1)])))
    tails = out.groupBy(*keys, b).agg(
        of_last(newest("_seq_in", F.array(row)), F.struct(*order)).alias("_seq_tail"))
    if keys:
        carry = tails.select(*keys, b, before(_pw(keys).orderBy(direction(b))).alias("_seq_carry"))
    else:
        minutes = tails.withColumn(h, _bucket(b, "hour"))
        minutes = minutes.withColumn("_seq_inner", before(_pw([h]).orderBy(direction(b))))
        hours = minutes.groupBy(h).agg(of_last(newest("_seq_inner", "_seq_tail"), b).alias("_seq_tail")).select(
            h, before(_pw([]).orderBy(direction(h))).alias("_seq_outer"))
        carry = minutes.join(hours, h).select(b, newest("_seq_outer", "_seq_inner").alias("_seq_carry"))
    joined = out.join(carry, [*keys, b], "left").withColumn("_seq_rows", newest("_seq_carry", "_seq_in"))
    for k in range(1, n + 1):
        for v in values:
            joined = joined.withColumn(f"prev{k}_{v}", F.try_element_at("_seq_rows", F.lit(-k))[v])
    return joined.drop(*[c for c in joined.columns if c.startswith("_seq_")])


def _with_previous(df: DataFrame, keys: list, order: list, values: list, time_col: str,
                   bucket_unit: str, descending: bool) -> DataFrame:
    sort = [F.desc(c) if descending else F.asc(c) for c in order]
    direction = F.desc if descending else F.asc
    b, h = "_seq_bucket", "_seq_hour"
    src = df.withColumn(b, _bucket(time_col, bucket_unit if keys else "minute"))
    wb = _pw(keys, [b]).orderBy(*sort)
    out = _dealt(src, *keys, b).withColumn("_seq_rn", F.row_number().over(wb))
    for v in values:
        out = out.withColumn(f"_seq_in_{v}", F.lag(v, 1).over(wb))
    last = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                    *[F.col(v).alias(f"v_{v}") for v in values])
    pick = F.min if descending else F.max
    per_bucket = src.groupBy(*keys, b).agg(pick(last).alias("_seq_last"))
    if keys:
        carry = per_bucket.select(
            *keys, b, F.lag("_seq_last").over(_pw(keys).orderBy(direction(b))).alias("_seq_carry"))
    else:
        minutes = per_bucket.withColumn(h, _bucket(b, "hour"))
        hours = minutes.groupBy(h).agg(pick("_seq_last").alias("_seq_last")).select(
            h, F.lag("_seq_last").over(_pw([]).orderBy(direction(h))).alias("_seq_outer"))
        inner = F.lag("_seq_last").over(_pw([h]).orderBy(direction(b)))
        carry = minutes.select(b, h, inner.alias("_seq_inner")).join(hours, h).select(
            b, F.coalesce("_seq_inner", "_seq_outer").alias("_seq_carry"))
    joined = out.join(carry, [*keys, b], "left")
    for v in values:
        joined = joined.withColumn(
            f"prev1_{v}", F.when(F.col("_seq_rn") > 1, F.col(f"_seq_in_{v}"))
            .otherwise(F.col(f"_seq_carry.v_{v}")))
    return joined.drop(*[c for c in joined.columns if c.startswith("_seq_")])


def fill_forward(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 marker: str, out_col: str, time_col: str = "date_time",
                 bucket_unit: str = DEFAULT_BUCKET) -> DataFrame:
    """Add ``out_col``: the latest non-NULL ``marker`` at or before each row
    in ``order`` within ``keys``. Markers must not decrease along the order
    (for example a struct of the order columns of the row that set it)."""
    b = "_ff_bucket"
    wb = _pw(keys, [b]).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    src = df.withColumn(b, _bucket(time_col, bucket_unit))
    out = _dealt(src, *keys, b).withColumn("_ff_in", F.last(marker, ignorenulls=True).over(wb))
    per_bucket = src.groupBy(*keys, b).agg(F.max(marker).alias("_ff_last"))
    wc = _pw(keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, b, F.max("_ff_last").over(wc).alias("_ff_carry"))
    joined = out.join(carry, [*keys, b], "left")
    return joined.withColumn(out_col, F.coalesce("_ff_in", "_ff_carry")).drop(
        b, "_ff_in", "_ff_carry")


def with_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
              begins: Column, out_col: str, time_col: str = "date_time",
              bucket_unit: str = DEFAULT_BUCKET) -> DataFrame:
    """Cut each key's rows into runs. Adds ``prev1_{v}`` for every ``v`` in
    ``values``, as :func:`with_previous` does, and ``out_col``, a struct of the
    ``order`` columns of the row that begins the row's run.

    A run begins at a row without predecessor and wherever ``begins`` holds, a
    condition on the row and its ``prev1_`` columns. Rows are shuffled once.
    What a bucket takes over from earlier ones comes from a table with its first
    and last row and its latest run.
    """
    keys, order, values = list(keys), list(order), list(values)
    b, prev = "_seq_bucket", [f"prev1_{v}" for v in values]
    wb = _pw(keys, [b]).orderBy(*order)
    row, place = F.struct(*df.columns), F.struct(*order)
    # Both uses below read the same columns, so that Spark shuffles them once.
    src = _dealt(df.withColumn(b, _bucket(time_col, bucket_unit)), *keys, b)
    out = src.withColumn("_seq_rn", F.row_number().over(wb))
    for v, p in zip(values, prev):
        out = out.withColumn(p, F.lag(v).over(wb))
    out = out.withColumn("_seq_mark", F.when((F.col("_seq_rn") > 1) & begins, place))
    ends = out.groupBy(*keys, b).agg(F.min_by(row, place).alias("_seq_first"), F.max_by(row, place).alias("_seq_last"),
                                     F.max("_seq_mark").alias("_seq_run"))
    along = _pw(keys).orderBy(b)
    # The keys come from the row: a join on grouping columns would push its null
    # check below the shuffle of this use alone, and rows would move twice.
    heads = ends.select(b, "_seq_run", "_seq_first.*", F.lag("_seq_last").over(along).alias("_seq_before")).select(
        "*", *[F.col(f"_seq_before.{v}").alias(p) for v, p in zip(values, prev)])
    heads = heads.withColumn("_seq_head", F.when(F.col("_seq_before").isNull() | begins, place))
    earlier = F.last(F.coalesce("_seq_run", "_seq_head"), ignorenulls=True).over(
        along.rowsBetween(Window.unboundedPreceding, -1))
    carry = heads.select(*keys, b, "_seq_before", F.coalesce("_seq_head", earlier).alias("_seq_head"))
    joined = out.withColumn("_seq_mark", F.last("_seq_mark", ignorenulls=True).over(
        wb.rowsBetween(Window.unboundedPreceding, 0))).join(carry, [*keys, b], "left")
    return joined.select(
        *df.columns, *[F.when(F.col("_seq_rn") > 1, F.col(p)).otherwise(F.col(f"_seq_before.{v}")).alias(p)
                       for v, p in zip(values, prev)],
        F.coalesce("_seq_mark", "_seq_head").alias(out_col))


def _trailing_run(keys_df) -> int:
    """Number of trailing rows equal (NULLs equal) to the last row."""
    import numpy as np
    import pandas as pd

    same = np.ones(len(keys_df), dtype=bool)
    for c in keys_df.columns:
        col = keys_df[c]
        last = col.iloc[-1]
        same &= (col.isna() if pd.isna(last) else (col == last)).to_numpy()
    breaks = np.nonzero(~same)[0]
    return len(same) if breaks.size == 0 else len(same) - 1 - int(breaks[-1])


def apply_sorted_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str], fn,
                        schema, num_partitions: int | None = None) -> DataFrame:
    """Run ``fn(pandas_df) -> pandas_df`` once per group of ``keys``, each
    group's rows sorted by ``order``.

    Unlike a grouped ``applyInPandas`` this pays no per-group call: rows are
    hash-partitioned by ``keys`` and sorted within partitions (a secondary
    sort), then every partition streams through one Python worker, which cuts
    the stream at key changes and hands each complete group to ``fn``. A
    group is held in memory only while it is processed. Results return to Spark
    together for all groups of a block, as each return costs as much as the work
    on a small group.
    """
    keys, order = list(keys), list(order)
    parts = num_partitions or partitions(df)
    sorted_df = df.repartition(parts, *keys).sortWithinPartitions(*keys, *order)

    def run(batches):
        import pandas as pd

        def groups(block):
            found = [fn(grp) for _, grp in block.groupby(keys, sort=False, dropna=False)]
            found = [out for out in found if len(out)]
            if found:
                yield pd.concat(found, ignore_index=True)

        pending = []
        for pdf in batches:
            if pdf.empty:
                continue
            tail = _trailing_run(pdf[keys])
            if tail == len(pdf):
                pending.append(pdf)
                continue
            head, rest = pdf.iloc[:len(pdf) - tail], pdf.iloc[len(pdf) - tail:]
            yield from groups(pd.concat([*pending, head]) if pending else head)
            pending = [rest]
        if pending:
            yield from groups(pd.concat(pending))

    return sorted_df.mapInPandas(run, schema=schema)


def scan_sorted_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str], start,
                       schema) -> DataFrame:
    """Scan groups of any size in constant memory.

    Rows are partitioned and sorted as in :func:`apply_sorted_groups`, but a
    group is never gathered: ``start()`` gives a new scan for each group,
    which is called with the group's rows block by block and at last with
    None, and returns the result rows (tuples of ``schema``) known by then."""
    keys, order = list(keys), list(order)
    parts = partitions(df)
    sorted_df = df.repartition(parts, *keys).sortWithinPartitions(*keys, *order)
    names = schema.fieldNames()

    def run(batches):
        import pandas as pd

        scan = current = None
        for pdf in batches:
            rows = []
            for key, block in pdf.groupby(keys, sort=False, dropna=False):
                key = [None if pd.isna(k) else k for k in key]
                if scan is None or key != current:
                    rows += scan(None) if scan else []
                    scan, current = start(), key
                rows += scan(block)
            if rows:
                yield pd.DataFrame(rows, columns=names)
        rows = scan(None) if scan else []
        if rows:
            yield pd.DataFrame(rows, columns=names)

    return sorted_df.mapInPandas(run, schema=schema)


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      value: Column, func: str, out_col: str, inclusive: bool = True,
                      time_col: str = "date_time", bucket_unit: str = "day") -> DataFrame:
    """Add ``out_col``: the running ``sum`` or ``max`` of ``value`` over the
    rows before (and, when ``inclusive``, at) each row in ``order`` within
    ``keys`` (NULL when there are none).

    Equivalent to ``func(value).over(Window.partitionBy(keys).orderBy(order)
    .rowsBetween(unboundedPreceding, 0 or -1))``, computed per ``(key,
    bucket)`` plus a carry from the per-bucket totals of earlier buckets, so
    no key is handled by a single task.
    """
    if func not in ("sum", "max"):
        raise ValueError("func must be 'sum' or 'max'")
    agg = F.sum if func == "sum" else F.max
    b = "_ra_bucket"
    frame_end = 0 if inclusive else -1
    wb = _pw(keys, [b]).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    src = df.withColumn(b, _bucket(time_col, bucket_unit)).withColumn("_ra_v", value)
    out = src.withColumn("_ra_in", agg("_ra_v").over(wb))
    per_bucket = src.groupBy(*keys, b).agg(agg("_ra_v").alias("_ra_tot"))
    wc = _pw(keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, b, agg("_ra_tot").over(wc).alias("_ra_carry"))
    joined = out.join(carry, [*keys, b], "left")
    if func == "sum":
        both = F.when(F.col("_ra_in").isNull() & F.col("_ra_carry").isNull(), F.lit(None)) \
            .otherwise(F.coalesce("_ra_in", F.lit(0)) + F.coalesce("_ra_carry", F.lit(0)))
    else:
        both = F.greatest("_ra_in", "_ra_carry")
    return joined.withColumn(out_col, both).drop(b, "_ra_v", "_ra_in", "_ra_carry")
