"""Hard negatives for contrastive training, by packed integer products.

An anchor's positives are the rows of its label that are most like it. Hard
negatives are rows of other labels that come close to a positive without
passing it. Likeness is the inner product of vectors rounded to whole numbers,
so scores are exact and ties are real.

Several candidates share one wide integer: their components are shifted to be
positive and stand in separate fields, so that multiplying by an anchor's
component multiplies them all at once. The fields are wide enough for the sum
over all components, from which every score is unpacked exactly.

Anchors meet all rows in a grid of blocks. A task holds one block of each and
returns only each anchor's best; its memory is bounded by the block sizes.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailspark.llm.vectors import EXACT_BITS, as_integers, is_finite, whole_matrix
from trailspark.session import scratch_path, ship_with_tasks

ship_with_tasks(__name__)

#: Most rows on each side of a block, and anchors whose scores are held at once.
BLOCK, AT_ONCE = 1 << 16, 128
_LONG = 2 ** 63


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered rows, a row per anchor, as 64-bit
    integers (the nearest one where a product is larger)."""
    low_a, low_c = int(anchors.min(initial=0)), int(candidates.min(initial=0))
    most_a, most_c = int(anchors.max(initial=0)) - low_a, int(candidates.max(initial=0)) - low_c
    n, width = candidates.shape
    bits = max(1, (width * most_a * most_c).bit_length())
    # Doubles are the widest integers that processors multiply fast; Python's
    # own are as wide as it takes.
    small = width * (abs(low_a) + most_a) * (abs(low_c) + most_c) < 1 << EXACT_BITS
    fields = EXACT_BITS // bits if small else 4
    if not small:
        anchors, candidates = as_integers(anchors), as_integers(candidates)
    a, c = anchors - low_a, candidates - low_c
    sums_a, sums_c = a.sum(axis=1), c.sum(axis=1)
    c = np.concatenate([c, np.zeros((-n % fields, width), c.dtype)])
    packed = sum(c[i::fields] * (1 << bits * i) for i in range(fields))
    products = a @ packed.T
    if small:
        products = products.astype(np.int64)
    out = np.empty((len(a), len(c)), products.dtype)
    for i in range(fields):
        out[:, i::fields] = products >> bits * i & (1 << bits) - 1
    offsets = low_a * sums_c + width * low_a * low_c, low_c * sums_a
    if small:
        offsets = [x.astype(np.int64) for x in offsets]
    out = out[:, :n] + offsets[0] + offsets[1][:, None]
    return out if small else np.clip(out, -_LONG, _LONG - 1).astype(np.int64)


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores; of equal ones, the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, -k)[-k]
    return np.concatenate([np.flatnonzero(scores > least), np.flatnonzero(scores == least)])[:k]


def _matrices(anchors: pa.Table, rows: pa.Table, scale: int):
    """Both sides' vectors; candidates come in order of their ids."""
    rows = rows.sort_by("id")
    mine, theirs = (whole_matrix(t["vector"], scale) for t in (anchors, rows))
    width = max(mine.shape[1], theirs.shape[1])
    mine, theirs = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (mine, theirs))
    return rows, mine, theirs


def _most_alike(k: int, scale: int):
    """For each anchor of a block, its ``k`` best rows of the same label."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, mine, theirs = _matrices(anchors, rows, scale)
        ids, names = anchors["id"].to_pylist(), rows["id"].to_numpy()
        asked, given = anchors["label"].to_numpy(), rows["label"].to_numpy()
        found = []
        for label in set(asked.tolist()):
            own, those = np.flatnonzero(asked == label), np.flatnonzero(given == label)
            for at in range(0, len(own) if len(those) else 0, AT_ONCE):
                part = own[at:at + AT_ONCE]
                for i, scores in zip(part, packed_products(mine[part], theirs[those])):
                    best = _first(scores, k + 1)  # it may meet itself
                    found += [(ids[i], r, s) for r, s in zip(names[those[best]].tolist(), scores[best].tolist())
                              if r != ids[i]]
        return _table(found, ["anchor", "other", "score"], [anchors["id"].type] * 2 + [pa.int64()])
    return run


def _next_below(k: int, scale: int, low: int, high: int):
    """For each anchor of a block and each of its positives, the ``k`` best
    rows of other labels whose scores lie between the given percentages."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, mine, theirs = _matrices(anchors, rows, scale)
        ids, names, given = anchors["id"].to_pylist(), rows["id"].to_numpy(), rows["label"].to_numpy()
        labels, positives = anchors["label"].to_pylist(), anchors["positives"].to_pylist()
        found = []
        for at in range(0, len(ids) if len(names) else 0, AT_ONCE):
            part = range(at, min(at + AT_ONCE, len(ids)))
            for i, scores in zip(part, packed_products(mine[at:at + AT_ONCE], theirs)):
                others = np.flatnonzero(given != labels[i])
                scores = scores[others]
                for positive in positives[i]:
                    p = positive["score"]
                    near = np.flatnonzero((scores >= -(-low * p // 100)) & (scores <= high * p // 100))
                    near = near[_first(scores[near], k)]
                    found += [(ids[i], positive["other"], p, r, s) for r, s in
                              zip(names[others[near]].tolist(), scores[near].tolist())]
        kind = anchors["id"].type
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"],
                      [kind, kind, pa.int64(), kind, pa.int64()])
    return run


def _table(rows: list[tuple], names: list[str], types: list) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256, vec_id: str = "vec_id",
                        label: str = "label", vector: str = "embedding") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)`` for the rows that ``is_anchor`` picks.

    Components count as ``floor(scale * x)``. A positive's negatives are the
    ``negatives`` best rows of other labels that score between ``low`` and
    ``high`` percent of the positive. Ties go to the smaller id.

    Rows take no part whose id, label or vector is null or whose vector holds
    a null or a number that is not finite. Of rows that repeat an id, one
    counts: that with the smallest label, then vector. Shorter vectors count
    as ending in zeros. An anchor alone in its label has no rows here.
    """
    spark = vectors.sparkSession
    usable = vectors.filter(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & is_finite(F.col(vector)))
    path = scratch_path(spark, "vectors")
    (usable.groupBy(F.col(vec_id).alias("id"))
     .agg(F.min(F.struct(F.col(label).alias("label"), F.col(vector).alias("vector"),
                         F.coalesce(is_anchor, F.lit(False)).alias("anchor"))).alias("row"))
     .select("id", "row.*").write.parquet(path))
    rows = spark.read.parquet(path)
    n, asked = rows.agg(F.count("*"), F.count_if("anchor")).first()
    parts = max(spark.sparkContext.defaultParallelism, ceil(n / BLOCK))
    blocks = max(1, ceil(asked / BLOCK))

    def dealt(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_count))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other_count - 1).cast("bigint"))))

    cells = dealt(rows.select("id", "label", "vector"), "part", parts, "block", blocks).groupBy("part", "block")

    def meet(df: DataFrame, compare, schema: str) -> DataFrame:
        own = dealt(df, "block", blocks, "part", parts).groupBy("part", "block")
        return own.cogroup(cells).applyInArrow(compare, schema)

    kind = dict(rows.dtypes)["id"]
    anchors = spark.read.parquet(path).filter("anchor").select("id", "label", "vector")
    alike = meet(anchors, _most_alike(positives, scale), f"anchor {kind}, other {kind}, score bigint")
    first = Window.partitionBy("anchor").orderBy(F.desc("score"), "other")
    chosen = (alike.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= positives)
              .groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("other", "score")).alias("positives")))
    close = meet(anchors.join(chosen, "id"), _next_below(negatives, scale, low, high),
                 f"anchor_id {kind}, positive_id {kind}, positive_score bigint, negative_id {kind}, negative_score bigint")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return close.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
