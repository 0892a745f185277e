"""Near-duplicate documents by Order MinHash and banded alignment.

A document is its sequence of five-word shingles, each labelled with how often
it occurred before. A sketch takes the few shingles with the smallest hashes
under one permutation and keeps them in text order, so two documents share a
sketch when they have the same shingles in the same order. Every document has
several sketches.

Texts that share a sketch are candidates. Their number stays in proportion to
the documents: equal texts are represented by one, and in each group with a
common sketch every text is compared with two fixed members only, the one
that has most in common with others (the likely original) and one picked by
hash. Each candidate pair is verified by aligning the two shingle sequences.

A second search finds the links between classes that this leaves out. Two near
texts have one of their rarest shingles in common, so only texts that share such
a shingle with another class can have a link to it. They are compared in blocks,
every text with all those of other classes. Classes are the connected components
of the links from both searches.
"""

from __future__ import annotations

from bisect import bisect_left
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.llm.samples import spare_name
from trailspark.llm.words import WordHasher, mix, row_slices, shingles
from trailspark.operators.graph import connected_components
from trailspark.session import scratch_path, ship_with_tasks

ship_with_tasks(__name__)

SKETCHES, PER_SKETCH = 16, 3
_LABEL = np.uint64(0xD6E8FEB86659FD93)
#: Shingles that one task counts at a time, and text bytes on a side of a comparison.
COUNTED, COMPARED = 1_000_000, 2 << 20
_MULTIPLIERS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def labelled(items: np.ndarray) -> np.ndarray:
    """Hashes that also tell an item's first occurrence from its second, ..."""
    order = np.argsort(items, kind="stable")
    same = items[order][1:] == items[order][:-1]
    if not same.any():
        return items
    place = np.arange(len(items))
    first = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), place, 0))
    nth = np.empty(len(items), np.uint64)
    nth[order] = place - first
    return np.where(nth > 0, mix(items + nth * _LABEL), items)


def sketches(items: np.ndarray) -> np.ndarray:
    """The order-keeping sketches of a sequence of distinct hashes."""
    take = min(PER_SKETCH, len(items))
    places = np.empty((SKETCHES, take), np.int64)
    for i, m in enumerate(_MULTIPLIERS):
        places[i] = np.argpartition(items * m, take - 1)[:take]
    places.sort(axis=1)
    out = np.arange(SKETCHES, dtype=np.uint64)
    for column in items[places].T:
        out = mix(out * _LABEL + column)
    return out


def _common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, a row of the table per step."""
    where: dict = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    for x in b:
        met = row & where.get(x, 0)
        if met:
            row = (row + met | row - met) & full
    return len(a) - row.bit_count()


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles that align in order, as a share of all shingles of both texts.

    Exact where it reaches ``least``, and otherwise a smaller number. Matches
    further apart than the insertions and deletions that ``least`` leaves room
    for lie outside the band and are not tried.
    """
    total = len(a) + len(b)
    need = least * total / (1 + least)
    if min(len(a), len(b)) < need:
        return 0.0
    la, lb = labelled(a), labelled(b)
    order = np.argsort(lb)
    at = np.minimum(np.searchsorted(lb, la, sorter=order), len(lb) - 1)
    place = order[at]
    met = lb[place] == la
    if met.sum() < need:  # too few in common in any order
        return 0.0
    band = total - 2 * need
    chain = place[met & (np.abs(place - np.arange(len(la))) <= band)]
    if (np.diff(chain) > 0).all():
        common = len(chain)
    else:
        ends: list = []
        for x in chain.tolist():
            k = bisect_left(ends, x)
            ends[k:k + 1] = [x]
        common = len(ends)
        if common < need and (la is not a or lb is not b):
            # Repeats can align better than nth occurrence to nth occurrence.
            common = _common_subsequence(a.tolist(), b.tolist())
    return common / (total - common)


def _sketch_rows(batches):
    hasher = WordHasher()
    for batch in batches:
        for part in row_slices(batch, "text"):
            words, firsts = hasher(part.column("text"))
            digests, owners, sizes, keys = [], [], [], []
            for start, end in zip(firsts, firsts[1:]):
                own = words[start:end]
                items = shingles(own)
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                owners.append(_text_key(own))
                sizes.append(len(items))
                keys.append(sketches(labelled(items)).view(np.int64) if len(items) else [])
            lengths = np.cumsum([0] + [len(k) for k in keys], dtype=np.int32)
            flat = np.concatenate([np.asarray(k, np.int64) for k in keys])
            yield pa.record_batch([part.column("doc_id"), part.column("text_hash"), pa.array(digests, pa.binary()),
                                   pa.array(owners, pa.int64()), pa.array(sizes, pa.int32()),
                                   pa.ListArray.from_arrays(lengths, flat)],
                                  ["doc_id", "text_hash", "digest", "owner", "n", "keys"])


def _verifier(least: float):
    def verify(batches):
        hasher = WordHasher()
        for batch in batches:
            for part in row_slices(batch, "text_a", 4 << 20):
                (wa, fa), (wb, fb) = hasher(part.column("text_a")), hasher(part.column("text_b"))
                near = [similarity(shingles(wa[a:c]), shingles(wb[b:d]), least) >= least
                        for a, c, b, d in zip(fa, fa[1:], fb, fb[1:])]
                yield pa.record_batch([part.column("a"), part.column("b")], ["src", "dst"]).filter(pa.array(near))

    return verify


def candidate_pairs(texts: DataFrame, least: float) -> DataFrame:
    """Pairs ``(a, b)`` to verify from ``texts(id, n, keys)``."""
    keyed = texts.select("id", "n", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("many")).filter("many > 1")
    weight = keyed.join(shared, "key").groupBy("id").agg(F.sum("many").alias("weight"))
    known = keyed.join(weight, "id")
    leaders = known.groupBy("key").agg(
        F.max(F.struct("weight", (-F.col("id")).alias("order"), "id", "n")).alias("hub"),
        F.min(F.struct(F.xxhash64("id").alias("order"), "id", "n")).alias("other"),
        F.count("*").alias("many")).filter("many > 1")
    leaders = leaders.select("key", F.array(F.struct("hub.id", "hub.n"), F.struct("other.id", "other.n")).alias("to"))
    fits = F.least("n", "to.n") >= least * F.greatest("n", "to.n")
    return (keyed.join(leaders, "key").withColumn("to", F.explode("to")).filter((F.col("id") != F.col("to.id")) & fits)
            .select(F.least("id", "to.id").alias("a"), F.greatest("id", "to.id").alias("b")).distinct())


def _text_key(words: np.ndarray) -> int:
    return int.from_bytes(xxhash.xxh3_128_digest(words.tobytes())[:8], "little", signed=True)


PACKED = "block int, source int, owners array<bigint>, totals array<int>, runs array<int>, items array<int>, seen array<int>"


def _packed(block, owner, total, item, seen, source: int = 0) -> pa.RecordBatch:
    """A row per block of arrays that are ordered by block and owner; what
    repeats for an owner is stored once a run. ``source`` is the block that
    the items were counted in."""
    new_block = np.concatenate([[True], block[1:] != block[:-1]])[:len(block)]
    first = np.flatnonzero(new_block | np.concatenate([[True], owner[1:] != owner[:-1]])[:len(block)])
    starts = np.flatnonzero(new_block)
    ends = pa.array(np.append(starts, len(block)), pa.int32())
    run_ends = pa.array(np.searchsorted(first, np.append(starts, len(block))), pa.int32())
    runs = np.diff(np.append(first, len(block)))
    lists = [pa.ListArray.from_arrays(run_ends, pa.array(x, t)) for x, t in (
        (owner[first], pa.int64()), (total[first], pa.int32()), (runs, pa.int32()))]
    lists += [pa.ListArray.from_arrays(ends, pa.array(x, t)) for x, t in (
        (item, pa.int32()), (seen, pa.int32()))]
    return pa.record_batch([pa.array(block[starts], pa.int32()), pa.array([source] * len(starts), pa.int32()), *lists],
                           ["block", "source", "owners", "totals", "runs", "items", "seen"])


def _unpacked(table: pa.Table) -> list[np.ndarray]:
    """Owner, its total, item and count, an entry per item. An item is known
    by the block that it was counted in and 32 more bits of its hash."""
    owners, totals, runs, items, seen = (
        np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table.column(name).chunks])
        for name in ("owners", "totals", "runs", "items", "seen"))
    sizes = pc.list_value_length(table.column("items").combine_chunks()).to_numpy(zero_copy_only=False)
    source = np.repeat(table.column("source").to_numpy().astype(np.int64), sizes)
    return [np.repeat(owners, runs), np.repeat(totals, runs), source << 32 | items.view(np.uint32), seen]


def _short(items: np.ndarray) -> np.ndarray:
    """The lower 32 bits, as Arrow's integers."""
    return items.astype(np.uint32).view(np.int32)


def _spread_shingles(blocks: int):
    """Deal the shingles of each text out to blocks by their hash."""
    def spread(batches):
        hasher = WordHasher()
        for batch in batches:
            for part in row_slices(batch, "text"):
                words, firsts = hasher(part.column("text"))
                own = {_text_key(words[a:b]): labelled(shingles(words[a:b])) for a, b in zip(firsts, firsts[1:]) if b > a}
                if not own:
                    continue
                sizes = np.array([len(x) for x in own.values()])
                items = np.concatenate(list(own.values()))
                block = (items % np.uint64(blocks)).astype(np.min_scalar_type(blocks))
                order = np.argsort(block, kind="stable")
                yield _packed(block[order], np.repeat(np.array(list(own), np.int64), sizes)[order],
                              np.repeat(sizes, sizes)[order], _short(items[order] >> np.uint64(32)),
                              np.zeros(len(items), np.int32))

    return spread


def _count_texts(blocks: int):
    """Keep the shingles that several texts have, with the number of texts,
    and deal them out by text."""
    def count(table):
        owner, total, item, _ = _unpacked(table)
        order = np.lexsort((owner, item))
        owner, total, item = owner[order], total[order], item[order]
        fresh = np.ones(len(item), bool)  # equal texts count once
        fresh[1:] = (item[1:] != item[:-1]) | (owner[1:] != owner[:-1])
        owner, total, item = owner[fresh], total[fresh], item[fresh]
        starts = np.flatnonzero(np.concatenate([[True], item[1:] != item[:-1]]))
        many = np.diff(np.append(starts, len(item)))
        seen = np.repeat(many, many)
        owner, total, item, seen = (x[seen > 1] for x in (owner, total, item, seen))
        block = (owner.view(np.uint64) % np.uint64(blocks)).astype(np.int32)
        order = np.lexsort((owner, block))
        return pa.Table.from_batches([_packed(*(x[order] for x in (block, owner, total, _short(item), seen)),
                                              source=table.column("block")[0].as_py())])

    return count


def _rarest(least: float):
    """The shingles by which a text must meet every near one: as many of its
    rarest as may be missing there, and one more (a second one makes up for two
    shingles that look the same). Those that no other text has come first, and
    a text with too many of them is near to none."""
    def pick(table):
        owner, total, item, seen = _unpacked(table)
        order = np.lexsort((item, seen, owner))
        owner, total, item = owner[order], total[order], item[order]
        starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])[:len(owner)])
        common = np.diff(np.append(starts, len(owner)))
        take = common - np.ceil(least * total[starts] - 1e-6).astype(np.int64) + 2
        rank = np.arange(len(owner)) - np.repeat(starts, common)
        chosen = rank < np.repeat(take, common)
        return pa.table({"owner": owner[chosen], "item": item[chosen]})

    return pick


def _compare(least: float):
    """Links between texts of different classes in a pair of blocks, as many
    as it takes to join the classes that are linked there."""
    def compare(table):
        hasher, sides, links = WordHasher(), {}, []
        for side in (True, False):
            part = table.filter(pc.equal(table.column("asks"), side)).combine_chunks()
            words, firsts = hasher(part.column("text"))
            sides[side] = (part.column("id").to_numpy(), part.column("class_id").to_numpy(),
                           [shingles(words[a:b]) for a, b in zip(firsts, firsts[1:])])
        ids, classes, texts = sides[False]
        if len(ids) and len(sides[True][0]):
            sizes = np.array([len(t) for t in texts])
            items = np.concatenate([labelled(t) for t in texts])
            order = np.argsort(items, kind="stable")
            items, holder = items[order], np.repeat(np.arange(len(ids)), sizes)[order]
            names, group = np.unique(np.concatenate([classes, sides[True][1]]), return_inverse=True)
            for k, (x, own) in enumerate(zip(sides[True][0], sides[True][2])):
                wanted = labelled(own)
                low, high = np.searchsorted(items, wanted), np.searchsorted(items, wanted, "right")
                many = high - low
                at = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
                common = np.bincount(holder[at], minlength=len(ids))
                close = common >= least * (len(own) + sizes) / (1 + least) - 1e-6
                for y in np.flatnonzero(close & (group[:len(ids)] != group[len(ids) + k])):
                    mine, other = group[len(ids) + k], group[y]
                    if mine != other and similarity(own, texts[y], least) >= least:
                        links.append((x, ids[y]))
                        group[group == other] = mine
        src, dst = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"src": src, "dst": dst})

    return compare


def links_between(rows: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links ``(src, dst)`` that join all classes of ``texts(id, owner, n,
    class_id)`` with near members; ``rows(doc_id, text)`` has their words."""
    spark = rows.sparkSession
    total = texts.agg(F.sum("n")).first()[0] or 0
    blocks = max(2 * spark.sparkContext.defaultParallelism, ceil(total / COUNTED))
    shared = (rows.select("text").mapInArrow(_spread_shingles(blocks), PACKED)
              .groupBy("block").applyInArrow(_count_texts(blocks), PACKED))
    path = scratch_path(spark, "rarest")
    (shared.groupBy("block").applyInArrow(_rarest(least), "owner bigint, item bigint")
     .join(texts.select("owner", "id", "class_id"), "owner").select("item", "id", "class_id").write.parquet(path))
    keys = spark.read.parquet(path)
    mixed = keys.groupBy("item").agg(F.min("class_id").alias("first"), F.max("class_id").alias("last")).filter("first < last")
    path = scratch_path(spark, "meeting")
    keys.join(mixed.select("item", "first"), "item").select("id", "class_id", "first").distinct().write.parquet(path)
    meeting = spark.read.parquet(path)
    families = connected_components(meeting.select(F.col("class_id").alias("src"), F.col("first").alias("dst")))
    members = (meeting.select("id", "class_id").distinct()
               .join(families.select(F.col("node").alias("class_id"), F.col("component").alias("family")), "class_id"))
    path = scratch_path(spark, "members")
    (members.join(rows.select(F.col("doc_id").alias("id"), "text"), "id")
     .join(texts.select("id", "owner"), "id").write.parquet(path))
    members = spark.read.parquet(path)
    # The largest class of a family need not ask: all others ask it.
    sizes = members.groupBy("family", "class_id").agg(F.sum(F.octet_length("text")).alias("bytes"))
    sizes = sizes.groupBy("family").agg(F.max(F.struct("bytes", "class_id")).alias("most"), F.sum("bytes").alias("bytes"))
    parts = lambda size: F.ceil(size / COMPARED).cast("int")
    members = members.join(sizes.select("family", F.col("most.class_id").alias("largest"), parts(F.col("bytes")).alias("told"),
                                        parts(F.col("bytes") - F.col("most.bytes")).alias("asking")), "family")
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asks = members.filter("class_id <> largest").select(
        "family", place("asking").alias("a"), every("told").alias("b"), "id", "class_id", "text", F.lit(True).alias("asks"))
    told = members.select(
        "family", every("asking").alias("a"), place("told").alias("b"), "id", "class_id", "text", F.lit(False).alias("asks"))
    # The exchange by family above would also do, but leave a whole family to one task.
    return asks.union(told).repartition("family", "a", "b").groupBy("family", "a", "b").applyInArrow(_compare(least), "src bigint, dst bigint")


def near_duplicates(docs: DataFrame, least: float = 0.8, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(doc_id, text_hash, class_id, class_size, n_links, kept)``, one row
    per row of ``docs``.

    ``class_id`` is the smallest id of the class and ``kept`` marks that row;
    ``n_links`` counts the different texts that were verified as near this one.
    Texts of equal words are of one class; a text without words, or a row
    without id, is a class of its own. Each row is judged by its own text, also
    where rows share an id; of equal similarities none is preferred, as every
    link counts.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    path = scratch_path(spark, "sketches")
    rows.withColumn("text_hash", F.xxhash64("text")).mapInArrow(_sketch_rows, "doc_id bigint, text_hash bigint, digest binary, owner bigint, n int, keys array<bigint>").write.parquet(path)
    sketched = spark.read.parquet(path)
    path = scratch_path(spark, "texts")
    (sketched.filter("n > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("owner").alias("owner"), F.first("n").alias("n"), F.first("keys").alias("keys"),
        F.count("*").alias("copies")).write.parquet(path))
    texts = spark.read.parquet(path)
    path = scratch_path(spark, "candidates")
    candidate_pairs(texts, least).write.parquet(path)
    pairs = spark.read.parquet(path)
    body = rows.filter("doc_id is not null")
    both = (pairs.join(body.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(body.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    path = scratch_path(spark, "links")
    both.select("a", "b", "text_a", "text_b").mapInArrow(_verifier(least), "src bigint, dst bigint").write.parquet(path)
    links = spark.read.parquet(path).distinct()
    first = connected_components(links)
    path = scratch_path(spark, "more_links")
    links_between(body, texts.join(first.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "owner", "n", F.coalesce("component", "id").alias("class_id")), least).write.parquet(path)
    more = spark.read.parquet(path).select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    links = links.union(more).distinct()
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(F.count("*").alias("n_links"))
    classes = texts.join(connected_components(links).withColumnRenamed("node", "id"), "id", "left").join(
        ends, "id", "left").withColumn("class_id", F.coalesce("component", "id"))
    sizes = classes.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    known = classes.join(sizes, "class_id").select(F.col("digest").alias("_digest"), "class_id", "class_size",
                                                   F.coalesce("n_links", F.lit(0)).alias("n_links"))
    same = (F.col("digest") == F.col("_digest")) & (F.col("n") > 0) & F.col("doc_id").isNotNull()
    class_id = F.coalesce("class_id", "doc_id")
    return sketched.select("doc_id", "text_hash", "digest", "n").join(known, same, "left").select(
        "doc_id", "text_hash", class_id.alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), class_id.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, least: float = 0.8, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` with one document of each class, all columns kept. Of rows
    that repeat an id and text one stays; rows without id all stay."""
    gone = near_duplicates(docs, least, doc_id, text).filter("not kept").select("doc_id", "text_hash").distinct()
    same = (F.col(f"all.{doc_id}") == F.col("gone.doc_id")) & (F.xxhash64(f"all.{text}") == F.col("gone.text_hash"))
    rest = docs.alias("all").join(gone.alias("gone"), same, "left_anti")
    own, body = spare_name(docs, "own"), spare_name(docs, "body")
    return (rest.withColumn(own, F.when(F.col(doc_id).isNull(), F.monotonically_increasing_id()))
            .withColumn(body, F.xxhash64(text)).dropDuplicates([doc_id, own, body]).drop(own, body))
