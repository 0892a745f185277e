"""Score documents by cross-entropy difference of two language models.

One model is learned from the target domain's documents, the other from the
whole corpus. Both are word-bigram models over one shared vocabulary with the
same smoothing, so their losses on a text can be compared. The mean difference
per word says how much more a text resembles the target than the corpus at
large: the lower, the more.

Every word and every pair of words has its own count, so what is counted grows
with the corpus. It is never stored as a table: all occurrences of a word, with
what precedes them, meet in one block, which counts them and at once returns
what they add to each text's losses. Frequent words would make such a block too
large. Their counts, and those of frequent pairs, are sent to every task instead.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailspark.llm.samples import sample, to_arrow
from trailspark.llm.words import WordHasher, mix, row_slices
from trailspark.session import scratch_path, ship_with_tasks

ship_with_tasks(__name__)

#: Frequent words, and frequent pairs, that every task holds.
COMMON = 1 << 16
#: Documents in which frequent pairs are sought; all documents count them.
SAMPLE = 5000
#: Occurrences of words that one task looks at together.
TOGETHER = 2_000_000
MODELS = ("target", "corpus")
#: What is known of an occurrence: another word precedes it, it is a text's last word, its word is frequent.
PRECEDED, LAST, FREQUENT = 1, 2, 4


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hashes of each word with the one before it; the first has none."""
    return mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])


def _counter(chosen, pairs: bool):
    """Count words, or pairs of words, in both models' documents. ``chosen``
    gives the sorted keys to count, or None for all of them."""
    def count(batches):
        hasher = WordHasher()
        for batch in batches:
            for part in row_slices(batch, "text"):
                words, firsts = hasher(part.column("text"))
                n = np.diff(firsts)
                weights = [np.repeat(part.column(m).to_numpy(zero_copy_only=False), n) for m in MODELS]
                if pairs and len(words):
                    inside = np.repeat(np.arange(len(n)), n)
                    inside = inside[1:] == inside[:-1]
                    words, weights = _pairs(words)[inside], [w[1:][inside] for w in weights]
                words = words.view(np.int64)
                if chosen is not None:
                    found = _find(chosen(), words)[1]
                    words, weights = words[found], [w[found] for w in weights]
                keys, at = np.unique(words, return_inverse=True)
                yield pa.record_batch([pa.array(keys), *[pa.array(np.bincount(at[w], minlength=len(keys)).astype(np.int64))
                                                         for w in weights]], ["key", *MODELS])
    return count


def _find(known: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each item stands in a sorted array, and whether it does."""
    if not len(known):
        return np.zeros(len(items), np.int64), np.zeros(len(items), bool)
    at = np.minimum(np.searchsorted(known, items), len(known) - 1)
    return at, known[at] == items


class Losses:
    """What words and pairs add to a text's loss in each model, relative to
    words never seen, whose loss is the logarithm of the model's size."""

    def __init__(self, sizes: dict[str, float], strength: float):
        self.sizes, self.strength = sizes, strength

    def word(self, m: str, count: np.ndarray) -> np.ndarray:
        return self.before(count) - np.log1p(count)

    def before(self, count: np.ndarray) -> np.ndarray:
        """The part of it that stands for the word that follows."""
        return np.log1p(count / self.strength)

    def pair(self, m: str, count: np.ndarray, word: np.ndarray) -> np.ndarray:
        return -np.log1p(count * self.sizes[m] / (self.strength * (word + 1)))


def _text_words(column, hasher):
    """Per text its key (equal for equal words) and number of words; per word
    its text, its hash, the hash of the pair that it ends, and its marks."""
    words, firsts = hasher(column)
    n = np.diff(firsts)
    keys = np.array([int.from_bytes(xxhash.xxh3_128_digest(words[a:b].tobytes())[:8], "little", signed=True)
                     for a, b in zip(firsts, firsts[1:])], np.int64)
    marks = np.full(len(words), PRECEDED, np.int8)
    marks[firsts[:-1][n > 0]] = 0
    marks[firsts[1:][n > 0] - 1] |= LAST
    pairs = np.concatenate([words[:1], _pairs(words)]) if len(words) else words
    return keys, n, np.repeat(np.arange(len(n)), n), words.view(np.int64), pairs.view(np.int64), marks


SUMS = "block bigint, owners array<bigint>, asked array<int>, target array<float>, corpus array<float>"


def _add_up(losses: Losses, frequent, blocks: int):
    """Count a block's occurrences and return their texts' sums, dealt out by
    text: a row for each block that will add them up."""
    def run(table: pa.Table) -> pa.Table:
        def flat(name, kind):
            return np.concatenate([np.zeros(0, kind), *[c.flatten().to_numpy() for c in table.column(name).chunks]]).astype(kind)

        run, owner, role, word, pair, mark = (flat(*c) for c in (
            ("runs", np.int64), ("owners", np.int64), ("roles", np.int8), ("words", np.int64), ("pairs", np.int64), ("marks", np.int8)))
        owner, role = np.repeat(owner, run), np.repeat(role, run)
        common, preceded = mark & FREQUENT > 0, mark & PRECEDED > 0
        _, of_word = np.unique(word * 2 + common, return_inverse=True)
        _, of_pair = np.unique((word << 32 | pair & 0xFFFFFFFF) * 2 + common, return_inverse=True)
        owners, place = np.unique(owner, return_inverse=True)
        sums = []
        for bit, m in enumerate(MODELS):
            learned = (role >> bit & 1).astype(float)
            alone = np.bincount(of_word, learned)[of_word]
            alone[common] = frequent()[m][word[common]]
            both = np.bincount(of_pair, learned * preceded)[of_pair]
            part = np.where(preceded, losses.pair(m, both, alone), 0.0)
            part += np.where(common, 0.0, losses.word(m, alone) - np.where(mark & LAST > 0, losses.before(alone), 0.0))
            sums.append(np.bincount(place, part, len(owners)).astype(np.float32))
        asked = np.bincount(place, minlength=len(owners)).astype(np.int32)
        block = (owners.view(np.uint64) % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        starts = np.flatnonzero(np.diff(block[order], prepend=-1))
        ends = pa.array(np.append(starts, len(block)), pa.int32())
        return pa.table([pa.array(block[order][starts]), *[pa.ListArray.from_arrays(ends, pa.array(x[order]))
                                                           for x in (owners, asked, *sums)]], ["block", "owners", "asked", *MODELS])
    return run


def _join_sums(table: pa.Table) -> pa.Table:
    """Each text's sums over all blocks of words."""
    owners, *parts = (np.concatenate([c.flatten().to_numpy() for c in table.column(name).chunks])
                      for name in ("owners", "asked", *MODELS))
    owners, place = np.unique(owners, return_inverse=True)
    return pa.table([pa.array(owners), *[pa.array(np.bincount(place, part)) for part in parts]],
                    ["owner", *[f"{name}_sum" for name in ("asked", *MODELS)]])


def score_domain(docs: DataFrame, is_target: Column, is_known: Column | None = None, strength: float = 5.0,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, target_loss, corpus_loss, difference)``, a row per
    row of ``docs``; losses are means per word in nats, and null for texts
    without words.

    The target's model learns from the documents that ``is_target`` picks, the
    other from all. With ``is_known``, both learn only where it holds, and the
    other documents are just scored. Null conditions count as false; repeated
    rows are learned from as often as they occur. Pairs fall back on words,
    and words on a uniform share, by Dirichlet smoothing of the given strength.
    """
    spark = docs.sparkSession
    known = F.lit(True) if is_known is None else F.coalesce(is_known, F.lit(False))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       (F.coalesce(is_target, F.lit(False)) & known).alias("target"), known.alias("corpus"))
    texts, counted = rows.select("text", *MODELS), "key bigint, target bigint, corpus bigint"

    def total(df: DataFrame) -> DataFrame:
        return df.groupBy("key").agg(*[F.sum(m).alias(m) for m in MODELS])

    def shared(df: DataFrame):
        """The most frequent rows on every task, in order of their keys."""
        top = to_arrow(df.orderBy(F.desc("corpus"), "key").limit(COMMON)).sort_by("key")
        return spark.sparkContext.broadcast({c: top[c].to_numpy() for c in ("key", *MODELS)})

    path = scratch_path(spark, "words")
    total(texts.mapInArrow(_counter(None, False), counted)).filter("corpus > 0").write.parquet(path)
    words = spark.read.parquet(path)
    size = words.agg(F.count("*").alias("words"), *[F.sum(m).alias(m) for m in MODELS]).first()
    losses = Losses({m: float((size[m] or 0) + size.words + 1) for m in MODELS}, strength)
    frequent = shared(words)
    sampled = sample(rows.filter("corpus"), SAMPLE).select("text", *MODELS)
    sought = shared(total(sampled.mapInArrow(_counter(None, True), counted)))
    pairs = shared(total(texts.mapInArrow(_counter(lambda: sought.value["key"], True), counted)))
    blocks = max(2 * spark.sparkContext.defaultParallelism, ceil((size.corpus or 0) / TOGETHER))

    def local(part: pa.RecordBatch, hasher):
        """A slice's words, and which of them need a block to know their pair."""
        keys, n, owner, word, pair, mark = _text_words(part.column("text"), hasher)
        at, common = _find(frequent.value["key"], word)
        pair_at, pair_known = _find(pairs.value["key"], pair)
        done = common & (pair_known | (mark & PRECEDED == 0))
        return keys, n, owner, word, pair, mark, at, common, pair_at, done

    def ask(batches):
        hasher = WordHasher()
        for batch in batches:
            for part in row_slices(batch, "text"):
                keys, _, owner, word, pair, mark, at, common, _, done = local(part, hasher)
                role = sum(part.column(m).to_numpy(zero_copy_only=False).astype(np.int8) << bit for bit, m in enumerate(MODELS))
                rest = np.flatnonzero(~done)
                block = (np.where(common, pair, word)[rest].view(np.uint64) % np.uint64(blocks)).astype(np.int64)
                order = np.argsort(block, kind="stable")
                rest, block = rest[order], block[order]
                owner, new_block = owner[rest], np.diff(block, prepend=-1) != 0
                first = np.flatnonzero(new_block | (np.diff(owner, prepend=-1) != 0))
                starts = np.flatnonzero(new_block)
                ends, run_ends = (pa.array(x, pa.int32()) for x in (
                    np.append(starts, len(block)), np.searchsorted(first, np.append(starts, len(block)))))
                named = np.where(common, at, word >> 32 & 0x7FFFFFFF)[rest]
                of_runs = (keys[owner[first]], np.diff(np.append(first, len(block))).astype(np.int32), role[owner[first]])
                of_words = (named.astype(np.int32), (pair[rest] >> 32).astype(np.int32), mark[rest] | common[rest] * np.int8(FREQUENT))
                yield pa.record_batch([pa.array(block[starts])] + [pa.ListArray.from_arrays(run_ends, pa.array(x)) for x in of_runs]
                                      + [pa.ListArray.from_arrays(ends, pa.array(x)) for x in of_words],
                                      ["block", "owners", "runs", "roles", "words", "pairs", "marks"])

    def add(batches):
        hasher = WordHasher()
        for batch in batches:
            for part in row_slices(batch, "text"):
                keys, n, owner, _, _, mark, at, common, pair_at, done = local(part, hasher)
                sums = []
                for m in MODELS:
                    alone = frequent.value[m][at[common]]
                    found = losses.word(m, alone) - np.where(mark[common] & LAST > 0, losses.before(alone), 0.0)
                    out = np.bincount(owner[common], found, len(n))
                    both = done & (mark & PRECEDED > 0)
                    found = losses.pair(m, pairs.value[m][pair_at[both]], frequent.value[m][at[both]])
                    sums.append((out + np.bincount(owner[both], found, len(n))).astype(float))
                rest = np.bincount(owner[~done], minlength=len(n)).astype(np.int64)
                yield pa.record_batch([part.column("doc_id"), *map(pa.array, (keys, n.astype(np.int64), rest, *sums))],
                                      ["doc_id", "owner", "n_words", "rest", *MODELS])

    asked = texts.mapInArrow(ask, "block bigint, owners array<bigint>, runs array<int>, roles array<tinyint>, "
                                  "words array<int>, pairs array<int>, marks array<tinyint>")
    sums = (asked.groupBy("block").applyInArrow(_add_up(losses, lambda: frequent.value, blocks), SUMS)
            .groupBy("block").applyInArrow(_join_sums, "owner bigint, asked_sum double, target_sum double, corpus_sum double"))
    own = rows.mapInArrow(add, f"doc_id {dict(rows.dtypes)['doc_id']}, owner bigint, n_words bigint, rest bigint, "
                               "target double, corpus double")
    # Equal texts have asked together, each for the same terms.
    means = [F.when(F.col("n_words") > 0, log(losses.sizes[m]) + (F.col(m) + F.coalesce(
        F.col(f"{m}_sum") * F.col("rest") / F.col("asked_sum"), F.lit(0.0))) / F.col("n_words")).alias(f"{m}_loss")
        for m in MODELS]
    return own.join(sums, "owner", "left").select("doc_id", "n_words", *means).withColumn(
        "difference", F.col("target_loss") - F.col("corpus_loss"))
