"""Toxic passages as maximum-scoring segments.

Every word has a log-odds score between toxic and other documents, smoothed by
a Dirichlet prior in proportion to the word's overall frequency; a word that is
too rare for one takes that of its stem. Words that tell nothing score slightly
below zero. One linear scan over a text then finds all its maximal segments of
positive sum. How surprising a segment is for a clean text of that length
follows from the extreme-value distribution of such maxima. A text's sum over
its significant segments is mapped to a probability on the labelled sample.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.llm.samples import labelled_sample, to_arrow
from trailspark.llm.words import WordHasher, row_slices
from trailspark.session import ship_with_tasks

ship_with_tasks(__name__)

BITS = 20
#: Labelled documents that the word scores are learned from.
SAMPLE = 40_000
DRIFT = 1.0
STEM = 7


class Tokens:
    """Buckets of the words of text columns and of their stems."""

    def __init__(self):
        self.words, self.stems = WordHasher(), WordHasher(STEM)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Two rows of buckets, and the index of each text's first word."""
        words, firsts = self.words(column)
        both = np.stack([words, self.stems(column)[0]]) >> np.uint64(64 - BITS)
        return both.astype(np.int64) + [[0], [1 << BITS]], firsts


def segments(places: np.ndarray, gains: np.ndarray, drift: float = DRIFT) -> list[tuple[float, int, int]]:
    """All maximal-scoring segments ``(score, first, last)`` of a text whose
    words at ``places`` gain ``gains`` and all others lose ``drift``, in one
    scan over those words."""
    found: list[list] = []  # each: sum before it, sum with it, first, last
    total, previous = 0.0, -1
    for place, gain in zip(places.tolist(), gains.tolist()):
        total -= drift * (place - previous - 1)
        item = [total, total + gain, place, place]
        total += gain
        previous = place
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][0] >= item[0]:
                k -= 1
            if k < 0 or found[k][1] >= item[1]:
                found.append(item)
                break
            item = [found[k][0], item[1], found[k][2], item[3]]
            del found[k:]
    return [(high - low, first, last) for low, high, first, last in found]


@dataclass
class ToxicityModel:
    gains: np.ndarray  # of each bucket; 0 for those that tell nothing
    rate: float  # decay of the extreme-value distribution
    slope: float = 1.0  # from summed surprise to log-odds of toxic
    offset: float = 0.0

    def passages(self, buckets: np.ndarray) -> list[tuple[float, int, int]]:
        """``(surprise, first, last)`` of each significant toxic passage in a
        text's buckets; a surprise is minus the log of the expected number of
        such segments in clean text of that length."""
        word, stem = self.gains[buckets]
        gains = np.where(word != 0, word, stem)
        places = np.flatnonzero(gains)
        if not len(places):
            return []
        found = [(self.rate * s - np.log(len(gains)), a, b) for s, a, b in segments(places, gains[places])]
        return [x for x in found if x[0] > 0]

    def probability(self, surprise: float) -> float:
        return float(1 / (1 + np.exp(-self.slope * surprise - self.offset)))


def _decay(gains: np.ndarray, shares: np.ndarray, drift: float) -> float:
    """The positive root of sum(share * exp(rate * gain)) = 1 over the words
    of clean texts, by bisection."""
    rest = 1 - shares.sum()
    low, high = 0.0, 50.0
    for _ in range(80):
        middle = (low + high) / 2
        if rest * np.exp(-middle * drift) + (shares * np.exp(np.minimum(middle * gains, 500))).sum() > 1:
            high = middle
        else:
            low = middle
    return low


def _deviation(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """How many standard errors each word's share of toxic documents lies above
    that of all words: the signed root of the likelihood ratio, which also
    holds for words that no clean document has."""
    seen, share = toxic + clean, toxic.sum() / (toxic.sum() + clean.sum())
    ratio = sum(x * np.log(np.maximum(x, 1e-9) / (seen * part)) for x, part in ((toxic, share), (clean, 1 - share)))
    return np.sign(toxic - seen * share) * np.sqrt(2 * np.maximum(ratio, 0))


def _calibrate(surprise: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the log-odds of toxic, by Newton's method."""
    x = np.column_stack([surprise, np.ones(len(surprise))])
    w = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        w -= np.clip(np.linalg.solve(hessian, x.T @ (p - toxic) + 0.1 * w), -2, 2)
    return max(float(w[0]), 1e-6), float(w[1])


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text",
          size: int = SAMPLE, prior: float = 0.1) -> ToxicityModel:
    """Learn word scores from ``labels(doc_id, <label>)``, 1 for toxic. A word
    counts once per document. ``prior`` is the Dirichlet prior's weight as a
    share of all counts. Words tell nothing unless they lean so many standard
    errors towards toxic documents that among all words of several such documents
    chance would bring up one at most. Without both labels no word does, and
    every text scores 0."""

    def count(batches):
        tokens, totals = Tokens(), np.zeros((2, 2 << BITS), np.int64)
        for batch in batches:
            for part in row_slices(batch, "text"):
                buckets, firsts = tokens(part.column("text"))
                for mark, start, end in zip(part.column("label").to_pylist(), firsts, firsts[1:]):
                    totals[int(mark == 1), np.unique(buckets[:, start:end])] += 1
        seen = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch([pa.array(seen.astype(np.int32)), *map(pa.array, totals[:, seen])],
                              ["bucket", "clean", "toxic"])

    rows = labelled_sample(docs, labels, label, size, doc_id, text)
    counts = to_arrow(rows.mapInArrow(count, "bucket int, clean bigint, toxic bigint").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    clean, toxic = counts["clean"].to_numpy().astype(float), counts["toxic"].to_numpy().astype(float)
    gains = np.zeros(2 << BITS, np.float32)
    if not clean.sum() or not toxic.sum():
        return ToxicityModel(gains, 1.0, offset=-np.inf)
    mass = prior * (clean + toxic)
    odds = [np.log((x + mass) / (x.sum() + mass.sum() - x - mass)) for x in (toxic, clean)]
    delta = odds[0] - odds[1]
    several = toxic >= 3
    least = NormalDist().inv_cdf(1 - 1 / (several.sum() + 2))
    tells = several & (_deviation(toxic, clean) >= least)
    gains[counts["bucket"].to_numpy()[tells]] = delta[tells]
    shares = (clean[tells] + 0.5) / (clean.sum() + 1)
    model = ToxicityModel(gains, _decay(delta[tells], shares, DRIFT) if tells.any() else 1.0)

    def judge(batches):
        tokens = Tokens()
        for batch in batches:
            for part in row_slices(batch, "text"):
                sums = [sum(x[0] for x in own) for own in _found(model, tokens, part.column("text"))]
                yield pa.record_batch([part.column("label"), pa.array(sums, pa.float64())], ["label", "surprise"])

    judged = to_arrow(rows.select("text", F.col("label").cast("int")).mapInArrow(judge, "label int, surprise double"))
    model.slope, model.offset = _calibrate(judged["surprise"].to_numpy(), judged["label"].to_numpy() == 1)
    return model


def _found(model: ToxicityModel, tokens: Tokens, column: pa.Array) -> list[list[tuple[float, int, int]]]:
    buckets, firsts = tokens(column)
    return [model.passages(buckets[:, a:b]) for a, b in zip(firsts, firsts[1:])]


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score, passages)``, a row per row of ``docs``. ``score`` is
    the probability that the text is toxic, smallest for texts without a
    passage, empty and null ones among them. ``passages`` lists first and last
    word (from 0) and surprise."""
    kind = "array<struct<first: int, last: int, surprise: double>>"

    def score(batches):
        tokens = Tokens()
        fields = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("surprise", pa.float64())]))
        for batch in batches:
            for part in row_slices(batch, "text"):
                found = _found(model, tokens, part.column("text"))
                scores = [model.probability(sum(x[0] for x in own)) for own in found]
                listed = [[{"first": a, "last": b, "surprise": s} for s, a, b in own] for own in found]
                yield pa.record_batch([part.column("doc_id"), pa.array(scores, pa.float64()), pa.array(listed, fields)],
                                      ["doc_id", "score", "passages"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"doc_id {dict(rows.dtypes)['doc_id']}, score double, passages {kind}")
