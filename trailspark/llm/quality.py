"""Document quality by positive-unlabelled learning.

Trusted good documents and unlabelled web text train a linear classifier.
Its risk treats the unlabelled texts as a mixture in which good ones have an
estimated share, the class prior, and the part of the risk that stands for bad
texts is kept from going below zero, which a plain unbiased estimate would do
once the model overfits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.llm.samples import labelled_sample, sample, to_arrow
from trailspark.llm.words import WordHasher, row_slices, utf8
from trailspark.session import ship_with_tasks

ship_with_tasks(__name__)

BITS = 10
#: Labelled documents that the prior and the positives come from, and
#: unlabelled ones; both bound what the driver holds.
LABELLED, UNLABELLED = 12_000, 12_000


def _kinds() -> np.ndarray:
    """Byte classes: letters by case, digits and non-ASCII each count alike,
    punctuation and white space as themselves."""
    codes = np.arange(256, dtype=np.uint32)
    codes[48:58], codes[65:91], codes[97:123], codes[128:] = 48, 65, 97, 97
    return codes


_KINDS = _kinds()
_HASHER = WordHasher()
WIDTH = (1 << BITS) + 4


def style_features(column: pa.Array) -> np.ndarray:
    """How a text is written, not what it says: the square roots of the shares
    of hashed runs of two and three byte classes, of words that repeat the one
    before and of words seen before in the text, and the text's length."""
    data, offsets = utf8(column)
    out = np.zeros((len(column), WIDTH), np.float32)
    words, firsts = _HASHER(column)
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        kinds = _KINDS[data[start:end]]
        pairs = kinds[:-1] << 8 | kinds[1:]
        triples = pairs[:-1] << 8 | kinds[2:] | np.uint32(1 << 31)
        grams = np.concatenate([pairs, triples]) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
        if len(grams):
            out[row, :1 << BITS] = np.sqrt(np.bincount(grams, minlength=1 << BITS) / len(grams))
        own = words[firsts[row]:firsts[row + 1]]
        if len(own):
            out[row, -4] = np.sqrt((own[1:] == own[:-1]).mean()) if len(own) > 1 else 0
            out[row, -3] = np.sqrt(1 - len(np.unique(own)) / len(own))
        out[row, -2] = np.log1p(end - start) / 10
    out[:, -1] = 1
    return out


@dataclass
class QualityModel:
    weights: np.ndarray
    prior: float

    def score(self, column: pa.Array) -> np.ndarray:
        """How likely each text is a good one."""
        return 1 / (1 + np.exp(-np.clip(style_features(column) @ self.weights, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, batch: int = 256,
        rate: float = 0.02, decay: float = 1e-5, seed: int = 5) -> np.ndarray:
    """Weights with the smallest non-negative risk under the logistic loss,
    by stochastic gradient steps with momentum and per-weight scaling."""
    rng = np.random.default_rng(seed)
    w = np.zeros(positive.shape[1], np.float32)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p = positive[rng.integers(0, len(positive), batch)]
        u = unlabelled[rng.integers(0, len(unlabelled), batch)]
        sp, su = (1 / (1 + np.exp(-np.clip(x @ w, -15, 15))) for x in (p, u))
        as_bad_p, as_bad_u = -np.log1p(-sp).mean(), -np.log1p(-su).mean()
        bad = u.T @ su / batch - prior * (p.T @ sp) / batch
        if as_bad_u - prior * as_bad_p >= 0:
            slope = prior * (p.T @ (sp - 1)) / batch + bad
        else:  # step back from where the bad texts' risk is negative
            slope = -bad
        slope = slope + decay * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        pace = rate * (1 - 0.9 * step / steps)
        w -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return w


def _featured(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a bounded sample, computed where its texts are."""

    def compute(batches):
        for batch in batches:
            for part in row_slices(batch, "text", rows=1024):
                yield pa.record_batch([part.column("label"), pa.array(
                    [x.astype(np.float16).tobytes() for x in style_features(part.column("text"))], pa.binary())],
                    ["label", "features"])

    table = to_arrow(rows.select("text", F.col("label").cast("int")).mapInArrow(compute, "label int, features binary"))
    features = np.frombuffer(b"".join(table["features"].to_pylist()), np.float16).reshape(-1, WIDTH)
    return features.astype(np.float32), table["label"].to_numpy()


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
          labelled: int = LABELLED, unlabelled: int = UNLABELLED) -> QualityModel:
    """Learn from ``labels(doc_id, <label>)``, 1 for good. The class prior is
    the share of good ones among the labelled sample; only the good ones'
    texts are trusted further. Without any positive every text scores 0.5."""
    features, marks = _featured(labelled_sample(docs, labels, label, labelled, doc_id, text))
    web = sample(docs, unlabelled, doc_id).select(F.col(text).alias("text"), F.lit(0).alias("label"))
    positive = features[marks == 1]
    if not len(positive):
        return QualityModel(np.zeros(WIDTH, np.float32), 0.5)
    prior = float(np.clip((marks == 1).mean(), 0.01, 0.99))
    return QualityModel(fit(positive, _featured(web)[0], prior), prior)


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score)``, a row per row of ``docs``; null texts score as
    empty ones."""

    def score(batches):
        for batch in batches:
            for part in row_slices(batch, "text", rows=1024):
                yield pa.record_batch([part.column("doc_id"), pa.array(model.score(part.column("text")), pa.float64())],
                                      ["doc_id", "score"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"doc_id {dict(rows.dtypes)['doc_id']}, score double")
