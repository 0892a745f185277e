"""Language identification by nearest centroids.

A text is its TF-IDF weighted letter trigrams, hashed and scaled to unit
length. Every language has several centroids, found by clustering its sample,
so that different kinds of text in one language need not share a mean. The
nearest centroid by cosine names the language; a text too far from it is
rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.llm.samples import sample_per_class, spare_name, to_arrow
from trailspark.llm.words import row_slices, utf8
from trailspark.session import ship_with_tasks

ship_with_tasks(__name__)

BITS = 12
UNKNOWN = "und"
#: Labelled documents to learn from, over all languages.
SAMPLE = 6000
#: Trigrams at which a text is held to about 0.7 of a centroid's reach.
FULL_TEXT = 500
#: Trigrams below which a text is never too far from its nearest centroid.
TELLING = 20


def _letters() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint32)
    codes[65:91] += 32
    codes[:97] = np.where((codes[:97] >= 97), codes[:97], 0)
    codes[123:128] = 0
    return codes


_LETTERS = _letters()


def trigram_counts(column: pa.Array) -> np.ndarray:
    """How often each hashed letter trigram occurs, a row per text. Anything
    but letters counts as one kind of gap."""
    data, offsets = utf8(column)
    out = np.zeros((len(column), 1 << BITS), np.float32)
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        codes = _LETTERS[data[start:end]]
        codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
        grams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
        grams = grams[grams > 0] * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
        out[row] = np.bincount(grams, minlength=1 << BITS)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    """``x`` with rows of length 1, in place."""
    x /= np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1e-9)[:, None]
    return x


def _clusters(x: np.ndarray, k: int, rounds: int = 12, least: float = 0.02) -> np.ndarray:
    """Spherical k-means from rows spread over the sample. Clusters with less
    than the share ``least`` of the rows are left out: odd texts and wrong
    labels get no centroid."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)]
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(axis=1)
        centres = _unit(np.vstack([x[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i]
                                   for i in range(len(centres))]))
    sizes = np.bincount((x @ centres.T).argmax(axis=1), minlength=len(centres))
    return centres[sizes >= min(least * len(x), sizes.max())]


@dataclass
class CentroidModel:
    """What was learned: a fixed-size table per language."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray  # index of each centroid's language
    reach: np.ndarray  # smallest cosine that a centroid accepts
    sharpness: float = 20.0

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """Weighted unit vectors, in the memory of ``counts``."""
        np.log1p(counts, out=counts)
        counts *= self.idf
        return _unit(counts)

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language index, score and acceptance of each text."""
        counts = trigram_counts(column)
        room = _room(counts)
        cosine = self.vectors(counts) @ self.centroids.T
        nearest = cosine.argmax(axis=1)
        best = np.vstack([cosine[:, self.owner == i].max(axis=1) for i in range(len(self.languages))]).T
        weight = np.exp(self.sharpness * (best - best.max(axis=1, keepdims=True)))
        return (self.owner[nearest], weight.max(axis=1) / weight.sum(axis=1),
                cosine.max(axis=1) >= self.reach[nearest] * room)


def _room(counts: np.ndarray) -> np.ndarray:
    """The share of a centroid's reach that a text must come up to. A short
    text holds few of a language's trigrams and lies further off; one of a
    word or two says too little to be rejected."""
    grams = counts.sum(axis=1)
    return np.sqrt(np.maximum(0, grams - TELLING) / (grams + FULL_TEXT))


def train(docs: DataFrame, lang: str = "lang", doc_id: str = "doc_id", text: str = "text", per_language: int = 6,
          sample: int = SAMPLE) -> CentroidModel | None:
    """Learn from documents with a non-null ``lang``, about ``sample`` in all.
    None where nothing is labelled."""
    names = sorted(r[0] for r in docs.filter(F.col(lang).isNotNull()).select(lang).distinct().collect())
    if not names:
        return None
    table = to_arrow(sample_per_class(docs, lang, max(20, sample // len(names)), doc_id, text))
    return fit(table["text"], np.array(table["label"].to_pylist()), names, per_language)


def fit(texts: pa.ChunkedArray, labels: np.ndarray, names: list[str], per_language: int = 6) -> CentroidModel:
    """Cluster each language's texts and set how far every centroid reaches.

    A centroid's limit lies halfway between its own texts and those of all
    other languages, each side without its most extreme hundredth.
    Where the two overlap, the others' side counts.
    """
    counts = np.zeros((len(labels), 1 << BITS), np.float32)
    at = 0
    for chunk in texts.chunks:
        for part in (chunk.slice(k, 256) for k in range(0, len(chunk), 256)):
            counts[at:at + len(part)] = trigram_counts(part)
            at += len(part)
    room = _room(counts)
    used, telling = counts.any(axis=1), room > 0
    idf = (np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 1).astype(np.float32)
    model = CentroidModel(names, idf, np.zeros((0, 1 << BITS), np.float32), np.zeros(0, int), np.zeros(0))
    vectors = model.vectors(counts)
    for i, name in enumerate(names):
        own = vectors[(labels == name) & used]
        centres = _clusters(own if len(own) else np.zeros((1, 1 << BITS), np.float32), per_language)
        model.centroids = np.vstack([model.centroids, centres]).astype(np.float32)
        model.owner = np.append(model.owner, [i] * len(centres))
    near = (vectors @ model.centroids.T) / np.where(telling, room, 1)[:, None]
    at_home = np.array(names)[model.owner] == labels[:, None]
    model.reach = np.ones(len(model.owner))
    nearest = np.where(at_home, near, -1).argmax(axis=1)
    for k in range(len(model.owner)):
        own, others = near[telling & at_home[:, k] & (nearest == k), k], near[telling & ~at_home[:, k], k]
        if len(own):
            far = np.quantile(others, 0.99) if len(others) else 0.0
            model.reach[k] = max(far, (np.quantile(own, 0.01) + far) / 2)
    return model


def identify(docs: DataFrame, model: CentroidModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text_hash, lang_pred, score, accepted)``, a row per row of
    ``docs``. Texts that are null or have no letter get ``und``, score 0, and
    are not accepted; so does everything without a model. ``lang_pred`` names
    the nearest language for rejected texts too; of equally near ones the first
    in the alphabet. Repeated rows get equal results."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    if model is None:
        return rows.select("doc_id", "text_hash", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(False).alias("accepted"))

    def predict(batches):
        names = np.array(model.languages, object)
        for batch in batches:
            for part in row_slices(batch, "text", rows=512):
                usable = part.column("has_letter").to_numpy(zero_copy_only=False)
                found, score, near = model.predict(part.column("text"))
                yield pa.record_batch(
                    [part.column("doc_id"), part.column("text_hash"),
                     pa.array(np.where(usable, names[found], UNKNOWN), pa.string()),
                     pa.array(np.where(usable, score, 0.0), pa.float64()), pa.array(usable & near)],
                    ["doc_id", "text_hash", "lang_pred", "score", "accepted"])

    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(predict, f"doc_id {kind}, text_hash bigint, lang_pred string, score double, accepted boolean")


def keep_identified(docs: DataFrame, model: CentroidModel | None, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``docs`` without the rejected texts, all columns kept. Every document is
    judged by itself, so the rows are filtered where they are read."""
    columns, schema, letter = docs.columns, docs.schema, spare_name(docs, "letter")

    def keep(batches):
        for batch in batches:
            for part in row_slices(batch, text, rows=512):
                usable = part.column(letter).to_numpy(zero_copy_only=False)
                near = model.predict(part.column(text))[2] & usable
                yield part.filter(pa.array(near)).select(columns)

    if model is None:
        return docs.limit(0)
    return docs.withColumn(letter, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))).mapInArrow(keep, schema)
