"""Bounded, repeatable samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _place(doc_id: str) -> Column:
    """A document's place in [0, 1), fixed by its id."""
    return F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) / F.lit(float(1 << 30))


def spare_name(df: DataFrame, name: str) -> str:
    """A name for a passing column that ``df`` doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def sample(rows: DataFrame, size: int, doc_id: str = "doc_id") -> DataFrame:
    """About ``size`` of ``rows``, or all where there are fewer. A row is in by
    the hash of its id alone, so none is compared with others or moved."""
    return rows.filter(_place(doc_id) < F.lit(size / max(1, rows.count())))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(text, label)`` of about ``size`` labelled documents. Rows with a null
    label are left out; a document labelled more than once takes its largest
    label. Only the sample's ids and labels are broadcast."""
    usable = labels.filter(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
    chosen = sample(usable, size, doc_id).groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).alias("label"))
    texts = docs.select(F.col(doc_id).alias("own_id"), F.col(text).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("own_id") == F.col("_id")).select("text", "label")


def sample_per_class(docs: DataFrame, label: str, size: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(text, label)`` of about ``size`` documents of each non-null value of
    the column ``label``, or all where there are fewer."""
    rows = docs.filter(F.col(label).isNotNull())
    shares = [F.lit(x) for r in rows.groupBy(label).count().collect() for x in (r[0], size / r["count"])]
    if shares:
        rows = rows.filter(_place(doc_id) < F.create_map(*shares)[F.col(label)])
    return rows.select(F.col(text).alias("text"), F.col(label).alias("label"))


def to_arrow(df: DataFrame) -> pa.Table:
    """A bounded table on the driver."""
    return df.toArrow()
