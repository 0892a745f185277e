"""Find and remove benchmark passages in training documents.

Every run of ten benchmark words is hashed into a table that is broadcast.
Documents are scanned against it, at the windows that hold a run's rarest word
in its place, and each hit is confirmed by comparing the words themselves. A benchmark text of fewer than ten words is
one window of its own length.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailspark.llm.url_filter import LOWER, UPPER
from trailspark.session import scratch_path

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CASED_GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"  # in a text that still has upper case
GAP_CHARS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
#: Windows that one broadcast holds; a larger benchmark is scanned in blocks.
MOST_WINDOWS = 1_000_000


def words_of(text: Column) -> Column:
    """The words of a text as an array; null has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    inner = F.btrim(lowered, F.lit(GAP_CHARS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, GAP))


def benchmark_windows(benchmark: DataFrame, size: int = 10, item_id: str = "item_id",
                      text: str = "text") -> DataFrame:
    """``(hash, length, body, anchor, place, items)``: each distinct window
    once, with the ids of the items that hold it (a null id counts as an empty
    string). ``anchor`` is the hash of the window's rarest word in the
    benchmark, the longest of several, and ``place`` where it stands."""
    words = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                             words_of(F.col(text)).alias("words")).filter(F.size("words") > 0)
    spots = words.select("item", "words", F.posexplode("words").alias("spot", "word"))
    common = spots.groupBy("word").agg(F.count("*").alias("seen"))
    length = F.least(F.lit(size), F.size("words"))
    cut = (words.withColumn("length", length)
           .withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
           .withColumn("window", F.slice("words", F.col("at"), F.col("length")))
           .groupBy(F.xxhash64("window").alias("hash"), "length", "window")
           .agg(F.collect_set("item").alias("items")))
    anchors = (cut.select("hash", "window", F.posexplode("window").alias("place", "word")).join(common, "word")
               .groupBy("hash", "window").agg(F.min(F.struct(
                   "seen", (-F.length("word")).alias("short"), F.xxhash64("word").alias("anchor"), "place")).alias("at")))
    return cut.join(anchors, ["hash", "window"]).select(
        "hash", "length", F.array_join("window", " ").alias("body"), "at.anchor", "at.place", "items")


def find_hits(docs: DataFrame, windows: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text_hash, start, length, items)`` per occurrence of a
    window; ``start`` counts words from 0.

    Only windows around an anchor word are hashed and looked up, and the words
    of those whose hash is known are compared. ``windows`` is read several
    times, so pass a stored table."""
    seen = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                       words_of(F.col(text)).alias("words"))
    seen = seen.select("doc_id", "text_hash", "words", F.posexplode(
        F.transform("words", lambda w: F.xxhash64(w))).alias("at", "word"))
    start = F.col("at") - F.col("place")
    window = F.slice("words", start + 1, F.col("length"))
    inside = (start >= 0) & (start + F.col("length") <= F.size("words"))
    same = F.when(inside, (F.xxhash64(window) == F.col("hash")) & (F.array_join(window, " ") == F.col("body")))
    blocks = max(1, -(-windows.count() // MOST_WINDOWS))
    found = None
    for block in range(blocks):
        part = F.broadcast(windows.filter(F.pmod("hash", F.lit(blocks)) == block))
        hits = seen.join(part, (F.col("word") == F.col("anchor")) & same).select(
            "doc_id", "text_hash", start.alias("start"), "length", "items")
        found = hits if found is None else found.unionByName(hits)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, text_hash, n_words, n_hit,
    items, spans, contaminated``.

    ``n_hit`` counts words inside any occurrence of a window, ``items`` are
    the benchmark items with occurring windows, sorted as strings, and
    ``spans`` the merged runs of hit words as ``(start, end)``, end excluded.
    Repeated rows get equal results; an empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "windows")
    benchmark_windows(benchmark, size).write.parquet(path)
    hits = find_hits(docs, spark.read.parquet(path), doc_id, text)
    key = ["doc_id", "text_hash"]
    # Occurrences merge into runs: a run starts where nothing before reaches.
    in_order = Window.partitionBy(*key).orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    items = F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    runs = (hits.groupBy(*key, "start").agg(F.max(F.col("start") + F.col("length")).alias("end"), items)
            .withColumn("new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
            .withColumn("run", F.sum("new").over(in_order))
            .groupBy(*key, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), items)
            .groupBy(*key).agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"),
                               F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
                               F.sort_array(items).alias("items")))
    found = runs.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
                                         "n_hit", "spans", "items")
    counted = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                          F.size(words_of(F.col(text))).cast("bigint").alias("n_words"))
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")),
                        "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), "spans",
        F.col("n_hit").isNotNull().alias("contaminated"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", size: int = 10,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without benchmark passages, all columns kept.

    ``remove="documents"`` drops every document with a hit. ``"spans"`` cuts
    the hit words, each with what follows it up to the next word, out of the
    text and keeps the rest as it is.
    """
    found = (contamination(docs, benchmark, size, doc_id, text).filter("contaminated")
             .select("doc_id", "text_hash", "spans").dropDuplicates(["doc_id", "text_hash"]))
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("text") == F.col("text_hash"))
    columns = [F.col(f"row.{c}") for c in docs.columns]
    if remove == "documents":
        return rows.join(found, same, "left_anti").select(*columns)
    pieces = F.regexp_extract_all(F.col("text"), F.lit(f"[^{CASED_GAP}]+[{CASED_GAP}]*"), F.lit(0))
    kept = F.filter(pieces, lambda _, i: ~F.exists("spans", lambda s: (s["start"] <= i) & (i < s["end"])))
    cut = F.concat(F.regexp_extract("text", f"^[{CASED_GAP}]*", 0), F.array_join(kept, ""))
    rest = F.when(F.col("spans").isNull(), F.col("text")).otherwise(cut).alias(text)
    return rows.join(found, same, "left").select(*[rest if c == text else F.col(f"row.{c}") for c in docs.columns])
