"""Allow and block rules for URLs, looked up by hash prefixes.

A rule names a host and a path. It fits that host and every subdomain of it,
for paths that start with the rule's. Each URL is expanded into one expression
per host suffix and path prefix, expressions meet rules in an equi-join on a
short hash prefix, and the full digest, the rest of the rule's path and the
rules' precedence settle what remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Upper case ASCII letters and what they become in host names.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """A path up to its last slash."""
    return F.regexp_extract(path, r"^(?s:(.*/)?)", 1)


def _count(text: Column, mark: str) -> Column:
    """How often a character stands in a text."""
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def _keyed(df: DataFrame, host: Column, folder: Column) -> DataFrame:
    digest = F.sha2(F.concat(host, F.lit("\n"), folder), 256)
    return df.withColumn("_digest", digest).withColumn("_short", F.substring("_digest", 1, 8))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", page_id: str = "page_id",
               url: str = "url") -> DataFrame:
    """One row per row of ``pages``: ``page_id, host, path, rule, verdict``.

    ``rules(host, path, verdict)``: of the rules that fit, the one with the
    longest host wins, then the longest path; where the same rule is both
    allowed and blocked, it blocks. ``rule`` is its host and path, null where
    none fits, and then the verdict is ``default``. Rules with a null field
    are ignored. Null URLs and those without ``://`` have an empty host and
    path. Repeated pages are all returned.
    """
    seen = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"),
                        url_path(F.col(url)).alias("path"))
    listed = _keyed(rules.dropna(subset=["host", "path", "verdict"]).select(
        F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict")), F.col("rule_host"), _folder(F.col("rule_path")))
    # Each place (host, path) is judged once, however many pages are there. It is cut only where a rule could
    # begin or end: as many dots and slashes as some rule has.
    places = seen.select("host", "path").filter("host <> ''").distinct()
    cuts = listed.select(_count(F.col("rule_host"), ".").alias("dots"),
                         _count(F.col("rule_path"), "/").alias("slashes")).distinct().collect()
    cuts = F.array(*[F.struct(F.lit(c.dots).alias("dots"), F.lit(c.slashes).alias("slashes")) for c in cuts]).cast(
        "array<struct<dots: int, slashes: int>>")
    places = places.withColumn("dots", _count(F.col("host"), ".")).withColumn("slashes", _count(F.col("path"), "/"))
    usable = F.filter(cuts, lambda c: (c["dots"] <= F.col("dots")) & (c["slashes"] <= F.col("slashes")))
    cut = places.select("host", "path", F.explode(usable).alias("cut"))
    suffix = F.call_function("substring_index", "host", F.lit("."), -F.col("cut.dots") - 1)
    folder = F.when(F.col("cut.slashes") == 0, "").otherwise(F.concat(
        F.call_function("substring_index", "path", F.lit("/"), F.col("cut.slashes")), F.lit("/")))
    asked = _keyed(cut, suffix, folder)
    asked = asked.select("host", "path", "_short", F.col("_digest").alias("_asked"))
    hits = (asked.join(listed, "_short").filter("_asked = _digest and startswith(path, rule_path)")
            .groupBy("host", "path").agg(F.max(F.struct(
                F.length("rule_host").alias("a"), F.length("rule_path").alias("b"),
                (F.col("rule_verdict") == "block").alias("c"), "rule_verdict",
                F.concat("rule_host", "rule_path").alias("rule"))).alias("won")))
    # URLs without a host fit no rule, so they need not meet in one task.
    seen = seen.withColumn("_spread", F.when(F.col("host") == "", F.xxhash64("page_id")).otherwise(F.lit(0)))
    return seen.join(hits.withColumn("_spread", F.lit(0).cast("bigint")), ["host", "path", "_spread"], "left").select(
        "page_id", "host", "path", F.col("won.rule").alias("rule"),
        F.coalesce("won.rule_verdict", F.lit(default)).alias("verdict"))
