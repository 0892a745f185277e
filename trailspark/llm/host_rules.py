"""Quality rules judged per host.

Every document is measured: its words, symbols, repeated lines and repeated
phrases. Rules on these measures fail some documents of every host by chance,
so a single failure says little about the others. A host most of whose
documents fail a rule is another matter: what it publishes is dropped as a
whole.

A host's failure rate is shrunk towards that of all hosts by a beta prior
fitted to the hosts' own rates, so a host with two documents is not condemned
for two failures. Only built-in functions are used; hosts meet their
documents again in a join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailspark.session import scratch_path

GAPS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, then) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def repeated_words(words: Column, size: int = 3) -> Column:
    """How many of ``words`` lie in a run of ``size`` words that the array
    holds more than once."""
    def covered(starts: Column) -> Column:
        """Words in the runs that begin at these places, in rising order."""
        steps = F.transform(starts, lambda at, i: F.least(F.lit(size), F.coalesce(F.get(starts, i + 1) - at, F.lit(size))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def again(runs: Column) -> Column:
        """Where runs begin whose neighbour in sorted order is the same."""
        same = F.filter(runs, lambda run, i: F.coalesce(run["run"] == F.get(runs, i - 1)["run"], F.lit(False))
                        | F.coalesce(run["run"] == F.get(runs, i + 1)["run"], F.lit(False)))
        return F.array_sort(F.transform(same, lambda run: run["at"]))

    def runs(own: Column) -> Column:
        hashes = F.transform(own, lambda word, i: F.struct(
            F.xxhash64(word, *[F.get(own, i + k) for k in range(1, size)]).alias("run"), i.alias("at")))
        return F.sort_array(F.slice(hashes, F.lit(1), F.greatest(F.size(own) - (size - 1), F.lit(0))))

    return _let(words, lambda own: _let(runs(own), lambda found: _let(again(found), covered)))


def measures(text: Column) -> Column:
    """A struct of ``MEASURES`` of a text; a null text has no words.

    Words are parted by white space. ``word_chars`` are the characters in
    words, ``n_dup_lines`` the lines with a word that equal an earlier line,
    ``n_repeat_words`` the words in repeated runs of three.
    """
    def has_word(line: Column) -> Column:
        return F.translate(line, GAPS, "") != ""

    def of(body: Column) -> Column:
        lines = F.filter(F.split(body, "\n"), has_word)
        words = F.filter(F.split(body, "[ \\t-\\r]+"), lambda word: word != "")
        values = (F.size(words), F.length(F.translate(body, GAPS, "")),
                  F.length(body) - F.length(F.translate(body, SYMBOLS, "")),
                  _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))), repeated_words(words))
        return F.struct(*[v.cast("bigint").alias(name) for name, v in zip(MEASURES, values)])

    return _let(F.coalesce(text, F.lit("")), of)


def default_rules(min_words: int = 50, max_repeated: int = 50, max_symbols: int = 10,
                  word_length: tuple[int, int] = (2, 15)) -> dict[str, Column]:
    """Rules by name, true where a document fails: too short, too many words
    in repeated phrases or symbols (in percent), and odd word lengths."""
    words, chars = F.col("n_words"), F.col("word_chars")
    return {"short": words < min_words,
            "repeats": 100 * F.col("n_repeat_words") > max_repeated * words,
            "symbols": 100 * F.col("n_symbols") > max_symbols * chars,
            "word_length": (chars < word_length[0] * words) | (chars > word_length[1] * words)}


def host_rates(judged: DataFrame, rules: list[str], host: str = "host") -> DataFrame:
    """A row per host: ``host, docs`` and for each of the boolean columns
    ``rules`` the number of failures and the shrunk ``<rule>_rate``.

    The beta prior has the mean of all documents. Its strength, in documents,
    follows from how much more the hosts' rates differ than chance explains;
    hosts that differ no more than that share one rate.
    """
    hosts = judged.groupBy(host).agg(F.count("*").alias("docs"), *[F.count_if(rule).alias(rule) for rule in rules])
    n = F.col("docs").cast("double")
    total = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("docs"), F.sum(n * n).alias("squares"), *[
        F.struct(F.sum(rule).alias("failed"), F.sum(F.col(rule) * F.col(rule) / n).alias("squares")).alias(rule)
        for rule in rules]).first()

    def shrunk(rule: str) -> Column:
        mean = (total[rule].failed or 0) / (total.docs or 1)
        chance, others = mean * (1 - mean), total.hosts - 1
        room = chance * (total.docs - total.squares / total.docs - others) if chance else 0.0
        alike = (total[rule].squares - total.docs * mean ** 2 - chance * others) / room if room > 0 else 0.0
        alike = min(1 - 1e-9, max(1e-9, alike))
        strength = (1 - alike) / alike
        return (F.col(rule) + strength * mean) / (n + strength)

    return hosts.select("*", *[shrunk(rule).alias(f"{rule}_rate") for rule in rules])


def judge_hosts(docs: DataFrame, rules: Mapping[str, Column] | None = None, max_rate: float = 0.5,
                doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, host``, the ``MEASURES``, one
    boolean per rule, and ``host_kept``.

    ``rules`` maps names to conditions on the measures, true for a failure. A
    host is dropped where the shrunk failure rate of any rule is above
    ``max_rate``. Documents without a host form one. Repeated rows count as
    often as they occur; null and empty texts have no words. Other columns of
    ``docs`` are ignored.
    """
    spark = docs.sparkSession
    rules = default_rules() if rules is None else dict(rules)
    measured = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), measures(F.col(text)).alias("m"))
    path = scratch_path(spark, "measures")
    measured.select("doc_id", "host", "m.*").write.parquet(path)
    judged = spark.read.parquet(path).select("*", *[F.coalesce(c, F.lit(False)).alias(r) for r, c in rules.items()])
    rates = host_rates(judged, list(rules))
    worst = F.coalesce(F.array_max(F.array(*[F.col(f"{rule}_rate") for rule in rules])), F.lit(0.0))
    verdicts = rates.select(F.col("host").alias("judged_host"), (worst <= max_rate).alias("host_kept"))
    return judged.join(verdicts, F.col("host").eqNullSafe(F.col("judged_host"))).drop("judged_host")
