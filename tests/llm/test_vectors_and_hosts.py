"""Hard negatives, whitening and host rules against plain versions.

All vectors, texts and host names here are invented for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailspark.llm import hard_negatives, host_rules, jobs, whitening
from trailspark.llm.vectors import whole_matrix

VECTORS = "vec_id bigint, embedding array<double>, label int, id bigint, part string"


def vector_rows(n=300, width=6, seed=3):
    rng = random.Random(seed)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(width)], rng.randrange(4)) for i in range(n)]
    rows += [(n + i, rows[5][1], i % 3) for i in range(40)]  # one vector that many share
    rows += [(900, None, 1), (901, [0.5, None], 1), (902, [float("nan")] * width, 1), (903, [float("inf")] * width, 2),
             (904, [0.25] * width, None), (905, [], 1), (906, [0.9, -0.9], 2), (None, [0.1] * width, 1), rows[7], rows[7]]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], VECTORS).repartition(4)


def usable(rows, labelled):
    out = {}
    for i, v, label in rows:
        if v is None or any(x is None or not np.isfinite(x) for x in v) or labelled and (label is None or i is None):
            continue
        out.setdefault((i, len(out)) if not labelled else i, (v, label))
    return out


@pytest.mark.parametrize("factor", [1, 1e7, 1e15])
def test_hard_negatives_match_brute_force(spark, factor):
    rows = [(i, v and [x if x is None else x * factor for x in v], label) for i, v, label in vector_rows()]
    known = {i: ([int(np.floor(x * 256)) for x in v], label) for i, (v, label) in usable(rows, True).items()}
    limit = 2 ** 63

    def score(a, b):
        return max(-limit, min(limit - 1, sum(x * y for x, y in zip(known[a][0], known[b][0]))))

    want = set()
    for a in (i for i in known if i % 20 == 0):
        ranked = sorted((-score(a, i), i) for i in known if i != a)
        for s, p in [x for x in ranked if known[x[1]][1] == known[a][1]][:5]:
            near = [x for x in ranked if known[x[1]][1] != known[a][1] and -30 * s <= -100 * x[0] <= -90 * s]
            want |= {(a, p, k + 1, i, -s, -t) for k, (t, i) in enumerate(near[:10])}
    got = hard_negatives.mine_hard_negatives(frame(spark, rows), F.col("vec_id") % 20 == 0).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_hard_negatives_without_rows(spark):
    empty = frame(spark, [])
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True)).count() == 0
    alone = frame(spark, [(1, [1.0], 1), (2, [1.0], 2)])
    assert hard_negatives.mine_hard_negatives(alone, F.lit(True)).count() == 0


@pytest.mark.parametrize("low,high", [(-3, 4), (-600, 600), (10 ** 12, 10 ** 12 + 5), (-2 ** 40, 2 ** 40)])
def test_packed_products_are_exact(low, high):
    rng = np.random.default_rng(5)
    a, c = (rng.integers(low, high, (n, 7)) for n in (5, 11))
    exact = a.astype(object) @ c.astype(object).T
    got = hard_negatives.packed_products(a.astype(float), c.astype(float))
    assert (got == np.clip(exact, -2 ** 63, 2 ** 63 - 1)).all()


def test_whitening_matches_a_dense_solution(spark):
    rows = vector_rows()
    known = [v for v, _ in usable(rows, False).values()]
    x = np.zeros((len(known), 6))
    for i, v in enumerate(known):
        x[i, :len(v)] = np.floor(1024 * np.array(v))
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    got = whitening.whiten_table(frame(spark, rows), components=8).collect()
    assert len(got) == 6 * len(known) and {r.component for r in got} == set(range(1, 7))
    assert all(r.n == len(known) and r.identity_error < 1e-9 for r in got)
    for r in got:
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
    by_row = {(r.vec_id, r.component): r for r in got}
    for (i, _), v in zip(usable(rows, False), x):
        whole = v.astype(int).tolist()
        for k in range(1, 7):
            r = by_row[i, k]
            along = (v - x.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
            assert abs(r.whitened) == pytest.approx(abs(along), abs=1e-6)
            assert r.deviation == sum((len(x) * a - int(s)) ** 2 for a, s in zip(whole, x.sum(axis=0)))


def test_whitening_of_equal_flat_and_missing_vectors(spark):
    assert whitening.whiten_table(frame(spark, [])).count() == 0
    assert whitening.whiten_table(frame(spark, [(i, [0.5, 0.5], 1) for i in range(9)])).count() == 0
    line = whitening.whiten_table(frame(spark, [(i, [i / 8, i / 4], 1) for i in range(9)])).collect()
    assert len(line) == 9 and line[0].explained == pytest.approx(1) and line[0].identity_error < 1e-12
    cross = [(i, v, 1) for i, v in enumerate([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]])]  # equal variances
    found = whitening.whiten_table(frame(spark, cross)).collect()
    assert len(found) == 8 and found[0].identity_error < 1e-12
    huge = whitening.whiten_table(frame(spark, [(i, [x * 1e12 for x in v], 1) for i, v, _ in vector_rows()[:50]]))
    assert huge.filter("identity_error < 1e-9").count() == 300


def test_characteristic_polynomial_and_roots(spark):
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], object)  # eigenvalues 3, 3 and 1
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [-9, 15, -7, 1]
    assert [float(r) for r in whitening.largest_roots(polynomial, 5)] == pytest.approx([3, 3, 1], abs=1e-20)
    assert whitening.characteristic_polynomial(spark, np.zeros((2, 2), object)) == [0, 0, 1]


def test_whole_matrix_pads_and_limits():
    import pyarrow as pa
    column = pa.array([[1.5, -0.1], [], [1e300]], pa.list_(pa.float64()))
    assert whole_matrix(column, 2, 3).tolist() == [[3, -1, 0], [0, 0, 0], [np.nextafter(2.0 ** 63, 0), 0, 0]]


# ------------------------------------------------------------------- hosts

def plain_measures(text):
    gap = r"[^\x20\x09-\x0D]"
    words = re.findall(gap + "+", text or "")
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if re.search(gap, line):
            again += line in seen
            seen.add(line)
    runs = list(zip(words, words[1:], words[2:]))
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered))


def test_measures_match_plain_ones(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice(["a", "b", "é", "😀", " ", " ", "\n", "\t", "\x0b", " ", "#", "a b a b"])
                     for _ in range(rng.randrange(60))) for _ in range(150)]
    texts += [None, "", " ", "\n\n", "x", "x y", "x y x y x", "word " * 30_000, "a\r\na\r\n", "y" * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = rows.select("doc_id", host_rules.measures(F.col("text")).alias("m")).collect()
    assert {r.doc_id: tuple(r.m) for r in got} == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_hosts_are_judged_by_shrunk_rates(spark):
    rng = random.Random(9)
    good = " ".join(f"word{rng.randrange(10_000)}" for _ in range(80))
    rows = [(f"fine{i % 20}", good if i % 25 else "too short") for i in range(2000)]
    rows += [("junk", "too short" if i % 10 else good) for i in range(200)]
    rows += [("new", "too short")] * 1 + [(None, good), (None, None)]
    docs = spark.createDataFrame([(i, t, h, True, 0.5) for i, (h, t) in enumerate(rows)],
                                 "doc_id int, text string, source string, short boolean, host double")
    judged = host_rules.judge_hosts(docs)
    assert judged.count() == len(rows)
    assert {r.host for r in judged.filter("not host_kept").select("host").distinct().collect()} >= {"junk"}
    assert judged.filter("host like 'fine%' and not host_kept").count() == 0
    rates = {r.host: r for r in host_rules.host_rates(judged, ["short"]).collect()}
    assert 0.85 < rates["junk"].short_rate < 0.9 and rates["fine1"].short_rate < 0.1
    assert rates["new"].short_rate < 1 and rates[None].docs == 2
    assert host_rules.judge_hosts(docs.limit(0)).count() == 0


def test_hosts_that_differ_by_chance_share_a_rate(spark):
    rows = spark.range(1000).select((F.col("id") % 10).alias("host"), (F.floor(F.col("id") / 10) % 5 == 0).alias("bad"))
    rates = host_rules.host_rates(rows, ["bad"]).collect()
    assert [r.bad_rate for r in rates] == pytest.approx([0.2] * 10)


def test_host_job_keeps_sound_documents(spark, tmp_path):
    texts = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(30)] + ["few words", "same words here " * 40, None]
    spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id int, text string, source string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.base_failed, r.kept) for r in jobs.host_verdicts(spark, str(tmp_path)).collect()}
    assert got == {i: (False, True) if i < 30 else (True, False) for i in range(33)}
