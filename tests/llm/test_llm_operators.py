"""Corpus operators against brute-force versions on small made-up rows.

All texts, URLs and labels here are invented for the tests. Every table has
odd rows: nulls, empty texts, one very long text, repeated rows, and columns
whose names the operators might use themselves.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from trailspark.llm import (decontaminate, domain_scores, exact_dedup, language, mixing, near_dedup, quality,
                            token_files, toxicity, url_filter)
from trailspark.llm.words import WordHasher, row_slices

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, hash string, words string, _id string, _source string, _gone string"
RNG = random.Random(11)
VOCABULARY = ["".join(RNG.choice("abcdeéfgh") for _ in range(RNG.randint(2, 8))) for _ in range(400)]


def prose(n, rng=RNG, vocabulary=VOCABULARY):
    return " ".join(rng.choice(vocabulary) + rng.choice(["", "", ",", ".\n"]) for _ in range(n))


def words(text):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return WORD.findall((text or "").translate(upper))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    base = [prose(rng.randint(5, 200), rng) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(100 + i, t) for i, t in enumerate(base[:8])]  # exact copies
    for i, t in enumerate(base[8:24]):  # near copies: a word replaced
        parts = t.split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        rows.append((200 + i, " ".join(parts)))
    rows += [(300, None), (301, ""), (302, "!!! ..."), (303, "One"), (304, prose(60_000, rng)), (None, base[0]),
             (305, "É école ÉCOLE x" + "y" * 70_000)]
    return rows + [rows[3], rows[3]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "s", "h", "w", "i", "o", "g") for i, t in texts], SCHEMA).repartition(5)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_hashes_match_the_pattern(texts):
    column = pa.array([t for _, t in texts], pa.string())
    hashes, firsts = WordHasher()(column)
    seen = {}
    for (_, text), start, end in zip(texts, firsts, firsts[1:]):
        own = words(text)
        assert end - start == len(own)
        for word, value in zip(own, hashes[start:end]):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)
    batch = pa.record_batch([column], ["text"])
    assert pa.Table.from_batches(list(row_slices(batch, "text", 1000))).column(0).to_pylist() == column.to_pylist()


@pytest.mark.parametrize("keep,best", [("largest", max), ("smallest", min)])
def test_exact_duplicates(docs, texts, empty, keep, best):
    groups = defaultdict(list)
    for i, t in texts:
        groups[t or ""].append(i)
    got = exact_dedup.exact_duplicates(docs, keep=keep).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in texts)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    kept = Counter()
    for r in got:
        ids = by_hash[r.text_sha256]
        assert (r.keep_id, r.group_size) == (best(i for i in ids if i is not None), len(ids))
        assert not r.kept or r.doc_id == r.keep_id
        kept[r.text_sha256] += r.kept
    assert set(kept.values()) == {1} and len(kept) == len(groups)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_exact_duplicates_split_a_hot_text(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "same").otherwise(
        F.col("id").cast("string")).alias("text"))
    got = exact_dedup.exact_duplicates(rows, keep="largest")
    assert got.filter("kept").count() == 2501
    assert got.filter("group_size = 2500 and keep_id = 4998").count() == 2500


def leaks(texts, items, size=10):
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - size + 1) if own else 0):
            windows[tuple(own[k:k + size])].add("" if item is None else str(item))
    out = {}
    for i, text in texts:
        own, hit, found = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(own[k:k + n])]
        out[i, text] = (len(own), len(hit), sorted(found))
    return out


def test_contamination(spark, docs, texts, empty):
    picked = [" ".join(words(texts[k][1])[3:3 + n]) for k, n in ((2, 25), (5, 12), (12, 10), (20, 4))]
    items = [*enumerate(picked), (9, None), (10, "?"), (None, picked[0]), (11, "ONE"), (11, "ONE"), (12, "école x")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    want = leaks(texts, items)
    got = decontaminate.contamination(docs, benchmark)
    by_hash = {(r.doc_id, r.h): r.text for r in docs.select("doc_id", F.xxhash64("text").alias("h"), "text").collect()}
    rows = got.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"]) == want[r.doc_id, by_hash[r.doc_id, r.text_hash]]
        assert r.contaminated == (r.n_hit > 0)
    clean = decontaminate.decontaminate(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(want[r][1] == 0 for r in texts)
    cut = decontaminate.decontaminate(docs, benchmark, remove="spans")
    assert {(r.doc_id, len(words(r.text))) for r in cut.collect()} == {(k[0], n - h) for k, (n, h, _) in want.items()}
    assert decontaminate.contamination(docs, benchmark.limit(0)).filter("contaminated").count() == 0
    assert decontaminate.contamination(empty, benchmark).count() == 0


def test_languages(spark, empty):
    rng = random.Random(4)
    alphabets = {"aa": "abcde", "bb": "fghij", "cc": "éèàùç"}
    rows = []
    for i in range(300):
        name = rng.choice(sorted(alphabets))
        made = " ".join("".join(rng.choice(alphabets[name]) for _ in range(5)) for _ in range(rng.randint(3, 80)))
        rows.append((i, made, name if i % 3 else None, name))
    rows += [(900, None, "aa", ""), (901, "12 34", "bb", ""), (902, "", None, ""), rows[4], (903, "klmno pqrst " * 80, None, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, truth string")
    model = language.train(docs, sample=200)
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert all(got[i].lang_pred == truth and got[i].accepted for i, _, _, truth in rows[:300])
    assert not got[903].accepted and all(0 <= r.score <= 1 for r in got.values())
    kept = language.keep_identified(docs, model)
    assert kept.columns == docs.columns and kept.count() == 301
    assert language.train(empty) is None and language.identify(empty, None).count() == 0


@pytest.mark.parametrize("unknown", ["de", "en", "es", "fr"])
def test_an_unlearned_language_is_rejected(unknown):
    table = pq.read_table(f"{data_dir('sf0.1')}/documents.parquet", columns=["text", "lang"])
    langs = np.array([x or "" for x in table["lang"].to_pylist()])
    names = [x for x in ("de", "en", "es", "fr") if x != unknown]
    learned = np.concatenate([np.flatnonzero(langs == x)[:600] for x in names])
    model = language.fit(table["text"].take(pa.array(learned)), langs[learned], names)
    accepted = {x: model.predict(table["text"].take(pa.array(np.flatnonzero(langs == x)[600:900])).combine_chunks())[2].mean()
                for x in (*names, unknown)}
    assert accepted.pop(unknown) < 0.1
    assert min(accepted.values()) > 0.95


def test_quality_on_held_out_documents(spark):
    rng = random.Random(5)
    good = [prose(rng.randint(10, 90), rng) for _ in range(500)]
    bad = [" | ".join(prose(1, rng) for _ in range(40)) if i % 2 else prose(40, rng).upper() for i in range(150)]
    rows = [(i, t, int(i < 500)) for i, t in enumerate(good + bad)] + [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    labels = docs.select("doc_id", "quality").filter("doc_id % 3 > 0 or quality is null")
    model = quality.train(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    held = [(y, scores[i] >= 0.5) for i, _, y in rows if y is not None and i % 3 == 0]
    assert sum(y == p for y, p in held) / len(held) > 0.95
    assert 0 <= scores[900] == scores[901] <= 1
    assert quality.train(docs, labels.limit(0)).score(pa.array(["x", None])).tolist() == [0.5, 0.5]


def jaccard(a, b):
    def five(own):
        return Counter(tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))) if own else Counter()
    a, b = five(a), five(b)
    both = sum((a & b).values())
    return both / max(1, sum(a.values()) + sum(b.values()) - both)


def test_near_duplicates(docs, texts, empty):
    rows = near_dedup.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    classes = {r.doc_id: r.class_id for r in rows}
    own = {i: words(t) for i, t in texts if i is not None and len(t or "") < 10_000}
    for a in own:
        for b in own:
            if a < b and own[a] and own[b]:
                near = jaccard(own[a], own[b]) >= 0.8
                assert near == (classes[a] == classes[b]), (a, b)
    assert classes[301] == 301 and classes[302] == 302 and classes[None] is None
    sizes = Counter(r.class_id for r in rows)
    assert all(r.class_size == sizes[r.class_id] and r.kept == (r.doc_id == r.class_id) for r in rows)
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({c: 1 for c in sizes})
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_of_an_absent_original(spark):
    rng = random.Random(5)
    original = [f"w{rng.randrange(10**6)}" for _ in range(154)]
    rows = []
    for i in range(500):  # copies with some words replaced; the text they come from is not among them
        own = list(original)
        for at in rng.sample(range(154), 3):
            own[at] = f"x{i}y{at}"
        rows.append((i, " ".join(own)))
    sets = [{tuple(own[k:k + 5]) for k in range(150)} for own in (t.split(" ") for _, t in rows)]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if root[a] != root[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8:
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4))
    assert {r.doc_id: r.class_id for r in got.collect()} == dict(enumerate(root))


def test_alignment_follows_the_order_of_the_text():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**63, 400).astype(np.uint64)
    assert near_dedup.similarity(a, a, 0.8) == 1
    assert near_dedup.similarity(a, np.roll(a, 200), 0.8) < 0.8
    edited = np.delete(np.insert(a, 50, 7), 300)
    assert near_dedup.similarity(a, edited, 0.8) == pytest.approx(399 / 401)
    repeats = np.tile(a[:7], 50)
    assert near_dedup.similarity(repeats, repeats[3:], 0.8) == pytest.approx(347 / 350)


def test_mixture_reaches_its_weights(spark, docs, texts, empty):
    rows = [(i, "x" * (50 + i % 7), None if i % 10 == 0 else "big" if i % 10 > 3 else "small") for i in range(20_000)]
    made = spark.createDataFrame(rows, "doc_id int, text string, source string").withColumn("copy", F.lit("old"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0), ("absent", 2.0), (None, 1.0)], "source string, weight double")
    got = mixing.mix_sources(made, weights)
    chars = {r.source: r.n for r in got.groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()}
    total = sum(len(t) for _, t, _ in rows)
    for name, share in (("big", 0.2), ("small", 0.6), (None, 0.2)):
        assert chars[name] / total == pytest.approx(share, rel=0.05)
    counts = Counter(r.doc_id for r in got.filter("source = 'small'").select("doc_id").collect())
    rate = 0.6 * total / sum(len(t) for _, t, s in rows if s == "small")
    for k, p in enumerate(np.exp(-rate) * np.cumprod([1, *[rate / j for j in range(1, 5)]])):
        have = 6000 - len(counts) if k == 0 else sum(n == k for n in counts.values())
        assert have / 6000 == pytest.approx(p, abs=0.025)
    assert mixing.mix_sources(docs).columns == [*docs.columns, "copy"]
    assert mixing.mix_sources(empty).count() == 0


def test_poisson_steps(spark):
    rates = spark.createDataFrame([("none", 0.0), ("small", 1.5), (None, 30.0), ("large", 1e6)], "source string, rate double")
    got = {r.source: r for r in mixing.poisson_steps(rates).collect()}
    assert "none" not in got and all(r.steps[-1] == pytest.approx(1, abs=1e-8) for r in got.values())
    for source, rate in (("small", 1.5), (None, 30.0)):
        assert got[source].first == 0
        want = np.cumsum([math.exp(-rate + k * math.log(rate) - math.lgamma(k + 1)) for k in range(30)])
        assert got[source].steps[:30] == pytest.approx(want, rel=1e-9)
    median = got["large"].first + sum(x <= 0.5 for x in got["large"].steps)
    assert median == pytest.approx(1e6, abs=2) and len(got["large"].steps) < 30_000


def test_urls(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en", "block"),
             ("org", "/fr/", "allow"), ("org", "/fr/", "block"), (None, "/", "block")]
    urls = ["http://X.Example.NET/en/1?q#r", "https://b.a.example.net/english", "http://notnet/", "http://net/", "http://c.net",
            "http://c.net?x=/y", "ftp://q.org/fr/a/b//c", "nothing", None, "", "http://", "http://net:80/", "a://b.net//en/://d.org/fr/",
            "http://" + "a." * 10_000 + "example.net" + "/en" * 10_000,
            "http://x.org/fr", "http://a.example.net/e\nn/"]
    pages = spark.createDataFrame([(i % 14, u, "h") for i, u in enumerate(urls)], "page_id int, url string, host string")

    def judge(url):
        host, path = "", ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            host = re.split("[/?#]", rest)[0].lower()
            path = re.split("[?#]", rest[len(host):])[0]
        fits = [(len(h), len(p), v == "block", h + p, v) for h, p, v in rules
                if h and ("." + host).endswith("." + h) and path.startswith(p)]
        won = max(fits, default=(0, 0, 0, None, "allow"))
        return host, path, won[3], won[4]

    got = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i % 14, *judge(u)) for i, u in enumerate(urls)), key=str)


def test_domain_difference_tells_the_target(spark, empty):
    rng = random.Random(8)
    other = [w[::-1] + "z" for w in VOCABULARY]
    rows = [(i, prose(60, rng, VOCABULARY if i % 4 == 0 else other), i % 4 == 0 and i < 200) for i in range(400)]
    rows += [(900, None, None), (901, "...", False), (902, "one", False)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, wanted boolean")
    got = {r.doc_id: r for r in domain_scores.score_domain(docs, F.col("wanted")).collect()}
    assert sum(r.n_words for r in got.values()) == sum(len(words(t)) for _, t, _ in rows)
    assert max(got[i].difference for i in range(200, 400, 4)) < min(got[i].difference for i in range(201, 400, 4))
    assert got[900].difference is None and got[901].n_words == 0 and got[902].difference is not None
    assert domain_scores.score_domain(empty, F.lit(True)).count() == 0


@pytest.mark.parametrize("common", [0, 50, 5000])
def test_domain_losses_count_every_pair_by_itself(spark, monkeypatch, common):
    monkeypatch.setattr(domain_scores, "COMMON", common)
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{int(3000 * rng.random() ** 3)}" for _ in range(1000)), i % 3 == 0) for i in range(300)]
    rows += [(900, rows[0][1], True), (901, rows[0][1], False), (902, "w1", False)]
    single, double = [Counter(), Counter()], [Counter(), Counter()]
    for _, t, wanted in rows:
        own = t.split(" ")
        for m in (0, 1) if wanted else (1,):
            single[m].update(own)
            double[m].update(zip(own, own[1:]))
    new = [(1000, "w1 unknown w2 w3", True)]  # scored only
    docs = spark.createDataFrame(rows + new, "doc_id int, text string, wanted boolean").repartition(5)
    got = {r.doc_id: r for r in domain_scores.score_domain(docs, F.col("wanted"), F.col("doc_id") < 1000).collect()}
    for i, t, _ in rows + new:
        own, losses = t.split(" "), []
        for one, two in zip(single, double):
            alone = [(one[w] + 1) / (one.total() + len(single[1]) + 1) for w in own]
            losses.append(-np.mean([np.log(alone[0]), *[
                np.log((two[a, b] + 5 * p) / (one[a] + 5)) for a, b, p in zip(own, own[1:], alone[1:])]]))
        assert (got[i].target_loss, got[i].corpus_loss) == pytest.approx(losses)


def test_segments_are_all_maximal():
    rng = random.Random(6)
    for _ in range(200):
        gains = {i: rng.choice([0.5, 1.5, 3.0]) for i in range(40) if rng.random() < 0.3}
        scores = [gains.get(i, -1.0) for i in range(40)]

        def split(low, high):  # the best segment, then those to its left and right
            best = max(((sum(scores[a:b]), a - b, a, b) for a in range(low, high) for b in range(a + 1, high + 1)),
                       default=(0, 0, 0, 0))
            return [] if best[0] <= 0 else [*split(low, best[2]), best, *split(best[3], high)]

        got = toxicity.segments(np.array(sorted(gains)), np.array([gains[i] for i in sorted(gains)]))
        assert sum(s for s, _, _ in got) == pytest.approx(sum(x[0] for x in split(0, 40)))


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(9)
    rude = ["grobule", "snarfit", "blechy"]  # invented words that stand for insults
    rows = []
    for i in range(600):
        own = prose(rng.randint(20, 150), rng).split(" ")
        if i % 5 == 0:
            at = rng.randrange(len(own))
            own[at:at] = rng.choices(rude, k=3)
        rows.append((i, " ".join(own), int(i % 5 == 0)))
    rows += [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.train(docs, docs.select("doc_id", "toxic").filter("doc_id % 3 > 0"))
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((got[i].score >= 0.7) == bool(y) for i, _, y in rows if y is not None and i % 3 == 0)
    first = got[0].passages[0]
    assert set(words(rows[0][1])[first["first"]:first["last"] + 1]) & set(rude)
    assert got[900].score == got[901].score < 0.5
    nothing = toxicity.train(docs, docs.select("doc_id", "toxic").limit(0))
    assert {r.score for r in toxicity.score_toxicity(docs, nothing).collect()} == {0.0}


@pytest.fixture(scope="module")
def tokenizer_json():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(spark, docs, texts, empty, scratch_dir, tokenizer_json, name, monkeypatch):
    from tokenizers import Tokenizer

    path = f"{tokenizer_json}/{name}"
    tokenizer = Tokenizer.from_file(path)
    odd = [(1000, "x<|endoftext|>Y <|ENDOFTEXT|> it's 'tis 3.5, a.b,. U.S.A. ½ ǅ ﬁ a\u0308 \u0308 İ ΑΣ\u00a0Σ\tq\x1cr 你好。")]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    token_files.write_token_files(rows, f"{scratch_dir}/tokens", open(path, encoding="utf-8").read(), 1)
    got = token_files.read_token_files(spark, f"{scratch_dir}/tokens", lambda ids: (zlib.crc32(ids.tobytes()),), "crc bigint")
    rows = sorted(got.collect(), key=lambda r: r.start)
    want = sorted(texts + odd, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in rows] == [i for i, _ in want]
    start = 0
    for r, (_, text) in zip(rows, want):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert (r.start, r.n_tokens, r.crc) == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


def test_words_are_encoded_once_whatever_marks_follow(tokenizer_json):
    from tokenizers import Tokenizer

    class Recorder:  # notes the texts that the tokenizer is given
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            asked.extend(word for text in texts for word in text.split(" "))
            return self.tokenizer.encode_batch_fast(texts, **options)

    path, asked = f"{tokenizer_json}/word_bpe_49k.json", []
    encode, whole = token_files.Encoder(open(path, encoding="utf-8").read(), 1), Tokenizer.from_file(path)
    encode.tokenizer, encode.letters = Recorder(encode.tokenizer), Recorder(encode.letters)
    # Made up: words with marks, parts of contractions and names of special tokens.
    texts = ["word Word, word!!\nword.$$$ été. été?! a1) don't. dogs' 's. x'S! ...", None, "", " \n",
             "<|endoftext|>. A<|endoftext|> WORD|>. word<|endoftext|>!! b&<| |>c; ½. ²% e\u0301# ss\u0338="]
    for _ in range(2):
        got = list(encode(pa.array(texts)))
        for text, ids in zip(texts, got, strict=True):
            want = whole.encode(text or "", add_special_tokens=False).ids + [1]
            assert np.frombuffer(ids, "<u4").tolist() == want, text
    assert asked.count("word") == 1 and not {"word,", "word!!", "word.$$$"} & set(asked)
    assert len(asked) == len(set(asked))


def test_readers_decompress_only_what_they_need():
    import zstandard

    file = token_files.FileBuilder()
    for i in range(50):
        file.add(i, np.full(100_000, i, "<u4").tobytes())
    data = file.close() + token_files.SEEKABLE
    assert b"".join(zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()[:4] for _ in [0]) == bytes(4)
    got = dict(token_files.read_documents(data, {7, 31}))
    assert sorted(got) == [7, 31] and (got[31] == 31).all() and len(got[7]) == 100_000
    broken = bytearray(data)
    broken[20] ^= 255  # in the first frame, made up to be found by its checksum
    assert len(dict(token_files.read_documents(bytes(broken), {31}))) == 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(token_files.read_documents(bytes(broken), {0}))
