"""Resampling, URL rules and whitening, against brute force on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm.resampling import drawn_documents, feature_hashes, importance_draw
from sluice.llm.url_rules import PAGE_RULES, WITHOUT_TEXT, PatternRule, SiteRule, url_verdicts
from sluice.llm.whitening import count_above, deviations, embedding_components, leading_components, tridiagonal, whitened_vectors

DOCS = "doc_id long, text string, score int, id string, n int"


def run_of_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words + [" ".join(p) for p in zip(words, words[1:])]


def test_features_of_long_texts_do_not_depend_on_the_slices():
    text = " ".join(random.Random(2).choices(["a", "Bé", "漢", "x1", "--", "\x1c"], k=500)).encode()
    for longest in (1, 2, 3, 4):
        whole = [h for _, hashes in feature_hashes(text, longest) for h in hashes]
        for size in (1, 7, 100):
            assert Counter(h for _, hashes in feature_hashes(text, longest, size) for h in hashes) == Counter(whole)


def test_draw_equals_brute_force(spark):
    pick = random.Random(3)
    common, wanted = [f"w{i}" for i in range(60)], ["Élan", "mill", "River", "7", "q_r"]
    texts = [" ".join(pick.choices(common + wanted * (i % 3), k=pick.randrange(12, 40))) for i in range(300)]
    # Made-up odd rows: no text, only marks, one long text, repeated texts.
    texts += [None, "", " .,;\n", "ONE", "word " * 30_000, texts[0], texts[0]]
    rows = [(7 * i, t) for i, t in enumerate(texts)]
    target = [" ".join(pick.choices(wanted, k=30)) for _ in range(9)] + [None]
    s, t = (Counter(crc32(f.encode()) % 10_000 for x in xs for f in run_of_words(x)) for xs in (texts, target))
    every_s, every_t = s.total() + 10_000, t.total() + 10_000
    want = {}
    for i, text in rows:
        gains = [math.floor(1000 * math.log((t[b] + 1) * every_s / ((s[b] + 1) * every_t))) for f in run_of_words(text) for b in [crc32(f.encode()) % 10_000]]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((i for i in want if want[i][0] >= 39), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(fit[: 25 * len(fit) // 100], 1):
        want[i][3] = rank
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], DOCS).repartition(3)
    target = spark.createDataFrame([(x,) for x in target], "text string")
    got = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in importance_draw(docs, target).collect()}
    assert got == want
    drawn = drawn_documents(docs, target)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == {i for i in want if want[i][3]}


def test_draw_of_repeated_missing_and_no_ids(spark):
    text = "one two three " * 10
    docs = spark.createDataFrame([(1, text, 0, "", 0)] * 6 + [(None, text, 0, "", 0)] * 2, DOCS)
    none = spark.createDataFrame([], "text string")
    got = [(r.doc_id, r["rank"]) for r in importance_draw(docs, none, percent=50).collect()]
    assert sorted(got, key=str) == sorted([(1, 1), (1, 2), (1, 3)] + [(1, None)] * 3 + [(None, None)] * 2, key=str)
    assert importance_draw(docs.limit(0), none).count() == 0


def by_plain_comparison(url: str | None) -> tuple[str, str, str | None, str]:
    """Host, path, rule and verdict of an address by trying every rule as text."""
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = None
    for verdict, rule in PAGE_RULES:
        site, start = rule[: rule.index("/")], rule[rule.index("/") :]
        if (host == site or host.endswith("." + site)) and path.startswith(start) and (best is None or len(rule) > len(best[1])):
            best = (verdict, rule)
    blocked = re.search(r"/(login|signin|signup|logout|cart|checkout|wp-login\.php)([^\w.%\x80-\U0010ffff-]|\Z)|/search\?|[?&]replytocom=", url or "", re.I)
    return host, path, best and best[1], best[0] if best else "block" if blocked else "allow"


def test_addresses_equal_trying_every_rule(spark):
    pick = random.Random(5)
    hosts = ["example.org", "EXAMPLE.Org", "a.example.org", "badexample.org", "org", "x.com", "com", "example.org:80", "example.net", "org.example", "", "é.org"]
    paths = ["", "/", "/es/", "/es", "/ES/1", "/en/1", "/en/17", "/en/2", "/fr/x", "/de/", "/de/org/", "/login", "/Login?x", "/loginx", "/a//login/", "/search?q=1", "/a\n/b", "/a?replytocom=3"]
    urls = [f"{pick.choice(['http', 'https', ''])}://{h}{p}{e}" for h in hosts for p in paths for e in ("", "?a=/es/", "#://x.com/de/")]
    urls += [None, "", "no address", "example.org/es/", "http:/example.org/es/", "http://org/" + "a" * 100_000, urls[0]]
    rows = [(i, u, "x", "y") for i, u in enumerate(urls)]
    frame = spark.createDataFrame(rows, "page_id long, url string, rule string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_verdicts(frame, PAGE_RULES).collect()}
    assert got == {i: by_plain_comparison(u) for i, u in enumerate(urls)}
    assert url_verdicts(frame.limit(0), PAGE_RULES).count() == 0
    assert {r.verdict for r in url_verdicts(frame, [], []).collect()} == {"allow"}


def test_only_words_with_fixed_ends_index_a_rule():
    assert SiteRule("block", "example.org/en/1").words() == {b"example", b"org", b"en"}
    assert SiteRule("block", "example.org").words() == {b"example", b"org"}
    assert PatternRule("/ads*/big-banner^").words() == {b"big", b"banner"}
    assert PatternRule("ads").words() == set()
    assert all(PatternRule(p).words() for p in WITHOUT_TEXT)
    assert PatternRule("/ads*/big^").expression.search(b"http://a/Ads1/x/BIG") and not PatternRule("/big^").expression.search(b"/bigger")


@pytest.mark.parametrize("size", [1, 2, 3, 12, 40])
def test_eigenvalues_and_their_numbers(size):
    random = np.random.default_rng(size)
    turn = np.linalg.qr(random.normal(size=(size, size)))[0]
    # Spread, close, equal, few and no eigenvalues above zero.
    for values in (random.exponential(size=size), 1 + 1e-12 * np.arange(size), np.ones(size), np.arange(size) < 3, np.zeros(size)):
        matrix = turn * values @ turn.T
        matrix = (matrix + matrix.T) / 2
        known = np.linalg.eigvalsh(matrix)[::-1]
        got, vectors = leading_components(matrix, 8)
        top = max(1e-300, np.abs(known).max())
        assert np.abs(got - known[:8]).max() <= 1e-13 * top
        assert np.abs(vectors @ vectors.T - np.eye(len(got))).max() < 1e-12
        assert np.abs(vectors @ matrix - got[:, None] * vectors).max() <= 1e-12 * top
    matrix = turn * np.arange(size) @ turn.T
    assert [count_above(*tridiagonal((matrix + matrix.T) / 2), k - 0.5) for k in range(size + 1)] == [size - k for k in range(size + 1)]


def test_deviations_are_exact():
    x = np.random.default_rng(1).integers(99_000, 101_000, (50, 7))
    for n, x in ((50, x), (50, x * 10**9), (10**12, x)):
        totals = [sum(c) * (n // 50) + 3 for c in x.T.tolist()]
        assert deviations(x, n, totals) == [sum((n * v - t) ** 2 for v, t in zip(row, totals)) for row in x.tolist()]


def test_whitened_vectors_equal_a_dense_solution(spark, tmp_dir):
    random = np.random.default_rng(4)
    c = random.normal(size=(400, 12)) @ random.normal(size=(12, 12))
    c[50:150] = c[49]
    odd = [None, [], [float("nan")] * 12, [None] * 12, [float("inf")] * 12, [1.0]]
    rows = [(i, v, 5) for i, v in enumerate([*c.tolist(), *odd])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int").repartition(3)
    frame.write.parquet(f"{tmp_dir}/embeddings.parquet")
    x = np.floor(1024 * c).astype(int) + 100_000
    known, vectors = np.linalg.eigh(np.cov((x - x.mean(axis=0)).T, bias=True))
    want = ((x - x.mean(axis=0)) @ vectors / np.sqrt(known))[:, ::-1]
    got = embedding_components(spark, tmp_dir).collect()
    assert len(got) == 8 * 400 and {r.component for r in got} == set(range(1, 9))
    signs = {r.component: np.sign(r.whitened * want[0, r.component - 1]) for r in got if r.vec_id == 0}
    totals = x.sum(axis=0).tolist()
    for r in got:
        assert r.whitened * signs[r.component] == pytest.approx(want[r.vec_id, r.component - 1], abs=1e-9)
        assert r.explained == pytest.approx(known[-r.component] / known.sum(), rel=1e-9)
        assert (r.n, r.deviation) == (400, sum((400 * v - t) ** 2 for v, t in zip(x[r.vec_id].tolist(), totals)))
        assert 0 <= r.identity_error < 1e-9


def test_whitening_without_variance_and_without_rows(spark):
    frame = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<double>")
    found, n, explained = whitened_vectors(frame)
    assert [(r.deviation, r.whitened) for r in found.collect()] == [(0, [None, None])] * 3 and (n, explained) == (3, [0.0, 0.0])
    found, n, explained = whitened_vectors(frame.where(F.lit(False)))
    assert found.count() == 0 and (n, explained) == (0, [])
