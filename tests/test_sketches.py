"""Sketches against exact counts: the distinct estimate and the frequent-word guarantees."""

from __future__ import annotations

import random


from sluice.operators.sketches import frequent_items
from sluice.operators.text import global_word_counts
from sluice.plans import corpus


def test_distinct_within_five_percent(spark, sf001):
    exact = global_word_counts(spark.read.parquet(f"{sf001}/text_lines.parquet")).count()
    est = corpus.approx_distinct_words(spark, sf001).first().distinct_words
    assert abs(est - exact) <= 0.05 * exact


def _check(found, exact, support, error):
    n = sum(exact.values())
    for w, c in exact.items():
        if c >= support * n:
            assert w in found, (w, c)
        if c < (support - error) * n:
            assert w not in found, (w, c)
    for w, est in found.items():
        assert abs(est - exact[w]) <= error * n


def test_frequent_words_guarantees(spark, sf001):
    exact = {r.word: r.n for r in global_word_counts(spark.read.parquet(f"{sf001}/text_lines.parquet")).collect()}
    found = {r.word: r.est_n for r in corpus.approx_word_frequencies(spark, sf001).collect()}
    _check(found, exact, corpus.FREQUENT_SUPPORT, corpus.FREQUENT_ERROR)


def test_frequent_items_with_tight_summaries(spark, tmp_dir):
    rng = random.Random(3)
    items = [f"w{int(rng.paretovariate(1.2))}" for _ in range(60_000)] + [None] * 50
    df = spark.createDataFrame([(x,) for x in items], "w string").repartition(16)
    exact = {}
    for x in items:
        if x is not None:
            exact[x] = exact.get(x, 0) + 1
    found = {r.item: r.est_n for r in frequent_items(df, "w", 0.01, 0.005, f"{tmp_dir}/s").collect()}
    _check(found, exact, 0.01, 0.005)
    assert found
