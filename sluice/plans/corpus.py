"""Corpus statistics from bounded summaries: distinct words and frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.sketches import approx_distinct, frequent_items
from sluice.operators.text import words
from sluice.plans import table
from sluice.session import fresh_dir

# Frequent words: every word with at least this share of all words is reported...
FREQUENT_SUPPORT = 0.001
# ...and each reported count is within this share of all words of the true count.
FREQUENT_ERROR = 0.0005


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words over all text lines (HyperLogLog++, 1% rsd)."""
    return approx_distinct(words(table(spark, data_dir, "text_lines")), "word", 0.01, "distinct_words")


def approx_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words and their estimated counts, from one bounded pass."""
    found = frequent_items(
        words(table(spark, data_dir, "text_lines")),
        "word",
        FREQUENT_SUPPORT,
        FREQUENT_ERROR,
        fresh_dir(spark, "word-summaries"),
    )
    return found.select(F.col("item").alias("word"), "est_n")
