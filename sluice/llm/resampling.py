"""Drawing documents whose words are distributed like those of a target collection.

Words and runs of words are hashed into a fixed number of buckets.  A bucket weighs what the target has
more of it than the corpus; a document's weight is the mean over its features.  Adding a random number
of the extreme-value distribution to every weight and taking the highest sums draws without
replacement, in proportion to the weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.frames import stored, table
from sluice.session import ship_package

#: Bytes of a text that are split into words at once.
SLICE_BYTES = 1 << 20
#: Every byte as it counts in a word: A-Z as a-z, and ASCII characters other than letters and digits as blanks.
IN_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def word_lists(text: bytes, size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists from about ``size`` bytes each."""
    text, start = text.translate(IN_WORDS), 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = end if end >= 0 else len(text)
        yield text[start:end].split()
        start = end


def feature_hashes(text: bytes, longest: int, size: int = SLICE_BYTES) -> Iterator[tuple[int, list[int]]]:
    """(words in a run, CRC-32 of such runs joined by one blank) for runs of 1 to ``longest`` words.

    The checksum of a run goes on from that of the run without its last word.
    """
    open_runs: dict[int, int] = {}
    for words in word_lists(text, size):
        hashes = list(map(crc32, words))
        yield 1, hashes
        for k in range(2, longest + 1):
            seeds = [crc32(b" ", h) for h in hashes]
            if k in open_runs:
                seeds.insert(0, open_runs[k])
            if seeds:
                # The last run has no next word in this list.
                open_runs[k] = seeds.pop()
            hashes = list(map(crc32, words[len(words) - len(seeds) :], seeds))
            yield k, hashes


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> list[int]:
    """How many features of all texts fall into each bucket; a task sends one number per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for _, hashes in feature_hashes(text or b"", longest):
                    found.update([h % buckets for h in hashes])
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int32()), pa.array(found.values(), pa.int64())], ["bucket", "n"])

    out = [0] * buckets
    counts = texts.select(F.col(text_col).cast("string").cast("binary").alias("text")).mapInArrow(count, "bucket int, n long")
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Per bucket 1000 times the logarithm of its share in the target over that in the corpus, each bucket counted once more."""
    all_corpus, all_target = sum(corpus) + len(corpus), sum(target) + len(target)
    return [math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus, target)]


def importance_draw(
    docs: DataFrame,
    target: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
    percent: int = 25,
    least_words: int = 20,
    longest: int = 2,
    buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """(id, n_features, weight, score, rank) per row of ``docs``.

    ``rank`` numbers the drawn rows from 1 by falling score, ties by smaller id, and is null for the
    others.  ``percent`` of the rows with at least ``least_words`` words are drawn, rounded down.  Null and
    empty texts have no features and weight 0.  A row with a null id has a null score and is never
    drawn; rows that share an id are drawn on their own.  An empty target favours rare words.  Other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, target_col, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                words = features = total = 0
                for k, hashes in feature_hashes(text or b"", longest):
                    words += len(hashes) * (k == 1)
                    features += len(hashes)
                    total += sum([gains[h % buckets] for h in hashes])
                rows.append((words, features, total // features if features else 0))
            columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    rows = rows.mapInArrow(weigh, "id long, n_words long, n_features long, weight long")
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    scored = stored(rows.withColumn("score", F.col("weight") + noise), "importance")
    return _ranked(scored, percent, least_words).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """``scored`` with the rank of every drawn row.

    Scores are whole numbers between about -50,000 and 70,000, as both the logarithm of a ratio of counts
    and the noise are bounded.  So a count per score is small at any number of rows, and tells how many rows
    come before those of a score; only rows of one score are sorted together.
    """
    fits = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    counts = scored.where(fits).groupBy("score").agg(F.count("*").alias("n"))
    draws = (counts.agg(F.sum("n")).first()[0] or 0) * percent // 100
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(F.col("score").alias("at"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before")).where(F.col("before") < draws)
    placed = scored.join(before, (F.col("score") == F.col("at")) & fits, "left")
    ties = Window.partitionBy("score").orderBy("id", "n_features", "weight")
    place = F.col("before") + F.row_number().over(ties)
    drawn = placed.where("at IS NOT NULL").withColumn("rank", F.when(place <= draws, place))
    return drawn.unionByName(placed.where("at IS NULL").withColumn("rank", F.lit(None).cast("long")))


def drawn_documents(docs: DataFrame, target: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The drawn rows of ``docs`` as they are; ``options`` as in :func:`importance_draw`.  Rows that share an id go together."""
    drawn = importance_draw(docs, target, id_col=id_col, **options).where("rank IS NOT NULL").select(id_col)
    return docs.join(drawn.hint("merge"), id_col, "left_semi").select(docs.columns)


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of all documents, drawn so that their words are distributed like those of ``benchmark``."""
    return importance_draw(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
