"""Answering a batch of search texts with the documents that match each best."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.text import unicode_words
from sluice.operators.text import line_token_counts
from sluice.plans import table
from sluice.session import fresh_dir, ship_package

# Search texts that are compared with all documents in one pass.
QUERIES = 256
# Scores (documents times search texts) and word matches that a task holds at once.
SCORES = 1 << 20
# How fast repeats of a word in a document stop counting, and how much long documents lose by their length.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def counted_words(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, words, counts)`` per text: its number of words and each distinct word's count, in lower case."""
    tokens = texts.select(F.col(id_col).cast("long").alias("id"), F.transform(unicode_words(text_col), F.lower).alias("tokens"))
    return line_token_counts(tokens.where((F.size("tokens") > 0) & F.col("id").isNotNull())).select("id", F.size("tokens").alias("words"), "counts")


def best_documents(
    docs: DataFrame, queries: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text", best: int = 10
) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``best`` documents of every search text, by the words they share.

    The score sums over the distinct words of the search text: rare words weigh more, repeats in a document count
    less and less, and long documents lose.  It is rounded to 6 decimals; equal scores go by smaller id.  Documents
    that share no word do not appear.  Search texts need distinct ids; null and wordless texts and rows without an id
    match nothing.

    Documents are not shuffled: each task scores its own against blocks of search texts and hands on its ``best`` of
    each.  The words of one block of search texts are all that is sent to the tasks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = fresh_dir(spark, "counted-words")
    counted_words(docs, id_col, text_col).write.parquet(path)
    counted = spark.read.parquet(path)
    total, words = counted.agg(F.count(F.lit(1)), F.sum("words")).first()
    asked = counted_words(queries, query_id, query_text).select("id", F.inline("counts")).select("id", F.col("token").alias("word"))
    path = fresh_dir(spark, "search-words")
    found_in = counted.select(F.inline("counts")).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("docs"))
    numbered = queries.select(F.col(query_id).cast("long").alias("id")).distinct()
    blocks = max(1, -(-numbered.count() // QUERIES))
    asked = asked.join(found_in, "word").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    asked.write.partitionBy("block").parquet(path)
    asked = spark.read.schema("id long, word string, docs long, block int").parquet(path)
    found = None
    for block in range(blocks):
        terms = asked.where(F.col("block") == block).orderBy("word", "id").toArrow()
        part = counted.mapInArrow(_scorer(terms, total, (words or 0) / max(total, 1), best), "query long, id long, score double")
        found = part if found is None else found.unionAll(part)
    in_order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= best)
    return ranked.select(F.col("query").alias(query_id), "rank", F.col("id").alias(id_col), "score")


def _scorer(terms: pa.Table, total: int, mean: float, best: int):
    """A function over batches of counted documents that returns the best of them per search text."""
    ids, place = np.unique(terms.column("id").to_numpy(), return_inverse=True)
    words = terms.column("word").combine_chunks()
    # Rows are sorted by word: those of word i are bounds[i] to bounds[i + 1].
    vocabulary = words.unique()
    number = pc.index_in(words, vocabulary).to_numpy()
    bounds = np.searchsorted(number, np.arange(len(vocabulary) + 1))
    docs = terms.column("docs").to_numpy()[bounds[:-1]] if len(vocabulary) else np.zeros(0)
    weight = np.log(1 + (total - docs + 0.5) / (docs + 0.5)) * (SATURATION + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        least = np.full(len(ids), -np.inf)
        for batch in batches if len(ids) else ():
            counts = batch.column("counts")
            tokens = counts.flatten()
            word = pc.fill_null(pc.index_in(tokens.field("token"), vocabulary), -1).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(batch)), pc.list_value_length(counts).to_numpy())
            n = tokens.field("n").to_numpy().astype(np.float64)
            here = word >= 0
            word, row, n = word[here], row[here], n[here]
            length = batch.column("words").to_numpy()[row] / mean
            value = weight[word] * n / (n + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * length))
            doc = batch.column("id").to_numpy(zero_copy_only=False)
            step = max(1, SCORES // len(ids))
            for low in range(0, len(batch), step):
                a, b = np.searchsorted(row, (low, low + step))
                scores = np.zeros(step * len(ids))
                for s in range(a, b, step):
                    part = slice(s, min(b, s + step))
                    asked = bounds[word[part] + 1] - bounds[word[part]]
                    at = np.repeat(bounds[word[part]] - np.cumsum(asked) + asked, asked) + np.arange(asked.sum())
                    scores += np.bincount(np.repeat(row[part] - low, asked) * len(ids) + place[at], np.repeat(value[part], asked), len(scores))
                at = np.flatnonzero(scores)
                query, rounded = at % len(ids), np.round(scores[at], 6)
                good = rounded >= least[query]
                new = query[good], doc[low + at[good] // len(ids)], rounded[good]
                top = _best_of([np.concatenate(c) for c in zip(top, new)], best)
                full = np.bincount(top[0], minlength=len(ids)) >= best
                lowest = np.full(len(ids), np.inf)
                np.minimum.at(lowest, top[0], top[2])
                least = np.where(full, lowest, -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(ids[top[0]]), pa.array(top[1]), pa.array(top[2])], ["query", "id", "score"])

    return score


def _best_of(rows: list[np.ndarray], best: int) -> list[np.ndarray]:
    """Of rows (query, id, score) the ``best`` of each query: higher scores first, then smaller ids."""
    order = np.lexsort((rows[1], -rows[2], rows[0]))
    query = rows[0][order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return [c[order[rank < best]] for c in rows]


def document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for the text of every benchmark item."""
    return best_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


# --- expected-result SQL (DuckDB) -----------------------------------------------------------------

DOCUMENT_SEARCH_SQL = """
WITH words AS (SELECT doc_id, unnest(regexp_extract_all(text, '\\p{L}+')) AS word FROM documents),
counted AS (SELECT doc_id, lower(word) AS word, count(*) AS n FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, sum(n) AS length FROM counted GROUP BY doc_id),
frequencies AS (SELECT word, count(*) AS docs FROM counted GROUP BY word),
asked AS (SELECT DISTINCT item_id, lower(word) AS word
          FROM (SELECT item_id, unnest(regexp_extract_all(text, '\\p{L}+')) AS word FROM benchmark)),
scores AS (
  SELECT item_id, doc_id, round(sum(
           ln(1 + ((SELECT count(*) FROM lengths) - docs + 0.5) / (docs + 0.5)) * 2.2 * n
           / (n + 1.2 * (0.25 + 0.75 * length / (SELECT avg(length) FROM lengths)))), 6) AS score
  FROM asked JOIN frequencies USING (word) JOIN counted USING (word) JOIN lengths USING (doc_id)
  GROUP BY item_id, doc_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores QUALIFY rank <= 10
"""
