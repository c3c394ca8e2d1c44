"""How characteristic each word is of each document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import unicode_words
from sluice.operators.text import line_token_counts
from sluice.plans import table
from sluice.session import fresh_dir

# Words found in more than one of so many (document, word) pairs count as common; there are fewer than this.
COMMON = 4096


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, words, distinct, counts)`` per document: how many words and distinct words it has, and each one's count.

    Words are counted inside each row, without a shuffle.
    """
    tokens = docs.select(id_col, unicode_words(text_col).alias("tokens"))
    counted = line_token_counts(tokens, "tokens", "counts")
    return counted.select(id_col, F.size("tokens").alias("words"), F.size("counts").alias("distinct"), "counts")


def document_terms(counted: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(id, word, n, words)`` per document of :func:`document_words` and distinct word: its count, and that of all words."""
    terms = counted.select(id_col, "words", F.inline("counts"))
    return terms.select(id_col, F.col("token").alias("word"), F.col("n").cast("long").alias("n"), "words")


def keyword_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, word, n, docs, score)``: score = n / words of the document * ln(documents / documents with the word).

    Each row is a document of its own; rows without words (or text) do not count.  Texts are split into words
    once: the counts are stored, and all that follows reads those.  A common word occurs in too many rows for
    one task, but fewer than COMMON words can be that common, so these are broadcast; the others are joined by
    word.
    """
    spark = docs.sparkSession
    stored = fresh_dir(spark, "document-words")
    document_words(docs, id_col, text_col).write.parquet(stored)
    counted = spark.read.parquet(stored)
    terms = document_terms(counted, id_col)
    total, pairs = counted.where("words > 0").agg(F.count(F.lit(1)), F.sum("distinct")).first()
    stored = fresh_dir(spark, "document-frequencies")
    frequencies = terms.groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    is_common = F.col("docs") * COMMON > (pairs or 0)
    frequencies.withColumn("common", is_common).write.partitionBy("common").parquet(stored)
    frequencies = spark.read.schema("word string, docs long, common boolean").parquet(stored)
    common = F.broadcast(frequencies.where("common").drop("common"))
    rare = frequencies.where("NOT common").drop("common")
    rare_terms = terms.join(common.select("word"), "word", "left_anti").join(rare.hint("merge"), "word")
    scored = terms.join(common, "word").unionByName(rare_terms)
    score = F.col("n") / F.col("words") * F.log(F.lit(float(total)) / F.col("docs"))
    return scored.select(id_col, "word", "n", "docs", score.alias("score"))


def document_keyword_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of every document with its score."""
    return keyword_scores(table(spark, data_dir, "documents"))


# --- expected-result SQL (DuckDB) -----------------------------------------------------------------

KEYWORD_SCORES_SQL = """
WITH words AS (SELECT doc_id, unnest(regexp_extract_all(text, '\\p{L}+')) AS word FROM documents),
terms AS (SELECT doc_id, word, count(*) AS n FROM words GROUP BY doc_id, word)
SELECT doc_id, word, n, count(*) OVER (PARTITION BY word) AS docs,
       n / sum(n) OVER (PARTITION BY doc_id)
         * ln((SELECT count(DISTINCT doc_id) FROM terms) / count(*) OVER (PARTITION BY word)) AS score
FROM terms
"""
