"""Word count: per-line token histograms and global word counts, batch and as one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import text as T
from sluice.operators.routing import fan_out
from sluice.plans import table
from sluice.session import fresh_dir
from sluice.sinks.files import filesystem_for
from sluice.sinks.text import text_sink

# --- jobs --------------------------------------------------------------------------------


def job_word_count(lines: DataFrame, out_root: str, column: str = "value") -> dict[str, str]:
    """Write both word-count outputs of ``lines`` in one Spark job.

    ``out_root/output=histogram`` gets one rendered histogram per input line (ASCII tokens,
    counted per line) and ``out_root/output=counts`` one ``word: n`` line per distinct word
    (Unicode words, counted over everything).  The input is computed once, into the shared work
    folder, and both outputs are written by a single partitioned write that commits together.
    An empty input gives two empty folders.  Returns the two folders.
    """
    spark = lines.sparkSession
    copy = fresh_dir(spark, "word-count-input")
    lines.select(column).write.parquet(copy)
    shared = spark.read.schema(lines.select(column).schema).parquet(copy)
    histograms = T.format_histogram(T.line_word_histogram(shared, column)).select(
        F.lit("histogram").alias("output"), F.col("histogram").alias("value")
    )
    counts = T.format_counts(T.global_word_counts(shared, column)).select(F.lit("counts").alias("output"), "value")
    histograms.unionByName(counts).write.partitionBy("output").option("lineSep", "\n").text(out_root)
    files, path = filesystem_for(out_root)
    for output in ("histogram", "counts"):
        files.create_dir(f"{path.rstrip('/')}/output={output}", recursive=True)
    root = out_root.rstrip("/")
    return {"histogram": f"{root}/output=histogram", "counts": f"{root}/output=counts"}


def job_word_count_to(lines: DataFrame, histogram_out: str, counts_out: str, column: str = "value") -> None:
    """The word-count outputs written to two separate text folders of the caller's choice.

    The input is computed once and shared by both writes (:func:`fan_out`); unlike
    :func:`job_word_count` the two folders are committed by two Spark jobs.
    """

    def histograms(df: DataFrame) -> None:
        text_sink(T.format_histogram(T.line_word_histogram(df, column)).select(F.col("histogram").alias("value")), histogram_out)

    def counts(df: DataFrame) -> None:
        text_sink(T.format_counts(T.global_word_counts(df, column)), counts_out)

    fan_out(lines.select(column), [histograms, counts])


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """The lines of every data file of a text folder (partition columns included)."""
    return spark.read.option("lineSep", "\n").text(path)


# --- canned queries over text_lines and documents ---------------------------------------


def unicode_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence of every line, with its 1-based position in the line."""
    lines = table(spark, data_dir, "text_lines").select("source_path", "line_no", "value")
    return T.tokenize_unicode(lines).select(
        "source_path", "line_no", F.col("pos").cast("int").alias("pos"), "word"
    )


def global_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every distinct word over all text lines."""
    return T.global_word_counts(table(spark, data_dir, "text_lines"))


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global word counts over the document corpus (whole texts; null text adds nothing)."""
    return T.global_word_counts(table(spark, data_dir, "documents"), "text")


def word_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per source file.

    Grouping on ``(source_path, word)`` spreads a very large file over many reducers, and the
    partial aggregate collapses its repeats before the shuffle.
    """
    lines = table(spark, data_dir, "text_lines")
    occ = lines.select("source_path", F.explode(T.unicode_words("value")).alias("word"))
    return occ.groupBy("source_path", "word").agg(F.count(F.lit(1)).alias("n"))


def word_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global word counts rendered as ``word: n`` lines."""
    return T.format_counts(global_word_counts(spark, data_dir))


def ascii_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's ASCII-letter tokens, inner empty tokens kept."""
    lines = table(spark, data_dir, "text_lines")
    return T.tokenize_ascii(lines).select("source_path", "line_no", "tokens")


def nonempty_ascii_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-empty ASCII-letter token of every line with its 1-based place in the line's
    token list (empty tokens are counted for the place but not returned).  The outer explode
    keeps the optimizer from inferring a filter that would tokenize every line twice; the
    empty-token filter also drops its NULL rows."""
    lines = table(spark, data_dir, "text_lines")
    tokens = T.tokenize_ascii(lines).select(
        "source_path", "line_no", F.posexplode_outer("tokens").alias("pos", "token")
    )
    return T.drop_empty_tokens(tokens, "token").select(
        "source_path", "line_no", (F.col("pos") + 1).cast("int").alias("pos"), "token"
    )


def line_histogram_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line and distinct token with its count in that line; no shuffle.

    ``inline_outer`` plus a NULL filter drops lines without tokens; a plain ``inline`` would
    make the optimizer add a size filter that evaluates the whole histogram a second time.
    """
    lines = table(spark, data_dir, "text_lines")
    counted = T.line_word_histogram(lines)
    entries = counted.select("source_path", "line_no", F.inline_outer("counts"))
    return entries.where(F.col("token").isNotNull())


def line_word_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's token histogram rendered as ``{a=1, b=2}``."""
    lines = table(spark, data_dir, "text_lines")
    return T.format_histogram(T.line_word_histogram(lines)).select(
        "source_path", "line_no", "histogram"
    )


def text_folder_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every line value to a folder of text shards and return the lines read back."""
    out = fresh_dir(spark, "text-folder")
    text_sink(table(spark, data_dir, "text_lines"), out)
    return read_text_folder(spark, out).select("value")


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-output word-count job and return every line it wrote, tagged by output."""
    out = fresh_dir(spark, "word-count")
    job_word_count(table(spark, data_dir, "text_lines"), out)
    return read_text_folder(spark, out).select("output", "value")


# --- expected-result SQL (DuckDB, tables as views) ------------------------------------------------

GLOBAL_WORD_COUNTS_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, '\\p{L}+')) AS word FROM text_lines)
GROUP BY word
"""

DOCUMENT_WORD_COUNTS_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(text, '\\p{L}+')) AS word FROM documents)
GROUP BY word
"""

WORD_COUNTS_PER_FILE_SQL = """
SELECT source_path, word, count(*) AS n
FROM (SELECT source_path, unnest(regexp_extract_all(value, '\\p{L}+')) AS word FROM text_lines)
GROUP BY source_path, word
"""

WORD_COUNT_LINES_SQL = f"""
SELECT word || ': ' || CAST(n AS VARCHAR) AS value FROM ({GLOBAL_WORD_COUNTS_SQL})
"""

UNICODE_WORD_TOKENS_SQL = """
SELECT source_path, line_no, CAST(pos AS INTEGER) AS pos, word
FROM (
  SELECT source_path, line_no,
         unnest(regexp_extract_all(value, '\\p{L}+')) AS word,
         unnest(range(1, len(regexp_extract_all(value, '\\p{L}+')) + 1)) AS pos
  FROM text_lines)
"""

ASCII_LINE_TOKENS_SQL = """
SELECT source_path, line_no,
  CASE WHEN value = '' THEN ['']
       WHEN regexp_extract(value, '(?s)^(.*[a-zA-Z])', 1) = '' THEN CAST([] AS VARCHAR[])
       ELSE string_split_regex(regexp_extract(value, '(?s)^(.*[a-zA-Z])', 1), '[^a-zA-Z]')
  END AS tokens
FROM text_lines
"""

NONEMPTY_ASCII_TOKENS_SQL = f"""
SELECT source_path, line_no, CAST(pos AS INTEGER) AS pos, token
FROM (SELECT source_path, line_no, unnest(tokens) AS token, unnest(range(1, len(tokens) + 1)) AS pos
      FROM ({ASCII_LINE_TOKENS_SQL}))
WHERE token <> ''
"""

LINE_HISTOGRAM_ENTRIES_SQL = f"""
SELECT source_path, line_no, token, CAST(count(*) AS INTEGER) AS n
FROM (SELECT source_path, line_no, unnest(tokens) AS token FROM ({ASCII_LINE_TOKENS_SQL}))
GROUP BY source_path, line_no, token
"""

LINE_WORD_HISTOGRAMS_SQL = f"""
SELECT l.source_path, l.line_no,
  '{{' || coalesce(string_agg(e.token || '=' || CAST(e.n AS VARCHAR), ', ' ORDER BY e.token), '') || '}}'
    AS histogram
FROM text_lines l
LEFT JOIN ({LINE_HISTOGRAM_ENTRIES_SQL}) e USING (source_path, line_no)
GROUP BY l.source_path, l.line_no
"""

TEXT_FOLDER_WRITE_SQL = "SELECT value FROM text_lines"

WORD_COUNT_JOB_SQL = f"""
SELECT 'histogram' AS output, histogram AS value FROM ({LINE_WORD_HISTOGRAMS_SQL})
UNION ALL
SELECT 'counts' AS output, value FROM ({WORD_COUNT_LINES_SQL})
"""
