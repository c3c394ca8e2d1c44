"""Word-count operators: tokenising, per-line histograms and global counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import ascii_tokens, render_count, render_histogram, unicode_words


def tokenize_unicode(df: DataFrame, column: str = "value", out: str = "word") -> DataFrame:
    """One row per word occurrence of ``column``, with ``pos`` its 1-based place in the line.

    A line without letters gives no row.  Other columns are carried along.
    """
    keep = [c for c in df.columns if c != column]
    return df.select(
        *keep, F.posexplode(unicode_words(column)).alias("pos", out)
    ).withColumn("pos", F.col("pos") + 1)


def words(df: DataFrame, column: str = "value", out: str = "word") -> DataFrame:
    """Just the word occurrences of ``column``; the input of counts and sketches."""
    return df.select(F.explode(unicode_words(column)).alias(out))


def drop_empty_tokens(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is a non-empty string."""
    return df.where(F.col(column) != "")


def count_per_element(df: DataFrame, column: str, out: str = "n") -> DataFrame:
    """Exact count of each distinct value of ``column`` over the whole input.

    Plans as a partial hash aggregate per partition, one shuffle on ``column`` and a final
    aggregate, so a very frequent value costs one row per partition on the wire.
    """
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(out))


def global_word_counts(df: DataFrame, column: str = "value") -> DataFrame:
    """``(word, n)`` for every distinct word of ``column`` over all rows."""
    return count_per_element(words(df, column), "word")


def tokenize_ascii(df: DataFrame, column: str = "value", out: str = "tokens") -> DataFrame:
    """Add the per-line histogram's token list of ``column`` as ``out``."""
    return df.withColumn(out, ascii_tokens(column))


def line_token_counts(df: DataFrame, tokens: str = "tokens", out: str = "counts") -> DataFrame:
    """Add ``out``: the histogram of each row's ``tokens`` as ``array<struct<token, n>>``.

    Counting stays inside each row (no shuffle): the tokens are sorted, the last position of
    every run of equal tokens is kept, and neighbouring positions are subtracted.  Every step
    reads whole arrays, never an outer array from inside a lambda, so a line of thousands of
    tokens costs one sort rather than a quadratic scan.  Entries come sorted by token in
    code-point order, the empty token first.

    Because no lambda reads another column, the optimizer may inline these steps anywhere (a
    pushed-down filter, say) at a constant cost, never a per-element one.
    """
    s, ends = "__sorted", "__ends"
    sorted_df = df.withColumn(s, F.sort_array(F.col(tokens)))
    marked = sorted_df.withColumn(
        ends,
        F.filter(
            F.transform(
                F.zip_with(
                    F.col(s),
                    F.slice(F.col(s), 2, F.size(F.col(s))),
                    lambda a, b: F.struct(a.alias("token"), (~a.eqNullSafe(b)).alias("last")),
                ),
                lambda e, i: F.struct(
                    e["token"].alias("token"), e["last"].alias("last"), (i + 1).alias("end")
                ),
            ),
            lambda e: e["last"],
        ),
    )
    counted = F.filter(
        F.zip_with(
            F.col(ends),
            F.concat(F.array(F.lit(0)), F.transform(F.col(ends), lambda e: e["end"])),
            lambda e, prev: F.struct(
                e["token"].alias("token"), (e["end"] - prev).cast("int").alias("n")
            ),
        ),
        lambda e: e["token"].isNotNull(),
    )
    return marked.withColumn(out, counted).drop(s, ends)


def line_word_histogram(df: DataFrame, column: str = "value", out: str = "counts") -> DataFrame:
    """Add the per-line token histogram of ``column`` as ``array<struct<token, n>>``."""
    t = "__tokens"
    return line_token_counts(tokenize_ascii(df, column, t), t, out).drop(t)


def format_histogram(df: DataFrame, counts: str = "counts", out: str = "histogram") -> DataFrame:
    """Add ``out``: the histogram rendered as ``{a=1, b=2}``."""
    return df.withColumn(out, render_histogram(counts))


def format_counts(df: DataFrame, word: str = "word", n: str = "n", out: str = "value") -> DataFrame:
    """Render ``(word, n)`` rows as ``word: n`` text lines."""
    return df.select(render_count(word, n).alias(out))
