"""Text sources: one row per line, or one row per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.paths import decoded_file_path


def text_scan(
    spark: SparkSession,
    paths: str | Sequence[str],
    glob: str | None = None,
    recursive: bool = False,
) -> DataFrame:
    """``(path, value)``: one row per line of every file, terminators removed.

    Lines end at LF and a CR before it is removed, so LF and CR LF files read alike; empty and
    blank lines are rows and no row follows the final terminator.  Files are split across tasks
    and compressed files are decompressed by extension (``.gz``, ``.bz2``...).  Invalid UTF-8 is
    passed through as read; use ``make_valid_utf8`` where it matters.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = reader.text(paths)
    return df.select(
        decoded_file_path().alias("path"),
        F.regexp_replace(F.col("value"), r"\r\z", "").alias("value"),
    )


def compressed_scan(
    spark: SparkSession,
    paths: str | Sequence[str],
    glob: str | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read gzip (or other Hadoop-codec) text files as lines, choosing the codec by extension.

    A damaged archive fails the scan; the file routing reports such files beforehand.
    """
    df = text_scan(spark, paths, glob, recursive)
    return df.withColumn("value", F.make_valid_utf8("value"))
