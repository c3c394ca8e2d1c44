"""Word count over a stream of text lines: rendered histograms per line, running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators import text as T
from sluice.plans import table_path
from sluice.session import fresh_dir
from sluice.sinks.files import filesystem_for, is_committed
from sluice.sinks.streams import await_all, latest_totals, stream_table_append, stream_totals
from sluice.sinks.tables import read_table
from sluice.sources.streams import parquet_stream


def stream_line_histograms(
    lines: DataFrame, out: str, checkpoint: str, keys: list[str], trigger: str | None = "available"
) -> StreamingQuery:
    """Append each arriving line's rendered histogram (with its ``keys``) to ``out``.

    Stateless: each row depends on its own line only, and the file sink's commit log makes a
    restart emit no line twice.
    """
    rendered = T.format_histogram(T.line_word_histogram(lines)).select(*keys, "histogram")
    return stream_table_append(rendered, out, None, checkpoint, trigger)


def running_word_counts(
    lines: DataFrame, out: str, checkpoint: str, trigger: str | None = "available"
) -> StreamingQuery:
    """Keep global word counts over arriving lines.

    The counts live in the checkpointed state store (shuffled by word); each micro-batch writes the
    words it changed, with their new totals (:func:`sluice.sinks.streams.stream_totals`).
    :func:`current_word_counts` reads the latest total per word.
    """
    return stream_totals(T.global_word_counts(lines), out, checkpoint, trigger)


def _latest_snapshot(snapshots: str | None) -> int | None:
    """The highest batch folded into a committed snapshot ``snapshots/upto=<batch>``."""
    if snapshots is None:
        return None
    from pyarrow import fs

    filesystem, root = filesystem_for(snapshots)
    infos = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
    done = [
        int(i.base_name.split("=", 1)[1])
        for i in infos
        if i.type == fs.FileType.Directory
        and i.base_name.startswith("upto=")
        and is_committed(f"{snapshots.rstrip('/')}/{i.base_name}")
    ]
    return max(done) if done else None


def _fold(spark: SparkSession, out: str, snapshots: str | None, last_batch: int | None = None) -> DataFrame:
    """Latest count per word from the newest snapshot plus the update folders after it."""
    updates = spark.read.parquet(out)
    if last_batch is not None:
        updates = updates.where(F.col("batch") <= last_batch)
    upto = _latest_snapshot(snapshots)
    if upto is not None:
        base = spark.read.parquet(f"{snapshots.rstrip('/')}/upto={upto}")
        updates = base.select("word", "n", F.lit(upto).alias("batch")).unionByName(
            updates.where(F.col("batch") > upto).select("word", "n", "batch")
        )
    return latest_totals(updates, ["word"])


def current_word_counts(spark: SparkSession, out: str, snapshots: str | None = None) -> DataFrame:
    """The latest count of every word written by :func:`running_word_counts`.

    With ``snapshots`` (see :func:`compact_word_counts`) only the newest snapshot and the
    update folders after it are read: the filter on the ``batch`` partition column prunes the
    older folders before any file is opened.
    """
    return _fold(spark, out, snapshots)


def compact_word_counts(spark: SparkSession, out: str, snapshots: str) -> int | None:
    """Fold the committed update folders into a new snapshot ``snapshots/upto=<batch>``.

    Earlier snapshots and update folders stay in place; readers skip them.  Returns the batch
    the new snapshot reaches, or None when nothing is newer than the last snapshot.
    """
    newest = spark.read.parquet(out).agg(F.max("batch")).first()[0]
    if newest is None or newest == _latest_snapshot(snapshots):
        return None
    _fold(spark, out, snapshots, newest).write.parquet(f"{snapshots.rstrip('/')}/upto={newest}")
    return newest


def job_streaming_word_count(
    lines: DataFrame,
    histogram_out: str,
    counts_out: str,
    checkpoint_root: str,
    keys: list[str] | None = None,
    trigger: str | None = "available",
) -> list[StreamingQuery]:
    """Both word-count outputs over a stream of lines: rendered histograms appended per line,
    and running global counts.  Each output is its own checkpointed query."""
    root = checkpoint_root.rstrip("/")
    return [
        stream_line_histograms(lines, histogram_out, f"{root}/histograms", keys or [], trigger),
        running_word_counts(lines, counts_out, f"{root}/counts", trigger),
    ]


# --- canned queries: text_lines streamed from its Parquet file --------------------------------


def streaming_line_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the text lines and return the rendered histogram appended for each."""
    out = fresh_dir(spark, "histogram-stream")
    lines = parquet_stream(spark, table_path(data_dir, "text_lines"))
    await_all([stream_line_histograms(lines, out, fresh_dir(spark, "hist-cp"), ["source_path", "line_no"])])
    return read_table(spark, out)


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the text lines and return the running word counts once all have arrived."""
    out = fresh_dir(spark, "count-stream")
    lines = parquet_stream(spark, table_path(data_dir, "text_lines"))
    await_all([running_word_counts(lines, out, fresh_dir(spark, "count-cp"))])
    return current_word_counts(spark, out)
