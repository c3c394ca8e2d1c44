"""An archive of log entries by day of the event, each entry once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice import schemas
from sluice.plans import table_path
from sluice.session import fresh_dir
from sluice.sinks.parts import PartTable
from sluice.sinks.streams import await_all, start_stream, stream_name
from sluice.sources.streams import parquet_stream

ENTRY = ["insert_id", "timestamp"]


def day_archive(spark: SparkSession, folder: str) -> PartTable:
    """The archive that :func:`archive_by_day` fills; ``read(["2024-05-01"])`` opens the files of that day only."""
    return PartTable(spark, folder, schemas.DAILY_LOG_ENTRY, F.col("day"))


def archive_by_day(entries: DataFrame, folder: str, checkpoint: str, trigger: str | None = "available") -> StreamingQuery:
    """Add a stream of log entries to the archive in ``folder``, by UTC date of their ``timestamp``.

    Rows equal in insert_id and timestamp are one entry, whenever they arrive, so archiving entries again adds
    nothing, also under another checkpoint.  A batch reads the keys of the days that it has entries for and
    writes to those that get new ones; however many batches arrive, a day is a few folders.
    """
    name = stream_name(checkpoint)

    def add(batch: DataFrame, batch_id: int) -> None:
        archive = day_archive(batch.sparkSession, folder)
        day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int"))
        batch = batch.withColumn("day", day)
        days = [str(r.day) for r in batch.select("day").distinct().collect()]
        known = archive.read(days).select(ENTRY)
        archive.add(batch.dropDuplicates(ENTRY).join(known.hint("merge"), ENTRY, "left_anti"), (name, batch_id))

    return start_stream(entries.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), trigger).start()


def log_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all log entries into a new archive and return it."""
    folder = fresh_dir(spark, "log-archive")
    await_all([archive_by_day(parquet_stream(spark, table_path(data_dir, "log_entries")), folder, fresh_dir(spark, "archive-checkpoint"))])
    return day_archive(spark, folder).read()


# --- expected-result SQL (DuckDB) -----------------------------------------------------------------

DAILY_ARCHIVE_SQL = """
SELECT DISTINCT ON (insert_id, timestamp) *, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day FROM log_entries
"""
