"""Running error counts and incidents over the log stream, as input for alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.logs import SEVERITY_LEVELS, severity_at_least, severity_rank, utc_hour
from sluice.operators.routing import drop_repeats_in_batches
from sluice.plans import table_path
from sluice.session import fresh_dir
from sluice.sinks.streams import await_all, latest_totals, stream_totals
from sluice.sources.streams import parquet_stream

ENTRY = ["insert_id", "timestamp"]
GROUP = ["instance_id", "hour"]
# Errors of one instance that are further apart than this belong to different incidents.
QUIET_SECONDS = 30 * 60


def hourly_error_counts(entries: DataFrame, out: str, checkpoint: str, trigger: str | None = "available") -> StreamingQuery:
    """Keep ``entries`` and ``errors`` (severity ERROR or higher) per instance and UTC hour of the event.

    Rows equal in insert_id and timestamp are one entry, however far apart they arrive, and an entry
    counts in its own hour, however late it comes: the micro-batch that brings it writes that hour's new
    totals.  No watermark drops anything, so the state holds the key of every entry; a RocksDB state store keeps
    it off the heap.  Copies that arrive together are collapsed before the shuffle.  Read the counts
    with :func:`current_error_counts`.
    """
    narrow = entries.select(
        *ENTRY, F.col("resource.instance_id").alias("instance_id"), F.coalesce(severity_at_least("ERROR"), F.lit(False)).alias("is_error")
    )
    single = drop_repeats_in_batches(narrow, ENTRY).dropDuplicates(ENTRY)
    counts = single.groupBy("instance_id", utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("entries"), F.count_if("is_error").alias("errors")
    )
    return stream_totals(counts, out, checkpoint, trigger)


def current_error_counts(spark: SparkSession, out: str) -> DataFrame:
    """``(instance_id, hour, entries, errors)`` as of the last finished micro-batch."""
    return latest_totals(spark.read.parquet(out), GROUP)


def error_slots(entries: DataFrame, out: str, checkpoint: str, quiet: int = QUIET_SECONDS, trigger: str | None = "available") -> StreamingQuery:
    """Keep what :func:`current_incidents` needs: errors per instance and time slot of ``quiet`` seconds.

    The errors of one slot are never further apart than ``quiet``, so they belong together, and a slot's first and
    last error, number and severity say all about it.  A late error changes its slot only; an instance with
    very many errors is aggregated before the shuffle.  Rows equal in insert_id and timestamp count once.
    """
    errors = entries.where(severity_at_least("ERROR")).select(*ENTRY, F.col("resource.instance_id").alias("instance_id"), severity_rank("severity").alias("rank"))
    single = drop_repeats_in_batches(errors, ENTRY).dropDuplicates(ENTRY)
    micros = F.unix_micros("timestamp")
    slot = (micros - F.pmod(micros, F.lit(quiet * 1_000_000))).alias("slot")
    slots = single.groupBy("instance_id", slot).agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), F.count(F.lit(1)).alias("errors"), F.max("rank").alias("rank")
    )
    return stream_totals(slots, out, checkpoint, trigger)


def current_incidents(spark: SparkSession, out: str, quiet: int = QUIET_SECONDS) -> DataFrame:
    """``(instance_id, started, ended, errors, severity)`` per incident, as of the last finished micro-batch.

    An error at most ``quiet`` seconds after the one before it belongs to the same incident.  Incidents are put
    together from their slots when they are read, so late errors extend or join those read before.
    """
    slots = latest_totals(spark.read.parquet(out), ["instance_id", "slot"])
    in_order = Window.partitionBy("instance_id").orderBy("slot")
    gap = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(in_order))
    numbered = slots.withColumn("first", F.coalesce((gap > quiet * 1_000_000).cast("int"), F.lit(1)))
    numbered = numbered.withColumn("incident", F.sum("first").over(in_order))
    incidents = numbered.groupBy("instance_id", "incident").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("errors").alias("errors"), F.max("rank").alias("rank")
    )
    severity = F.element_at(F.array(*map(F.lit, SEVERITY_LEVELS)), F.col("rank").cast("int"))
    return incidents.select("instance_id", "started", "ended", "errors", severity.alias("severity"))


def log_error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all log entries and return the incidents once all have arrived."""
    out = fresh_dir(spark, "error-slots")
    await_all([error_slots(parquet_stream(spark, table_path(data_dir, "log_entries")), out, fresh_dir(spark, "incidents-checkpoint"))])
    return current_incidents(spark, out)


def log_error_rate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all log entries and return the counts once all have arrived."""
    out = fresh_dir(spark, "error-counts")
    await_all([hourly_error_counts(parquet_stream(spark, table_path(data_dir, "log_entries")), out, fresh_dir(spark, "monitor-checkpoint"))])
    return current_error_counts(spark, out)


# --- expected-result SQL (DuckDB) -----------------------------------------------------------------

HOURLY_ERROR_COUNTS_SQL = """
SELECT resource.instance_id AS instance_id, date_trunc('hour', timestamp) AS hour, count(*) AS entries,
       count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY')) AS errors
FROM (SELECT DISTINCT ON (insert_id, timestamp) * FROM log_entries)
GROUP BY ALL
"""

ERROR_INCIDENTS_SQL = """
WITH errors AS (
  SELECT DISTINCT insert_id, timestamp, resource.instance_id AS instance_id,
         list_position(['ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY'], severity) AS rank
  FROM log_entries WHERE severity IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY')),
marked AS (
  SELECT *, coalesce(timestamp - lag(timestamp) OVER w > INTERVAL 30 MINUTE, true) AS first
  FROM errors WINDOW w AS (PARTITION BY instance_id ORDER BY timestamp)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE first) OVER (PARTITION BY instance_id ORDER BY timestamp) AS incident FROM marked)
SELECT instance_id, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS errors,
       ['ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY'][max(rank)] AS severity
FROM numbered GROUP BY instance_id, incident
"""
