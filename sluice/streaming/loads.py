"""Continuous loads of message and CSV streams into typed tables, with dead letters.

Each load is one checkpointed query: a micro-batch is read and parsed once, and its accepted rows
and its failures are each appended once, to tables that batch loads may share.  Error rows of a
micro-batch carry that batch's processing time unless a fixed run time is given.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice import schemas
from sluice.operators.routing import drop_repeats_in_batches, error_records, route_rows
from sluice.plans.employees import parse_messages
from sluice.plans.weather import classify
from sluice.plans import CANNED_RUN_AT, table_path
from sluice.session import fresh_dir
from sluice.sinks.parts import PartTable
from sluice.sinks.streams import append_once, await_all, stream_fan_out, stream_name, stream_table_append
from sluice.sinks.tables import conform, read_table
from sluice.sources.streams import parquet_stream


def stream_load(
    typed: DataFrame,
    schema,
    target: str,
    checkpoint: str,
    error_table: str | None,
    at: datetime | None,
    trigger: str | None,
) -> list[StreamingQuery]:
    """Append typed rows to ``target`` and, with ``error_table``, those with an ``error`` to that."""
    if error_table is None:
        return [stream_table_append(route_rows(typed)[0], target, schema, checkpoint, trigger)]
    name, session = stream_name(checkpoint), typed.sparkSession

    def rows(batch: DataFrame, batch_id: int) -> None:
        append_once(conform(route_rows(batch)[0], schema), target, f"{name}-{batch_id}", session=session)

    def errors(batch: DataFrame, batch_id: int) -> None:
        failed = error_records(route_rows(batch)[1], ["value"], at)
        append_once(conform(failed, schemas.ERROR), error_table, f"{name}-{batch_id}-errors", session=session)

    return [stream_fan_out(typed, [rows, errors], checkpoint, trigger)]


def job_json_stream_load(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    error_table: str | None = None,
    at: datetime | None = None,
    trigger: str | None = "available",
) -> list[StreamingQuery]:
    """Continuously load JSON employee messages (``value``) into ``target``.

    Without ``error_table`` the first failing message stops the stream with an error.
    """
    typed = parse_messages(stream, on_error="route" if error_table else "fail")
    return stream_load(typed, schemas.EMPLOYEE, target, checkpoint, error_table, at, trigger)


def job_csv_stream_load(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    error_table: str | None = None,
    at: datetime | None = None,
    trigger: str | None = "available",
) -> list[StreamingQuery]:
    """Continuously load weather CSV lines (``value``) into ``target``.

    A header line is recognised wherever it arrives, because every line is tested on its own.  The tables
    are folders or catalog names and may hold rows of batch loads, which can go on appending.
    """
    typed = classify(stream, on_error="route" if error_table else "fail")
    return stream_load(typed, schemas.WEATHER, target, checkpoint, error_table, at, trigger)


def job_message_dedup(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    key: str = "message_id",
    trigger: str | None = "available",
) -> StreamingQuery:
    """Load each accepted message once, whatever the broker redelivers.

    Messages are parsed and filtered first, which narrows them to their typed fields; copies are
    identical, so it does not matter which one stays.  ``dropDuplicates`` keeps every seen ``key`` in
    the checkpointed state store, shuffled by key, so a redelivery is dropped however late it comes and
    a restart loads nothing twice.  Copies that arrive together are collapsed inside each task, so a
    message redelivered in bulk does not pile onto the one reducer that owns its key.  The state grows
    with the number of distinct keys; a RocksDB state store keeps it off the heap.
    """
    accepted = route_rows(parse_messages(stream))[0].select(key, "publish_time", "Name", "Age")
    deduped = drop_repeats_in_batches(accepted, key).dropDuplicates([key])
    return stream_table_append(deduped, target, None, checkpoint, trigger)


def employee_table(spark: SparkSession, folder: str) -> PartTable:
    """The table that :func:`job_employee_upsert` keeps: the newest message of every ``Name``."""

    def newest(rows: DataFrame) -> DataFrame:
        last = rows.groupBy("Name").agg(F.max(F.struct("publish_time", "message_id", "Age")).alias("last"))
        return last.select("Name", "last.Age", "last.publish_time", "last.message_id")

    return PartTable(spark, folder, schemas.EMPLOYEE_STATE, F.lit("all"), newest)


def job_employee_upsert(
    stream: DataFrame, target: str, checkpoint: str, error_table: str, at: datetime | None = None, trigger: str | None = "available"
) -> StreamingQuery:
    """Keep one row per employee, from the accepted message that was published last.

    Of messages published at once the one with the last ``message_id`` counts.  The order of arrival does not
    matter, so late and repeated messages undo nothing.  A micro-batch adds one row per name that it holds, and
    the table is folded now and then, so a batch costs its own size and not that of the table.  Read the
    rows with ``employee_table(spark, target).read()``.
    """
    name, session = stream_name(checkpoint), stream.sparkSession

    def rows(batch: DataFrame, batch_id: int) -> None:
        table = employee_table(batch.sparkSession, target)
        table.add(table.fold(route_rows(batch)[0]), (name, batch_id))

    def errors(batch: DataFrame, batch_id: int) -> None:
        failed = error_records(route_rows(batch)[1], ["value"], at)
        append_once(conform(failed, schemas.ERROR), error_table, f"{name}-{batch_id}-errors", session=session)

    return stream_fan_out(parse_messages(stream), [rows, errors], checkpoint, trigger)


# --- canned queries: the tables streamed from their Parquet files ------------------------------


def message_stream_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the employee topic as a stream into a file table and return what arrived."""
    out, cp = fresh_dir(spark, "messages"), fresh_dir(spark, "messages-checkpoint")
    stream = parquet_stream(spark, table_path(data_dir, "employee_messages"))
    await_all([stream_table_append(stream.select("message_id", "publish_time", "value"), out, None, cp)])
    return read_table(spark, out)


def employee_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the employee topic into a new table with dead letters; return the table."""
    target, errors = fresh_dir(spark, "employee-stream"), fresh_dir(spark, "employee-stream-dead")
    stream = parquet_stream(spark, table_path(data_dir, "employee_messages"))
    await_all(job_json_stream_load(stream, target, fresh_dir(spark, "employee-cp"), errors, CANNED_RUN_AT))
    return read_table(spark, target, schemas.EMPLOYEE)


def employee_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the employee topic, dropping redeliveries by message id; return the table."""
    target = fresh_dir(spark, "employee-dedup")
    stream = parquet_stream(spark, table_path(data_dir, "employee_messages"))
    await_all([job_message_dedup(stream, target, fresh_dir(spark, "employee-dedup-cp"))])
    return read_table(spark, target)


def weather_csv_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weather lines into a new table with dead letters; return the table."""
    target, errors = fresh_dir(spark, "weather-stream"), fresh_dir(spark, "weather-stream-dead")
    stream = parquet_stream(spark, table_path(data_dir, "weather_csv_lines"))
    await_all(job_csv_stream_load(stream, target, fresh_dir(spark, "weather-cp"), errors, CANNED_RUN_AT))
    return read_table(spark, target, schemas.WEATHER)


def employee_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the employee topic into a table of current employees; return the table."""
    target = fresh_dir(spark, "employees")
    stream = parquet_stream(spark, table_path(data_dir, "employee_messages"))
    await_all([job_employee_upsert(stream, target, fresh_dir(spark, "upsert-cp"), fresh_dir(spark, "upsert-dead"), CANNED_RUN_AT)])
    return employee_table(spark, target).read().select("Name", "Age", "publish_time")
