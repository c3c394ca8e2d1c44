"""Employee messages: JSON bodies into the typed Name/Age table, in batch."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sluice import schemas
from sluice.operators.records import json_to_rows
from sluice.operators.routing import error_records, fan_out, route_rows
from sluice.plans import CANNED_RUN_AT, table
from sluice.session import fresh_dir, run_time
from sluice.sinks.tables import dead_letter_sink, read_table, table_append

# JSON keys of the employee fields (the message model exposes name and age).
EMPLOYEE_KEYS = {"Name": "name", "Age": "age"}


def parse_messages(messages: DataFrame, on_error: str = "route") -> DataFrame:
    """Each message body (``value``) parsed into Name and Age with an ``error`` code."""
    return json_to_rows(messages, schemas.EMPLOYEE, EMPLOYEE_KEYS, on_error=on_error)


def job_json_load(
    messages: DataFrame,
    target: str,
    error_table: str | None = None,
    at: datetime | None = None,
    work_dir: str | None = None,
) -> None:
    """Load message bodies into ``target`` (created if missing), failures to ``error_table``.

    Without an error table any failing message fails the job before anything is committed.
    Redeliveries are not merged here; see the streaming dedup load for that.  ``work_dir``
    works as in :func:`sluice.plans.weather.job_csv_load`.
    """
    if error_table is None:
        table_append(parse_messages(messages, on_error="fail"), target, schemas.EMPLOYEE)
        return
    at = run_time(at)
    parsed = parse_messages(messages)

    def load_ok(df: DataFrame) -> None:
        table_append(route_rows(df)[0], target, schemas.EMPLOYEE)

    def load_failed(df: DataFrame) -> None:
        dead_letter_sink(error_records(route_rows(df)[1], ["value"], at), error_table)

    fan_out(parsed, [load_ok, load_failed], work_dir=work_dir)


# --- canned queries over employee_messages ---------------------------------------------------


def employee_json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered message parsed, with its error code."""
    parsed = parse_messages(table(spark, data_dir, "employee_messages"))
    return parsed.select("message_id", "publish_time", "Name", "Age", "error")


def employee_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failed message as a dead-letter row with the original body."""
    failed = route_rows(parse_messages(table(spark, data_dir, "employee_messages")))[1]
    return error_records(failed, ["value"], CANNED_RUN_AT)


def employee_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new employee table from all retained messages; return the table."""
    target = fresh_dir(spark, "employee-table")
    errors = fresh_dir(spark, "employee-dead-letters")
    job_json_load(table(spark, data_dir, "employee_messages"), target, errors, CANNED_RUN_AT)
    return read_table(spark, target, schemas.EMPLOYEE)
