"""Weather CSV load: lines into the typed weather table, failures into dead letters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas
from sluice.operators.records import WEATHER_HEADER, csv_to_rows, drop_header, enforce_schema, is_header
from sluice.operators.routing import error_records, fan_out, route_rows
from sluice.plans import CANNED_RUN_AT, table
from sluice.session import fresh_dir, run_time
from sluice.sinks.tables import TableNotEmptyError, dead_letter_sink, read_table, table_append, table_exists, table_write_empty

WEATHER_COLUMNS = [f.name for f in schemas.WEATHER.fields]

# Outcome of a line that is a header rather than data.
HEADER = "HEADER"
# Outcome of a line that converts cleanly.
ACCEPTED = "ACCEPTED"


def split_fields(lines: DataFrame) -> DataFrame:
    """Header lines dropped; the rest split into City, Temp, Month, Date strings and ``error``."""
    return csv_to_rows(drop_header(lines), WEATHER_COLUMNS)


def classify(lines: DataFrame, on_error: str = "route") -> DataFrame:
    """Header lines dropped; every other line typed to the weather schema with an ``error``."""
    return enforce_schema(split_fields(lines), schemas.WEATHER, on_error=on_error)


def outcomes(lines: DataFrame) -> DataFrame:
    """Every line with ``outcome``: HEADER, ACCEPTED or its error code, in one narrow pass."""
    typed = enforce_schema(csv_to_rows(lines, WEATHER_COLUMNS), schemas.WEATHER)
    return typed.withColumn(
        "outcome",
        F.when(is_header(), F.lit(HEADER)).otherwise(F.coalesce(F.col("error"), F.lit(ACCEPTED))),
    )


def job_csv_load(
    lines: DataFrame,
    target: str,
    error_table: str | None = None,
    at: datetime | None = None,
    work_dir: str | None = None,
) -> None:
    """Load weather CSV lines (a ``value`` column) into ``target``, appending.

    The target is created with the weather schema if missing.  With ``error_table``, failed
    lines are appended there as dead-letter rows stamped with the run time ``at``; without it,
    any failed line fails the job before anything is committed.  The classified lines feed both
    writes from one computation: cached by default, or written once to ``work_dir`` (a new
    folder in shared storage) for inputs larger than the cluster can cache.
    """
    if error_table is None:
        table_append(classify(lines, on_error="fail"), target, schemas.WEATHER)
        return
    at = run_time(at)
    typed = classify(lines)

    def load_ok(df: DataFrame) -> None:
        table_append(route_rows(df)[0], target, schemas.WEATHER)

    def load_failed(df: DataFrame) -> None:
        dead_letter_sink(error_records(route_rows(df)[1], ["value"], at), error_table)

    fan_out(typed, [load_ok, load_failed], work_dir=work_dir)


def rows_not_in(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """The weather ``rows`` that equal no row of ``existing``; NULL equals NULL, and repeats stay.

    Only the dates that occur in ``rows`` are read from ``existing``.
    """
    day = F.col("Date")
    first, last, undated = rows.agg(F.min(day), F.max(day), F.count_if(day.isNull())).first()
    dated = day.between(F.lit(first), F.lit(last)) if first else F.lit(False)
    known = existing.where(dated | day.isNull() if undated else dated)
    known = known.select([F.col(c).alias(f"known_{c}") for c in WEATHER_COLUMNS]).distinct()
    return rows.join(known, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in WEATHER_COLUMNS], "left_anti")


def job_csv_rerun_load(lines: DataFrame, target: str, error_table: str, at: datetime | None = None) -> DataFrame:
    """Load weather CSV lines, skipping rows that ``target`` holds already; return the appended rows.

    A line counts as loaded if an equal row was in the table before, so a second load of the same lines adds no
    rows; lines that repeat within the input are all appended.  Failed lines become dead letters of each run.
    The new rows are stored before they are appended, since appending changes what counts as new.
    """
    spark, at = lines.sparkSession, run_time(at)
    appended = fresh_dir(spark, "new-weather-rows")

    def load_new(df: DataFrame) -> None:
        rows = route_rows(df)[0].select(WEATHER_COLUMNS)
        if table_exists(spark, target):
            rows = rows_not_in(rows, read_table(spark, target))
        rows.write.parquet(appended)
        table_append(spark.read.schema(schemas.WEATHER).parquet(appended), target, schemas.WEATHER)

    def load_failed(df: DataFrame) -> None:
        dead_letter_sink(error_records(route_rows(df)[1], ["value"], at), error_table)

    fan_out(classify(lines), [load_new, load_failed])
    return spark.read.schema(schemas.WEATHER).parquet(appended)


# --- canned queries over weather_csv_lines ---------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "weather_csv_lines").select("source_path", "line_no", "value")


def csv_header_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with header lines removed, wherever in a file they occur."""
    return drop_header(_lines(spark, data_dir), WEATHER_HEADER)


def csv_field_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines split into named string fields, too-long lines flagged."""
    return split_fields(_lines(spark, data_dir)).select(
        "source_path", "line_no", *WEATHER_COLUMNS, "error"
    )


def weather_schema_enforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines typed to the weather schema, with an error code per failing line."""
    return classify(_lines(spark, data_dir)).select("source_path", "line_no", *WEATHER_COLUMNS, "error")


def weather_error_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failed line as a dead-letter row stamped with the canned run time."""
    failed = route_rows(classify(_lines(spark, data_dir)))[1]
    return error_records(failed, ["value"], CANNED_RUN_AT)


def weather_error_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines per outcome."""
    return outcomes(_lines(spark, data_dir)).groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))


def weather_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: all lines, headers, accepted rows and failures by code."""
    o = F.col("outcome")
    return outcomes(_lines(spark, data_dir)).groupBy("source_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(o == HEADER).alias("headers"),
        F.count_if(o == ACCEPTED).alias("accepted"),
        F.count_if(o == "TOO_MANY_FIELDS").alias("too_many_fields"),
        F.count_if(o == "MISSING_REQUIRED").alias("missing_required"),
        F.count_if(o == "BAD_VALUE").alias("bad_value"),
    )


def weather_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all lines into a new target table with a dead-letter table; return the target."""
    target = fresh_dir(spark, "weather-table")
    errors = fresh_dir(spark, "weather-dead-letters")
    job_csv_load(_lines(spark, data_dir), target, errors, CANNED_RUN_AT)
    return read_table(spark, target, schemas.WEATHER)


def empty_table_write_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try the guarded write on a copy of the filled weather table, which must refuse it and stay as it
    was, then write the accepted rows into a new table and return that."""
    accepted = route_rows(classify(_lines(spark, data_dir)))[0]
    filled = fresh_dir(spark, "weather-filled")
    table_append(table(spark, data_dir, "weather_loaded"), filled, schemas.WEATHER)
    before = read_table(spark, filled, schemas.WEATHER).count()
    try:
        table_write_empty(accepted, filled, schemas.WEATHER)
    except TableNotEmptyError:
        pass
    else:
        raise AssertionError("the guard let a write into a filled table pass")
    if read_table(spark, filled, schemas.WEATHER).count() != before:
        raise AssertionError("a refused write changed the table")
    target = fresh_dir(spark, "weather-guarded")
    table_write_empty(accepted, target, schemas.WEATHER)
    return read_table(spark, target, schemas.WEATHER)


# --- expected-result SQL (DuckDB) -----------------------------------------------------------------

_FIELDS_SQL = """
  SELECT source_path, line_no, value, len(parts) AS n,
         CASE WHEN len(parts) <= 4 THEN parts[1] END AS City,
         CASE WHEN len(parts) <= 4 THEN parts[2] END AS Temp,
         CASE WHEN len(parts) <= 4 THEN parts[3] END AS Month,
         CASE WHEN len(parts) <= 4 THEN parts[4] END AS Date
  FROM (SELECT *, CASE WHEN regexp_replace(value, ',+$', '') = '' THEN CAST([] AS VARCHAR[])
                       ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS parts
        FROM weather_csv_lines)
"""

_TYPED_SQL = f"""
  SELECT *,
    CASE WHEN n > 4 THEN 'TOO_MANY_FIELDS'
         WHEN City IS NULL OR Temp IS NULL OR Temp = '' THEN 'MISSING_REQUIRED'
         WHEN temp_v IS NULL OR (Date IS NOT NULL AND Date <> '' AND date_v IS NULL) THEN 'BAD_VALUE'
    END AS error
  FROM (SELECT *,
          CASE WHEN regexp_matches(Temp, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(Temp) AS BIGINT) END AS temp_v,
          CASE WHEN regexp_matches(Date, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
               THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) END AS date_v
        FROM ({_FIELDS_SQL}))
"""

_HEADER_TEST = "coalesce(contains(value, 'City,Temp,Month,Date'), false)"

CSV_HEADER_DROP_SQL = f"""
SELECT source_path, line_no, value FROM weather_csv_lines WHERE NOT {_HEADER_TEST}
"""

CSV_FIELD_SPLIT_SQL = f"""
SELECT source_path, line_no, City, Temp, Month, Date,
       CASE WHEN n > 4 THEN 'TOO_MANY_FIELDS' END AS error
FROM ({_FIELDS_SQL}) WHERE NOT {_HEADER_TEST}
"""

WEATHER_SCHEMA_ENFORCE_SQL = f"""
SELECT source_path, line_no,
       CASE WHEN error IS NULL THEN City END AS City,
       CASE WHEN error IS NULL THEN temp_v END AS Temp,
       CASE WHEN error IS NULL THEN Month END AS Month,
       CASE WHEN error IS NULL THEN date_v END AS Date,
       error
FROM ({_TYPED_SQL}) WHERE NOT {_HEADER_TEST}
"""

WEATHER_ERROR_RECORDS_SQL = f"""
SELECT error AS exception_type, json_object('value', value) AS element,
       TIMESTAMPTZ '2024-07-01 00:00:00+00' AS ingestion_timestamp
FROM ({_TYPED_SQL}) WHERE NOT {_HEADER_TEST} AND error IS NOT NULL
"""

_OUTCOMES_SQL = f"""
SELECT source_path, CASE WHEN {_HEADER_TEST} THEN 'HEADER' ELSE coalesce(error, 'ACCEPTED') END AS outcome
FROM ({_TYPED_SQL})
"""

WEATHER_ERROR_CODE_COUNTS_SQL = f"""
SELECT outcome, count(*) AS lines FROM ({_OUTCOMES_SQL}) GROUP BY outcome
"""

WEATHER_LOAD_RECONCILIATION_SQL = f"""
SELECT source_path, count(*) AS lines,
       count(*) FILTER (WHERE outcome = 'HEADER') AS headers,
       count(*) FILTER (WHERE outcome = 'ACCEPTED') AS accepted,
       count(*) FILTER (WHERE outcome = 'TOO_MANY_FIELDS') AS too_many_fields,
       count(*) FILTER (WHERE outcome = 'MISSING_REQUIRED') AS missing_required,
       count(*) FILTER (WHERE outcome = 'BAD_VALUE') AS bad_value
FROM ({_OUTCOMES_SQL}) GROUP BY source_path
"""

WEATHER_ACCEPTED_SQL = f"""
SELECT City, temp_v AS Temp, Month, date_v AS Date
FROM ({_TYPED_SQL}) WHERE NOT {_HEADER_TEST} AND error IS NULL
"""

WEATHER_TABLE_APPEND_SQL = f"""
SELECT City, Temp, Month, Date FROM weather_loaded
UNION ALL
{WEATHER_ACCEPTED_SQL}
"""

WEATHER_NEW_ROWS_SQL = f"""
SELECT * FROM ({WEATHER_ACCEPTED_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM weather_loaded w
                  WHERE w.City = a.City AND w.Temp = a.Temp
                    AND w.Month IS NOT DISTINCT FROM a.Month AND w.Date IS NOT DISTINCT FROM a.Date)
"""
