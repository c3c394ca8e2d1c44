"""Ingestion health reports: failures by load and code, log lateness and duplicates, weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import unicode_words
from sluice.operators.logs import severity_at_least, severity_rank
from sluice.plans import table
from sluice.plans.employees import parse_messages
from sluice.plans.weather import outcomes

# A log entry counts as late when the log service received it this many seconds after the event.
LATE_AFTER_SECONDS = 3600


def load_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed input rows per load and error code, as the dead-letter tables will receive them.

    Both classifications are narrow; the two tiny aggregates are unioned.
    """
    weather = (
        outcomes(table(spark, data_dir, "weather_csv_lines"))
        .where(~F.col("outcome").isin("HEADER", "ACCEPTED"))
        .groupBy(F.col("outcome").alias("error"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("weather_csv").alias("load"), "error", "rows")
    )
    messages = (
        parse_messages(table(spark, data_dir, "employee_messages"))
        .where(F.col("error").isNotNull())
        .groupBy("error")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("employee_messages").alias("load"), "error", "rows")
    )
    return weather.unionByName(messages)


def log_delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resource type: entries, late entries (received over an hour after the event), and
    the largest delay in seconds.  A partial aggregate per task keeps a dominant type cheap."""
    entries = table(spark, data_dir, "log_entries").select(
        F.col("resource.type").alias("resource_type"),
        (F.unix_micros("receive_timestamp") - F.unix_micros("timestamp")).alias("delay_us"),
    )
    return entries.groupBy("resource_type").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("delay_us") > LATE_AFTER_SECONDS * 1_000_000).alias("late"),
        (F.max("delay_us") / F.lit(1_000_000.0)).alias("max_delay_seconds"),
    )


def error_groups(entries: DataFrame) -> DataFrame:
    """``(pattern, entries, instances, first_seen, last_seen)`` per error message, numbers aside.

    ``pattern`` is the payload with every run of the digits 0-9 replaced by ``#``.  Only entries of severity ERROR or
    higher with a payload count; rows equal in insert_id and timestamp count once.  Patterns are first counted
    per instance, so one that very many entries have is spread over many tasks.
    """
    errors = entries.where(severity_at_least("ERROR") & F.col("payload").isNotNull()).dropDuplicates(["insert_id", "timestamp"])
    pattern = F.regexp_replace("payload", "[0-9]+", "#")
    per_instance = errors.groupBy(pattern.alias("pattern"), F.col("resource.instance_id").alias("instance")).agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    return per_instance.groupBy("pattern").agg(
        F.sum("n").alias("entries"), F.count("instance").alias("instances"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )


def log_error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of error messages over all log entries."""
    return error_groups(table(spark, data_dir, "log_entries"))


def duplicate_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log entries written more than once (same insert_id and timestamp) with their copy count."""
    entries = table(spark, data_dir, "log_entries").select("insert_id", "timestamp")
    counted = entries.groupBy("insert_id", "timestamp").agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def weather_monthly_city_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and calendar month of the reading date: readings, min, max and mean Temp over
    the typed weather table.  Rows without a date are left out."""
    loaded = table(spark, data_dir, "weather_loaded").where(F.col("Date").isNotNull())
    return loaded.groupBy("City", F.date_trunc("month", "Date").cast("date").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("Temp").alias("min_temp"),
        F.max("Temp").alias("max_temp"),
        F.avg("Temp").alias("mean_temp"),
    )


def log_severity_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every severity spelling with its entry count, and whether the severity filter ranks it.

    Spellings such as ``warning``, ``WARN`` or `` ERROR`` rank below every level, so the
    exact-name filter never forwards them; ``canonical`` shows the level they were probably
    meant as (trimmed, upper-cased, ``WARN`` as WARNING and ``FATAL`` as CRITICAL, when that is a
    known level).
    """
    entries = table(spark, data_dir, "log_entries").select("severity")
    counted = entries.groupBy("severity").agg(F.count(F.lit(1)).alias("entries"))
    cleaned = F.upper(F.trim(F.col("severity")))
    cleaned = F.when(cleaned == "WARN", "WARNING").when(cleaned == "FATAL", "CRITICAL").otherwise(cleaned)
    return counted.select(
        "severity",
        "entries",
        F.coalesce(severity_rank("severity") > 0, F.lit(False)).alias("ranked"),
        F.when(severity_rank(cleaned) > 0, cleaned).alias("canonical"),
    )


def text_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file of the word-count input: lines, empty lines, blank lines, lines without a
    letter, words, and the longest line in characters."""
    lines = table(spark, data_dir, "text_lines")
    value = F.col("value")
    return lines.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(value == "").alias("empty_lines"),
        F.count_if((value != "") & value.rlike(r"^\s+\z")).alias("blank_lines"),
        F.count_if(~value.rlike(r"\p{L}")).alias("lines_without_letters"),
        F.sum(F.size(unicode_words(value))).alias("words"),
        F.max(F.length(value)).alias("longest_line"),
    )


# --- expected-result SQL (DuckDB) ---------------------------------------------------------------------

LOG_DELIVERY_LATENESS_SQL = """
SELECT resource.type AS resource_type, count(*) AS entries,
       count(*) FILTER (WHERE epoch_us(receive_timestamp) - epoch_us(timestamp) > 3600000000) AS late,
       max(epoch_us(receive_timestamp) - epoch_us(timestamp)) / 1000000.0 AS max_delay_seconds
FROM log_entries GROUP BY resource.type
"""

DUPLICATE_LOG_ENTRIES_SQL = """
SELECT insert_id, timestamp, count(*) AS copies FROM log_entries
GROUP BY insert_id, timestamp HAVING count(*) > 1
"""

WEATHER_MONTHLY_CITY_TEMPS_SQL = """
SELECT City, CAST(date_trunc('month', Date) AS DATE) AS month, count(*) AS readings,
       min(Temp) AS min_temp, max(Temp) AS max_temp, avg(Temp) AS mean_temp
FROM weather_loaded WHERE Date IS NOT NULL
GROUP BY City, CAST(date_trunc('month', Date) AS DATE)
"""

LOG_SEVERITY_SPELLINGS_SQL = """
WITH levels AS (SELECT unnest(['DEFAULT', 'DEBUG', 'INFO', 'NOTICE', 'WARNING', 'ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY']) AS level),
meant AS (
  SELECT severity, count(*) AS entries,
         CASE upper(trim(severity)) WHEN 'WARN' THEN 'WARNING' WHEN 'FATAL' THEN 'CRITICAL' ELSE upper(trim(severity)) END AS cleaned
  FROM log_entries GROUP BY severity)
SELECT severity, entries, severity IS NOT NULL AND severity IN (SELECT level FROM levels) AS ranked, level AS canonical
FROM meant LEFT JOIN levels ON cleaned = level
"""

TEXT_FILE_PROFILE_SQL = """
SELECT source_path, count(*) AS lines,
       count(*) FILTER (WHERE value = '') AS empty_lines,
       count(*) FILTER (WHERE regexp_full_match(value, '\\s+')) AS blank_lines,
       count(*) FILTER (WHERE NOT regexp_matches(value, '\\p{L}')) AS lines_without_letters,
       sum(len(regexp_extract_all(value, '\\p{L}+'))) AS words,
       max(length(value)) AS longest_line
FROM text_lines GROUP BY source_path
"""

LOG_ERROR_GROUPS_SQL = """
SELECT regexp_replace(payload, '[0-9]+', '#', 'g') AS pattern, count(*) AS entries,
       count(DISTINCT resource.instance_id) AS instances, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM (SELECT DISTINCT ON (insert_id, timestamp) * FROM log_entries)
WHERE severity IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY') AND payload IS NOT NULL
GROUP BY pattern
"""
