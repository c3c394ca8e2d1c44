"""End-to-end jobs and the canned queries built on them.

Each canned query is a function ``(spark, data_dir) -> DataFrame`` over the Parquet tables in
``data_dir`` (one ``<name>.parquet`` per table).  Queries that write (tables, text folders,
streams) do so below the session's shared folder and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Run time used by the canned queries, so that reruns stamp identical rows.
CANNED_RUN_AT = datetime(2024, 7, 1, 0, 0, 0, tzinfo=timezone.utc)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
