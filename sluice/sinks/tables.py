"""Append-only tables, addressed by a catalog name or by a folder path.

A ``table`` argument that contains ``/`` or ``:`` is a folder written in ``format`` (Parquet by
default); anything else is a name in the session catalog.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice import schemas


class TableNotEmptyError(RuntimeError):
    """A write that needs a new or empty table found rows in it."""


def is_path(table: str) -> bool:
    return "/" in table or ":" in table


def read_table(spark: SparkSession, table: str, schema: StructType | None = None, format: str = "parquet") -> DataFrame:
    """Read a table by path or name."""
    if not is_path(table):
        return spark.table(table)
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table)


def table_exists(spark: SparkSession, table: str, format: str = "parquet") -> bool:
    if not is_path(table):
        return spark.catalog.tableExists(table)
    try:
        spark.read.format(format).load(table).schema
        return True
    except AnalysisException:
        return False


def table_folder(spark: SparkSession, table: str, format: str = "parquet") -> str:
    """The folder that holds the files of an existing table, given by path or by name.

    Only plain tables of ``format`` have such a folder: a partitioned table, a view or a table of another
    format is refused.
    """
    if is_path(table):
        return table
    about = json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0])
    if about.get("provider", "").lower() != format or about.get("partition_columns") or "location" not in about:
        raise ValueError(f"{table} is not an unpartitioned {format} table")
    return about["location"]


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the fields of ``schema`` by name, cast them, and check the required ones.

    A NULL in a required field fails the write that contains it, so the commit never happens.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.when(
                c.isNull(), F.raise_error(F.lit(f"NULL in required field {f.name}"))
            ).otherwise(c).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _write(df: DataFrame, table: str, format: str) -> None:
    writer = df.write.format(format).mode("append")
    if is_path(table):
        writer.save(table)
    else:
        writer.saveAsTable(table)


def table_append(df: DataFrame, table: str, schema: StructType, format: str = "parquet") -> None:
    """Create ``table`` from ``schema`` if it is missing, then append ``df``.

    Columns are matched by name and existing rows are never rewritten; a rerun appends the
    same rows again.  The write is one Spark job, committed atomically by the file committer.
    """
    _write(conform(df, schema), table, format)


def table_write_empty(df: DataFrame, table: str, schema: StructType, format: str = "parquet") -> None:
    """Write ``df`` only into a missing or empty table; refuse one that holds rows.

    The emptiness check reads at most one row.  It is not atomic with the write: a concurrent
    writer between the two could still add rows.
    """
    spark = df.sparkSession
    if table_exists(spark, table, format) and not read_table(spark, table, None, format).isEmpty():
        raise TableNotEmptyError(f"table {table} already holds rows")
    table_append(df, table, schema, format)


def dead_letter_sink(errors: DataFrame, table: str, format: str = "parquet") -> None:
    """Append error rows to the shared dead-letter table."""
    table_append(errors, table, schemas.ERROR, format)
