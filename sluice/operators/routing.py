"""Routing: split a frame by its error column, wrap failures as dead-letter rows, fan out."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.records import MISSING_REQUIRED
from sluice.session import fresh_dir, run_time, ship_package


def route_rows(df: DataFrame, error: str = "error") -> tuple[DataFrame, DataFrame]:
    """``(ok, failed)``: rows whose ``error`` is NULL, and the others.  No row is lost."""
    return df.where(F.col(error).isNull()), df.where(F.col(error).isNotNull())


def stamp_ingestion_time(
    df: DataFrame, at: datetime | None = None, out: str = "ingestion_timestamp"
) -> DataFrame:
    """Add the run's UTC processing time; pass ``at`` so that every output of a run agrees."""
    stamp: Column = F.current_timestamp() if at is None else F.lit(run_time(at))
    return df.withColumn(out, stamp.cast("timestamp"))


def error_records(
    failed: DataFrame,
    source_columns: Sequence[str],
    at: datetime | None = None,
    error: str = "error",
) -> DataFrame:
    """Dead-letter rows ``(exception_type, element, ingestion_timestamp)``.

    ``element`` is a JSON object of ``source_columns`` holding the original input, so that the
    failures of every load share one schema.
    """
    element = F.to_json(F.struct(*[F.col(c) for c in source_columns]))
    out = failed.select(F.col(error).alias("exception_type"), element.alias("element"))
    return stamp_ingestion_time(out, at)


def kv_to_row(df: DataFrame, key: str, value: str, out: str = "row", error: str = "error") -> DataFrame:
    """A one-entry map ``{key: value}`` per row, so the schema does not grow per key.

    A map cannot hold a NULL key, so such a row gets ``error = MISSING_REQUIRED`` and a NULL
    map instead of failing the query; route it with :func:`route_rows`.
    """
    missing = F.col(key).isNull()
    return df.select(
        F.when(~missing, F.create_map(F.col(key), F.col(value))).alias(out),
        F.when(missing, F.lit(MISSING_REQUIRED)).alias(error),
    )


def fan_out(
    df: DataFrame,
    branches: Sequence[Callable[[DataFrame], object]],
    work_dir: str | None = None,
) -> list[object]:
    """Feed one frame to several transform-and-sink branches, computing it once.

    The frame is written once to ``work_dir``, a new folder in shared storage (by default below the
    session's work folder), and every branch reads that copy.  Nothing is held in executor memory or
    on local disks, and a lost executor costs a reread.
    """
    work_dir = work_dir or fresh_dir(df.sparkSession, "fan-out")
    df.write.parquet(work_dir)
    shared = df.sparkSession.read.schema(df.schema).parquet(work_dir)
    return [branch(shared) for branch in branches]


def _first_of_each_key(key: str | list[str]):
    def run(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rows = table.append_column("__row", pa.array(range(table.num_rows), pa.int64()))
            firsts = rows.group_by(key, use_threads=False).aggregate([("__row", "min")])
            keep = pc.sort_indices(firsts.column("__row_min"))
            yield from table.take(pc.take(firsts.column("__row_min"), keep)).to_batches()

    return run


def drop_repeats_in_batches(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Keep the first row of each ``key`` (one column or several) within every Arrow batch of every task.

    A cheap, shuffle-free pre-pass for deduplication: rows with the same key that sit in the
    same batch are collapsed before any exchange, so a key with very many copies reaches its
    reducer as at most one row per batch.  Works on batch and streaming frames.
    """
    ship_package(df.sparkSession)
    return df.mapInArrow(_first_of_each_key(key), df.schema)
