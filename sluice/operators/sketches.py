"""Bounded-memory summaries of a word stream: distinct count and frequent items."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import ship_package


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01, out: str = "distinct") -> DataFrame:
    """HyperLogLog++ estimate of the distinct values of ``column`` (relative std. dev. ``rsd``).

    Each partition builds a fixed-size sketch and only sketches are merged, so no value is
    shuffled.
    """
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias(out))


def _prune(items: pa.Array, counts: np.ndarray, k: int) -> tuple[pa.Array, np.ndarray]:
    """Misra-Gries reduction: subtract the (k+1)-th largest count and keep what stays positive."""
    if len(counts) <= k:
        return items, counts
    cut = np.partition(counts, len(counts) - k - 1)[len(counts) - k - 1]
    keep = counts > cut
    return items.filter(pa.array(keep)), counts[keep] - cut


def _summarise(k: int):
    """Per-partition Misra-Gries summary of at most ``k`` counters, fed batch by batch.

    Emits the summary rows plus one row (NULL item) holding the partition's item count.  The
    undercount of any item is at most (partition size) / (k + 1).
    """

    def run(batches):
        items = pa.array([], pa.string())
        counts = np.zeros(0, dtype=np.int64)
        total = 0
        for batch in batches:
            col = batch.column(0).drop_null()
            total += len(col)
            if len(col) == 0:
                continue
            vc = pc.value_counts(col)
            merged = pa.table(
                {
                    "item": pa.concat_arrays([items, vc.field("values").cast(pa.string())]),
                    "n": pa.concat_arrays([pa.array(counts, pa.int64()), vc.field("counts").cast(pa.int64())]),
                }
            ).group_by("item").aggregate([("n", "sum")])
            items = merged.column("item").combine_chunks()
            counts = merged.column("n_sum").to_numpy()
            items, counts = _prune(items, counts, k)
        out = pa.RecordBatch.from_arrays(
            [pa.concat_arrays([items, pa.array([None], pa.string())]), pa.array(np.append(counts, total), pa.int64())],
            names=["item", "n"],
        )
        yield out

    return run


def frequent_items(
    df: DataFrame,
    column: str,
    support: float,
    error: float,
    work_dir: str,
) -> DataFrame:
    """Items whose share of all items is at least ``support``, with estimated counts.

    One pass over the input: each partition keeps a Misra-Gries summary of
    ``k = ceil(2 / error)`` counters (Arrow batches, constant memory per task), the summaries
    are written to ``work_dir``, and a shuffle of at most ``k`` rows per partition sums them.
    Summed summaries undercount any item by at most ``error / 2 * N``, so reporting estimates of
    at least ``(support - error / 2) * N`` returns every item at ``support`` or above, none below
    ``support - error``, each within ``error * N`` of its count.  ``N`` is the number of
    non-null items.  Returns ``(item, est_n)``.
    """
    ship_package(df.sparkSession)
    k = math.ceil(2.0 / error)
    summaries = df.select(F.col(column).cast("string")).mapInArrow(_summarise(k), "item string, n long")
    summaries.write.parquet(work_dir)
    stored = df.sparkSession.read.parquet(work_dir)
    total = stored.where(F.col("item").isNull()).agg(F.sum("n")).first()[0] or 0
    threshold = (support - error / 2.0) * total
    merged = stored.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("n").alias("est_n"))
    return merged.where(F.col("est_n") >= F.lit(threshold)).select(
        "item", F.col("est_n").cast("double").alias("est_n")
    )
