"""Exact percentiles per group, however large a group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the blocks of values that are counted first; a block has at most so many different values.
BLOCK = 1_000_000


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int]) -> DataFrame:
    """``(*keys, n, p50, ...)``: the nearest-rank percentiles of a whole-number column per group.

    A percentile is the smallest value that at least so many percent of the group's rows do not exceed,
    so always one that occurs.  NULL values do not count; NULL keys form a group.  Values are first counted in
    blocks, which tell the block of every percentile; then only the different values of these blocks are
    put in order.  So a task sorts counts, never the rows of a group.
    """
    rows = df.where(F.col(value).isNotNull()).select(F.struct(*keys).alias("key"), F.col(value).cast("long").alias("value"))
    rows = rows.withColumn("block", F.floor(F.col("value") / BLOCK))
    blocks = rows.groupBy("key", "block").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("key")
    before = F.sum("n").over(group.orderBy("block")) - F.col("n")
    blocks = blocks.select("*", before.alias("before"), F.sum("n").over(group).alias("total"))
    blocks = blocks.withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
    # The place of the percentile in its group, then in its block.
    place = F.expr("(percent * total + 99) div 100") - F.col("before")
    wanted = blocks.withColumn("place", place).where("place > 0 AND place <= n").select("key", "block", "percent", "total", "place")
    counts = rows.groupBy("key", "block", "value").agg(F.count(F.lit(1)).alias("n")).join(wanted, ["key", "block"])
    upto = F.sum("n").over(Window.partitionBy("key", "percent").orderBy("value"))
    found = counts.withColumn("upto", upto).where("upto >= place").groupBy("key").agg(
        F.max("total").alias("n"), *[F.min(F.when(F.col("percent") == p, F.col("value"))).alias(f"p{p}") for p in percents]
    )
    return found.select("key.*", "n", *[f"p{p}" for p in percents])
