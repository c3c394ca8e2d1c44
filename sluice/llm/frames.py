"""Cutting lineage through the shared work folder, and connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import fresh_dir
from sluice.sinks.files import filesystem_for

#: Whether Spark removes a query's shuffle files when the query ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Into so many parts the rows of one key are split when they are joined with something about the key.
PARTS = 64


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """``df`` written to a new folder (by default in the shared work folder) and read back.

    Later steps then start from files that every executor can read, so a lost executor costs
    a reread and not a recomputation.  The shuffle files behind it have served their purpose and are
    removed at once, so a job of many steps needs the disk of its largest step.
    """
    spark = df.sparkSession
    path = path or fresh_dir(spark, name)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Stored tables of one job that are removed when the step after them is stored."""

    def __init__(self, spark: SparkSession, name: str):
        self.root = fresh_dir(spark, name)
        self.made: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        found = stored(df, name, f"{self.root}/{name}")
        self.made.add(name)
        return found

    def discard(self, name: str) -> None:
        """Remove a table that this object has written and that nothing reads any more."""
        if name in self.made:
            self.made.remove(name)
            files, path = filesystem_for(f"{self.root}/{name}")
            files.delete_dir(path)


def part(by: str) -> Column:
    """Which part of its key's rows a row belongs to; ``by`` should differ among them."""
    return F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int")


def parts_in_use() -> Column:
    """Aggregate: the parts (column ``part``) that the rows of a key are in, one bit each."""
    return F.expr("bit_or(shiftleft(1L, part))").alias("parts")


def for_each_part(keys: DataFrame) -> DataFrame:
    """One row per key and part in use, to be joined with the key's rows by key and ``part``.

    A key that a third of all rows have is then met in PARTS tasks, and a rare key costs one row per row at most.
    """
    every = F.explode(F.array(*map(F.lit, range(PARTS))))
    return keys.withColumn("part", every).where(F.getbit("parts", "part") == 1).drop("parts")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node that has an edge; component is its smallest reachable node.

    Alternates large-star and small-star contraction until the edges are stars around the
    smallest node of each component.  Each step is a partial aggregate and a join that splits the
    edges of a hub over many tasks; rounds grow with the logarithm of the longest path.  Rows with
    a null end are ignored; repeated edges do no harm.
    """
    edges = stored(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a) != F.col(b)).distinct(),
        "edges",
    )
    seen = _fingerprint(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        large = large.where("u != v").distinct()
        small = _with_least(large)
        small = small.select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
        small = small.select(F.col("e.v").alias("u"), F.col("e.m").alias("v")).where("u != v").distinct()
        edges = stored(small, "edges")
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionAll(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with ``m``, the smallest v among those of the same u."""
    edges = edges.withColumn("part", part("v"))
    least = edges.groupBy("u").agg(F.min("v").alias("m"), parts_in_use())
    return edges.join(for_each_part(least), ["u", "part"]).drop("part")


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free hash sum: equal when a contraction step changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
