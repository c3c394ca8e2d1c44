"""Message streams: a topic read as an unbounded DataFrame of message bodies."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.sources.paths import local_path


def message_stream_scan(
    spark: SparkSession,
    format: str,
    path: str | None = None,
    schema: StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a topic as a stream of UTF-8 message bodies in ``value``.

    ``format`` is any streaming source: a folder of files (``parquet``, ``json``, ``text``) in
    which each new file is a batch of messages, or ``kafka`` where its package is installed.
    A Kafka source is projected to ``message_id`` (the key), ``value`` and ``publish_time``;
    file sources keep their columns.  Bodies are not trimmed or parsed.
    """
    reader = spark.readStream.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(path) if path else reader.load()
    if format == "kafka":
        return df.select(
            F.col("key").cast("string").alias("message_id"),
            F.col("value").cast("string").alias("value"),
            F.col("timestamp").alias("publish_time"),
        )
    return df


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table: a folder of files, or a single file (read through its folder)."""
    schema = spark.read.parquet(path).schema
    options = {}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    local = local_path(path)
    if local is not None and os.path.isfile(local):
        options["pathGlobFilter"] = os.path.basename(local)
        path = os.path.dirname(local)
    return message_stream_scan(spark, "parquet", path, schema, options)
