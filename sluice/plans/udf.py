"""Examples of a caller's row logic run through the flat-map and multi-output operators."""

from __future__ import annotations

import gzip

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from sluice.operators.udf import FAILED, udf_flat_map, udf_multi_output
from sluice.plans import table
from sluice.session import fresh_dir

LINE_FIELDS = StructType(
    [
        StructField("source_path", StringType()),
        StructField("line_no", LongType()),
        StructField("field_no", IntegerType()),
        StructField("field", StringType()),
    ]
)

FILE_LINES = StructType([StructField("path", StringType()), StructField("lines", LongType())])


def whitespace_fields(row: dict):
    """One output row per white-space separated field of a line (none for a blank line)."""
    for i, field in enumerate(row["value"].split(), start=1):
        yield row["source_path"], row["line_no"], i, field


def route_by_kind(row: dict):
    """Tag a dump file by kind and count its lines; bad bytes or a broken archive raise."""
    name = row["path"].rsplit("/", 1)[-1]
    data = bytes(row["content"])
    if name.endswith(".gz"):
        return "gzip", (row["path"], gzip.decompress(data).decode("utf-8").count("\n"))
    if name.endswith(".csv"):
        return "csv", (row["path"], data.decode("utf-8").count("\n"))
    return "other", (row["path"], None)


def user_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split into its white-space separated fields by a Python function."""
    lines = table(spark, data_dir, "text_lines").select("source_path", "line_no", "value")
    return udf_flat_map(lines, whitespace_fields, LINE_FIELDS)


def user_multi_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump files routed by kind to three outputs plus failures, returned side by side."""
    files = table(spark, data_dir, "dump_files").select("path", "content")
    outs = udf_multi_output(files, route_by_kind, FILE_LINES, ["csv", "gzip", "other"], fresh_dir(spark, "routed"))
    tagged = [outs[t].select(F.lit(t).alias("output"), "path", "lines") for t in ("csv", "gzip", "other")]
    failed = outs[FAILED].select(
        F.lit(FAILED).alias("output"),
        F.get_json_object("element", "$.path").alias("path"),
        F.lit(None).cast("long").alias("lines"),
    )
    out = tagged[0]
    for t in tagged[1:] + [failed]:
        out = out.unionByName(t)
    return out
