"""A caller's own row logic: flat maps and multi-output routing in Arrow batches.

These are the extension points for logic that built-in expressions cannot state.  Rows reach
Python in Arrow record batches (``mapInArrow``), never one call per row over the JVM boundary,
and the same functions work on batch and streaming frames.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from sluice.session import fresh_dir, ship_package

# Name of the output that receives rows whose function raised.
FAILED = "failed"


def _as_dict(item: Any, names: Sequence[str]) -> dict:
    return item if isinstance(item, Mapping) else dict(zip(names, item))


def _flat_map(fn, names, arrow_schema):
    def run(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                for item in fn(row) or ():
                    out.append(_as_dict(item, names))
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return run


def udf_flat_map(
    df: DataFrame,
    fn: Callable[[dict], Iterable[Any]] | Column,
    schema: StructType | None = None,
) -> DataFrame:
    """Apply ``fn`` to every row (a dict of its columns); it yields zero or more output rows.

    Output rows are tuples in ``schema`` order or dicts by field name.  Covers map, flat map
    and filter.  A ``Column`` instead of a function (say ``F.explode(...)``) is evaluated by
    ``select`` and never leaves the JVM.
    """
    if isinstance(fn, Column):
        return df.select(fn)
    ship_package(df.sparkSession)
    names = schema.fieldNames()
    return df.mapInArrow(_flat_map(fn, names, to_arrow_schema(schema)), schema)


def _json_row(row: dict) -> str:
    """The input row as JSON; binary values are left out (they belong to files, not records)."""
    plain = {k: v for k, v in row.items() if not isinstance(v, (bytes, bytearray))}
    return json.dumps(plain, default=str, ensure_ascii=False)


def _routed_schema(schema: StructType) -> StructType:
    extra = [
        StructField("output", StringType(), False),
        StructField("exception_type", StringType(), True),
        StructField("element", StringType(), True),
        StructField("message", StringType(), True),
    ]
    return StructType(extra + list(schema.fields))


class UndeclaredOutput(ValueError):
    """A function chose an output that its caller did not declare."""


def _route(fn, names, tags, arrow_schema):
    def run(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                try:
                    tag, item = fn(row)
                    if tag not in tags:
                        raise UndeclaredOutput(f"no output is called {tag!r}")
                    rec = _as_dict(item, names)
                    rec.update(output=tag, exception_type=None, element=None, message=None)
                except Exception as exc:
                    rec = dict.fromkeys(names)
                    rec.update(
                        output=FAILED,
                        exception_type=type(exc).__name__,
                        element=_json_row(row),
                        message=str(exc),
                    )
                out.append(rec)
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return run


def udf_multi_output(
    df: DataFrame,
    fn: Callable[[dict], tuple[str, Any]],
    schema: StructType,
    tags: Sequence[str],
    work_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Let ``fn`` pick a named output per row: it returns ``(tag, row)``.

    A row whose call raises, or picks an output outside ``tags``, goes to the ``failed`` output with the exception class, the
    input row as JSON and the message.  The function runs once per row: the tagged rows are
    written to ``work_dir``, by default a new shared work folder, and each output is a filter of
    them.  Returns ``{tag: frame}`` for every tag and for ``failed``.
    """
    ship_package(df.sparkSession)
    routed_schema = _routed_schema(schema)
    routed = df.mapInArrow(_route(fn, schema.fieldNames(), frozenset(tags), to_arrow_schema(routed_schema)), routed_schema)
    work_dir = work_dir or fresh_dir(df.sparkSession, "outputs")
    routed.write.parquet(work_dir)
    routed = df.sparkSession.read.parquet(work_dir)
    outputs = {t: routed.where(F.col("output") == t).select(*schema.fieldNames()) for t in tags}
    outputs[FAILED] = routed.where(F.col("output") == FAILED).select("exception_type", "element", "message")
    return outputs
