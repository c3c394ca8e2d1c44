"""Text folder sink."""

from __future__ import annotations

from pyspark.sql import DataFrame


def text_sink(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one line per row of ``column`` into the folder ``path``, one shard per task.

    Lines end with LF and are UTF-8; shard order and names are Spark's.  Never coalesce to one
    file: that would funnel the whole output through one task.
    """
    df.select(column).write.option("lineSep", "\n").text(path)
