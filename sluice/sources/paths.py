"""Path helpers shared by the file sources and sinks."""

from __future__ import annotations

import os
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column
from pyspark.sql import functions as F


def qualify(path: str) -> str:
    """A path in the form Spark reports for files: ``file:/abs/path`` for local paths."""
    if "://" in path or path.startswith("file:"):
        parts = urlsplit(path)
        if parts.scheme == "file":
            return "file:" + os.path.normpath(parts.path)
        return path.rstrip("/")
    return "file:" + os.path.abspath(path)


def decoded_file_path() -> Column:
    """The plain path of the row's file: ``_metadata.file_path`` is URL-encoded.

    A literal ``+`` is protected first, because URL decoding would turn it into a space.
    """
    return F.try_url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def relative_to(path: Column, root: str) -> Column:
    """``path`` with the qualified ``root`` prefix removed (``/a/b.txt`` below the root)."""
    prefix = qualify(root)
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` path, or None for other schemes."""
    if path.startswith("file:"):
        return unquote(urlsplit(path).path) if "://" in path else path[len("file:"):]
    if "://" not in path and ":" not in path.split("/")[0]:
        return path
    return None
