"""File copies run on the executors: quarantine of failed files and archival of loaded ones.

A copy plan is first written to a table (so a recomputation cannot see a changed folder),
then copied by the executors with ``pyarrow.fs``.  Each copy goes to a hidden temporary name
and is renamed into place, so a destination is either absent or complete; a rerun skips
destinations that are already complete, which makes the whole step safe to repeat after a stop
or a lost executor.  The returned manifest is read from its stored table, never recomputed.
Sources are never deleted: removing landed originals is left to the storage's lifecycle rules,
driven by the archive manifest.
"""

from __future__ import annotations

import posixpath
import uuid
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import run_time, ship_package
from sluice.sources.paths import local_path, qualify

# Format of the run time in quarantined file names (UTC, no colons: they break globs).
QUARANTINE_TIME_FORMAT = "%Y_%m_%dT%H-%M-%S"
COPY_CHUNK = 8 << 20


def filesystem_for(uri: str):
    """A ``pyarrow`` file system and the path on it for ``uri`` (local paths included).

    Spark's ``s3a:`` is the store that ``pyarrow`` calls ``s3:``.
    """
    from pyarrow import fs

    local = local_path(uri)
    if local is not None:
        return fs.LocalFileSystem(), local
    return fs.FileSystem.from_uri("s3" + uri[3:] if uri.startswith("s3a:") else uri)


def is_committed(folder: str) -> bool:
    """True when a Spark write into ``folder`` committed (its ``_SUCCESS`` marker exists)."""
    from pyarrow import fs

    filesystem, path = filesystem_for(folder)
    return filesystem.get_file_info(posixpath.join(path, "_SUCCESS")).type == fs.FileType.File


def committed_attempt(folder: str, result: str = "") -> str | None:
    """The subfolder of ``folder`` in which a Spark write (of ``result`` below it) has committed, if any.

    A step that writes to a new subfolder per attempt can thus be repeated after a stop without
    removing what an unfinished attempt left behind.
    """
    from pyarrow import fs

    filesystem, path = filesystem_for(folder)
    for info in sorted(filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)), key=lambda i: i.path):
        attempt = f"{folder.rstrip('/')}/{info.base_name}"
        if info.type == fs.FileType.Directory and is_committed(f"{attempt}/{result}".rstrip("/")):
            return attempt
    return None


def copy_one(src_uri: str, dest_uri: str) -> str:
    """Copy one file to ``dest_uri`` unless its very bytes are already there."""
    from pyarrow import fs

    sfs, src = filesystem_for(src_uri)
    dfs, dst = filesystem_for(dest_uri)
    s_info, d_info = sfs.get_file_info(src), dfs.get_file_info(dst)
    done = d_info.type == fs.FileType.File and (
        s_info.type == fs.FileType.NotFound or s_info.size == d_info.size and _same_bytes(sfs, src, dfs, dst)
    )
    if not done:
        if s_info.type != fs.FileType.File:
            raise FileNotFoundError(src_uri)
        parent, name = posixpath.split(dst)
        dfs.create_dir(parent, recursive=True)
        tmp = posixpath.join(parent, f".{name}.copying-{uuid.uuid4().hex}")
        with sfs.open_input_stream(src, compression=None) as i, dfs.open_output_stream(tmp, compression=None) as o:
            while True:
                chunk = i.read(COPY_CHUNK)
                if not chunk:
                    break
                o.write(chunk)
        dfs.move(tmp, dst)
        if dfs.get_file_info(dst).size != s_info.size:
            raise OSError(f"incomplete copy of {src_uri}")
    return "copied"


def _same_bytes(sfs, src: str, dfs, dst: str) -> bool:
    with sfs.open_input_stream(src, compression=None) as a, dfs.open_input_stream(dst, compression=None) as b:
        while True:
            x, y = a.read(COPY_CHUNK), b.read(COPY_CHUNK)
            if x != y or not x:
                return x == y


def _copy_batches():
    def run(batches):
        for pdf in batches:
            status = [copy_one(s, d) for s, d in zip(pdf["uri"], pdf["dest_uri"])]
            yield pd.DataFrame({"path": pdf["path"], "dest": pdf["dest"], "status": status})

    return run


def copy_files(spark: SparkSession, plan: DataFrame, work_dir: str) -> DataFrame:
    """Run a copy plan ``(uri, path, dest_uri, dest)``; return the manifest ``(path, dest, status)``.

    ``work_dir`` must be a new folder; the plan and the manifest are stored there.
    """
    ship_package(spark)
    base = work_dir.rstrip("/")
    plan.select("uri", "path", "dest_uri", "dest").write.parquet(f"{base}/plan")
    stored = spark.read.parquet(f"{base}/plan")
    manifest = stored.mapInPandas(_copy_batches(), "path string, dest string, status string")
    manifest.write.parquet(f"{base}/manifest")
    return spark.read.parquet(f"{base}/manifest")


def quarantine_files(
    failed: DataFrame, dest_root: str, work_dir: str, at: datetime | None = None
) -> DataFrame:
    """Copy failed files (``uri``, ``path``) to ``dest_root`` as ``<folder>/<time>_<name>``.

    ``<time>`` is the run time ``at`` in UTC as ``yyyy_MM_dd'T'HH-mm-ss``; the folder is the
    file's folder below its landing root.  Sources stay in place.
    """
    stamp = run_time(at).strftime(QUARANTINE_TIME_FORMAT)
    dest = F.regexp_replace(F.col("path"), r"/([^/]*)\z", f"/{stamp}_$1")
    plan = failed.select("uri", "path", dest.alias("dest"))
    plan = plan.withColumn("dest_uri", F.concat(F.lit(qualify(dest_root)), F.col("dest")))
    return copy_files(failed.sparkSession, plan, work_dir)


def archive_files(loaded: DataFrame, dest_root: str, work_dir: str) -> DataFrame:
    """Copy loaded files (``uri``, ``path``) to the same relative path below ``dest_root``.

    Call it only after the table write has committed.  Compressed files stay compressed and
    the originals stay in place.
    """
    plan = loaded.select("uri", "path", F.col("path").alias("dest"))
    plan = plan.withColumn("dest_uri", F.concat(F.lit(qualify(dest_root)), F.col("dest")))
    return copy_files(loaded.sparkSession, plan, work_dir)
