"""Session-level helpers: the shared work folder and the run time of a job."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, the cluster-wide folder for job state.

    Lineage cuts, materialised file lists and streaming checkpoints go below it.  It is read
    from the session (``spark.checkpoint.dir``).  Only a local-mode session without one gets a
    private temporary folder; a cluster session without one is a configuration error, because a
    machine-local folder would not be visible to other executors.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors") from None
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-"))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below :func:`shared_dir` (not created until written)."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def run_time(at: datetime | None = None) -> datetime:
    """The single UTC timestamp that stamps every error row and file name of one run."""
    if at is None:
        return datetime.now(timezone.utc)
    if at.tzinfo is None:
        return at.replace(tzinfo=timezone.utc)
    return at.astimezone(timezone.utc)


def utc_from_micros(micros: int) -> datetime:
    """An exact UTC datetime from epoch microseconds (no float rounding, no local time zone)."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable by executor-side Python, once per application.

    Functions that run on executors (Arrow batch functions, file copies, senders) are pickled
    with references to their modules, so executors must be able to import the package.  When
    the package was not shipped with ``--py-files`` or installed on the workers, it is zipped
    into the shared folder and added with ``addPyFile``.  ``package_dir`` defaults to sluice.
    """
    import io
    import os
    import zipfile

    from sluice.sinks.files import filesystem_for

    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    name = os.path.basename(package_dir)
    try:
        sc = spark.sparkContext
    except Exception:
        return
    key = (sc.applicationId, name)
    if key in _SHIPPED:
        return
    buf = io.BytesIO()
    parent = os.path.dirname(package_dir)
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, parent))
    target = f"{fresh_dir(spark, 'pyfiles')}/{name}.zip"
    filesystem, path = filesystem_for(target)
    filesystem.create_dir(os.path.dirname(path), recursive=True)
    with filesystem.open_output_stream(path, compression=None) as out:
        out.write(buf.getvalue())
    try:
        sc.addPyFile(target)
    except Exception as error:
        # Spark refuses a second file of the same name in one application (after a module
        # reload, say); the copy shipped first is then still in place.
        if "already" not in str(error):
            raise
    _SHIPPED.add(key)
