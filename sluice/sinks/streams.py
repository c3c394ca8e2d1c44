"""Streaming sinks: exactly-once appends to file tables that batch loads share."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sluice.session import fresh_dir, ship_package
from sluice.sinks.files import committed_attempt, filesystem_for, is_committed
from sluice.sinks.tables import conform, is_path, table_folder

# So few files are renamed at once; more are dealt out to the executors.
FEW_FILES = 4


def start_stream(writer, trigger: str | None):
    """Apply a trigger: ``available`` drains what is there and stops, else a processing interval."""
    if trigger in (None, "available"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def append_once(batch: DataFrame, table: str, name: str, format: str = "parquet", session: SparkSession | None = None) -> None:
    """Append ``batch`` to ``table`` unless the batch called ``name`` is there already.

    The batch is first written to a hidden folder of its own and, once that write is committed, its
    files are renamed into the table's folder.  A replay of the batch finds the committed folder and
    renames what is left in it, so rows are neither lost nor doubled.  The table stays a plain folder that
    batch writers append to and that any reader lists as it is.

    A catalog table is created if it is missing, and ``batch`` takes its column types.  ``session`` is the one
    whose cached file list of that table is dropped; streams pass the session that started them.
    """
    from pyarrow import fs

    spark = session or batch.sparkSession
    if not is_path(table):
        if not spark.catalog.tableExists(table):
            batch.limit(0).write.format(format).mode("append").saveAsTable(table)
        batch = conform(batch, spark.table(table).schema)
    folder = table_folder(spark, table, format)
    steps = f"{folder.rstrip('/')}/_staged/{name}"
    attempt = committed_attempt(steps)
    if attempt is None:
        attempt = f"{steps}/{uuid.uuid4().hex}"
        batch.write.format(format).save(attempt)
    files, root = filesystem_for(folder)
    staged = files.get_file_info(fs.FileSelector(filesystem_for(attempt)[1]))
    _move_all(spark, folder, [(i.path, f"{root.rstrip('/')}/{i.base_name}") for i in staged if i.base_name.startswith("part-")])
    if not is_path(table):
        spark.catalog.refreshTable(table)


def _move_all(spark: SparkSession, folder: str, moves: list[tuple[str, str]]) -> None:
    """Rename files in the storage of ``folder``, many at a time on the executors.

    A rename may be a copy in an object store.  A repeated task skips what has been moved.
    """
    from pyarrow import fs

    def move(rows) -> None:
        files, _ = filesystem_for(folder)
        for source, target in rows:
            if files.get_file_info(source).type != fs.FileType.NotFound:
                files.move(source, target)

    if len(moves) <= FEW_FILES:
        move(moves)
        return
    ship_package(spark)
    tasks = min(len(moves), int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.createDataFrame(moves, "source string, target string").repartition(tasks, "source").foreachPartition(move)


def stream_name(checkpoint: str) -> str:
    """A name for the stream that keeps its progress in ``checkpoint``, the same after a restart."""
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def stream_table_append(
    stream: DataFrame,
    table: str,
    schema: StructType | None,
    checkpoint: str,
    trigger: str | None = "available",
    format: str = "parquet",
    query_name: str | None = None,
) -> StreamingQuery:
    """Continuously append a stream to ``table``, a folder or a catalog name, with a checkpoint.

    Every micro-batch is appended once (:func:`append_once`), also after a restart.  The table may
    hold rows already, and batch loads may go on appending to it.  It is created on the first batch.
    """
    session = stream.sparkSession
    out = conform(stream, schema) if schema is not None else stream
    name = stream_name(checkpoint)

    def append(batch: DataFrame, batch_id: int) -> None:
        append_once(batch, table, f"{name}-{batch_id}", format, session)

    writer = out.writeStream.foreachBatch(append).outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return start_stream(writer, trigger).start()


def stream_totals(totals: DataFrame, out: str, checkpoint: str, trigger: str | None = "available") -> StreamingQuery:
    """Keep the running totals of a streaming aggregate in ``out``; :func:`latest_totals` reads them.

    Each micro-batch writes the groups it changed, with their new totals, to ``out/batch=<id>``.  A batch that
    is replayed after a restart recomputes the same rows from the same state, so a folder that was already
    committed is kept and not written again.
    """
    root = out.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{root}/batch={batch_id}"
        if not is_committed(target):
            batch.write.mode("append").parquet(target)

    writer = totals.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_stream(writer, trigger).start()


def latest_totals(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The newest totals of every group among the rows that :func:`stream_totals` wrote."""
    values = [c for c in updates.columns if c not in (*keys, "batch")]
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("__newest"))
    return newest.select(*keys, "__newest.*")


def stream_append(
    stream: DataFrame,
    format: str,
    checkpoint: str,
    options: dict[str, str] | None = None,
    trigger: str | None = "available",
) -> StreamingQuery:
    """Append a stream to any sink format (``kafka`` with its ``topic`` and server options, say)."""
    writer = stream.writeStream.format(format).outputMode("append").option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return start_stream(writer, trigger).start()


def stream_fan_out(
    stream: DataFrame,
    branches: list,
    checkpoint: str,
    trigger: str | None = "available",
) -> StreamingQuery:
    """Feed every micro-batch of ``stream`` to several branches, computing it once.

    Each branch is called as ``branch(batch, batch_id)`` on a copy of the batch in the shared work
    folder.  A batch is committed to ``checkpoint`` only after every branch returned, and a restart
    replays an unfinished batch to all branches, so each branch must be idempotent for a batch id
    (as :func:`append_once` is).
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        path = fresh_dir(batch.sparkSession, f"batch-{batch_id}")
        batch.write.parquet(path)
        shared = batch.sparkSession.read.schema(batch.schema).parquet(path)
        for branch in branches:
            branch(shared, batch_id)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return start_stream(writer, trigger).start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until all queries have ended; when one fails, stop the others and raise its error."""
    left = list(queries)
    try:
        while left:
            left = [q for q in left if not q.awaitTermination(1)]
    except Exception:
        for q in left:
            q.stop()
        raise
