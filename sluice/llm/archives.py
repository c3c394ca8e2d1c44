"""Web pages as WARC archives: sorted, sharded and committed so that a rerun writes the same bytes.

Records are dealt to shards by id ranges and sorted; a shard is rolled into files by compressed
size.  A file is written under a temporary name and renamed when it is complete, and the manifest
names the files that count, so a lost executor leaves nothing that a reader would take.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import for_each_part, part, parts_in_use, table
from sluice.session import fresh_dir, ship_package
from sluice.sinks.files import filesystem_for

ROLL_BYTES = 256 << 20
#: Equal payloads of at least this size are stored once.
REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, first_id long, last_id long, records long, bytes long, sha256 string"


def record_id(page: int, digest: str) -> str:
    """A record's URI; it follows from the page, so reruns and revisits agree on it."""
    return f"<urn:page:{page}:{digest}>"


def warc_record(page: int, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: the HTTP response, or for a revisit its headers without the payload."""
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()) or f"urn:page:{page}",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": record_id(refers_to, digest), "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    date: str = "2024-01-01T00:00:00Z", roll_bytes: int = ROLL_BYTES,
) -> DataFrame:
    """Write one record per row below ``folder`` and return the manifest, one row per file.

    Of rows with equal payloads of REVISIT_BYTES or more, the smallest id is a response and the
    others revisit it.  A null payload is empty, a null URL is replaced by the page's URN, rows
    without an id are refused, repeated ids give repeated records.  Shards follow from the ids and
    ``spark.sql.shuffle.partitions`` alone.
    """
    ship_package(pages.sparkSession)
    spark = pages.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.select(
        F.coalesce(F.col(id_col).cast("long"), F.raise_error(F.lit("a page has no id"))).alias("id"),
        F.coalesce(F.col(url_col), F.lit("")).alias("url"),
        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"),
    )
    # Ids with the smallest hashes are the same sample on every run; every 32nd bounds a shard.
    sample = pages.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(32 * shards)
    bounds = sorted(r.id for r in sample.collect())[31::32]
    shard = _shard(bounds)

    narrow = pages.select("id", F.sha2("payload", 256).alias("digest"), F.length("payload").alias("size"), part("id").alias("part"))
    narrow = narrow.where(F.col("size") >= REVISIT_BYTES)
    firsts = narrow.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"), parts_in_use()).where("n > 1")
    revisits = narrow.join(for_each_part(firsts), ["digest", "part"]).where("id != first").select("id", F.col("first").alias("refers_to"), "digest").distinct()
    # A page's revisit marks travel beside it and sort before it, so payloads are moved only once.
    rows = pages.withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits, allowMissingColumns=True)
    rows = rows.withColumn("shard", shard(F.col("id"))).repartitionById(max(1, len(bounds) + 1), "shard")
    rows = rows.sortWithinPartitions("shard", "id", F.col("refers_to").asc_nulls_last(), "url", "payload")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = filesystem_for(folder)
        files.create_dir(path, recursive=True)
        out, marked, marks = None, None, {}
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("id", "url", "payload", "refers_to", "digest", "shard"))
            for page, url, payload, refers_to, digest, shard in zip(*columns):
                if page != marked:
                    marked, marks = page, {}
                if refers_to is not None:
                    marks[digest] = refers_to
                    continue
                # Rows that share an id may differ in payload; a mark is for one payload.
                first = marks.get(hashlib.sha256(payload).hexdigest()) if marks else None
                if out is None:
                    out = ShardFile(files, path, f"pages-{shard:06d}-{page:020d}.warc.gz")
                out.add(page, warc_record(page, url, payload, first, date))
                if out.size >= roll_bytes:
                    yield out.commit()
                    out = None
        if out is not None:
            yield out.commit()

    manifest = rows.mapInArrow(write, MANIFEST)
    manifest.write.parquet(f"{folder}/_manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/_manifest")


def _shard(bounds: list[int]):
    """The number of bounds up to an id, as nested comparisons that halve the bounds."""

    def between(i, low: int, high: int):
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(i < bounds[middle], between(i, low, middle)).otherwise(between(i, middle + 1, high))

    return lambda i: between(i, 0, len(bounds)).cast("int")


class ShardFile:
    """One archive file, a gzip member per record, visible under its name once complete."""

    def __init__(self, files, folder: str, name: str):
        self.files, self.name, self.path = files, name, f"{folder}/{name}"
        self.temporary = f"{folder}/.{name}.{uuid.uuid4().hex}"
        self.out = files.open_output_stream(self.temporary, compression=None)
        self.hash, self.size, self.records, self.first, self.last = hashlib.sha256(), 0, 0, None, None

    def add(self, page: int, record: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # gzip without a time stamp
        data = packer.compress(record) + packer.flush()
        self.out.write(data)
        self.hash.update(data)
        self.size += len(data)
        self.records += 1
        self.first, self.last = page if self.first is None else self.first, page

    def commit(self) -> pa.RecordBatch:
        self.out.close()
        self.files.move(self.temporary, self.path)
        row = [self.name, self.first, self.last, self.records, self.size, self.hash.hexdigest()]
        return pa.RecordBatch.from_pylist([dict(zip((c.split()[0] for c in MANIFEST.split(", ")), row))])


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the manifest's files, its digests checked.

    (id, url, record_type, payload_bytes, payload_digest, refers_to, payload); a revisit has the
    size and digest of the payload that it refers to, and a null payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = filesystem_for(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with files.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as data:
                    rows, size = [], 0
                    for row in warc_records(data):
                        rows.append(row)
                        size += row["payload_bytes"] + 500
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema({
        "id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(),
        "payload_digest": pa.string(), "refers_to": pa.int64(), "payload": pa.binary(),
    })
    found = "id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    # By range and with a number of its own, so that every file gets a task.
    return manifest.select("file").repartitionByRange(max(1, manifest.count()), "file").mapInArrow(read, found)


def warc_records(data) -> Iterator[dict]:
    """The response and revisit records of an open, uncompressed archive."""
    while line := data.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a record: {line[:40]!r}")
        fields = dict(f.decode().rstrip("\r\n").split(": ", 1) for f in iter(data.readline, b"\r\n"))
        block = data.read(int(fields["Content-Length"]))
        data.read(4)
        if fields["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
            raise ValueError(f"{fields['WARC-Record-ID']} is damaged")
        head, _, payload = block.partition(b"\r\n\r\n")
        size = next(int(h.split(b":")[1]) for h in head.split(b"\r\n") if h.lower().startswith(b"content-length:"))
        refers_to = fields.get("WARC-Refers-To")
        yield {
            "id": int(fields["WARC-Record-ID"].split(":")[2]), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "payload_bytes": size,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "refers_to": int(refers_to.split(":")[2]) if refers_to else None,
            "payload": payload if fields["WARC-Type"] == "response" else None,
        }


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages below the shared work folder and list what the archives hold."""
    pages = table(spark, data_dir, "pages")
    folder = fresh_dir(spark, "archives")
    found = read_archives(write_archives(pages, folder), folder)
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
