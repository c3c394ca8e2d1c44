"""Near-duplicate documents: circulant MinHash banding, then exact Jaccard verification.

Two permutations stand for all hash functions: the first scatters the shingles over a fixed
universe, the second ranks the universe, and coordinate ``k`` of a signature reads the second one
shifted by ``k`` places.  Documents that share a band of coordinates fall into one candidate
cluster; inside a cluster full shingle sets are compared in tiles of bounded size, first with the cluster's
first document.  Only what that leaves unlinked has to meet the rest of a large cluster.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import connected_components, for_each_part, part, parts_in_use, stored, table
from sluice.llm.words import U, mix, shingle_sets
from sluice.session import ship_package

UNIVERSE_BITS = 20
#: Chance that a pair exactly at the threshold shares no band.
MISS = 1e-6
TILE_ROWS = 512
TILE_SHINGLES = 1 << 20


def banding(percent: int) -> tuple[int, int]:
    """(bands, rows): the most selective banding of under 440 coordinates that misses under ``MISS``."""
    for rows in range(12, 0, -1):
        bands = math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** rows)))
        if bands * rows < 440:
            return bands, rows
    raise ValueError(f"a similarity of {percent} % needs too many bands")


@cache
def _shifted(width: int) -> np.ndarray:
    """Row ``i`` is the second permutation read from place ``i`` on, ``width`` places."""
    ranks = np.random.default_rng(20240501).permutation(1 << UNIVERSE_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate((ranks, ranks[: width - 1])), width)


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band of the circulant MinHash signature."""
    view = _shifted(bands * rows)
    places = mix(shingles ^ U(0x5851F42D4C957F2D)) >> U(64 - UNIVERSE_BITS)
    signature = np.full(bands * rows, 2**32 - 1, np.uint32)
    for i in range(0, len(places), 1024):
        np.minimum(signature, view[places[i : i + 1024]].min(axis=0), out=signature)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in signature.reshape(bands, rows).T:
        keys = mix(keys * U(0x9E3779B97F4A7C15) + column)
    return keys


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """(id, n_shingles, component_id, kept) per row: groups linked by a Jaccard similarity of ``percent``.

    Words are runs of non-white-space, A-Z lower-cased; the set of a text holds its distinct runs
    of ``words`` words.  ``component_id`` is the smallest id reachable over links, ``kept`` marks
    the row that carries it.  Null and wordless texts have no shingles and link with nothing;
    repeated rows each get their row; a null id keeps a null component and is kept.  Other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    bands, rows = banding(percent)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for s in shingle_sets(batch.column("text").to_pylist(), words):
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                keys.append(band_keys(s, bands, rows).view(np.int64) if len(s) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "keys"],
            )

    sketches = docs.mapInArrow(sketch, "id long, n_shingles long, digest binary, keys array<long>")
    sketches = stored(sketches.withColumn("part", part("id")), "sketches")
    # Texts with the same set are one class, compared once.
    classes = stored(
        sketches.where("digest IS NOT NULL AND id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys"), parts_in_use()),
        "classes",
    )
    links = stored(_links(docs, _clusters(classes), words, percent), "links")
    joined = classes.select("digest", "id", "parts").join(
        connected_components(links).withColumnRenamed("node", "id"), "id", "left"
    )
    joined = for_each_part(joined.select("digest", "parts", F.coalesce("component", "id").alias("component")))
    sketches = sketches.withColumn("digest", F.when(F.col("id").isNotNull(), F.col("digest")))
    return sketches.join(joined, ["digest", "part"], "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )


def _clusters(classes: DataFrame) -> DataFrame:
    """(id, cluster, n, part): classes reachable over shared bands; a cluster is named after its smallest id."""
    keys = classes.select("id", F.explode("keys").alias("key"), part("id").alias("part"))
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n"), parts_in_use()).where("n > 1")
    pairs = keys.join(for_each_part(shared), ["key", "part"]).where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    nodes = connected_components(pairs).withColumnsRenamed({"node": "id", "component": "cluster"})
    sizes = classes.groupBy("id").agg(F.sum("n").alias("n"))
    return stored(nodes.join(sizes, "id").withColumn("part", part("id")), "members")


def _blocks(members: Column) -> Column:
    """Aggregate: blocks of bounded size for the rows where ``members`` holds."""
    rows, shingles = F.count_if(members), F.sum(F.when(members, F.col("n")).otherwise(0))
    return F.greatest(F.ceil(rows / TILE_ROWS), F.ceil(shingles / TILE_SHINGLES)).cast("int")


def _up_to(blocks: str) -> Column:
    """0 .. ``blocks`` - 1."""
    return F.filter(F.sequence(F.lit(0), F.col(blocks)), lambda k: k < F.col(blocks))


def _links(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Verified links (a, b) that connect what the full sets connect; a tree's worth per tile."""
    block = lambda blocks: F.pmod(F.xxhash64("id"), F.greatest(F.col(blocks), F.lit(1))).cast("int")
    tile = lambda i, j: F.struct(i.cast("int").alias("i"), j.cast("int").alias("j"))
    sizes = members.groupBy("cluster").agg(_blocks(F.lit(True)).alias("blocks"), parts_in_use())
    dealt = members.join(for_each_part(sizes), ["cluster", "part"])
    # The whole corpus is shuffled once, to pick the texts that have anything to meet.  Clusters grow with
    # the corpus, so they are never broadcast.
    texts = stored(docs.join(dealt.select("id", "cluster", "blocks").hint("merge"), "id"), "texts")
    # The first document joins every block of its cluster.
    own = F.when(F.col("id") == F.col("cluster"), _up_to("blocks")).otherwise(F.array(block("blocks")))
    near = stored(_compared(texts.select("id", "cluster", F.transform(own, lambda k: tile(k, k)).alias("tiles"), "text"), words, percent), "near")

    settled = near.where("to_first").select(F.col("b").alias("id"), F.lit(False).alias("loose")).distinct()
    rest = dealt.where("blocks > 1").drop("blocks").join(settled.hint("merge"), "id", "left")
    rest = stored(rest.withColumn("loose", F.coalesce("loose", F.col("id") != F.col("cluster"))), "unsettled")
    sizes = rest.groupBy("cluster").agg(_blocks(F.col("loose")).alias("open"), _blocks(~F.col("loose")).alias("done"), parts_in_use()).where("open > 0")
    if sizes.isEmpty():
        return near.select("a", "b")
    # Unlinked documents meet each other and all that are linked; these do not meet again.
    rest = rest.join(for_each_part(sizes), ["cluster", "part"])
    among = F.transform(_up_to("open"), lambda k: tile(F.least(k, block("open")), F.greatest(k, block("open"))))
    across = F.transform(_up_to("done"), lambda k: tile(block("open"), -1 - k))
    back = F.transform(_up_to("open"), lambda k: tile(k, -1 - block("done")))
    rest = rest.select("id", "cluster", F.when(F.col("loose"), F.concat(among, across)).otherwise(back).alias("tiles"))
    rest = texts.where("blocks > 1").select("id", "text").join(rest.hint("merge"), "id")
    return near.select("a", "b").unionAll(_compared(rest, words, percent).select("a", "b"))


def _compared(placed: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b, to_first) per tile: links that connect what is linked in it, and whether they lead to the cluster's first.

    ``placed`` holds (id, cluster, tiles, text).
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets(batch.column("text").to_pylist(), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("id", "cluster", "tiles")] + [pa.array(found, pa.binary())], ["id", "cluster", "tiles", "shingles"]
            )

    rows = placed.select("id", "cluster", "tiles", "text").mapInArrow(sets, "id long, cluster long, tiles array<struct<i:int,j:int>>, shingles binary")
    rows = rows.select("cluster", F.inline("tiles"), "id", "shingles")
    tiles = rows.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cluster, ids, shingles in _tiles(batches):
            a, b = linked(ids, shingles, percent)
            # A link's first end is reached before its second.
            reached = {cluster}
            for x, y in zip(a, b):
                if x in reached:
                    reached.add(y)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array([x in reached for x in a], pa.bool_())], ["a", "b", "to_first"])

    return tiles.mapInArrow(compare, "a long, b long, to_first boolean")


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[int], list[np.ndarray]]]:
    """Cluster, ids and sets of consecutive rows of one (cluster, i, j)."""
    key, ids, shingles = None, [], []
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("cluster", "i", "j", "id", "shingles")]
        for cluster, i, j, doc, data in zip(*columns):
            if (cluster, i, j) != key:
                if len(ids) > 1:
                    yield key[0], ids, shingles
                key, ids, shingles = (cluster, i, j), [], []
            ids.append(doc)
            shingles.append(np.frombuffer(data, np.uint64))
    if len(ids) > 1:
        yield key[0], ids, shingles


def linked(ids: list[int], shingles: list[np.ndarray], percent: int) -> tuple[list[int], list[int]]:
    """A spanning forest of the links among the given sets, by exact intersection sizes."""
    n = len(ids)
    sizes = np.array([len(s) for s in shingles], np.int64)
    owner = np.repeat(np.arange(n), sizes)
    values, place = np.unique(np.concatenate(shingles), return_inverse=True)
    common = np.bincount(place, minlength=len(values)) > 1
    column = np.cumsum(common) - 1
    keep = common[place]
    owner, place = owner[keep], column[place[keep]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    shared = np.zeros((n, n), np.float64)
    width = max(1024, (1 << 23) // n)
    for low in range(0, int(common.sum()), width):
        s, e = np.searchsorted(place, (low, low + width))
        held = np.zeros((n, min(width, int(common.sum()) - low)), np.float32)
        held[owner[s:e], place[s:e] - low] = 1
        shared += held @ held.T
    union = sizes[:, None] + sizes[None, :] - shared
    near = 100 * shared >= percent * union
    left = np.ones(n, bool)
    a, b = [], []
    for root in range(n):
        if not left[root]:
            continue
        left[root] = False
        front = [root]
        while front:
            at = front.pop()
            new = np.flatnonzero(near[at] & left)
            left[new] = False
            front.extend(new.tolist())
            a += [ids[at]] * len(new)
            b += [ids[i] for i in new]
    return a, b


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the document corpus: runs of three words, similarity 0.85."""
    return near_duplicates(table(spark, data_dir, "documents"), words=3, percent=85)
