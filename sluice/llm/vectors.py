"""Near-duplicate embeddings by tiled comparison in principal-component order.

Vectors are scaled to length one and rotated so that the first dimensions carry the most.  A tile
adds up products from the front; what the rest can still add is bounded by the norms of the two
tails, and a pair is given up once it cannot reach the threshold.  Near vectors also differ little
in the first dimension alone, so vectors are dealt into strips of it and only strips that touch
are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import connected_components, for_each_part, part, parts_in_use, stored, table
from sluice.session import ship_package

#: Vectors from which the rotation is learnt, by a hash of their id; any rotation gives the same links.
SAMPLE_ROWS = 20_000
TILE_ROWS = 1024
FIRST_DIMENSIONS = 8


def rotations(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Per vector length the principal axes, strongest first, of a bounded sample."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()
    sizes: dict[int, list] = {}
    for v in rows.column("vector").to_pylist():
        sizes.setdefault(len(v), []).append(v)
    out = {}
    for size, found in sizes.items():
        x = unit(np.array(found, np.float64))
        out[size] = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    return out


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, safe for very large and very small components."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def near_pairs(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of a, row of b) of rotated unit vectors whose product may reach ``least``."""
    size = a.shape[1]
    rest_a, rest_b = (np.sqrt(np.maximum(0, np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1])) for x in (a, b))
    done = min(FIRST_DIMENSIONS, size)
    product = a[:, :done] @ b[:, :done].T
    if done < size:
        i, j = np.nonzero(product + np.outer(rest_a[:, done], rest_b[:, done]) >= least)
    else:
        i, j = np.nonzero(product >= least)
    product = product[i, j]
    while done < size:
        more = min(size, 2 * done)
        # Blocks keep the gathered rows small when a tile is full of near vectors.
        for s in range(0, len(i), 1 << 16):
            part = slice(s, s + (1 << 16))
            product[part] += np.einsum("ij,ij->i", a[i[part], done:more], b[j[part], done:more])
        bound = product if more == size else product + rest_a[i, more] * rest_b[j, more]
        keep = bound >= least
        i, j, product, done = i[keep], j[keep], product[keep], more
    return i, j


def vector_duplicates(
    vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.98
) -> DataFrame:
    """(id, n_links, component_id, kept) per row: vectors of one label linked by cosine similarity.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id
    reachable.  A vector links with nothing if it or its label is null, if it is empty or zero, or if a
    component is null, infinite or not a number; vectors of different lengths do not link.
    Repeated rows count as vectors of their own; other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    # Equal vectors are one class, compared once.
    keyed = rows.withColumn("key", F.when(usable, F.sha2(F.concat_ws(",", F.transform("vector", lambda x: (x + 0.0).cast("string"))), 256)))
    keyed = keyed.withColumn("part", part("id"))
    good = keyed.where("key IS NOT NULL")
    classes = stored(good.groupBy("label", "key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"), parts_in_use()), "vectors")
    found = stored(_compare(classes, cosine), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "id")
    joined = classes.select("label", "key", "id", "copies", "parts").join(links, "id", "left").join(groups, "id", "left")
    links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    joined = for_each_part(joined.select("label", "key", "parts", F.coalesce("component", "id").alias("component"), links))
    component = F.coalesce("component", "id")
    return keyed.select("id", "label", "key", "part").join(joined, ["label", "key", "part"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _compare(classes: DataFrame, cosine: float) -> DataFrame:
    """(id, links, other) per class and tile: copies linked there, and a neighbour in a spanning forest."""
    axes = classes.sparkSession.sparkContext.broadcast(rotations(classes))
    gap = math.sqrt(2 - 2 * cosine) + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strips = []
            for v in batch.column("vector").to_pylist():
                x = unit(np.array([v], np.float64))[0]
                first = float(x @ axes.value[len(v)][:, 0]) if len(v) in axes.value else float(x[0])
                strips.append(int(first // gap))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("label", "id", "copies", "vector")] + [pa.array(strips, pa.int32())],
                ["label", "id", "copies", "vector", "strip"],
            )

    kind = classes.schema["label"].dataType.simpleString()
    placed = classes.select("label", "id", "copies", "vector").mapInArrow(place, f"label {kind}, id long, copies long, vector array<double>, strip int")
    placed = placed.withColumn("size", F.size("vector")).withColumn("part", part("id"))
    key = ["label", "size", "strip"]
    counts = placed.groupBy(*key).agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("blocks"), parts_in_use())
    # Own strip and the one above: each touching pair of strips is met from its lower one.
    above = counts.select("label", "size", (F.col("strip") - 1).alias("strip"), F.col("blocks").alias("above"))
    below = counts.select("label", "size", (F.col("strip") + 1).alias("strip"), F.col("blocks").alias("below"))
    counts = counts.join(above, key, "left").join(below, key, "left").fillna(0, ["above", "below"])
    placed = placed.join(for_each_part(counts), [*key, "part"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))

    def tiles(count: str, strip: int, first, second):
        """One tile per block 0 .. count-1 of a strip: (lower strip, strips apart, block, block)."""
        blocks = F.filter(F.sequence(F.lit(0), F.greatest(F.col(count), F.lit(1)) - 1), lambda _: F.col(count) > 0)
        return F.transform(blocks, lambda k: F.struct((F.col("strip") - strip).alias("low"), F.lit(strip if count != "above" else 1).alias("apart"), first(k).alias("i"), second(k).alias("j")))

    block = F.col("block")
    met = F.concat(
        tiles("blocks", 0, lambda k: F.least(k, block), lambda k: F.greatest(k, block)),
        tiles("above", 0, lambda k: block, lambda k: k),
        tiles("below", 1, lambda k: k, lambda k: block),
    )
    rows = placed.withColumn("tile", F.explode(met)).select("label", "size", "tile.*", "strip", "block", "id", "copies", "vector")
    key = ["label", "size", "low", "apart", "i", "j"]
    rows = rows.repartition(*key).sortWithinPartitions(*key)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, members in _grouped(batches, key):
            ids, copies = (np.array([m[c] for m in members], np.int64) for c in ("id", "copies"))
            # The first side of a tile is its lower strip, or its lower block.
            side = np.array([m["strip"] == tile[2] if tile[3] else m["block"] == tile[4] for m in members])
            x = np.array([m["vector"] for m in members], np.float64)
            yield from _tile_links(ids, copies, side, x, axes.value.get(x.shape[1]), alone=not tile[3] and tile[4] == tile[5])

    def _tile_links(ids, copies, side, x, axis, alone) -> Iterator[pa.RecordBatch]:
        z = unit(x) if axis is None else unit(x) @ axis
        a, b = (np.arange(len(x)),) * 2 if alone else (np.flatnonzero(side), np.flatnonzero(~side))
        if not len(a) or not len(b):
            return
        i, j = near_pairs(z[a], z[b], cosine - 1e-9)
        i, j = a[i], b[j]
        u = unit(x)
        exact = np.concatenate([np.einsum("ij,ij->i", u[i[s : s + 65536]], u[j[s : s + 65536]]) for s in range(0, len(i), 65536)] or [np.zeros(0)])
        keep = (exact >= cosine) & (i != j)
        i, j = i[keep], j[keep]
        if not alone:
            i, j = np.concatenate((i, j)), np.concatenate((j, i))
        links = np.bincount(i, copies[j], len(x)).astype(np.int64)
        other = _forest(i, j, len(x))
        at = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(links[at]), pa.array(ids[other[at]])], ["id", "links", "other"])

    return rows.mapInArrow(compare, "id long, links long, other long")


def _forest(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """Per vertex the smallest vertex of its component; the pairs are given in both directions."""
    root = np.arange(n)
    while len(i):
        new = root.copy()
        np.minimum.at(new, i, root[j])
        new = new[new]
        if (new == root).all():
            break
        root = new
    return root


def _grouped(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[tuple[tuple, list[dict]]]:
    """Consecutive rows with equal key columns."""
    at, members = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if (here := tuple(row[k] for k in key)) != at:
                if members:
                    yield at, members
                at, members = here, []
            members.append(row)
    if members:
        yield at, members


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings of equal label at a cosine of 0.98."""
    return vector_duplicates(table(spark, data_dir, "embeddings"))
