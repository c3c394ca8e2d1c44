"""Removing passages that an earlier document already has, byte for byte.

Every passage of the least length holds a fingerprint, the smallest hash of its short substrings, so
two equal passages hold the same one.  Neighbouring passages with one fingerprint form a segment.  Of equal
segments all but the first document's are repeats as a whole, which their hashes tell.  Only where
different segments share a fingerprint is text compared: they meet in one task, which sorts their
suffixes by the difference-cover method and compares neighbours to find the first document of every passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import Scratch, table
from sluice.llm.suffixes import equal_prefixes, suffix_order
from sluice.llm.words import U, groups, mix, powers
from sluice.session import ship_package

#: Bytes of segments sorted together.
SORTED_BYTES = 1 << 20
#: A fingerprint with more segments, or with SORTED_BYTES of them, would fill a task; its passages are
#: grouped by their bytes.  A chunk so stays below twice SORTED_BYTES, which can be sorted.
CROWDED = 4096
#: Passages found in more than one of so many rows are common; there are fewer than this.
COMMON = 4096


def _sums(data: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of the bytes' random values times powers of a base, and the powers of its inverse."""
    value = mix(np.arange(1, 257, dtype=np.uint64) * U(seed))
    power, inverse = powers(max(20, len(data).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value[data] * power[: len(data)], out=total[1:])
    return total, inverse


def fingerprints(data: np.ndarray, length: int) -> np.ndarray:
    """The fingerprint of every passage of ``length`` bytes, by its start."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    gram = max(8, length // 3)
    total, inverse = _sums(data, 0xD6E8FEB86659FD93)
    hashes = mix((total[gram:] - total[:-gram]) * inverse[: len(data) - gram + 1])
    width, have = length - gram + 1, 1
    while have < width:
        step = min(have, width - have)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        have += step
    return hashes


def segments(texts: list[bytes | None], length: int) -> tuple[np.ndarray, ...]:
    """(text, start, passages, fingerprint, hash) of every segment: at most ``length`` neighbouring passages of one
    text with the same fingerprint, and a hash of all their bytes."""
    data = np.frombuffer(b"".join(t or b"" for t in texts), np.uint8)
    sizes = np.array([len(t or b"") for t in texts], np.int64)
    ends = np.cumsum(sizes)
    least = fingerprints(data, length)
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    # A passage lies within one text; as it is longer than one byte, gaps separate those of different texts.
    inside = np.arange(length, length + len(least)) <= ends[owner]
    same = inside[1:] & inside[:-1] & (least[1:] == least[:-1])
    head = np.flatnonzero(inside & ~np.concatenate(([False], same))[: len(least)])
    tail = np.flatnonzero(inside & ~np.concatenate((same, [False]))[: len(least)])
    pieces = (tail - head) // length + 1
    step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    head, tail = np.repeat(head, pieces) + step * length, np.repeat(tail, pieces)
    count = np.minimum(tail - head, length - 1) + 1
    total, inverse = _sums(data, 0x9FB21C651E98DF25)
    hashes = mix((total[head + count - 1 + length] - total[head]) * inverse[head] + count.astype(np.uint64))
    text = owner[head]
    return text, head - (ends - sizes)[text], count, least[head], hashes


def remove_repeats(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 50, carry: tuple[str, ...] = (), whole_characters: bool = False
) -> DataFrame:
    """(id, n_bytes, spans, kept, carried) per row: the text without passages that a smaller id also has.

    A byte goes if some ``length`` bytes around it also occur in a row with a smaller id; passages may
    overlap and are judged on the input.  ``spans`` are the removed (start, end) byte ranges, longest
    possible, and ``kept`` the remaining bytes.  Repeats inside one text stay.  Null, empty and shorter
    texts lose nothing; rows that share an id count as one document; a row with a null id is left
    alone.  With ``whole_characters`` a UTF-8 character that a cut would split goes as a whole, so that ``kept``
    is text again.  The columns named in ``carry`` are returned unchanged in the struct ``carried``, others are
    ignored.
    """
    if length < 16:
        raise ValueError("passages need at least 16 bytes")
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string").cast("binary"), F.lit(b"")).alias("text"), F.struct(F.lit(True).alias("is_row"), *carry).alias("carried"))
    scratch = Scratch(docs.sparkSession, "repeated-text")
    texts = docs.select("id", "text").where("id IS NOT NULL")
    found = scratch.store(_repeated_segments(texts, length), "found")
    alone, crowded = (_with_text(texts, found.where(kind), length) for kind in ("NOT crowded", "crowded"))
    compared = scratch.store(_earlier_passages(alone, length).unionByName(_earlier_single_passages(crowded, scratch, length)), "compared")
    # Runs of passages that an earlier document has; they grow with the corpus, so they are never broadcast.
    taken = found.where("mark IS NULL").select("id", "start", "n").unionByName(compared)
    taken = taken.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            spans, kept = [], []
            for text, starts, counts in zip(texts, batch.column("starts"), batch.column("counts")):
                if not starts.is_valid:
                    spans.append([])
                    kept.append(text)
                    continue
                data = np.frombuffer(text, np.uint8)
                first = starts.values.to_numpy()
                last = first + counts.values.to_numpy() - 1 + length
                # Rows that share an id may differ in length.
                here = last <= len(data)
                change = np.bincount(first[here], minlength=len(data) + 1) - np.bincount(last[here], minlength=len(data) + 1)
                gone = np.cumsum(change[:-1]) > 0
                if whole_characters:
                    gone = np.logical_or.reduceat(gone, lead := np.flatnonzero(data & 0xC0 != 0x80))[np.searchsorted(lead, np.arange(len(data)), "right") - 1]
                turn = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])))).tolist()
                spans.append([{"start": a, "end": b} for a, b in zip(turn[::2], turn[1::2])])
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary()), batch.column("carried")],
                ["id", "n_bytes", "spans", "kept", "carried"],
            )

    span = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    found = docs.join(taken.hint("merge"), "id", "left").select("id", "text", "starts", "counts", "carried")
    schema = "id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary, carried "
    found = found.mapInArrow(remove, schema + docs.schema["carried"].dataType.simpleString())
    return found.withColumn("carried", F.col("carried").dropFields("is_row") if carry else F.lit(None)).withColumnRenamed("id", id_col)


def _repeated_segments(texts: DataFrame, length: int) -> DataFrame:
    """(mark, crowded, id, start, n): ``n`` passages from ``start`` that an earlier document has (``mark`` is null),
    and segments to compare with different ones of the same fingerprint ``mark``, which may be ``crowded``.

    Equal segments of one batch are settled there, so a passage that very many documents have is moved
    once per batch.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            texts = batch.column("text").take(pa.array(order)).to_pylist()
            for low, high in groups(texts):
                text, start, count, mark, value = segments(texts[low:high], length)
                owner = ids[low + text]
                # Segments come by rising id, so the first of each class has the smallest.
                key = mix(mark ^ mix(value))
                by_key = np.argsort(key, kind="stable")
                first = np.concatenate(([True], key[by_key][1:] != key[by_key][:-1]))[: len(key)]
                least = np.empty(len(key), np.int64)
                least[by_key] = owner[by_key][first][np.cumsum(first) - 1]
                known = owner != least
                # Settled segments only travel along, spread evenly.
                mark = np.where(known, mix(value ^ owner.astype(np.uint64)), mark).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (mark, value.view(np.int64), owner, start, count, known)], names)

    names = ["mark", "hash", "id", "start", "n", "known"]
    rows = texts.mapInArrow(cut, "mark long, hash long, id long, start long, n long, known boolean")
    rows = rows.repartition("mark").sortWithinPartitions("mark", "hash", "id")

    most = min(CROWDED, SORTED_BYTES // (2 * length))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Undecided segments of the last fingerprint; once it is crowded, only that and its last class.
        waiting, last = [np.zeros(0, np.int64)] * 5, None
        for batch in chain(batches, [None]):
            rows = waiting
            if batch is not None:
                columns = [batch.column(name).to_numpy(zero_copy_only=False) for name in names]
                known = columns.pop()
                yield _passages(*(c[known] for c in columns[2:]))
                rows = [np.concatenate((w, c[~known])) for w, c in zip(waiting, columns)]
            mark, value, ids, start, count = rows
            if not len(mark):
                continue
            new_mark = np.concatenate(([True], mark[1:] != mark[:-1]))
            new_class = new_mark | np.concatenate(([True], value[1:] != value[:-1]))
            group, kind = np.cumsum(new_mark) - 1, np.cumsum(new_class) - 1
            least = ids[new_class]
            goes_on = last is not None and mark[0] == last[0]
            if goes_on and value[0] == last[1]:
                least[0] = last[2]
            repeated = ids != least[kind]
            yield _passages(ids[repeated], start[repeated], count[repeated])
            several = np.bincount(group, new_class) > 1
            crowded = np.bincount(group, ~repeated) > most
            crowded[0] |= goes_on
            ask = ~repeated & (several | crowded)[group]
            last, waits = None, np.zeros(len(mark), bool)
            if crowded[-1]:
                last = mark[-1], value[-1], least[-1]
            elif batch is not None:
                waits = (group == group[-1]) & ~repeated
            waiting = [r[waits] for r in rows]
            ask &= ~waits
            yield _passages(ids[ask], start[ask], count[ask], mark[ask], crowded[group[ask]])

    return rows.mapInArrow(settle, "mark long, crowded boolean, id long, start long, n long")


def _passages(ids, starts, counts, marks=None, crowded=None) -> pa.RecordBatch:
    marks = pa.nulls(len(ids), pa.int64()) if marks is None else pa.array(marks)
    crowded = pa.nulls(len(ids), pa.bool_()) if crowded is None else pa.array(crowded)
    return pa.RecordBatch.from_arrays([marks, crowded, *map(pa.array, (ids, starts, counts))], ["mark", "crowded", "id", "start", "n"])


def _with_text(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(mark, id, start, data): the bytes of the ``wanted`` segments."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                text = text.as_py()
                starts, counts, marks = (batch.column(c)[i].values.to_numpy() for c in ("starts", "counts", "marks"))
                here = starts + counts - 1 + length <= len(text)
                starts, counts, marks = starts[here], counts[here], marks[here]
                data = [text[a:b] for a, b in zip(starts.tolist(), (starts + counts - 1 + length).tolist())]
                ids = pa.array(np.full(len(data), batch.column("id")[i].as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(marks), ids, pa.array(starts), pa.array(data, pa.binary())], ["mark", "id", "start", "data"])

    lists = [F.collect_list(c).alias(name) for c, name in (("start", "starts"), ("n", "counts"), ("mark", "marks"))]
    wanted = wanted.groupBy("id").agg(*lists)
    return texts.join(wanted.hint("merge"), "id").mapInArrow(cut, "mark long, id long, start long, data binary")


def _earlier_passages(segments: DataFrame, length: int) -> DataFrame:
    """(id, start, n): the runs of passages in ``segments`` that one with a smaller id and the same fingerprint has."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunks(batches):
            rows = _worth_sorting(rows, length)
            found: tuple[list, ...] = ([], [], [])
            ids = np.array([r[1] for r in rows], np.int64)
            for row, least in zip(rows, first_ids([r[3] for r in rows], ids, length) if rows else ()):
                turn = np.flatnonzero(np.diff(np.concatenate(([False], least < row[1], [False]))))
                found[0].extend([row[1]] * (len(turn) // 2))
                found[1].extend((turn[::2] + row[2]).tolist())
                found[2].extend((turn[1::2] - turn[::2]).tolist())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["id", "start", "n"])

    return segments.repartition("mark").sortWithinPartitions("mark").mapInArrow(sort, "id long, start long, n long")


def _worth_sorting(rows: list[tuple], length: int) -> list[tuple]:
    """The parts of segments (mark, id, start, data) that may hold a passage of another one.

    Most segments share their fingerprint by chance.  A passage whose hash occurs once has no equal, so
    every segment is cut down to what lies between its first and last passage with a repeated hash.
    """
    data = np.frombuffer(b"".join(r[3] for r in rows), np.uint8)
    total, inverse = _sums(data, 0x9FB21C651E98DF25)
    hashes = mix((total[length:] - total[:-length]) * inverse[: len(data) - length + 1])
    sizes = np.array([len(r[3]) for r in rows])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(rows)), sizes)[: len(hashes)]
    inside = np.flatnonzero(np.arange(length, length + len(hashes)) <= ends[owner])
    hashes = hashes[inside]
    ordered = np.sort(hashes)
    low = U((1 << 22) - 1)
    repeated = np.zeros(1 << 22, bool)
    repeated[ordered[1:][ordered[1:] == ordered[:-1]] & low] = True
    at = inside[repeated[hashes & low]]
    of = owner[at]
    first = np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1]))[: len(of)])
    last = np.concatenate((first[1:], [len(of)]))[: len(first)] - 1
    begin = (ends - sizes)[of[first]]
    out = []
    for k, a, b in zip(of[first].tolist(), (at[first] - begin).tolist(), (at[last] - begin + length).tolist()):
        mark, i, start, text = rows[k]
        out.append((mark, i, start + a, text[a:b]))
    return out


def _earlier_single_passages(segments: DataFrame, scratch: Scratch, length: int) -> DataFrame:
    """As :func:`_earlier_passages` for crowded fingerprints: every passage is a row and found by its bytes.

    Passages that very many rows have are broadcast, as there are few such, and the others joined.
    """
    places = F.sequence(F.lit(0), F.length("data") - length)
    parts = segments.select("id", "start", "data", F.explode(places).alias("at"))
    parts = parts.select("id", (F.col("start") + F.col("at")).alias("start"), F.substring("data", F.col("at") + 1, F.lit(length)).alias("data"))
    firsts = parts.groupBy("data").agg(F.min("id").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    firsts = scratch.store(firsts, "single-passages")
    total = firsts.agg(F.sum("rows")).first()[0] or 0
    is_common = F.col("rows") * COMMON > total
    common, rare = F.broadcast(firsts.where(is_common)), firsts.where(~is_common)
    single = parts.join(common, "data").unionByName(parts.join(common.select("data"), "data", "left_anti").join(rare.hint("merge"), "data"))
    return single.where("first < id").select("id", "start", F.lit(1).cast("long").alias("n"))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows (mark, id, start, data) in chunks of about SORTED_BYTES that keep equal marks together."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("mark", "id", "start", "data"))):
            if size > SORTED_BYTES and row[0] != rows[-1][0]:
                yield rows
                rows, size = [], 0
            rows.append(row)
            size += len(row[3]) + 1
    if rows:
        yield rows


def first_ids(segments: list[bytes], ids: np.ndarray, length: int) -> list[np.ndarray]:
    """Per segment and passage start, the smallest id of a segment that holds the passage."""
    data = np.frombuffer(b"\x00".join(segments) + b"\x00", np.uint8)
    sizes = np.array([len(s) for s in segments])
    starts = np.cumsum(sizes + 1) - sizes - 1
    values = data.astype(np.int64) + 2
    values[starts + sizes] = 1
    order = suffix_order(values)
    owner = np.repeat(np.arange(len(segments)), sizes + 1)
    order = order[order + length <= (starts + sizes)[owner[order]]]
    group = np.flatnonzero(~equal_prefixes(data, order, length))
    least = np.minimum.reduceat(ids[owner[order]], group)
    first = np.zeros(len(data), np.int64)
    first[order] = np.repeat(least, np.diff(np.concatenate((group, [len(order)]))))
    return [first[a : a + n - length + 1] for a, n in zip(starts.tolist(), sizes.tolist())]


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier document has."""
    found = remove_repeats(table(spark, data_dir, "documents"), length=50)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
