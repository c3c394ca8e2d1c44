"""Benchmark passages in documents, found by the q-gram lemma and confirmed by banded alignment.

Text and passages are compared in lower case, with single blanks for punctuation and white space of
any script, as UTF-8 bytes.
An occurrence of a passage of m characters with at most e edits keeps at least m - q + 1 - q * e of
the passage's q-grams, all within e diagonals of each other.  Shared q-grams are counted in
overlapping bands of diagonals; only regions that reach the bound are aligned.  Runs of one letter
share a q-gram on every diagonal: of equal q-grams of a passage one per band is kept, and regions that
overlap are aligned as one, so that such text takes time in proportion to its length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import table
from sluice.llm.words import U, groups, mix
from sluice.session import ship_package

Q = 10
EDITS_PERCENT = 8
#: Passages are searched in blocks of about this many characters, each sent to the executors alone.
BLOCK_CHARS = 1 << 23
#: Shared q-grams counted at once.
HITS = 1 << 21
#: Code points from here on have neither case nor punctuation.
CASELESS = 0x20000


@cache
def _folding() -> np.ndarray:
    """Per byte its compared form: lower case, and a blank for white space and ASCII punctuation."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    for low, high in ((0, 48), (58, 65), (91, 97), (123, 128)):
        table[low:high] = 32
    return table


@cache
def _forms() -> np.ndarray:
    """Per code point below CASELESS the UTF-8 bytes of its compared form, filled up with zeros.

    No form is longer than the character itself.  Invisible format characters have none.
    """
    points = [chr(i) for i in range(CASELESS)]
    forms = {}
    for c in points:
        kind = unicodedata.category(c)
        if kind[0] in "PZ" or kind in ("Cc", "Sk"):
            forms[c] = " "
        elif kind == "Cf":
            forms[c] = ""
        elif kind != "Cs":
            lower = c.casefold() if len(c.casefold()) == 1 else c.lower()[0]
            if len(lower.encode()) > len(c.encode()):
                forms[lower] = c
            elif lower != c:
                forms.setdefault(c, lower)
    encoded = b"".join(forms.get(c, c).encode("utf-8", "surrogatepass").ljust(4, b"\0") for c in points)
    return np.frombuffer(encoded, np.uint8).reshape(-1, 4)


def _fold_characters(raw: np.ndarray, data: np.ndarray) -> None:
    """Put the compared form of every character beyond ASCII into ``data``, zeros where it is shorter."""
    follows = np.concatenate((raw & 0xC0 == 0x80, np.zeros(3, bool)))
    for size, low, high in ((2, 0xC2, 0xE0), (3, 0xE0, 0xF0), (4, 0xF0, 0xF5)):
        at = np.flatnonzero((raw >= low) & (raw < high))
        for k in range(1, size):
            at = at[follows[at + k]]
        code = raw[at].astype(np.int32) & (0x7F >> size)
        for k in range(1, size):
            code = code << 6 | raw[at + k] & 0x3F
        at, code = at[code < CASELESS], code[code < CASELESS]
        form = _forms()[code]
        for k in range(size):
            data[at + k] = form[:, k]


def folded(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in compared form, where each byte came from, and the bounds of each text.

    Every text ends with a zero byte, which no q-gram may cross.
    """
    raw = np.frombuffer(b"\x00".join(t or b"" for t in texts) + b"\x00", np.uint8)
    ends = np.cumsum(np.array([len(t or b"") + 1 for t in texts], np.int64)) - 1
    data = _folding()[raw]
    place = np.arange(len(raw))
    if len(raw) and raw.max() > 127:
        _fold_characters(raw, data)
        data[ends] = 1
        place = np.flatnonzero(data)
    data[ends] = 0
    data = data[place]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    place = place[keep]
    return data[keep], place, np.searchsorted(place, np.concatenate(([0], ends + 1)))


def grams(data: np.ndarray) -> np.ndarray:
    """Hash of the Q bytes from every place on, zero where they run over a text's end."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    word = np.ndarray((len(data),), "<u8", padded, strides=(1,))
    out = mix(word[:n] * U(0x9E3779B97F4A7C15) ^ word[Q - 8 : Q - 8 + n])
    stops = np.flatnonzero(data == 0)
    for back in range(Q):
        at = stops - back
        out[at[(at >= 0) & (at < n)]] = 0
    return out


def edits(passage: bytes, region: bytes, budget: int) -> tuple[int, int]:
    """(edits, end) of the best alignment of the whole passage with a part of the region.

    Fills the alignment table one passage character at a time over the whole region, which is
    the passage's length plus the band; more than ``budget`` edits count as budget + 1.
    """
    found = region.find(passage)
    if found >= 0:
        return 0, found + len(passage)
    text = np.frombuffer(region, np.uint8)
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for k, c in enumerate(passage, 1):
        new = row + 1
        np.minimum(new[1:], row[:-1] + (text != c), out=new[1:])
        new[0] = k
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() > budget:
            return budget + 1, 0
    end = int(row.argmin())
    return int(row[end]), end


def _merged(regions: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, low, high) regions in order, those that touch as one."""
    last = None
    for text, k, low, high in sorted(regions):
        if last and last[:2] == (text, k) and low <= last[3]:
            last = text, k, last[2], max(last[3], high)
            continue
        if last:
            yield last
        last = text, k, low, high
    if last:
        yield last


class Passages:
    """The q-gram index of one block of passages."""

    def __init__(self, items: list[tuple[int, bytes]]):
        data, _, bounds = folded([t for _, t in items])
        # Blanks at either end do not count.
        self.items = [(i, data[a : b - 1].tobytes().strip(b" ")) for (i, _), a, b in zip(items, bounds[:-1], bounds[1:])]
        self.items = [(i, t) for i, t in self.items if t]
        joined, _, bounds = folded([t for _, t in self.items])
        values = grams(joined)
        owner = np.repeat(np.arange(len(self.items)), np.diff(bounds))[: len(values)]
        used = values != 0
        offset = (np.arange(len(values)) - bounds[owner])[used]
        values, owner = values[used], owner[used]
        self.length = np.array([len(t) for _, t in self.items], np.int64)
        self.budget = self.length * EDITS_PERCENT // 100
        # Short passages get no more edits than leave one shared q-gram.
        self.budget = np.clip(self.budget, 0, np.maximum(0, (self.length - Q) // Q))
        self.bound = np.maximum(1, self.length - Q + 1 - Q * self.budget)
        # Of equal q-grams in one strip of a passage the first is enough.
        width = self.budget[owner] + 1
        order = np.lexsort((offset, owner, values))
        values, owner, offset, strip = (c[order] for c in (values, owner, offset, offset // width))
        first = np.ones(len(values), bool)
        first[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1]) | (strip[1:] != strip[:-1])
        self.values, self.owner, self.offset = values[first], owner[first], offset[first]
        self.bits = 24
        self.filter = np.zeros(1 << self.bits, bool)
        self.filter[self.values >> U(64 - self.bits)] = True
        self.short = [k for k, n in enumerate(self.length) if n < Q]

    def search(self, texts: list[bytes | None]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, start byte, end byte, edits) of the best occurrence of each item in each text."""
        data, place, bounds = folded(texts)
        lengths = np.concatenate(([0], np.cumsum([len(t or b"") + 1 for t in texts])))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, k, low, high in _merged([*self._regions(data, bounds), *self._short(data, bounds)]):
            low, high = max(low, bounds[text]), min(high, bounds[text + 1] - 1)
            n, end = edits(self.items[k][1], data[low:high].tobytes(), int(self.budget[k]))
            if n <= self.budget[k]:
                last = low + end - 1
                first = max(low, last + 1 - int(self.length[k]))
                start, stop = place[first] - lengths[text], place[last] + 1 - lengths[text]
                # A compared form may be shorter than its character, which belongs to the passage as a whole.
                while stop < len(texts[text]) and texts[text][stop] & 0xC0 == 0x80:
                    stop += 1
                best[text, k] = min(best.get((text, k), (n, start, stop)), (n, start, stop))
        for (text, k), (n, start, stop) in best.items():
            yield text, self.items[k][0], int(start), int(stop), n

    def _regions(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        values = grams(data)
        at = np.flatnonzero(self.filter[values >> U(64 - self.bits)] & (values != 0))
        low, high = np.searchsorted(self.values, values[at], "left"), np.searchsorted(self.values, values[at], "right")
        count = high - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        longest = int(self.length.max(initial=0))
        found: list[np.ndarray] = []
        shared: list[np.ndarray] = []
        total = np.cumsum(count)
        pieces = np.searchsorted(total, np.arange(HITS, total[-1] + HITS, HITS), "left") + 1 if len(at) else ()
        start = 0
        for stop in pieces:
            part = slice(start, stop)
            start, n = stop, count[part]
            if not len(n):
                continue
            hit = np.repeat(low[part] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            owner = self.owner[hit]
            strip = (np.repeat(at[part], n) - self.offset[hit] + longest) // (self.budget[owner] + 1)
            # A band is three strips wide, so that neither edits nor left-out q-grams can part an occurrence.
            keys = np.concatenate([owner << 40 | (strip + 2 - k) for k in range(3)])
            for column, new in zip((found, shared), np.unique(keys, return_counts=True)):
                column.append(new)
        if not found:
            return
        keys, place = np.unique(np.concatenate(found), return_inverse=True)
        shared_by = np.bincount(place, np.concatenate(shared))
        enough = shared_by >= self.bound[keys >> 40]
        for key in keys[enough].tolist():
            k, band = key >> 40, (key & (1 << 40) - 1) - 2
            width = int(self.budget[k]) + 1
            start = band * width - longest
            # Occurrences may begin anywhere in the band.
            first, last = start - width, start + int(self.length[k]) + 4 * width
            low_text = int(np.searchsorted(bounds, max(first, 0), "right")) - 1
            high_text = int(np.searchsorted(bounds, min(last, len(data)) - 1, "right")) - 1
            for text in range(max(low_text, 0), min(high_text, len(bounds) - 2) + 1):
                yield text, k, first, last

    def _short(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Passages too short for a q-gram must occur as they are, as whole words."""
        whole = data.tobytes() if self.short else b""
        for k in self.short:
            for text, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                at = (b" " + whole[a : b - 1] + b" ").find(b" " + self.items[k][1] + b" ")
                if at >= 0:
                    yield text, k, int(a) + at, int(a) + at + int(self.length[k])


def _indexes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[Broadcast]:
    """The benchmark's index in blocks of about BLOCK_CHARS, sent to the executors one by one."""
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).cast("binary").alias("text"))
    items = items.where("text IS NOT NULL")
    blocks = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(Passages([(r.item, bytes(r.text)) for r in rows]))


def without_passages(
    docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, in one pass and no shuffle."""
    ship_package(docs.sparkSession)
    for index in _indexes(benchmark, item_col, item_text_col):
        docs = docs.where(_is_clean(index)(F.col(text_col).cast("string").cast("binary")))
    return docs


def _is_clean(index: Broadcast):
    """A column function: does a text hold none of the index's passages?"""

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        found, out = texts.tolist(), np.ones(len(texts), bool)
        for low, high in groups(found):
            out[[low + hit[0] for hit in index.value.search(found[low:high])]] = False
        return pd.Series(out)

    return clean


def contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """(id, item, start, end, edits): benchmark passages that occur in a text, whole and nearly unchanged.

    Up to EDITS_PERCENT of a passage's characters may be inserted, deleted or replaced; case,
    punctuation and white space do not count.  ``start`` and ``end`` are byte offsets in the text's
    UTF-8; of several occurrences the one with the fewest edits is returned, the first of equals.  Null, empty or wordless texts and passages
    match nothing; repeated rows match on their own; other columns are ignored.  The benchmark is
    searched in blocks of BLOCK_CHARS, so what an executor holds does not grow with it.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    found = None
    for index in _indexes(benchmark, item_col, item_text_col):

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, texts = batch.column("id").to_pylist(), batch.column("text").to_pylist()
                for low, high in groups(texts):
                    hits = list(index.value.search(texts[low:high]))
                    columns = list(zip(*hits)) or [()] * 5
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[low + t] for t in columns[0]], pa.int64())] + [pa.array(c, pa.int64()) for c in columns[1:]],
                        ["id", "item", "start", "end", "edits"],
                    )

        part = docs.mapInArrow(search, "id long, item long, start long, end long, edits long")
        found = part if found is None else found.unionAll(part)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document of the corpus contains, with its place and edits."""
    return contaminated_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
