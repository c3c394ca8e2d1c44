"""Text quality as a generalised additive model with pairwise interactions.

Each feature has a lookup table over its bins, and so has each chosen pair of features.  The
tables grow by cyclic boosting: one shallow tree per feature and round, fitted to what the others
leave unexplained.  A score is the sum of the looked-up values, so a batch is a few gathers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import stored, table
from sluice.llm.words import groups, word_hashes
from sluice.session import ship_package

#: Labelled rows used for fitting, chosen by a hash of their id; statistics of 32 bins need no more.
TRAINING_ROWS = 60_000
BINS = 32
PAIR_BINS = 8
PAIRS = 12
WINDOW = 40
UPPER, LOWER, DIGIT, MARK, SYMBOL, BLANK, HIGH = range(7)
FEATURES = (
    "log_words", "upper", "digit", "mark", "symbol", "accented", "word_length", "shouted", "decorated", "bare_symbol",
    "repeated_next", "distinct_words", "top_word", "repeated_lines", "short_words", "long_words", "capitalised",
    "worst_shouted", "worst_decorated", "worst_bare", "worst_repeated", "words_per_mark",
)


@cache
def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, SYMBOL, np.uint8)
    kinds[65:91], kinds[97:123], kinds[48:58], kinds[128:] = UPPER, LOWER, DIGIT, HIGH
    kinds[[9, 10, 11, 12, 13, 32]] = BLANK
    kinds[list(b".,;:'\"()?-")] = MARK
    return kinds


def _share(flags: np.ndarray, bounds: np.ndarray, count: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return (total[bounds[1:]] - total[bounds[:-1]]) / count


def _worst(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text the largest share of flagged words in any WINDOW consecutive words."""
    total = np.concatenate(([0], np.cumsum(flags)))
    out = np.zeros(len(bounds) - 1)
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        width = min(WINDOW, b - a)
        if width:
            out[i] = (total[a + width : b + 1] - total[a : b + 1 - width]).max() / width
    return out


def features(texts: list[bytes | None]) -> np.ndarray:
    """One row of FEATURES per text, from its characters, words and lines as a whole."""
    kinds = _byte_kinds()
    raw = np.frombuffer(b"\n".join(t or b"" for t in texts) + b"\n", np.uint8)
    kind = kinds[raw]
    edges = np.concatenate(([0], np.cumsum([len(t or b"") + 1 for t in texts])))
    size = np.maximum(1, np.diff(edges) - 1)
    hashes, bounds = word_hashes(texts)
    edge = np.flatnonzero(np.diff(kind == BLANK, prepend=True))
    starts, ends = edge[::2], edge[1::2]
    words = np.maximum(1, np.diff(bounds))

    def inside(which: int) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(kind == which)))
        return total[ends] - total[starts]

    length = ends - starts
    upper, symbol, lower = inside(UPPER), inside(SYMBOL), inside(LOWER)
    shouted = (upper > 1) & (lower == 0)
    decorated = (symbol > 0) & (symbol < length)
    bare = symbol == length
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    first = bounds[:-1][np.diff(bounds) > 0]
    again[first] = False
    out = np.zeros((len(texts), len(FEATURES)), np.float32)
    distinct, top, lines = np.ones(len(texts)), np.zeros(len(texts)), np.zeros(len(texts))
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if b > a:
            runs = np.diff(np.flatnonzero(np.diff(np.sort(hashes[a:b]), prepend=0, append=0)))
            distinct[i], top[i] = len(runs) / (b - a) ** 0.8, runs.max(initial=1) / (b - a)
            parts = (texts[i] or b"").split(b"\n")
            lines[i] = 1 - len(set(parts)) / len(parts)
    columns = {
        "log_words": np.log1p(np.diff(bounds)),
        "upper": _share(kind == UPPER, edges, size), "digit": _share(kind == DIGIT, edges, size),
        "mark": _share(kind == MARK, edges, size), "symbol": _share(kind == SYMBOL, edges, size),
        "accented": _share(kind == HIGH, edges, size), "word_length": _share(length, bounds, words),
        "shouted": _share(shouted, bounds, words), "decorated": _share(decorated, bounds, words),
        "bare_symbol": _share(bare, bounds, words), "repeated_next": _share(again, bounds, words),
        "distinct_words": distinct, "top_word": top, "repeated_lines": lines,
        "short_words": _share(length < 3, bounds, words), "long_words": _share(length > 12, bounds, words),
        "capitalised": _share(kinds[raw[starts]] == UPPER, bounds, words),
        "worst_shouted": _worst(shouted, bounds), "worst_decorated": _worst(decorated, bounds),
        "worst_bare": _worst(bare, bounds), "worst_repeated": _worst(again, bounds),
        "words_per_mark": words / (1 + _share(kind == MARK, edges, np.ones(len(texts)))),
    }
    for k, name in enumerate(FEATURES):
        out[:, k] = columns[name]
    return out


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value per bin of a small regression tree over ordered bins."""
    value = np.full(len(gradient), gradient.sum() / (weight.sum() + 1))
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = g**2 / (w + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > gradient.sum() ** 2 / (weight.sum() + 1) + 1e-9:
            value[:cut] = _shallow_tree(gradient[:cut], weight[:cut], depth - 1)
            value[cut:] = _shallow_tree(gradient[cut:], weight[cut:], depth - 1)
    return value


class AdditiveModel:
    """Lookup tables per feature and per pair of features, fitted by cyclic boosting."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 120, rate: float = 0.2):
        if not len(y):
            x = np.zeros((1, x.shape[1]), np.float32)
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        self.coarse = [np.unique(np.quantile(c, np.linspace(0, 1, PAIR_BINS + 1)[1:-1])) for c in x.T]
        self.tables = np.zeros((x.shape[1], BINS))
        mean = min(max(float(y.mean()) if len(y) else 0.5, 1e-3), 1 - 1e-3)
        self.base = float(np.log(mean / (1 - mean)))
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables = np.zeros((0, PAIR_BINS * PAIR_BINS))
        if len(np.unique(y)) < 2:
            return
        fine, rough = self._bins(x, self.cuts), self._bins(x, self.coarse)
        total = np.full(len(y), self.base)
        for _ in range(rounds):
            for k in range(x.shape[1]):
                gradient, weight = self._steps(total, y, fine[:, k], BINS)
                step = rate * _shallow_tree(gradient, weight)
                self.tables[k] += step
                total += step[fine[:, k]]
        # The pairs that explain most of what single features leave.
        gains = []
        for a in range(x.shape[1]):
            for b in range(a):
                gradient, weight = self._steps(total, y, rough[:, a] * PAIR_BINS + rough[:, b], PAIR_BINS**2)
                gains.append(((gradient**2 / (weight + 1)).sum(), a, b))
        self.pairs = [(a, b) for _, a, b in sorted(gains, reverse=True)[:PAIRS]]
        self.pair_tables = np.zeros((len(self.pairs), PAIR_BINS**2))
        for _ in range(rounds // 2):
            for k, (a, b) in enumerate(self.pairs):
                cell = rough[:, a] * PAIR_BINS + rough[:, b]
                gradient, weight = (v.reshape(PAIR_BINS, -1) for v in self._steps(total, y, cell, PAIR_BINS**2))
                # A tree that cuts one feature and then the other within each part.
                parts = _shallow_tree(gradient.sum(1), weight.sum(1), 1)
                step = np.zeros((PAIR_BINS, PAIR_BINS))
                for part in np.unique(parts):
                    rows = parts == part
                    step[rows] = _shallow_tree(gradient[rows].sum(0), weight[rows].sum(0), 1)
                step = rate * step.ravel()
                self.pair_tables[k] += step
                total += step[cell]

    @staticmethod
    def _steps(total: np.ndarray, y: np.ndarray, bins: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(bins, y - p, n), np.bincount(bins, p * (1 - p), n)

    @staticmethod
    def _bins(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.searchsorted(c, v, "right") for c, v in zip(cuts, x.T)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        fine, rough = self._bins(x, self.cuts), self._bins(x, self.coarse)
        total = self.base + self.tables[np.arange(x.shape[1]), fine].sum(axis=1)
        for (a, b), values in zip(self.pairs, self.pair_tables):
            total += values[rough[:, a] * PAIR_BINS + rough[:, b]]
        return 1 / (1 + np.exp(-total))


def text_features(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, features) per row; null and empty texts have the features of no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [features(texts[low:high]) for low, high in groups(texts)] or [np.zeros((0, len(FEATURES)))]
            rows = pa.array(list(np.concatenate(found).astype(np.float32)), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), rows], ["id", "features"])

    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return docs.mapInArrow(run, "id long, features array<float>")


def scored(docs: DataFrame, model: AdditiveModel, column: str, *, text_col: str = "text") -> DataFrame:
    """``docs`` with the model's score of every whole text as ``column``, in one pass and no shuffle."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = texts.tolist()
        parts = [shared.value.score(features(found[low:high])) for low, high in groups(found)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(column, score(F.col(text_col).cast("string").cast("binary")))


def fit_to_texts(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> AdditiveModel:
    """A model from the labelled documents alone, measuring no other text."""
    ship_package(docs.sparkSession)
    sample = _sample(labels, label_col, id_col)
    labelled = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample.select("id")), "id", "left_semi")
    return fit(text_features(labelled, id_col="id"), labels, label_col, id_col)


def _sample(labels: DataFrame, label_col: str, id_col: str) -> DataFrame:
    """(id, label) of at most TRAINING_ROWS labelled rows in the order of an id hash."""
    rows = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
    return rows.where("id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS)


def fit(measured: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id") -> AdditiveModel:
    """A model of a 0/1 label, from a bounded sample of labelled rows."""
    rows = measured.join(F.broadcast(_sample(labels, label_col, id_col)), "id").select("features", "label").orderBy("id").limit(2 * TRAINING_ROWS).toArrow()
    x = np.array(rows.column("features").to_pylist(), np.float32).reshape(-1, len(FEATURES))
    return AdditiveModel(x, rows.column("label").to_numpy().astype(float))


def quality_scores(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """(id, score) per row: the chance that ``label_col`` is 1, learnt from ``labels`` by text alone.

    Whole texts are measured.  Null and empty texts are scored like any other, as having no words.
    Labels other than 0 and 1 are ignored; without labels, or with only one kind, every text gets
    their mean (0.5 without any).  Repeated rows are scored alike; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    measured = stored(text_features(docs, id_col=id_col, text_col=text_col), "features")
    model = docs.sparkSession.sparkContext.broadcast(fit(measured, labels, label_col, id_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.value.score(x))], ["id", "score"])

    return measured.mapInArrow(run, "id long, score double").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids, by checksum, is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = table(spark, data_dir, "labels").where(~held_out)
    scores = quality_scores(table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
