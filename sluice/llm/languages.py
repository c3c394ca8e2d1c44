"""Languages of a text as a mixture, inferred by expectation-maximisation over letter trigrams.

Every language is a distribution over hashed trigrams.  A text is explained as a mixture of them:
its proportions are the ones that make its trigrams likeliest.  Languages are then dropped, the
weakest first, while the likelihood falls by less than the penalty for keeping one more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import table
from sluice.llm.words import U, groups, mix
from sluice.session import ship_package

BITS = 13
#: Rounds from even proportions, and from the proportions found with one more language.
ROUNDS, MORE_ROUNDS = 7, 3
#: Texts handled together; each needs a row of 2**BITS counters.
TEXTS = 512
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """Per code point: its lower-case form for letters, else a blank."""
    out = np.full(0x110000, 32, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            out[i] = ord(c.lower()[0])
    return out


def trigrams(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, trigram) of every letter trigram in order, and whether each text has a letter.

    Runs of other characters count as one blank; trigrams may span the blank between two words.
    """
    joined = b"\x00".join(t or b"" for t in texts) + b"\x00"
    code = np.frombuffer(joined.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    stop = code == 0
    if int(stop.sum()) != len(texts):  # zero characters inside a text are blanks
        parts = [(t or b"").decode("utf-8", "replace").replace("\x00", " ") for t in texts]
        code = np.frombuffer(("\x00".join(parts) + "\x00").encode("utf-32-le"), np.uint32)
        stop = code == 0
    letter = _letters()[code]
    blank = letter == 32
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    keep |= stop
    place = np.flatnonzero(keep)
    letter = letter[place].astype(np.uint64)
    sizes = np.diff(np.searchsorted(place, np.flatnonzero(stop), "right"), prepend=0)
    owner = np.repeat(np.arange(len(texts)), sizes)
    lettered = np.bincount(owner, ~blank[place], len(texts)) > 0
    gram = (mix(letter[:-2] << U(42) | letter[1:-1] << U(21) | letter[2:]) >> U(64 - BITS)).astype(np.int64)
    same = owner[:-2] == owner[2:]
    return owner[:-2][same], gram[same], lettered


def trigram_counts(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, trigram, count) of each text's distinct trigrams, and whether each text has a letter."""
    owner, gram, lettered = trigrams(texts)
    counts = np.bincount(owner << BITS | gram, minlength=len(texts) << BITS)
    cell = np.flatnonzero(counts)
    return cell >> BITS, cell & ((1 << BITS) - 1), counts[cell], lettered


class MixtureModel:
    """Trigram distributions of the learnt languages and the inference of a text's mixture."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        share = np.stack([counts[k] for k in self.languages], axis=1) + 0.2 if counts else np.ones((1 << BITS, 0))
        self.chance = share / share.sum(axis=0)

    def proportions(self, text: np.ndarray, gram: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
        """Language proportions per text; dropped languages have zero."""
        n = len(self.languages)
        starts = np.searchsorted(text, np.arange(texts))
        used = np.diff(np.concatenate((starts, [len(text)]))) > 0
        total = np.maximum(1, np.bincount(text, count, texts))
        chance = self.chance[gram]
        active = np.ones((texts, n), bool)
        even = active / max(1, n)
        mixture, best = self._fit(chance, count, text, starts, used, total, active, even, ROUNDS)
        for _ in range(n - 1):
            # Try without the weakest language of each text that has more than one left.
            weakest = np.where(active, mixture, 2).argmin(axis=1)
            trial = active.copy()
            trial[np.arange(texts), weakest] = False
            several = active.sum(axis=1) > 1
            trial[~several] = active[~several]
            if not several.any():
                break
            less, value = self._fit(chance, count, text, starts, used, total, trial, mixture, MORE_ROUNDS)
            accept = several & (best - value < np.log(total + 1) + 1)
            active[accept], mixture[accept], best[accept] = trial[accept], less[accept], value[accept]
            if not accept.any():
                break
        return mixture

    @staticmethod
    def _fit(chance, count, text, starts, used, total, active, mixture, rounds):
        """Proportions and log-likelihood after some rounds from ``mixture``, active languages only."""
        mixture = np.where(active, np.maximum(mixture, 1e-3), 0)
        value = np.zeros(len(mixture))
        for _ in range(rounds):
            joint = chance * mixture[text]
            evidence = joint.sum(axis=1)
            joint *= (count / evidence)[:, None]
            mixture[used] = np.add.reduceat(joint, starts[used], axis=0) / total[used, None]
            # Keep a trace of every active language, so that rounding cannot zero the evidence.
            mixture = np.where(active, np.maximum(mixture, 1e-9), 0)
        if used.any():
            value[used] = np.add.reduceat(count * np.log((chance * mixture[text]).sum(axis=1)), starts[used])
        return mixture / mixture.sum(axis=1, keepdims=True), value


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> MixtureModel:
    """Trigram counts of every language over all given rows, summed per task and then per trigram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, names = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
            for low, high in groups(texts, rows=TEXTS):
                text, gram, _ = trigrams(texts[low:high])
                known, which = np.unique(np.array(names[low:high], object), return_inverse=True)
                cells = np.bincount(which[text] << BITS | gram, minlength=len(known) << BITS)
                for name, part in zip(known, cells.reshape(len(known), -1)):
                    sums[name] = sums.get(name, 0) + part
        for name, total in sums.items():
            gram = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(gram)), pa.array(gram), pa.array(total[gram])], ["lang", "gram", "n"]
            )

    ship_package(docs.sparkSession)
    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("binary").alias("text"))
    rows = rows.where("lang IS NOT NULL AND text IS NOT NULL").mapInArrow(count, "lang string, gram long, n long")
    found = rows.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()  # at most languages x trigrams
    sums = {}
    for name, part in found.groupby("lang"):
        sums[name] = np.bincount(part["gram"], part["n"], 1 << BITS)
    return MixtureModel(sums)


def languages(docs: DataFrame, model: MixtureModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, mixture) per row: main language, its proportion, and all proportions.

    Whole texts count.  A null text or one without a letter, and any text when no language was
    learnt, is ``und`` with score 0 and an empty mixture.  Of equal proportions the language first
    in the alphabet wins.  Repeated rows and null ids each get a row; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixtures, names = shared.value, shared.value.languages
        for batch in batches:
            texts = batch.column("text").to_pylist()
            lang, score, parts = [], [], []
            for low, high in groups(texts, rows=TEXTS):
                text, gram, count, lettered = trigram_counts(texts[low:high])
                share = mixtures.proportions(text, gram, count, high - low) if names else None
                for i, known in enumerate(lettered):
                    row = share[i] if known and names else np.zeros(0)
                    lang.append(names[int(row.argmax())] if len(row) else UNDETERMINED)
                    score.append(float(min(1, row.max(initial=0))))
                    parts.append([(names[k], float(row[k])) for k in np.flatnonzero(row > 1e-6)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(parts, pa.map_(pa.string(), pa.float64()))],
                ["id", "lang_pred", "score", "mixture"],
            )

    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    found = docs.mapInArrow(run, "id long, lang_pred string, score double, mixture map<string,double>")
    return found.withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids, by checksum, is kept out of training."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = languages(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture")
