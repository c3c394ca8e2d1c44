"""Byte-pair encoding as a streaming transducer with bounded lookahead, and its decoder.

A piece is read once from left to right.  For every prefix there is exactly one token that can
end it, found from the vocabulary and a test whether two neighbouring tokens would have been
merged differently.  A token is written as soon as every continuation agrees on it, which the
lookahead computed from the merge list bounds, so a piece of any length needs constant memory.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import table
from sluice.llm.pretokens import pieces, slices
from sluice.llm.words import groups
from sluice.session import ship_package

#: Token pairs that a Python worker remembers.
PAIRS = 500_000
#: Bytes that a Python worker uses for each of two generations of encoded pieces, about; an entry's
#: objects and its place in the table take ENTRY_BYTES.
MEMORY_BYTES = 128 << 20
ENTRY_BYTES = 160
#: Longer pieces are not remembered.
KEPT_BYTES = 40


def byte_characters() -> dict[str, int]:
    """The printable stand-in character of every byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Transducer:
    """Encoder and decoder of one byte-level vocabulary file (its JSON text)."""

    def __init__(self, model: str):
        spec = json.loads(model)
        splitter = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or splitter.get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        if splitter.get("add_prefix_space") or not splitter.get("use_regex", True):
            raise ValueError("prefix spaces and unsplit text are not supported")
        stand_in = byte_characters()
        vocab = {bytes(map(stand_in.__getitem__, t)): i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text_of = {i: t for t, i in vocab.items()} | {i: t.encode() for t, i in self.special.items()}
        #: Rank of the merge of two tokens, keyed first << 32 | second.
        self.ranks: dict[int, int] = {}
        #: token -> (rank of the merge that makes it, left part, right part); a byte has rank -1
        self.made: dict[int, tuple[int, int, int]] = {i: (-1, i, i) for t, i in vocab.items() if len(t) == 1}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = (bytes(map(stand_in.__getitem__, t)) for t in (pair.split(" ") if isinstance(pair, str) else pair))
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self.ranks[a << 32 | b] = rank
            self.made.setdefault(whole, (rank, a, b))
        #: Two neighbouring tokens as one number, first << 32 | second: do they stay apart?
        self.apart: dict[int, bool] = {}
        self.token_of = {t: i for t, i in vocab.items() if i in self.made and self._reachable(i)}
        self.longest = max(map(len, self.token_of))
        #: Lengths of the tokens that end with three given bytes, longest first; those of one and two bytes may
        #: end any text.
        lengths: dict[bytes, set[int]] = {}
        for text in self.token_of:
            if len(text) > 2:
                lengths.setdefault(text[-3:], {1, 2}).add(len(text))
        self.lengths = {end: tuple(sorted(found, reverse=True)) for end, found in lengths.items()}
        self.lookahead = self._sufficient_lookahead()
        #: Encoded pieces of the current and the previous generation.
        self.kept: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}
        self.used = 0

    def _reachable(self, token: int) -> bool:
        """Whether the token's own text encodes to it: no earlier merge breaks the last one."""
        rank, a, b = self.made[token]
        return rank < 0 or self._boundary_holds(a, b, rank)

    def _boundary_holds(self, a: int, b: int, before: int = 1 << 40) -> bool:
        """Whether no merge across the boundary of ``a`` and ``b`` comes before rank ``before``.

        Takes back the merges on both sides of the boundary, latest first.  The parts that then
        touch were neighbours until the merge taken back; had their own merge been due earlier,
        it would have crossed the boundary.  Of equal merges the left one comes first.
        """
        rank_of, made, never = self.ranks.get, self.made, 1 << 40
        while True:
            if rank_of(a << 32 | b, never) < before:
                return False
            rank_a, _, inner_a = made[a]
            rank_b, inner_b, _ = made[b]
            if rank_a < 0 and rank_b < 0:
                return True
            if rank_a > rank_b:
                a, before = inner_a, rank_a
            else:
                b, before = inner_b, rank_b + 1

    def _sufficient_lookahead(self) -> int:
        """Bytes after a boundary that can still decide about it, from the merge list.

        A merge depends on its right part being left alone, which an earlier merge that starts
        in that part's right edge can prevent, which depends on a still earlier one, and so on.
        """
        reach: dict[int, int] = {}
        most = self.longest
        for pair in sorted(self.ranks, key=self.ranks.__getitem__):
            a, b = pair >> 32, pair & 0xFFFFFFFF
            edge, beyond = b, 0
            while True:
                beyond = max(beyond, reach.get(edge, 0))
                if self.made[edge][0] < 0:
                    break
                edge = self.made[edge][2]
            here = len(self.text_of[b]) + beyond
            reach[a] = max(reach.get(a, 0), here)
            most = max(most, here)
        return most

    def _fits(self, pair: int) -> bool:
        """Whether the second token of a pair can follow the first, remembered."""
        if len(self.apart) >= PAIRS:
            self.apart.clear()
        fits = self.apart[pair] = self._boundary_holds(pair >> 32, pair & 0xFFFFFFFF)
        return fits

    def stream(self, data: bytes) -> Iterator[list[int]]:
        """Token ids of one piece, written in lists as they become stable.

        Every prefix has exactly one token that can end it; ``tokens`` and ``starts`` hold it and where it
        starts, for the positions from ``done`` on.
        """
        find, known, fits, lengths = self.token_of.get, self.apart.get, self._fits, self.lengths.get
        tokens, starts = [-1], [0]
        done, step = 0, 2 * (self.lookahead + self.longest)
        for at in range(1, len(data) + 1):
            room = at - done
            for size in lengths(data[at - 3 : at], (2, 1)) if at > 2 else (2, 1):
                if size > room or (token := find(data[at - size : at])) is None:
                    continue
                before = tokens[room - size]
                if before < 0:
                    break
                pair = before << 32 | token
                apart = known(pair)
                if fits(pair) if apart is None else apart:
                    break
            else:
                raise ValueError("the vocabulary lacks some bytes")
            tokens.append(token)
            starts.append(at - size)
            if room >= step and at < len(data):
                live = set(range(at - self.longest + 1, at + 1))
                while len(live) > 1:
                    live.add(starts[(latest := max(live)) - done])
                    live.remove(latest)
                stable = live.pop()
                yield self._path(tokens, starts, stable, done)
                tokens, starts = tokens[stable - done :], starts[stable - done :]
                done = stable
        yield self._path(tokens, starts, len(data), done)

    @staticmethod
    def _path(tokens: list[int], starts: list[int], at: int, done: int) -> list[int]:
        """The tokens from ``done`` up to ``at``."""
        out = []
        while at > done:
            out.append(tokens[at - done])
            at = starts[at - done]
        return out[::-1]

    def _packed(self, piece: bytes) -> bytes:
        """The piece's ids as little-endian 32-bit integers, remembered when it is short."""
        if len(piece) > KEPT_BYTES:
            return b"".join(np.array(ids, "<u4").tobytes() for ids in self.stream(piece))
        found = self.before.get(piece) or self.kept.get(piece)
        if found is None:
            (ids,) = self.stream(piece)
            found = b"".join([i.to_bytes(4, "little") for i in ids])
        if self.used >= MEMORY_BYTES:
            self.before, self.kept, self.used = self.kept, {}, 0
        self.kept[piece] = found
        self.used += ENTRY_BYTES + len(piece) + len(found)
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        for content, token in self.special.items():
            if content in text:
                between = token.to_bytes(4, "little")
                return between.join(self.encode(part) for part in text.split(content))
        out, make = [], self._packed
        for part in slices(text):
            kept = self.kept
            out.append(b"".join([kept.get(p) or make(p) for p in pieces(part)]))
        return b"".join(out)

    def decode(self, ids: bytes, chunk: int = 1 << 18) -> str:
        """Text of packed ids; a character split over tokens is finished when its last byte arrives."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        numbers, get = np.frombuffer(ids, "<u4"), self.text_of.__getitem__
        out = [machine.decode(b"".join(map(get, numbers[i : i + chunk].tolist()))) for i in range(0, len(numbers), chunk)]
        return "".join(out) + machine.decode(b"", final=True)


@cache
def transducer(model: str) -> Transducer:
    """One transducer per vocabulary and Python worker."""
    return Transducer(model)


def encode_and_decode(
    docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = False
) -> DataFrame:
    """(id, ids, decoded) per row: packed token ids, and the text that they decode to.

    ``keep_text`` adds the text itself, for comparison.

    ``vocabulary`` is the path of a byte-level BPE vocabulary in JSON; its text is sent to the
    executors.  ``ids`` holds little-endian unsigned 32-bit integers.  The vocabulary's special
    strings become their own ids wherever they occur.  A null text counts as empty and gives empty
    ids; invalid UTF-8 is read as replacement characters; ids may repeat or be null; other columns
    are ignored.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = transducer(model.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for low, high in groups(texts, 4 << 20):
                ids = [coder.encode((t or b"").decode("utf-8", "replace")) for t in texts[low:high]]
                decoded = [coder.decode(i) for i in ids]
                columns = {
                    "id": batch.column("id").slice(low, high - low),
                    "ids": pa.array(ids, pa.binary()),
                    "decoded": pa.array(decoded, pa.string()),
                }
                if keep_text:
                    columns["text"] = batch.column("text").slice(low, high - low)
                yield pa.RecordBatch.from_pydict(columns)

    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    found = docs.mapInArrow(run, "id long, ids binary, decoded string" + ", text binary" * keep_text)
    return found.withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_and_decode(table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
