"""Vectorised word and shingle hashing over batches of UTF-8 texts, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

#: Bytes hashed at once; a longer text is a group of its own.
GROUP_BYTES = 1 << 20

U = np.uint64
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def groups(texts: list[bytes | None], limit: int = GROUP_BYTES, rows: int = 1 << 30) -> Iterator[tuple[int, int]]:
    """Consecutive (low, high) ranges of ``texts`` of about ``limit`` bytes and at most ``rows`` rows each."""
    low = size = 0
    for i, text in enumerate(texts):
        n = len(text or b"")
        if i > low and (size + n > limit or i - low >= rows):
            yield low, i
            low, size = i, 0
        size += n
    if low < len(texts):
        yield low, len(texts)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Per byte: is it white space, and its random 64-bit value (A-Z as a-z)."""
    space = np.zeros(256, bool)
    space[list(SPACES)] = True
    value = mix(np.arange(1, 257, dtype=np.uint64))
    value[65:91] = value[97:123]
    return space, value


@cache
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, 2**bits of each."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(1 << bits, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all white-space separated, lower-cased words, and each text's word range.

    Text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    space, value = _tables()
    data = np.frombuffer(b"\n".join(t or b"" for t in texts) + b"\n", np.uint8)
    power, inverse = powers(max(20, (len(data) - 1).bit_length()))
    blank = space[data]
    edge = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edge[::2], edge[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value[data] * power[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    lengths = np.array([len(t or b"") + 1 for t in texts])
    bounds = np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))))
    return hashes, bounds


def shingle_sets(texts: list[bytes | None], words: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    for low, high in groups(texts):
        hashes, bounds = word_hashes(texts[low:high])
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            runs = mix(runs * U(_BASE) + hashes[k : k + len(runs)])
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start >= words:
                yield np.unique(runs[start : end - words + 1])
            elif end > start:
                short = np.full(1, end - start, np.uint64)
                for h in hashes[start:end]:
                    short = mix(short * U(_BASE) + h)
                yield short
            else:
                yield np.zeros(0, np.uint64)
