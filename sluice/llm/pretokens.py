"""Splitting text into the pieces that byte-level BPE merges within, vectorised per text."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np

SPACE, LETTER, NUMBER, OTHER = range(4)
#: Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings after an apostrophe that are pieces of their own.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
SLICE_CHARS = 1 << 20


@cache
def character_classes() -> np.ndarray:
    """Per code point: white space, letter, number or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut where a piece starts: at a blank after a non-blank."""
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def pieces(text: str) -> list[bytes]:
    """The pieces of one slice in UTF-8, in order.

    A piece is an apostrophe ending, or a run of letters, of numbers or of other characters with
    the blank before it, or white space; the last character of a white-space run stays apart
    from the rest of the run when something follows.
    """
    if not text:
        return []
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    code = data if len(data) == len(text) else np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    kind = character_classes()[code]
    change = np.empty(len(code), bool)
    change[0] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:])
    blank = code == 32
    starts = change.copy()
    starts[1:] &= ~blank[:-1] | (kind[1:] == SPACE)
    # The last character of a white-space run that something follows.
    starts[:-1] |= change[1:] & (kind[:-1] == SPACE)
    for at in np.flatnonzero(change & (code == 39)).tolist() if "'" in text else ():
        ending = next((e for e in ENDINGS if text.startswith(e, at + 1)), None)
        if ending and not (at and blank[at - 1]):
            starts[at + 1] = False
            after = at + 1 + len(ending)
            if after < len(text) and kind[after] == LETTER:
                starts[after] = True
    cuts = np.flatnonzero(starts)[1:]
    if code is not data:
        width = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF).astype(np.int64)
        cuts = (np.cumsum(width) - width)[cuts]
    # 0xFF never occurs in UTF-8.
    return np.insert(data, cuts, 255).tobytes().split(b"\xff")
