"""Column expressions for splitting and rendering text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word of the global count: a maximal run of Unicode letters (general category L).
UNICODE_WORD = r"\p{L}+"
# The per-line histogram ends a token at every character that is not an ASCII letter.
NOT_ASCII_LETTER = "[^a-zA-Z]"
# Everything up to and including the last ASCII letter of a line.
UP_TO_LAST_ASCII_LETTER = r"(?s)^(.*[a-zA-Z])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_words(text: Column | str) -> Column:
    """The words of ``text`` in order: maximal runs of letters; case and accents kept.

    Digits, apostrophes, underscores, combining marks, punctuation and white space separate
    words, and no empty word is produced.
    """
    return F.regexp_extract_all(_col(text), F.lit(UNICODE_WORD), 0)


def ascii_tokens(text: Column | str) -> Column:
    """Tokens ending at every non-ASCII-letter character, with trailing empty tokens dropped.

    Inner and leading empty tokens stay: ``'-a'`` gives ``['', 'a']``.  An empty line gives
    ``['']``; a non-empty line without ASCII letters gives ``[]``.
    """
    text = _col(text)
    head = F.regexp_extract(text, UP_TO_LAST_ASCII_LETTER, 1)
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(head == "", F.array().cast("array<string>"))
        .otherwise(F.split(head, NOT_ASCII_LETTER, -1))
    )


def render_histogram(counts: Column | str) -> Column:
    """Render ``array<struct<token, n>>`` as ``{a=1, b=2}``; an empty or NULL array as ``{}``."""
    entries = F.transform(
        _col(counts), lambda e: F.concat(e["token"], F.lit("="), e["n"].cast("string"))
    )
    entries = F.coalesce(entries, F.array().cast("array<string>"))
    return F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}"))


def render_count(word: Column | str, n: Column | str) -> Column:
    """Render a count as ``word: n``."""
    return F.concat(_col(word), F.lit(": "), _col(n).cast("string"))
