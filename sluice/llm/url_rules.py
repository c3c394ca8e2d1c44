"""Deciding by address which pages to read, with rules indexed by their rarest word.

A rule is a regular expression made from a site and path, or from a pattern with wildcards.  Each is
filed under one of the words that any matching address must contain, the one that the fewest addresses
have.  The words of an address fetch the few rules that can match it, and only those are run.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import table
from sluice.session import ship_package

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Addresses of forms, baskets and result lists, which hold no text of their own.
WITHOUT_TEXT = ("/login^", "/signin^", "/signup^", "/logout^", "/cart^", "/checkout^", "/search?", "/wp-login.php^", "?replytocom=", "&replytocom=")
#: Sites and languages to read or leave out.
PAGE_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


@dataclass(frozen=True)
class SiteRule:
    """``text`` is a host and the start of a path; it fits the host, its subdomains and all longer paths."""

    verdict: str
    text: str

    @cached_property
    def expression(self) -> re.Pattern:
        host, slash, path = self.text.encode().partition(b"/")
        return re.compile(rb"(?:[^/]*\.)?" + re.escape(host.lower()) + (re.escape(slash + path) or rb"(?![^/])"))

    def words(self) -> set[bytes]:
        """Words that an address must contain; one at the open end of the path may go on there."""
        text = self.text.encode().lower()
        text += b"/" * (b"/" not in text)
        return {m[0] for m in WORD.finditer(text) if m.end() < len(text)}


@dataclass(frozen=True)
class PatternRule:
    """``text`` occurs in the address in any case; ``*`` stands for anything, ``^`` for a separator or the end."""

    text: str

    @cached_property
    def expression(self) -> re.Pattern:
        special = {b"*": rb".*", b"^": rb"(?:[^0-9a-z_.%\x80-\xff-]|\Z)"}
        parts = re.split(rb"([*^])", self.text.encode())
        return re.compile(b"".join(special.get(p) or re.escape(p) for p in parts), re.IGNORECASE | re.DOTALL)

    def words(self) -> set[bytes]:
        """Words that an address must contain: those with a separator on both sides."""
        text = b"*" + self.text.encode().lower() + b"*"
        return {m[0] for m in WORD.finditer(text) if b"*" not in (text[m.start() - 1 : m.start()], text[m.end() : m.end() + 1])}


class RuleIndex:
    """Rules by the word that is rarest among the addresses; ``counts`` tells how many have each word."""

    def __init__(self, rules: Sequence[SiteRule | PatternRule], counts: dict[bytes, int]):
        self.rules = rules
        self.by_word: dict[bytes, list[int]] = defaultdict(list)
        #: Rules without such a word are candidates for every address.
        self.always: list[int] = []
        for i, rule in enumerate(rules):
            words = rule.words()
            (self.by_word[min(words, key=lambda w: (counts.get(w, 0), w))] if words else self.always).append(i)

    def candidates(self, address: bytes) -> list[SiteRule | PatternRule]:
        """The rules that may match an address, in their own order."""
        found = set(self.always)
        for word in set(WORD.findall(address.lower())):
            found.update(self.by_word.get(word, ()))
        return [self.rules[i] for i in sorted(found)]

    def judge(self, address: bytes, host: bytes, path: bytes) -> tuple[str | None, str, str | None]:
        """(site rule, verdict, pattern) of an address; of the site rules that fit the longest decides."""
        site = pattern = None
        for rule in self.candidates(address):
            if isinstance(rule, SiteRule):
                if (site is None or len(rule.text) > len(site.text)) and rule.expression.match(host + path):
                    site = rule
            elif pattern is None and rule.expression.search(address):
                pattern = rule
        verdict = site.verdict if site else "block" if pattern else "allow"
        return site and site.text, verdict, pattern and pattern.text


def word_counts(addresses: DataFrame, wanted: frozenset[bytes]) -> dict[bytes, int]:
    """How many rows of ``url`` contain each wanted word; a task sends one number per word at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for url in batch.column("url").to_pylist():
                found.update(wanted.intersection(WORD.findall((url or b"").lower())))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counts = addresses.select("url").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}


def url_verdicts(
    pages: DataFrame, rules: Sequence[tuple[str, str]], patterns: Sequence[str] = WITHOUT_TEXT, *, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """(id, host, path, rule, verdict, pattern) per row.

    ``rules`` are (``allow`` or ``block``, host and start of path), see :class:`SiteRule`; the longest that
    fits decides, of equal ones the first.  Where none fits, the address is blocked if it has one of ``patterns``
    (:class:`PatternRule`) and allowed otherwise.  ``host`` is what follows ``://`` in lower case, ``path`` goes
    up to the query; both are empty if the address is null or has no ``://``.  Rows with equal or null ids
    are judged one by one; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    every = [*(SiteRule(*r) for r in rules), *map(PatternRule, patterns)]
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), capitals, capitals.lower()).alias("host"),
        F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
        url.cast("binary").alias("url"),
    )
    index = RuleIndex(every, word_counts(rows, frozenset().union(*(r.words() for r in every))))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).cast(pa.binary()).to_pylist() for c in ("url", "host", "path"))
            found = [index.judge(*row) for row in zip(*columns)]
            names = ("rule", "verdict", "pattern")
            judged = {name: pa.array([f[i] for f in found], pa.string()) for i, name in enumerate(names)}
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in ("id", "host", "path")} | judged)

    found = rows.mapInArrow(judge, "id long, host string, path string, rule string, verdict string, pattern string")
    return found.withColumnRenamed("id", id_col)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to read each page, by PAGE_RULES and the patterns of pages without text."""
    return url_verdicts(table(spark, data_dir, "pages"), PAGE_RULES)
