"""Properties over generated lines with odd characters, checked against brute-force readings."""

from __future__ import annotations

import re
from collections import Counter

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sluice.operators import text as T
from sluice.plans import weather as W

# Letters (ASCII, accented, CJK), digits, separators, quotes, a combining mark, an emoji.
ALPHABET = "abcXYZ éÉçß日本語 \t0123456789_'-,.!?\"́😀"
LINE = st.text(alphabet=ALPHABET, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def ascii_tokens(line: str) -> list[str]:
    """Split at every non-ASCII-letter character, then drop trailing empty tokens."""
    if line == "":
        return [""]
    parts = re.split("[^a-zA-Z]", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def histogram(line: str) -> str:
    counts = Counter(ascii_tokens(line))
    return "{" + ", ".join(f"{t}={n}" for t, n in sorted(counts.items())) + "}"


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=30))
def test_word_counts_and_histograms(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no long, value string")
    got = {r.word: r.n for r in T.global_word_counts(df).collect()}
    want = Counter(w for v in lines for w in regex.findall(r"\p{L}+", v))
    assert got == dict(want)
    hist = {r.line_no: r.histogram for r in T.format_histogram(T.line_word_histogram(df)).collect()}
    assert hist == {i: histogram(v) for i, v in enumerate(lines)}


CSV_LINE = st.one_of(
    st.just("City,Temp,Month,Date"),
    st.text(alphabet="ab ,+-0123456789:/", max_size=25),
    st.builds(lambda c, t, m, d: f"{c},{t},{m},{d}", st.text("ab ", max_size=4), st.integers(-99, 99), st.sampled_from(["", "May"]),
              st.sampled_from(["", "2024-02-29", "2023-02-29", "2024-6-7", "2024"])),
)


@SETTINGS
@given(st.lists(CSV_LINE, min_size=1, max_size=30))
def test_every_csv_line_is_accounted_for(spark, lines):
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "source_path string, line_no long, value string")
    outcomes = Counter(r.outcome for r in W.outcomes(df).collect())
    assert sum(outcomes.values()) == len(lines)
    typed = W.classify(df)
    accepted = typed.where("error IS NULL").count()
    assert accepted == outcomes.get("ACCEPTED", 0)
    assert typed.count() + outcomes.get("HEADER", 0) == len(lines)
    assert typed.where("error IS NULL AND (City IS NULL OR Temp IS NULL)").count() == 0
