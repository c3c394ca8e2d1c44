"""People from dump files: whole lines accepted or refused, and the tables of the load."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sluice.plans.people import file_lines, job_people_load, parse_people
from sluice.sinks.tables import read_table

AT = datetime(2024, 7, 1, tzinfo=timezone.utc)
PERSON = r"'([^',]*)','([^',]*)','([0-9]+)','([^',]*)'"


def people_of(line: str) -> list[tuple] | None:
    """The people of a line by one regular expression, or None if the line is bad."""
    if not re.fullmatch(f"{PERSON}(,{PERSON})*,?", line, re.DOTALL):
        return None
    found = [(n, p, int(a), s) for n, p, a, s in re.findall(PERSON, line)]
    return found if all(f[2] < 2**63 for f in found) else None


# Made-up people and damaged lines.
LINES = [
    "'Ada','+0015550101','41','F','Bo','+0025550102','7','',", "'A','1','2','F'", "'','','0',''", "'A','1','2','F',,", ",'A','1','2','F'",
    "'A','1','2'", "'A','1','2','F','B'", "A,1,2,F", "'A','1','2','F' ", "'A','1','-2','F'", "'A','1','','F'", "'A','1',' 2','F'", "'A','1','٣','F'",
    f"'A','1','{2**63 - 1}','F'", f"'A','1','{2**63}','F'", "'A','1','2','F','B','1','x','M'", ",", "'", "''", "'é ','漢','007','\r'", "'A'','1','2','F'",
]


def parsed(spark, lines: list[str]) -> list[list[tuple] | None]:
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string").coalesce(1)
    got = {r.i: r for r in parse_people(rows).collect()}
    assert all((r.error is None) == (r.people is not None) for r in got.values())
    return [None if r.people is None else [(p.name, p.phone, int(p.age), p.sex) for p in r.people] for r in map(got.get, range(len(lines)))]


def test_lines_equal_one_regular_expression(spark):
    assert parsed(spark, LINES) == [people_of(v) for v in LINES]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(["'a'", "'12'", "''", ",", ",", "'", "x", " "]), max_size=24).map("".join), min_size=200, max_size=200))
def test_random_lines_equal_one_regular_expression(spark, lines):
    assert parsed(spark, lines) == [people_of(v) for v in lines]


def test_a_line_of_many_people_takes_linear_time(spark):
    assert [len(p) for p in parsed(spark, ["'A','1','2','F'," * 100_000])] == [100_000]


def test_lines_end_with_lf_or_cr_lf(spark):
    files = spark.createDataFrame([("/a", "1\n\r\n2\r\n3\r4\n\n"), ("/b", ""), ("/c", "5\r\r\n6")], "path string, content string")
    assert Counter(map(tuple, file_lines(files).collect())) == Counter([("/a", "1"), ("/a", "2"), ("/a", "3\r4"), ("/c", "5\r"), ("/c", "6")])


@pytest.mark.parametrize("runs", [1, 2])
def test_people_load_writes_people_and_all_failures(spark, tmp_dir, runs):
    rows = [("/a", "LOADED", None, "\n".join(LINES)), ("/b", "LOADED", None, LINES[1] + "\r\n"), ("/c", "INVALID_UTF8", "INVALID_UTF8", None), ("/d", "LOADED", None, "")]
    files = spark.createDataFrame(rows, "path string, status string, error string, content string")
    for _ in range(runs):
        job_people_load(files, f"{tmp_dir}/people", f"{tmp_dir}/dead", AT)
    want = Counter([("/a", *p) for v in LINES for p in people_of(v) or []] + [("/b", *p) for p in people_of(LINES[1])])
    assert Counter(map(tuple, read_table(spark, f"{tmp_dir}/people").collect())) == Counter({k: runs * n for k, n in want.items()})
    dead = Counter(r.element for r in read_table(spark, f"{tmp_dir}/dead").collect())
    bad = [json.dumps({"path": "/a", "value": v}) for v in LINES if people_of(v) is None] + ['{"path": "/c"}']
    assert Counter(json.dumps(json.loads(e)) for e in dead.elements()) == Counter(bad * runs)
