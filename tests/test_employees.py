"""Employee messages: JSON parsing against a brute-force reading, batch and stream loads."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime, timezone

import pytest

from sluice import schemas
from sluice.plans import employees as E
from sluice.sinks.streams import await_all
from sluice.sinks.tables import read_table
from sluice.sources.streams import parquet_stream
from sluice.streaming import loads as L

AT = datetime(2024, 2, 1, tzinfo=timezone.utc)
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

CASES = [
    ('{"name":"Ada","age":36}', ("Ada", 36, None)),
    ('{"name":"Bo","age":"41"}', ("Bo", 41, None)),
    ("{name:'Cy',age:7}", ("Cy", 7, None)),
    ('{"name":"Di","age":5,"x":[1]}', ("Di", 5, None)),
    ('  {\n "name": " Ed ",\n "age": -3\n}\n', (" Ed ", -3, None)),
    ('{"name":"","age":"+5"}', ("", 5, None)),
    ('{"name":"J\\u00fcrgo","age":1,"age":2}', ("Jürgo", 2, None)),
    ('{"name":"Ed"}', (None, None, "MISSING_REQUIRED")),
    ('{"Name":"Flo","Age":9}', (None, None, "MISSING_REQUIRED")),
    ('{"name":null,"age":3}', (None, None, "MISSING_REQUIRED")),
    ('{"name":"Al","age":null}', (None, None, "MISSING_REQUIRED")),
    ('{"name":"Gus","age":1.5}', (None, None, "BAD_VALUE")),
    ('{"name":"Gus","age":"61 years"}', (None, None, "BAD_VALUE")),
    ('{"name":"Gus","age":12345678901234567890}', (None, None, "BAD_VALUE")),
    ('{"name":"Gus","age":true}', (None, None, "BAD_VALUE")),
    ('{"name":42,"age":3}', (None, None, "BAD_VALUE")),
    ('{"name":', (None, None, "MALFORMED_JSON")),
    ('[{"name":"Io","age":1}]', (None, None, "MALFORMED_JSON")),
    ("null", (None, None, "MALFORMED_JSON")),
    ("true", (None, None, "MALFORMED_JSON")),
    ("42", (None, None, "MALFORMED_JSON")),
    ("", (None, None, "MALFORMED_JSON")),
    ("   ", (None, None, "MALFORMED_JSON")),
]


def relaxed_json(text: str):
    """Strict JSON, else the same text with unquoted keys and single quotes made strict."""
    s = text.strip()
    try:
        return json.loads(s)
    except ValueError:
        pass
    t = re.sub(r"'((?:[^'\\]|\\.)*)'", lambda m: json.dumps(m.group(1)), s)
    t = re.sub(r"([{,]\s*)([A-Za-z_$][A-Za-z0-9_$]*)\s*:", r'\1"\2":', t)
    return json.loads(t)


def expected(body: str | None):
    """Brute-force reading of one message body: (Name, Age, error)."""
    if body is None:
        return (None, None, "MALFORMED_JSON")
    try:
        obj = relaxed_json(body)
    except ValueError:
        return (None, None, "MALFORMED_JSON")
    if not isinstance(obj, dict):
        return (None, None, "MALFORMED_JSON")
    name, age = obj.get("name"), obj.get("age")
    if name is None or age is None:
        return (None, None, "MISSING_REQUIRED")
    value = None
    if isinstance(age, int) and not isinstance(age, bool):
        value = age
    elif isinstance(age, str) and re.fullmatch(r"[+-]?[0-9]+", age):
        value = int(age)
    if not isinstance(name, str) or value is None or not LONG_MIN <= value <= LONG_MAX:
        return (None, None, "BAD_VALUE")
    return (name, value, None)


def test_cases(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(CASES)], "i int, value string")
    got = {r.i: (r.Name, r.Age, r.error) for r in E.parse_messages(df).collect()}
    for i, (body, want) in enumerate(CASES):
        assert got[i] == want, (body, got[i])
        assert expected(body) == want, body


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, data_root, data):
    d = f"{data_root}/{data}"
    got = E.employee_json_parse(spark, d).collect()
    bodies = spark.read.parquet(f"{d}/employee_messages.parquet").select("message_id", "value").collect()
    want = Counter((b.message_id, *expected(b.value)) for b in bodies)
    assert Counter((r.message_id, r.Name, r.Age, r.error) for r in got) == want


def test_batch_load_accounts_for_every_message(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/employee_messages.parquet")
    loaded = E.employee_batch_load(spark, sf001).count()
    dead = E.employee_dead_letters(spark, sf001)
    assert loaded + dead.count() == messages.count()
    row = dead.first()
    assert set(json.loads(row.element)) == {"value"}


def _waves(spark, sf001, folder, n=3):
    """Split the message table into n Parquet files, written one at a time into folder."""
    messages = spark.read.parquet(f"{sf001}/employee_messages.parquet")
    parts = messages.randomSplit([1.0] * n, seed=7)
    return parts


def test_stream_equals_batch_and_restart_adds_nothing(spark, sf001, tmp_dir):
    landing, target, dead, cp = (f"{tmp_dir}/{x}" for x in ("landing", "t", "e", "cp"))
    parts = _waves(spark, sf001, landing)
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(landing)
        stream = parquet_stream(spark, landing)
        await_all(L.job_json_stream_load(stream, target, cp, dead, AT))
    stream = parquet_stream(spark, landing)
    await_all(L.job_json_stream_load(stream, target, cp, dead, AT))
    streamed = sorted(map(repr, read_table(spark, target, schemas.EMPLOYEE).collect()))
    batch = sorted(map(repr, E.employee_batch_load(spark, sf001).collect()))
    assert streamed == batch
    total = spark.read.parquet(f"{sf001}/employee_messages.parquet").count()
    assert len(streamed) + read_table(spark, dead).count() == total


def test_dedup_loads_each_message_once(spark, sf001, tmp_dir):
    landing, target, cp = (f"{tmp_dir}/{x}" for x in ("landing", "t", "cp"))
    for part in _waves(spark, sf001, landing):
        part.write.mode("append").parquet(landing)
        await_all([L.job_message_dedup(parquet_stream(spark, landing), target, cp)])
    got = read_table(spark, target).collect()
    ids = [r.message_id for r in got]
    assert len(ids) == len(set(ids))
    bodies = spark.read.parquet(f"{sf001}/employee_messages.parquet").collect()
    want = {b.message_id for b in bodies if expected(b.value)[2] is None}
    assert set(ids) == want


def test_message_stream_read_keeps_every_row(spark, sf001):
    got = L.message_stream_read(spark, sf001).select("message_id", "value").collect()
    rows = spark.read.parquet(f"{sf001}/employee_messages.parquet").select("message_id", "value").collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, rows))


def test_fail_mode_stops_on_first_bad_message(spark, tmp_dir):
    df = spark.createDataFrame([('{"name":"A","age":1}',), ("{bad",)], "value string")
    with pytest.raises(Exception):
        E.job_json_load(df, f"{tmp_dir}/t")


def test_canned_streams_equal_batch(spark, sf001):
    from sluice.plans import weather as W

    assert sorted(map(repr, L.employee_stream_load(spark, sf001).collect())) == sorted(
        map(repr, E.employee_batch_load(spark, sf001).collect())
    )
    assert sorted(map(repr, L.weather_csv_stream_load(spark, sf001).collect())) == sorted(
        map(repr, W.weather_csv_load(spark, sf001).collect())
    )
    dedup = L.employee_message_dedup(spark, sf001)
    assert dedup.count() == dedup.select("message_id").distinct().count()


def test_batch_pre_dedup_keeps_one_row_per_key_and_all_keys(spark):
    from sluice.operators.routing import drop_repeats_in_batches

    rows = [("hot", i) for i in range(5000)] + [(f"k{i}", i) for i in range(300)] + [(None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "message_id string, n long").coalesce(1)
    got = drop_repeats_in_batches(df, "message_id").collect()
    ids = [r.message_id for r in got]
    assert len(ids) == len(set(ids)) and set(ids) == {r[0] for r in rows}
    assert [r.n for r in got if r.message_id == "hot"] == [0]


def test_dedup_loads_exactly_the_accepted_messages(spark, sf001, tmp_dir):
    target = f"{tmp_dir}/t"
    messages = spark.read.parquet(f"{sf001}/employee_messages.parquet")
    await_all([L.job_message_dedup(parquet_stream(spark, f"{sf001}/employee_messages.parquet"), target, f"{tmp_dir}/cp")])
    accepted = E.parse_messages(messages).where("error IS NULL").select("message_id").distinct()
    got = sorted(r.message_id for r in read_table(spark, target).collect())
    assert got == sorted(r.message_id for r in accepted.collect()) and got


@pytest.mark.parametrize("order", ["batch first", "stream first"])
def test_batch_and_stream_share_tables(spark, tmp_dir, order):
    """Rows of both writers stay visible, each once, also after a restart of the stream."""
    target, dead, landing, cp = (f"{tmp_dir}/{x}" for x in ("t", "d", "in", "cp"))

    def batch():
        E.job_json_load(spark.createDataFrame([('{"name":"Ada","age":1}',), ("junk",)], "value string"), target, dead, AT)

    def stream():
        await_all(L.job_json_stream_load(parquet_stream(spark, landing), target, cp, dead, AT))

    spark.createDataFrame([('{"name":"Bo","age":2}',), ("[]",)], "value string").write.parquet(landing)
    for step in (batch, stream) if order == "batch first" else (stream, batch):
        step()
    stream()
    assert sorted(r.Name for r in spark.read.parquet(target).collect()) == ["Ada", "Bo"]
    assert sorted(json.loads(r.element)["value"] for r in read_table(spark, dead).collect()) == ["[]", "junk"]


def test_replayed_batch_is_appended_once(spark, tmp_dir):
    from sluice.sinks.streams import append_once

    for _ in range(2):
        append_once(spark.range(5), f"{tmp_dir}/t", "s-0")
    append_once(spark.range(2), f"{tmp_dir}/t", "s-1")
    assert read_table(spark, f"{tmp_dir}/t").count() == 7


# Deliberately damaged bodies, made up for this test.
@pytest.mark.parametrize("tail", [" junk", '{"name":"B","age":2}', "}", "]", ",", ',{"name":"B","age":2}', "],[{}", ",{}] junk", ",null]"])
def test_text_after_the_object_is_malformed(spark, tail):
    rows = [('{"name":"A","age":1}' + tail,), (' {"name":"A","age":1} ',)]
    got = E.parse_messages(spark.createDataFrame(rows, "value string")).collect()
    assert [r.error for r in got] == ["MALFORMED_JSON", None]


def test_weather_load_through_a_written_copy(spark, sf001, tmp_dir):
    from sluice.plans import weather as W

    lines = spark.read.parquet(f"{sf001}/weather_csv_lines.parquet")
    W.job_csv_load(lines, f"{tmp_dir}/t", f"{tmp_dir}/e", AT, work_dir=f"{tmp_dir}/w")
    assert sorted(map(repr, read_table(spark, f"{tmp_dir}/t").collect())) == sorted(
        map(repr, W.weather_csv_load(spark, sf001).collect())
    )


def test_continuous_trigger_picks_up_new_files_until_stopped(spark, sf001, tmp_dir):
    landing, target, dead, cp = (f"{tmp_dir}/{x}" for x in ("landing", "t", "e", "cp"))
    first, second = spark.read.parquet(f"{sf001}/employee_messages.parquet").randomSplit([1.0, 1.0], seed=4)
    first.write.parquet(landing)
    queries = L.job_json_stream_load(parquet_stream(spark, landing), target, cp, dead, AT, trigger="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
        second.write.mode("append").parquet(landing)
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    total = first.count() + second.count()
    assert read_table(spark, target).count() + read_table(spark, dead).count() == total
