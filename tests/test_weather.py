"""Weather CSV load: hand-built cases, expected-result SQL, laws and the empty-table guard."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from sluice import schemas
from sluice.plans import weather as W
from sluice.sinks.tables import TableNotEmptyError, read_table, table_exists, table_write_empty
from tests.compare import assert_same_rows

AT = datetime(2024, 2, 1, tzinfo=timezone.utc)

CASES = [
    ("City,Temp,Month,Date", "HEADER"),
    ("# City,Temp,Month,Date v2", "HEADER"),
    ("﻿City,Temp,Month,Date", "HEADER"),
    ("city,temp,month,date", "BAD_VALUE"),
    ("Oslo,-4,January,2022-01-15", ("Oslo", -4, "January", date(2022, 1, 15))),
    ("Lima,22", ("Lima", 22, None, None)),
    ("Lima,22,,", ("Lima", 22, None, None)),
    ("Rome,18,,2022-04-02", ("Rome", 18, "", date(2022, 4, 2))),
    (",7,May,2022-05-01", ("", 7, "May", date(2022, 5, 1))),
    ("Kyiv,9,May,2022-05-01,,", ("Kyiv", 9, "May", date(2022, 5, 1))),
    ("Nice, 7,May,2022-6-7", ("Nice", 7, "May", date(2022, 6, 7))),
    ("Nice,+5,May,", ("Nice", 5, "May", None)),
    ("Oslo,4,May,2022-05-01,x", "TOO_MANY_FIELDS"),
    ('"Paris, TX",30,July,2022-07-01', "TOO_MANY_FIELDS"),
    ("Bern", "MISSING_REQUIRED"),
    (",,,", "MISSING_REQUIRED"),
    ("", "MISSING_REQUIRED"),
    ("Bern,,May", "MISSING_REQUIRED"),
    ("Pune,21.5,June,2022-06-21", "BAD_VALUE"),
    ("Cork,8,February,2022-02-30", "BAD_VALUE"),
    ("Riga,3,March,2022", "BAD_VALUE"),
    ("Riga,3,March,2022/05/01", "BAD_VALUE"),
    ("Riga,3,March,2022-05-01 10:00", "BAD_VALUE"),
    ("Riga,12C,March,2022-05-01", "BAD_VALUE"),
    ("Riga,99999999999999999999,March,2022-05-01", "BAD_VALUE"),
    ("Riga,-,March,2022-05-01", "BAD_VALUE"),
]


@pytest.fixture()
def case_lines(spark):
    rows = [("f.csv", i + 1, v) for i, (v, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "source_path string, line_no long, value string")


def test_outcomes_of_cases(case_lines):
    got = {r.line_no: r for r in W.outcomes(case_lines).collect()}
    for i, (_, want) in enumerate(CASES):
        r = got[i + 1]
        if isinstance(want, tuple):
            assert r.outcome == "ACCEPTED", (i, r)
            assert (r.City, r.Temp, r.Month, r.Date) == want
        else:
            assert r.outcome == want, (CASES[i], r)
            if want != "HEADER":
                assert (r.City, r.Temp, r.Month, r.Date) == (None, None, None, None)


def test_error_record_shape(spark):
    lines = spark.createDataFrame([("Bern",)], "value string")
    failed = W.classify(lines)
    rec = W.error_records(failed, ["value"], AT)
    row = rec.selectExpr("exception_type", "element", "unix_micros(ingestion_timestamp) AS us").collect()[0]
    assert row.exception_type == "MISSING_REQUIRED"
    assert row.element == '{"value":"Bern"}'
    assert row.us == int(AT.timestamp()) * 1_000_000


def test_load_accounts_for_every_line(spark, case_lines, tmp_dir):
    W.job_csv_load(case_lines, f"{tmp_dir}/t", f"{tmp_dir}/e", AT)
    loaded = read_table(spark, f"{tmp_dir}/t").count()
    errors = read_table(spark, f"{tmp_dir}/e").count()
    headers = sum(1 for _, w in CASES if w == "HEADER")
    assert loaded + errors + headers == len(CASES)
    W.job_csv_load(case_lines, f"{tmp_dir}/t", f"{tmp_dir}/e", AT)
    assert read_table(spark, f"{tmp_dir}/t").count() == 2 * loaded


def test_load_without_dead_letters_fails_and_writes_nothing(spark, case_lines, tmp_dir):
    with pytest.raises(Exception):
        W.job_csv_load(case_lines, f"{tmp_dir}/t")
    if table_exists(spark, f"{tmp_dir}/t"):
        assert read_table(spark, f"{tmp_dir}/t", schemas.WEATHER).count() == 0


def test_guard_refuses_filled_table_and_accepts_empty(spark, sf001, tmp_dir):
    existing = spark.read.parquet(f"{sf001}/weather_loaded.parquet")
    filled = f"{tmp_dir}/filled"
    existing.write.parquet(filled)
    before = sorted(map(repr, read_table(spark, filled).collect()))
    accepted = W.classify(spark.read.parquet(f"{sf001}/weather_csv_lines.parquet")).where("error IS NULL")
    with pytest.raises(TableNotEmptyError):
        table_write_empty(accepted, filled, schemas.WEATHER)
    assert sorted(map(repr, read_table(spark, filled).collect())) == before
    empty = f"{tmp_dir}/empty"
    existing.limit(0).write.parquet(empty)
    table_write_empty(accepted, empty, schemas.WEATHER)
    assert read_table(spark, empty).count() == accepted.count()


def test_append_keeps_existing_rows(spark, sf001, tmp_dir):
    target = f"{tmp_dir}/weather"
    spark.read.parquet(f"{sf001}/weather_loaded.parquet").write.parquet(target)
    lines = spark.read.parquet(f"{sf001}/weather_csv_lines.parquet")
    W.job_csv_load(lines, target, f"{tmp_dir}/dead", AT)
    assert_same_rows(read_table(spark, target).select(*W.WEATHER_COLUMNS), W.WEATHER_TABLE_APPEND_SQL, sf001)


@pytest.mark.parametrize(
    "query, sql",
    [
        (W.csv_header_drop, W.CSV_HEADER_DROP_SQL),
        (W.csv_field_split, W.CSV_FIELD_SPLIT_SQL),
        (W.weather_schema_enforce, W.WEATHER_SCHEMA_ENFORCE_SQL),
        (W.weather_error_records, W.WEATHER_ERROR_RECORDS_SQL),
        (W.weather_error_code_counts, W.WEATHER_ERROR_CODE_COUNTS_SQL),
        (W.weather_load_reconciliation, W.WEATHER_LOAD_RECONCILIATION_SQL),
        (W.weather_csv_load, W.WEATHER_ACCEPTED_SQL),
        (W.empty_table_write_guard, W.WEATHER_ACCEPTED_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_query_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001, json_columns=("element",))


def test_null_line_is_kept_and_fails(spark):
    df = spark.createDataFrame([("a.csv", 1, None), ("a.csv", 2, "City,Temp,Month,Date")], "source_path string, line_no long, value string")
    got = {r.line_no: r.outcome for r in W.outcomes(df).collect()}
    assert got == {1: "MISSING_REQUIRED", 2: "HEADER"}
    assert W.classify(df).count() == 1


def test_stream_load_in_waves_equals_batch(spark, sf001, tmp_dir):
    from sluice.sinks.streams import await_all
    from sluice.sources.streams import parquet_stream
    from sluice.streaming.loads import job_csv_stream_load

    lines = spark.read.parquet(f"{sf001}/weather_csv_lines.parquet")
    landing, target, dead, cp = (f"{tmp_dir}/{x}" for x in ("in", "t", "e", "cp"))
    for part in lines.randomSplit([1.0, 1.0, 1.0], seed=9):
        part.write.mode("append").parquet(landing)
        await_all(job_csv_stream_load(parquet_stream(spark, landing), target, cp, dead, AT))
    await_all(job_csv_stream_load(parquet_stream(spark, landing), target, cp, dead, AT))
    batch_target = f"{tmp_dir}/bt"
    W.job_csv_load(lines, batch_target, f"{tmp_dir}/be", AT)
    assert sorted(map(repr, read_table(spark, target).collect())) == sorted(map(repr, read_table(spark, batch_target).collect()))
    assert read_table(spark, dead).count() == read_table(spark, f"{tmp_dir}/be").count()
