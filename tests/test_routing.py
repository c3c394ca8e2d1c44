"""Routing helpers: records with NULL keys, fan-out and error rows."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from sluice.operators.routing import error_records, fan_out, kv_to_row, route_rows


def test_kv_to_row_routes_null_keys(spark):
    df = spark.createDataFrame([("/a", "x"), (None, "y"), ("/b", None)], "k string, v string")
    ok, failed = route_rows(kv_to_row(df, "k", "v"))
    assert sorted(list(r.row.items())[0] for r in ok.collect()) == [("/a", "x"), ("/b", None)]
    assert [r.error for r in failed.collect()] == ["MISSING_REQUIRED"]


def test_route_rows_loses_nothing(spark):
    df = spark.createDataFrame([(1, None), (2, "BAD_VALUE"), (3, None)], "i int, error string")
    ok, failed = route_rows(df)
    assert ok.count() + failed.count() == df.count()


def test_fan_out_feeds_every_branch_once(spark):
    df = spark.createDataFrame([(i,) for i in range(100)], "i int")
    a, b = fan_out(df, [lambda d: d.count(), lambda d: d.where("i % 2 = 0").count()])
    assert (a, b) == (100, 50)


def test_error_records_carry_the_source_row(spark):
    at = datetime(2024, 2, 1, tzinfo=timezone.utc)
    line = 'a "quoted"\tline, café'
    df = spark.createDataFrame([(line, "BAD_VALUE")], "value string, error string")
    row = error_records(df, ["value"], at).collect()[0]
    assert row.exception_type == "BAD_VALUE"
    assert json.loads(row.element) == {"value": line}


def test_fan_out_through_a_written_copy(spark, tmp_dir):
    df = spark.createDataFrame([(i,) for i in range(10)], "i int")
    a, b = fan_out(df, [lambda d: d.count(), lambda d: d.agg({"i": "sum"}).first()[0]], work_dir=f"{tmp_dir}/shared")
    assert (a, b) == (10, 45)
