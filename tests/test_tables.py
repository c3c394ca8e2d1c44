"""Append-only tables by path and by catalog name, and the required-field check."""

from __future__ import annotations

import pytest

from sluice import schemas
from sluice.sinks.tables import TableNotEmptyError, read_table, table_append, table_exists, table_write_empty


def test_catalog_table_append_and_guard(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS sluice_test")
    name = "sluice_test.employees"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    rows = spark.createDataFrame([("Ada", 36), ("Bo", 41)], "Name string, Age long")
    assert not table_exists(spark, name)
    table_write_empty(rows, name, schemas.EMPLOYEE)
    table_append(rows.select("Age", "Name"), name, schemas.EMPLOYEE)
    assert sorted(map(tuple, read_table(spark, name).collect())) == [("Ada", 36), ("Ada", 36), ("Bo", 41), ("Bo", 41)]
    with pytest.raises(TableNotEmptyError):
        table_write_empty(rows, name, schemas.EMPLOYEE)


def test_required_field_null_fails_the_write(spark, tmp_dir):
    rows = spark.createDataFrame([("Ada", 36), (None, 41)], "Name string, Age long")
    with pytest.raises(Exception):
        table_append(rows, f"{tmp_dir}/t", schemas.EMPLOYEE)
    assert not table_exists(spark, f"{tmp_dir}/t") or read_table(spark, f"{tmp_dir}/t").count() == 0


def test_empty_append_creates_the_table_with_its_schema(spark, tmp_dir):
    empty = spark.createDataFrame([], "City string, Temp long, Month string, Date date")
    table_append(empty, f"{tmp_dir}/w", schemas.WEATHER)
    got = read_table(spark, f"{tmp_dir}/w")
    assert got.count() == 0 and got.columns == ["City", "Temp", "Month", "Date"]
