"""Streams into tables that batch loads share, dead letters run again, and missed deliveries sent again."""

from __future__ import annotations

import gzip
import json
import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from sluice import schemas
from sluice.plans import reprocess as R
from sluice.plans import weather as W
from sluice.sinks import streams
from sluice.sinks.streams import await_all
from sluice.sinks.tables import read_table, table_append
from sluice.sources.streams import parquet_stream
from sluice.streaming.loads import job_csv_stream_load

AT = datetime(2024, 7, 1, tzinfo=timezone.utc)


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("named", [False, True])
@pytest.mark.parametrize("few_files", [4, 0])
def test_stream_into_a_table_that_batch_loads_filled(spark, sf001, tmp_dir, monkeypatch, named, few_files):
    monkeypatch.setattr(streams, "FEW_FILES", few_files)
    lines = spark.read.parquet(f"{sf001}/weather_csv_lines.parquet").select("value")
    old = spark.read.parquet(f"{sf001}/weather_loaded.parquet")
    accepted = rows_of(W.classify(lines).where("error IS NULL").select(W.WEATHER_COLUMNS))
    target, letters = (f"sluice_filled_{few_files}_weather", f"sluice_filled_{few_files}_letters") if named else (f"{tmp_dir}/t", f"{tmp_dir}/e")
    old_letters = spark.createDataFrame([("BAD_VALUE", "{}", AT)] * 2, schemas.ERROR)
    table_append(old, target, schemas.WEATHER)
    table_append(old_letters, letters, schemas.ERROR)
    # A reader that listed the files before the stream must see the new ones.
    assert read_table(spark, target).count() == old.count()
    want, failed = rows_of(old), W.classify(lines).where("error IS NOT NULL").count()
    for part in lines.repartition(6).randomSplit([1.0, 1.0], seed=3):
        part.write.mode("append").parquet(f"{tmp_dir}/in")
        # The second call goes on after the first; without new lines it adds nothing.
        for _ in range(2):
            await_all(job_csv_stream_load(parquet_stream(spark, f"{tmp_dir}/in"), target, f"{tmp_dir}/cp", letters, AT))
        table_append(old.limit(5), target, schemas.WEATHER)
        want += rows_of(old.limit(5))
    assert rows_of(read_table(spark, target).select(W.WEATHER_COLUMNS)) == want + accepted
    assert read_table(spark, letters).count() == 2 + failed


def test_stream_creates_a_named_table_and_refuses_partitioned_ones(spark, tmp_dir):
    spark.createDataFrame([("A,1",), ("B,2,May,2024-05-01",)], "value string").write.parquet(f"{tmp_dir}/in")
    await_all(job_csv_stream_load(parquet_stream(spark, f"{tmp_dir}/in"), "sluice_new_weather", f"{tmp_dir}/cp"))
    assert sorted(r.City for r in spark.table("sluice_new_weather").collect()) == ["A", "B"]
    spark.range(2).selectExpr("id", "id AS part").write.partitionBy("part").mode("overwrite").saveAsTable("sluice_parted")
    with pytest.raises(ValueError):
        streams.append_once(spark.range(2).selectExpr("id", "id AS part"), "sluice_parted", "x")


def letter(code: str, **element) -> tuple:
    return code, json.dumps(element), AT


@pytest.fixture()
def letters(spark, tmp_dir):
    """Made-up dead letters of all loads, and the landing folder of their files."""
    files = {"/a/dump_1.csv": b"fixed", "/a/dump_2.csv.gz": gzip.compress(b"packed"), "/a/dump_3.csv": b"\xff", "/a/dump_4.csv": b""}
    for path, data in files.items():
        os.makedirs(os.path.dirname(f"{tmp_dir}/landing{path}"), exist_ok=True)
        with open(f"{tmp_dir}/landing{path}", "wb") as f:
            f.write(data)
    good = letter("BAD_VALUE", value="Oslo,+5,May,2024-5-1,")
    rows = [good] * 3 + [(*good[:2], AT + timedelta(days=1)), letter("BAD_VALUE", value="Oslo,x"), letter("MALFORMED_JSON", value=' {"name":"A","age":"7"} ')]
    rows += [letter("BAD_VALUE", value="{name:'B','age':8}"), letter("MALFORMED_JSON", value="Oslo,5"), letter("BAD_VALUE", value="City,Temp,Month,Date")]
    rows += [letter("INVALID_UTF8", path=p) for p in [*files, "/a/dump_1.csv", "/gone_1"]]
    rows += [letter("BAD_VALUE", path="/a/dump_1.csv", value="Oslo,5"), letter("BAD_VALUE"), ("BAD_VALUE", None, None), (None, '{"value":"Rome,9"}', None)]
    return spark.createDataFrame(rows, schemas.ERROR)


PASSING = Counter(
    {("weather", "Oslo", 5, "May", datetime(2024, 5, 1).date(), None, None, None, None): 4, ("weather", "Rome", 9, None, None, None, None, None, None): 1}
) + Counter(
    [("employee", None, None, None, None, "A", 7, None, None), ("employee", None, None, None, None, "B", 8, None, None)]
    + [("file", None, None, None, None, None, None, p, c) for p, c in (("/a/dump_1.csv", "fixed"), ("/a/dump_2.csv.gz", "packed"), ("/a/dump_4.csv", ""))]
)


def test_dead_letters_that_pass_are_appended_once(spark, letters, tmp_dir, monkeypatch):
    monkeypatch.setattr(R, "COPIES_AT_ONCE", 2)
    tables = R.LoadTables(f"{tmp_dir}/w", f"{tmp_dir}/e", f"{tmp_dir}/f")
    run = lambda rows: rows_of(R.job_dead_letter_reprocess(rows, f"{tmp_dir}/landing", tables, f"{tmp_dir}/state"))
    assert run(letters) == PASSING
    assert run(letters) == Counter()
    # One more equal failure is one more row; the file that failed again is not.
    more = letters.unionByName(letters.limit(1)).unionByName(letters.where("element LIKE '%dump_1%' AND element NOT LIKE '%value%'"))
    assert run(more).total() == 1
    with open(f"{tmp_dir}/landing/a/dump_3.csv", "wb") as f:
        f.write(b"good now")
    assert [r[-2:] for r in run(more)] == [("/a/dump_3.csv", "good now")]
    counts = [read_table(spark, t).count() for t in (tables.weather, tables.employee, tables.file)]
    assert counts == [6, 2, 4]


@pytest.mark.parametrize("stop_at", ["weather", "employee", "file", "end"])
def test_a_stopped_reprocessing_is_finished(spark, letters, tmp_dir, monkeypatch, stop_at):
    tables = R.LoadTables(f"{tmp_dir}/w", f"{tmp_dir}/e", f"{tmp_dir}/f")
    run = lambda: rows_of(R.job_dead_letter_reprocess(letters, f"{tmp_dir}/landing", tables, f"{tmp_dir}/state"))

    def stop(*args, **kwargs):
        if stop_at == "end" or args[2].endswith(stop_at):
            raise InterruptedError
        return streams.append_once(*args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(R.Runs, "end", stop) if stop_at == "end" else m.setattr(R, "append_once", stop)
        with pytest.raises(InterruptedError):
            run()
    assert run() == PASSING and run() == Counter()
    assert [read_table(spark, t).count() for t in (tables.weather, tables.employee, tables.file)] == [5, 2, 3]
