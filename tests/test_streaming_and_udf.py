"""Streaming word count and histograms, and the caller-function operators."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sluice.operators import text as T
from sluice.operators.udf import FAILED, udf_flat_map, udf_multi_output
from sluice.plans import udf as U
from sluice.plans import wordcount as W
from sluice.sinks.streams import await_all
from sluice.sinks.tables import read_table
from sluice.sources.streams import parquet_stream
from sluice.streaming import wordcount as S


def test_streaming_histograms_equal_batch(spark, sf001):
    got = sorted(map(tuple, S.streaming_line_histograms(spark, sf001).collect()))
    want = sorted(map(tuple, W.line_word_histograms(spark, sf001).collect()))
    assert got == want


def test_streaming_counts_in_waves_with_restarts(spark, sf001, tmp_dir):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    landing, out, cp = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/cp"
    for part in lines.randomSplit([1.0, 1.0, 1.0], seed=11):
        part.write.mode("append").parquet(landing)
        await_all([S.running_word_counts(parquet_stream(spark, landing), out, cp)])
    await_all([S.running_word_counts(parquet_stream(spark, landing), out, cp)])
    got = {r.word: r.n for r in S.current_word_counts(spark, out).collect()}
    want = {r.word: r.n for r in T.global_word_counts(lines).collect()}
    assert got == want


def test_streaming_histograms_restart_emits_nothing_twice(spark, sf001, tmp_dir):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    landing, out, cp = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/cp"
    for part in lines.randomSplit([1.0, 2.0], seed=5):
        part.write.mode("append").parquet(landing)
        q = S.stream_line_histograms(parquet_stream(spark, landing), out, cp, ["source_path", "line_no"])
        await_all([q])
    assert read_table(spark, out).count() == lines.count()


def test_flat_map_matches_brute_force(spark, sf001):
    got = Counter(map(tuple, U.user_flat_map(spark, sf001).collect()))
    rows = spark.read.parquet(f"{sf001}/text_lines.parquet").collect()
    want = Counter(t for r in rows for t in U.whitespace_fields(r.asDict()))
    assert got == want


def test_flat_map_zero_or_more_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, "c")], "k long, v string")
    schema = StructType([StructField("k", LongType()), StructField("w", StringType())])
    got = sorted(map(tuple, udf_flat_map(df, lambda r: [(r["k"], w) for w in r["v"].split()], schema).collect()))
    assert got == [(1, "a"), (1, "b"), (3, "c")]


def test_multi_output_routes_exceptions(spark, tmp_dir):
    df = spark.createDataFrame([(1, "7"), (2, "x"), (3, "-2")], "k long, v string")
    schema = StructType([StructField("k", LongType()), StructField("n", LongType())])

    def fn(r):
        n = int(r["v"])
        return ("positive" if n > 0 else "other"), (r["k"], n)

    outs = udf_multi_output(df, fn, schema, ["positive", "other"], f"{tmp_dir}/routed")
    assert [tuple(r) for r in outs["positive"].collect()] == [(1, 7)]
    assert [tuple(r) for r in outs["other"].collect()] == [(3, -2)]
    failed = outs[FAILED].collect()
    assert len(failed) == 1 and failed[0].exception_type == "ValueError"


def test_undeclared_output_counts_as_failed(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    outs = udf_multi_output(df, lambda r: ("a" if r["id"] == 1 else "b", r), df.schema, ["a"])
    assert [r.id for r in outs["a"].collect()] == [1]
    assert [r.exception_type for r in outs[FAILED].collect()] == ["UndeclaredOutput"] * 2


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_user_multi_output_accounts_for_every_file(spark, data_root, data):
    d = f"{data_root}/{data}"
    got = U.user_multi_output(spark, d).collect()
    files = spark.read.parquet(f"{d}/dump_files.parquet").collect()
    assert Counter(r.path for r in got) == Counter(f.path for f in files)
    for f in files:
        try:
            want = U.route_by_kind(f.asDict())[0]
        except Exception:
            want = FAILED
        assert [r.output for r in got if r.path == f.path] == [want]


def test_flat_map_over_a_stream(spark, sf001, tmp_dir):
    lines = parquet_stream(spark, f"{sf001}/text_lines.parquet").select("source_path", "line_no", "value")
    mapped = udf_flat_map(lines, U.whitespace_fields, U.LINE_FIELDS)
    q = mapped.writeStream.format("parquet").option("path", f"{tmp_dir}/out").option(
        "checkpointLocation", f"{tmp_dir}/cp"
    ).trigger(availableNow=True).start()
    await_all([q])
    got = Counter(map(tuple, read_table(spark, f"{tmp_dir}/out").collect()))
    assert got == Counter(map(tuple, U.user_flat_map(spark, sf001).collect()))


def test_compaction_keeps_counts_exact(spark, sf001, tmp_dir):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    landing, out, cp, snaps = (f"{tmp_dir}/{x}" for x in ("in", "out", "cp", "snap"))
    parts = lines.randomSplit([1.0, 1.0, 1.0], seed=2)
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(landing)
        await_all([S.running_word_counts(parquet_stream(spark, landing), out, cp)])
        if i == 1:
            assert S.compact_word_counts(spark, out, snaps) is not None
            assert S.compact_word_counts(spark, out, snaps) is None
    want = {r.word: r.n for r in T.global_word_counts(lines).collect()}
    assert {r.word: r.n for r in S.current_word_counts(spark, out, snaps).collect()} == want
    assert {r.word: r.n for r in S.current_word_counts(spark, out).collect()} == want


def test_stream_fan_out_feeds_every_branch_once_per_batch(spark, sf001, tmp_dir):
    from sluice.sinks.files import is_committed
    from sluice.sinks.streams import stream_fan_out

    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    landing, cp = f"{tmp_dir}/in", f"{tmp_dir}/cp"

    def writer(folder):
        def branch(batch, batch_id):
            target = f"{folder}/batch={batch_id}"
            if not is_committed(target):
                batch.select("value").write.parquet(target)

        return branch

    for part in lines.randomSplit([1.0, 1.0], seed=8):
        part.write.mode("append").parquet(landing)
        stream = parquet_stream(spark, landing)
        await_all([stream_fan_out(stream, [writer(f"{tmp_dir}/a"), writer(f"{tmp_dir}/b")], cp)])
    n = lines.count()
    assert spark.read.parquet(f"{tmp_dir}/a").count() == n == spark.read.parquet(f"{tmp_dir}/b").count()


def test_streaming_word_count_job_writes_both_outputs(spark, sf001, tmp_dir):
    lines = parquet_stream(spark, f"{sf001}/text_lines.parquet")
    await_all(S.job_streaming_word_count(lines, f"{tmp_dir}/h", f"{tmp_dir}/c", f"{tmp_dir}/cp", ["source_path", "line_no"]))
    assert read_table(spark, f"{tmp_dir}/h").count() == spark.read.parquet(f"{sf001}/text_lines.parquet").count()
    assert S.current_word_counts(spark, f"{tmp_dir}/c").count() == W.global_word_counts(spark, sf001).count()
