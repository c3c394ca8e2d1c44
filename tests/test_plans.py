"""Plan shapes: shuffles only where grouping needs them, and no Python in the typed loads."""

from __future__ import annotations

from sluice.operators import text as T
from sluice.plans import employees as E
from sluice.plans import weather as W

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_typed_loads_are_narrow_and_stay_in_the_jvm(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/weather_csv_lines.parquet")
    messages = spark.read.parquet(f"{sf001}/employee_messages.parquet")
    for df in (W.classify(lines), E.parse_messages(messages)):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert not any(p in plan for p in PYTHON_NODES)


def test_word_count_has_one_shuffle_and_prunes_columns(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    plan = _plan(T.global_word_counts(lines))
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<value:string>" in plan
