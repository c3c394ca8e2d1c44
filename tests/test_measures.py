"""Percentiles, scores, error counts, incidents, backlogs and the typed log table against brute force, on small odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from sluice import schemas
from sluice.operators.percentiles import exact_percentiles
from sluice.plans import keywords as K
from sluice.plans import search as S
from sluice.plans import weather as W
from sluice.sinks.streams import await_all
from sluice.sinks.tables import read_table, table_append
from sluice.sources.streams import parquet_stream
from sluice.streaming import monitor as M

AT = datetime(2024, 7, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("block", [1_000_000, 7])
def test_percentiles_equal_sorting_each_group(spark, monkeypatch, block):
    monkeypatch.setattr("sluice.operators.percentiles.BLOCK", block)
    pick = random.Random(1)
    rows = [(pick.choice(["a", "b", None]), pick.choice([1, None]), pick.randrange(-40, 60)) for _ in range(500)]
    rows += [("one", 1, 5), ("few", 1, 1), ("few", 1, 2), ("few", 1, 3), ("few", 1, 10), ("none", 1, None), *[("same", 1, -3)] * 50]
    groups = defaultdict(list)
    for a, b, v in rows:
        if v is not None:
            groups[a, b].append(v)
    got = exact_percentiles(spark.createDataFrame(rows, "a string, b int, v int"), ["a", "b"], "v", [1, 50, 95, 99, 100]).collect()
    want = {k: (len(v), *(sorted(v)[math.ceil(p * len(v) / 100) - 1] for p in (1, 50, 95, 99, 100))) for k, v in groups.items()}
    assert {(r.a, r.b): tuple(r)[2:] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("common", [4096, 1, 30])
def test_keyword_scores_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(K, "COMMON", common)
    pick = random.Random(2)
    texts = ["all " + " ".join(pick.choices(["Ä1b", "x'y", "Rare", "rare", "the"], k=pick.randrange(9))) for _ in range(40)] + [None, "", "12 --", "all all"]
    words = {i: re.findall(r"[^\W\d_]+", t or "") for i, t in enumerate(texts)}
    docs = Counter(w for ws in words.values() for w in set(ws))
    total = sum(map(bool, words.values()))
    want = {(i, w): (n, docs[w], n / len(ws) * math.log(total / docs[w])) for i, ws in words.items() for w, n in Counter(ws).items()}
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.word): (r.n, r.docs, pytest.approx(r.score)) for r in K.keyword_scores(frame).collect()}
    assert got == want and all(want[k][2] == 0 for k in want if k[1] == "all")
    assert K.keyword_scores(frame.limit(0)).count() == 0


def test_a_word_of_every_document_is_not_shuffled_to_one_task(spark):
    docs = spark.range(2000).select("id", F.concat(F.lit("all w"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("text"))
    plan = K.keyword_scores(docs, "id")._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan


def test_keyword_scores_split_every_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(i: int) -> str:
        read.add(1)
        return "all " + "abcdefghij"[i % 10] * (i % 7)

    docs = spark.range(60).select("id", text("id").alias("text"))
    assert K.keyword_scores(docs, "id").count() == 60 + sum(i % 7 > 0 for i in range(60))
    assert read.value == 60


def test_keyword_scores_take_repeated_and_missing_ids_as_documents(spark):
    rows = [(1, "a b a"), (1, "a b a"), (None, "a c"), (None, None), (2, "")]
    got = K.keyword_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    b, c = pytest.approx(math.log(3 / 2) / 3), pytest.approx(math.log(3) / 2)
    want = [(1, "a", 2, 3, 0.0), (1, "a", 2, 3, 0.0), (1, "b", 1, 2, b), (1, "b", 1, 2, b), (None, "a", 1, 3, 0.0), (None, "c", 1, 1, c)]
    assert sorted(map(tuple, got), key=lambda r: (r[0] is None, r[1])) == want


# Made-up log entries: late, repeated at once and much later, without instance, with odd severities.
def entry(i: int, time: str, severity: str | None, instance: str | None) -> tuple:
    at = datetime.fromisoformat(f"2024-05-01T{time}+00:00")
    return f"e{i}", at, at, severity, ("gce_instance", instance, None), "projects/p/logs/l", 'text "x"\n\ttrace\r  é'


WAVES = [
    [entry(1, "10:59:59.999999", "ERROR", "a"), entry(1, "10:59:59.999999", "ERROR", "a"), entry(2, "12:00:00", "INFO", "a"), entry(3, "12:10:00", None, None)],
    [entry(4, "10:00:00", "CRITICAL", "a"), entry(1, "10:59:59.999999", "ERROR", "a"), entry(1, "11:00:00", " ERROR", "a")],
    [entry(5, "00:00:00", "Error", "b"), entry(3, "12:10:00", None, None), entry(6, "12:10:00", "ALERT", None)],
]


def test_error_counts_are_corrected_by_late_entries(spark, tmp_dir):
    seen = set()
    for wave in WAVES:
        spark.createDataFrame(wave, schemas.LOG_ENTRY).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
        # The second start finds nothing new.
        for _ in range(2):
            await_all([M.hourly_error_counts(parquet_stream(spark, f"{tmp_dir}/in"), f"{tmp_dir}/out", f"{tmp_dir}/cp")])
        seen |= {(e[0], e[1], e[3], e[4][1]) for e in wave}
        groups = defaultdict(lambda: [0, 0])
        for _, at, severity, instance in seen:
            counts = groups[instance, at.hour]
            counts[0] += 1
            counts[1] += severity in ("ERROR", "CRITICAL", "ALERT", "EMERGENCY")
        got = M.current_error_counts(spark, f"{tmp_dir}/out").select("instance_id", F.hour("hour"), "entries", "errors").collect()
        assert {(r[0], r[1]): [r[2], r[3]] for r in got} == groups and len(got) == len(groups)


def test_late_errors_extend_and_join_incidents(spark, tmp_dir):
    pick = random.Random(3)
    start = datetime(1969, 12, 31, 20, tzinfo=timezone.utc)
    levels = ["ERROR", "CRITICAL", "ALERT", "EMERGENCY"]
    rows = []
    for i in range(150):
        time = start + timedelta(minutes=pick.randrange(0, 3000, 10), microseconds=pick.choice([0, 0, 1]))
        rows.append((f"e{i}", time, time, pick.choice([*levels, "INFO", "error", None]), ("gce_instance", pick.choice(["a", "b", None]), None), "l", None))
    rows += rows[:40]
    seen = set()
    for low in range(0, len(rows), 50):
        spark.createDataFrame(rows[low : low + 50], schemas.LOG_ENTRY).write.mode("append").parquet(f"{tmp_dir}/in")
        await_all([M.error_slots(parquet_stream(spark, f"{tmp_dir}/in"), f"{tmp_dir}/out", f"{tmp_dir}/cp")])
        seen |= {(r[1], r[0], r[3], r[4][1]) for r in rows[low : low + 50] if r[3] in levels}
        want = []
        for instance in ("a", "b", None):
            last = None
            for time, _, severity, _ in sorted(e for e in seen if e[3] == instance):
                if last is None or time - last > timedelta(minutes=30):
                    want.append([instance, time, time, 0, severity])
                want[-1][2:] = time, want[-1][3] + 1, max(want[-1][4], severity, key=levels.index)
                last = time
        got = M.current_incidents(spark, f"{tmp_dir}/out").collect()
        got = [[r[0], *(t.astimezone(timezone.utc) for t in r[1:3]), *r[3:]] for r in got]
        assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("queries, scores", [(256, 1 << 20), (3, 8)])
def test_search_equals_scoring_every_pair(spark, monkeypatch, queries, scores):
    monkeypatch.setattr(S, "QUERIES", queries)
    monkeypatch.setattr(S, "SCORES", scores)
    pick = random.Random(5)
    vocabulary = ["the", "The", "Ärger", "x'y", "b1c", "rare", "odd"]
    texts = [" ".join(["all", *pick.choices(vocabulary, k=pick.randrange(9))]) for _ in range(70)] + [None, "", "12"]
    asked = [" ".join(pick.choices([*vocabulary, "ALL", "unknown"], k=pick.randrange(5))) for _ in range(9)] + [None, "--"]
    words = lambda t: Counter(w.lower() for w in re.findall(r"[^\W\d_]+", t or ""))
    docs = {i: w for i, t in enumerate(texts) if (w := words(t))}
    mean = sum(w.total() for w in docs.values()) / len(docs)
    want = []
    for q, text in enumerate(asked):
        found = []
        for i, w in docs.items():
            score = 0.0
            for word in words(text).keys() & w.keys():
                n = sum(word in o for o in docs.values())
                score += math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * 2.2 * w[word] / (w[word] + 1.2 * (0.25 + 0.75 * w.total() / mean))
            found += [(-round(score, 6), i)] * (score > 0)
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(found)[:10])]
    frames = (spark.createDataFrame(list(enumerate(t)), f"{c} long, text string") for t, c in ((texts, "doc_id"), (asked, "item_id")))
    docs, items = frames
    assert sorted(map(tuple, S.best_documents(docs, items).collect())) == want
    assert S.best_documents(docs, items.limit(0)).count() == S.best_documents(docs.limit(0), items).count() == 0


def test_weather_rerun_appends_only_new_rows(spark, tmp_dir):
    old = [("A", 1, None, None), ("A", 1, None, None), ("B", 2, "May", datetime(2024, 5, 1).date()), ("C", 3, "", datetime(2020, 1, 1).date())]
    table_append(spark.createDataFrame(old, "City string, Temp long, Month string, Date date"), f"{tmp_dir}/t", schemas.WEATHER)
    lines = ["A,1", "A,1,,", "A,1,,2024-05-01", "a,1", "B,2,May,2024-5-1", "B,2,may,2024-5-1", "B ,2,May,2024-5-1", "N,1", "N,1", "C,3", "x", "City,Temp,Month,Date"]
    frame = spark.createDataFrame([(v,) for v in lines], "value string")
    run = lambda: Counter((r.City, r.Temp, r.Month) for r in W.job_csv_rerun_load(frame, f"{tmp_dir}/t", f"{tmp_dir}/e", AT).collect())
    assert run() == Counter([("A", 1, ""), ("a", 1, None), ("B", 2, "may"), ("B ", 2, "May"), ("N", 1, None), ("N", 1, None), ("C", 3, None)])
    assert run() == Counter()
    assert read_table(spark, f"{tmp_dir}/t").count() == 4 + 7
    assert W.job_csv_rerun_load(frame, f"{tmp_dir}/new", f"{tmp_dir}/e", AT).count() == 10
