"""Compare a Spark result with rows computed by DuckDB, as multisets."""

from __future__ import annotations

import json
import math
import os
from datetime import date, datetime, timezone

import duckdb

TABLES = [
    "text_lines",
    "weather_csv_lines",
    "weather_loaded",
    "employee_messages",
    "dump_files",
    "log_entries",
    "dead_letters",
    "message_deliveries",
    "subscriptions",
    "documents",
    "benchmark",
]


def register_views(con, data_dir: str) -> None:
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    register_views(con, data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, json_cols=False):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def as_multiset(rows, json_idx=()):
    out = []
    for r in rows:
        vals = []
        for i, v in enumerate(r):
            if i in json_idx and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            vals.append(norm(v))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_same_rows(df, sql: str, data_dir: str, json_columns=()) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, data_dir)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    idx = {i for i, c in enumerate(s_cols) if c in json_columns}
    a, b = as_multiset(s_rows, idx), as_multiset(d_rows, idx)
    if a != b:
        sa, sb = set(a), set(b)
        only_s = [r for r in a if r not in sb][:5]
        only_d = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{len(a)} spark rows vs {len(b)} SQL rows; only spark: {only_s}; only SQL: {only_d}"
        )
