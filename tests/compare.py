"""Order-insensitive comparison of a Spark result with the DuckDB SQL stating it."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

FEEDS = ("sensor_readings", "smoke_levels", "switch_commands", "word_lines", "event_lines")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (2, v) if isinstance(v, (int, float)) and not isinstance(v, bool) else (1, str(v))
        for v in row
    )


def _close(a, b, rel) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(got_cols, got, exp_cols, expected, float_rel: float = 1e-9) -> None:
    assert list(exp_cols) == list(got_cols), (list(exp_cols), list(got_cols))
    assert len(got) == len(expected), f"rows: got {len(got)}, expected {len(expected)}"
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    for i, (x, y) in enumerate(zip(g, e)):
        ok = all(_close(a, b, float_rel) for a, b in zip(x, y))
        assert ok, f"row {i} differs:\n got      {x}\n expected {y}"


def assert_same(spark_df, sql: str, data_dir: str, float_rel: float = 1e-9) -> None:
    cols, expected = duck_rows(sql, data_dir)
    got = [tuple(r) for r in spark_df.collect()]
    assert_same_rows(spark_df.columns, got, cols, expected, float_rel)
