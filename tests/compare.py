"""Helpers to compare a Spark result with rows computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ["obs_reports", "obs_updates", "station_list", "report_requests",
              "snapshot_requests", "period_requests"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def close(a, b, tol: float = 1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return _norm(a) == _norm(b)


def diff_rows(got: list[tuple], want: list[tuple], tol: float = 1e-9) -> list[str]:
    """Differences between two row multisets, ignoring order; empty when equal."""
    g = sorted(got, key=lambda r: _key(tuple(_norm(x) for x in r)))
    w = sorted(want, key=lambda r: _key(tuple(_norm(x) for x in r)))
    problems = []
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    for a, b in zip(g, w):
        if not all(close(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) > 5:
                break
    return problems


def counted(rows):
    """The same rows, with a count of all that were read."""
    read = rows.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema), read
