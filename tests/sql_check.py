"""Compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        # Spark returns naive datetimes in this process's local zone; DuckDB
        # returns aware ones.  Both map to the same instant.
        return ("ts", round(value.timestamp() * 1_000_000))
    if isinstance(value, float) and math.isnan(value):
        return ("nan",)
    if isinstance(value, bool):
        return value
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):
        return float(value)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(tables_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _equal(got, want, close: bool) -> bool:
    if not close:
        return got == want
    return all(math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9) if isinstance(g, float) and isinstance(w, float) else g == w for g, w in zip(got, want, strict=True))


def assert_matches_sql(frame, tables_dir: str, sql: str, close: bool = False) -> None:
    """With ``close``, doubles may differ in their last digits, as sums of doubles depend on their order."""
    names, expected = duck_rows(tables_dir, sql)
    assert frame.columns == names, (frame.columns, names)
    got = normalized(tuple(r) for r in frame.collect())
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if not _equal(g, w, close)]
    assert not mismatches, mismatches[:5]
