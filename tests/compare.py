"""Comparing DataFrames with reference results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from series_lens.sources.tables import table_path

TABLES = ["case_records", "feed_documents", "share_list", "share_quotes", "report_requests",
          "notices", "refresh_runs", "share_weights", "exchange_calendar"]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the landed tables registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(tables_dir, t)}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _plain(v):
    """Aware timestamps as naive UTC, so DuckDB's and Spark's forms compare equal."""
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _canon(v):
    v = _plain(v)
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, f"{v:.6e}")
    if isinstance(v, Decimal):
        return (1, f"{float(v):.6e}")
    if isinstance(v, (bytes, bytearray)):
        return (1, bytes(v).hex())
    return (1, str(v))


def _same(a, b, rel: float) -> bool:
    a, b = _plain(a), _plain(b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        if isinstance(a, Decimal) and isinstance(b, Decimal):
            return a == b
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (bytes, bytearray)) or isinstance(b, (bytes, bytearray)):
        return bytes(a) == bytes(b)
    return a == b


def assert_same_rows(got_cols, got_rows, want_cols, want_rows, rel: float = 1e-9,
                     ordered: bool = False) -> None:
    """Same column names and the same multiset of rows (or sequence, when ``ordered``)."""
    assert list(got_cols) == list(want_cols), (got_cols, want_cols)
    got = [tuple(r) for r in got_rows]
    want = [tuple(r) for r in want_rows]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: [_canon(v) for v in r])
        want = sorted(want, key=lambda r: [_canon(v) for v in r])
    for i, (g, w) in enumerate(zip(got, want)):
        if not all(_same(a, b, rel) for a, b in zip(g, w)):
            raise AssertionError(f"row {i} differs:\n got  {g}\n want {w}")


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def _frozen(v):
    """JSON value as a hashable, comparable structure; numbers as floats."""
    if isinstance(v, list):
        return tuple(_frozen(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _frozen(x)) for k, x in v.items())
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    return v


def parse_json_column(rows, pos: int):
    """Rows with the JSON text at ``pos`` replaced by its parsed, flattened values."""
    import json

    out = []
    for r in rows:
        parsed = _frozen(json.loads(r[pos]))
        flat = []
        for element in parsed:
            flat.extend(element)
        out.append(tuple(r[:pos]) + (tuple(flat),) + tuple(r[pos + 1:]))
    return out
