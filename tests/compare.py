"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal


def _norm(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v) if v is not None else (True, "", "") for v in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, duck_rel_rows, duck_columns, ordered=False):
    """Spark rows equal DuckDB rows: same columns, same multiset of values."""
    assert spark_df.columns == list(duck_columns), (spark_df.columns, duck_columns)
    got = [tuple(r) for r in spark_df.collect()]
    want = [tuple(r) for r in duck_rel_rows]
    if ordered:
        got_n = [tuple(_norm(v) for v in r) for r in got]
        want_n = [tuple(_norm(v) for v in r) for r in want]
    else:
        got_n, want_n = normalized(got), normalized(want)
    assert len(got_n) == len(want_n), f"{len(got_n)} rows, expected {len(want_n)}"
    for g, w in zip(got_n, want_n):
        assert g == w, f"row differs:\n  spark  {g}\n  duckdb {w}"
