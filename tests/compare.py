"""Order-insensitive comparison of a Spark result with rows from DuckDB or plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import Row


def norm(v, digits: int = 6):
    if isinstance(v, Row):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == int(v) and abs(v) < 2 ** 53:
            return int(v)
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def multiset(rows, digits: int = 6) -> list:
    return sorted((norm(tuple(r), digits) for r in rows), key=repr)


def assert_same_rows(spark_rows, expected_rows, digits: int = 6):
    got = multiset(spark_rows, digits)
    want = multiset(expected_rows, digits)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}")
