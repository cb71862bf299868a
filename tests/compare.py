"""Order-insensitive comparison of a Spark result with an expected bag of rows."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

REL_TOL = 1e-9


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.11g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_bag(actual_rows, expected_rows, columns=None):
    a, e = normalise(actual_rows), normalise(expected_rows)
    if a == e:
        return
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    raise AssertionError(
        f"rows differ ({sum(a.values())} actual vs {sum(e.values())} expected); "
        f"columns={columns}; missing={missing}; unexpected={extra}"
    )
