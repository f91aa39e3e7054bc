"""Comparison helpers shared by the tests."""

import datetime as dt
import math
from decimal import Decimal


def norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def same_value(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(left, right, rel=1e-9):
    """Order-insensitive comparison of two lists of tuples, floats within ``rel``."""
    left = sorted((tuple(norm(v) for v in r) for r in left), key=_key)
    right = sorted((tuple(norm(v) for v in r) for r in right), key=_key)
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(same_value(x, y, rel) for x, y in zip(a, b)), f"{a} != {b}"
