"""Comparable forms of result rows."""

import math


def norm(v):
    """A comparable form of a result value (floats to 9 places, timestamps without zone)."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat()
    return v


def rows_of(df):
    return sorted(repr(tuple(norm(x) for x in r)) for r in df.collect())
