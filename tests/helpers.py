"""Row normalisation for comparing Spark results with other sources."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import Counter


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            return round(v.timestamp() * 1000)
        return calendar.timegm(v.timetuple()) * 1000 + v.microsecond // 1000
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return v.item()
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def ms(v) -> int:
    return norm(v)
