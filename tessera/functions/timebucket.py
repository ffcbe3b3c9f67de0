"""Time buckets: whole steps since the Unix epoch, truncated toward zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts) -> Column:
    """Milliseconds since the epoch; the sub-millisecond part is dropped."""
    return F.unix_millis(_col(ts))


def truncate_millis(ts) -> Column:
    """Timestamp cut to millisecond precision."""
    return F.timestamp_millis(F.unix_millis(_col(ts)))


def div(a, b) -> Column:
    """Integral division truncating toward zero (so -1 div 3600000 is 0)."""
    a = _col(a)
    b = b if isinstance(b, Column) else F.lit(b).cast("long")
    return F.call_function("div", a, b)


def bucket_of(ts, step_seconds) -> Column:
    """Bucket number of a timestamp for a step in seconds."""
    return div(epoch_millis(ts), F.lit(int(step_seconds) * 1000).cast("long"))


def rebucket(htime, from_seconds: int, to_seconds: int) -> Column:
    """Bucket of a coarser step from a finer bucket number (htime * from div to)."""
    if from_seconds == to_seconds:
        return _col(htime).cast("long")
    return div(_col(htime).cast("long") * F.lit(int(from_seconds)).cast("long"), int(to_seconds))


def bucket_start(bucket, step_seconds: int) -> Column:
    """First instant of a bucket."""
    return F.timestamp_seconds(_col(bucket).cast("long") * F.lit(int(step_seconds)).cast("long"))


def month_start(ts) -> Column:
    return F.date_trunc("month", _col(ts))


def parse_instant(text: str):
    """Python datetime (UTC) of an ISO date or timestamp text."""
    import datetime as dt

    t = text.strip()
    if len(t) == 10:
        return dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc)
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    v = dt.datetime.fromisoformat(t)
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return v.astimezone(dt.timezone.utc)
