"""Time helpers: one fixed ``now`` per job and calendar arithmetic on it.

The calendar part of an offset (months, years) is applied once to the job's
``now`` on the Spark driver, so it does not depend on the session time zone;
the per-row part (seconds times a row number) is added in microseconds on the
executors, which is exact and time-zone free.
"""

from __future__ import annotations

import calendar
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc(ts: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def add_months(ts: datetime, months: int) -> datetime:
    """Calendar month arithmetic, clamping the day to the end of the month."""
    total = ts.year * 12 + (ts.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    day = min(ts.day, calendar.monthrange(year, month)[1])
    return ts.replace(year=year, month=month, day=day)


def micros(ts: datetime) -> int:
    """Microseconds since the epoch of an aware datetime."""
    delta = utc(ts) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_literal(ts: datetime | str) -> Column:
    """A TimestampType literal for an instant, independent of the session zone."""
    return F.timestamp_micros(F.lit(micros(utc(ts))))


def offset_time(now: datetime | str, months: int, step_seconds: float, n: Column) -> Column:
    """``now + months + step_seconds * n``, the calendar part applied first."""
    base = micros(add_months(utc(now), months))
    return F.timestamp_micros(F.lit(base) + (n.cast("long") * F.lit(int(round(step_seconds * 1_000_000)))))
