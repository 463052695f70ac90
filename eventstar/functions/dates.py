"""Epoch conversion, elapsed-time and rounding helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_seconds(col) -> Column:
    """Epoch milliseconds to whole seconds, truncated toward zero (-1500 gives -1)."""
    return (_col(col) / F.lit(1000)).cast("long")


def epoch_to_timestamp(col, milliseconds: bool = True) -> Column:
    """Epoch milliseconds (or seconds) to a whole-second UTC timestamp; sub-second part dropped."""
    seconds = ms_to_seconds(col) if milliseconds else _col(col).cast("long")
    return F.timestamp_seconds(seconds)


def epoch_to_text(col) -> Column:
    """Same as epoch_to_timestamp, as 'yyyy-MM-dd HH:mm:ss' text in the session time zone (UTC)."""
    return F.from_unixtime(ms_to_seconds(col), TEXT_TIMESTAMP)


def elapsed(unit: str, start, end) -> Column:
    """Whole units (MINUTE, DAY, MONTH ...) elapsed from start to end, truncated toward zero."""
    return F.timestamp_diff(unit, _col(start), _col(end))


def calendar_day_gap(a, b) -> Column:
    """Absolute difference in calendar days between two dates."""
    return F.abs(F.datediff(_col(a), _col(b)))


def midnight(day: dt.date) -> Column:
    """The UTC midnight starting ``day``, as a timestamp literal."""
    return F.lit(dt.datetime(day.year, day.month, day.day)).cast("timestamp")


def age_as_of(unit: str, ts, as_of: dt.date) -> Column:
    """Whole units elapsed from ``ts`` to midnight of ``as_of``."""
    return elapsed(unit, ts, midnight(as_of))


def round_decimal(numerator, denominator: int, scale: int = 1) -> Column:
    """numerator / denominator computed exactly as a decimal, rounded half away from zero,
    returned as double (9 / 60 gives 0.2, -9 / 60 gives -0.2)."""
    exact = _col(numerator).cast("decimal(20,0)") / F.lit(denominator).cast("decimal(10,0)")
    return F.round(exact, scale).cast("double")


def guarded_percent(num, den, scale: int = 1) -> Column:
    """round((num / den) * 100, 1) in double precision, division first; NULL unless den > 0."""
    n, d = _col(num), _col(den)
    return F.when(d > 0, F.round((n / d) * F.lit(100), scale))


def lead_time(start, end) -> tuple[Column, Column, Column]:
    """Whole minutes from start to end, and those minutes as hours and days to one decimal."""
    minutes = elapsed("MINUTE", start, end)
    return minutes, round_decimal(minutes, 60), round_decimal(minutes, 1440)
