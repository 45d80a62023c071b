"""Time arithmetic with the boundary-counting semantics of the telemetry sources."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = _dt.datetime(1970, 1, 1)


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or 'yyyy-MM-dd HH:mm:ss' text."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz") if value.tzinfo is None else F.lit(value)


def utc_instant(value) -> Column:
    """A TIMESTAMP (instant) literal for a wall-clock time in UTC, independent of the session zone."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    micros = (value - _EPOCH) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def units_since_epoch(unit: str, ts) -> Column:
    """Whole ``unit`` boundaries between 1970-01-01 and a TIMESTAMP_NTZ value."""
    return F.timestamp_diff(unit, F.lit(_EPOCH).cast("timestamp_ntz"), col_(ts))


def boundaries_crossed(unit: str, start, end) -> Column:
    """Number of ``unit`` boundaries crossed from ``start`` to ``end`` (DATEDIFF semantics).

    00:00:59 to 00:01:00 crosses one minute boundary although only a second elapsed.
    """
    if unit.upper() == "DAY":
        return F.datediff(F.to_date(col_(end)), F.to_date(col_(start))).cast("long")
    return units_since_epoch(unit, end) - units_since_epoch(unit, start)


def utc_date(ts) -> Column:
    """Calendar date in UTC of a TIMESTAMP (instant), whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(86_400_000_000)).cast("int"))


def packed_date_time(date_col, time_col) -> Column:
    """yyyymmdd and hhmmss integers to a TIMESTAMP_NTZ; NULL when they do not form a valid time."""
    d, t = col_(date_col), col_(time_col)
    return F.try_make_timestamp_ntz(
        F.floor(d / 10000).cast("int"), F.floor(d / 100).cast("int") % 100, d % 100,
        F.floor(t / 10000).cast("int"), F.floor(t / 100).cast("int") % 100, t % 100,
    )


def packed_duration_seconds(dur_col) -> Column:
    """Packed hhmmss duration to seconds: hh*3600 + mm*60 + ss."""
    d = col_(dur_col)
    return (F.floor(d / 10000) * 3600 + (F.floor(d / 100) % 100) * 60 + d % 100).cast("int")


def hms_label(seconds_col, style: str = "clock") -> Column:
    """Render seconds.

    * ``clock``: 'hh:mm:ss' with unbounded hours of at least two digits
    * ``words``: '<h> hs <m> mins <s> secs'
    * ``days``:  'Nd hh:mm:ss'
    * ``unit``:  the largest whole unit, such as '3 days', '1 hour' or '0 seconds'
    """
    s = col_(seconds_col).cast("long")
    h = F.floor(s / 3600)
    m = F.floor(s / 60) % 60
    sec = s % 60
    if style == "clock":
        return F.format_string("%02d:%02d:%02d", h, m, sec)
    if style == "words":
        return F.format_string("%d hs %d mins %d secs", h, m, sec)
    if style == "days":
        return F.format_string("%dd %02d:%02d:%02d", F.floor(s / 86400), F.floor(s / 3600) % 24, m, sec)
    if style == "unit":
        label = lambda size, name: F.concat_ws(" ", F.floor(s / size), F.when(F.floor(s / size) == 1, name).otherwise(name + "s"))
        return (F.when(s >= 86400, label(86400, "day")).when(s >= 3600, label(3600, "hour"))
                .when(s >= 60, label(60, "minute")).when(s.isNotNull(), label(1, "second")))
    raise ValueError(style)
