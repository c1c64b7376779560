"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never call Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Normal ranges of a processed reading; outside them a reading is an anomaly.
TEMPERATURE_RANGE = (-40.0, 60.0)
HUMIDITY_RANGE = (0.0, 100.0)

UTC = dt.timezone.utc


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that comparisons and means ignore it."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_anomaly(temperature: str | Column = "temperature", humidity: str | Column = "humidity",
               t_range=TEMPERATURE_RANGE, h_range=HUMIDITY_RANGE) -> Column:
    """True when a measure is outside its range; a null measure meets no bound."""
    t, h = col(temperature), col(humidity)
    out = (t < t_range[0]) | (t > t_range[1]) | (h < h_range[0]) | (h > h_range[1])
    return F.coalesce(out, F.lit(False))


def fahrenheit(c: str | Column = "temperature") -> Column:
    return col(c) * 9 / 5 + 32


def round_half_up(c: str | Column, digits: int = 2) -> Column:
    """Round half away from zero (Spark's ``round`` mode)."""
    return F.round(col(c), digits)


def as_timestamp(value) -> Column:
    """A literal UTC timestamp from a datetime, date or ISO text."""
    return F.lit(to_datetime(value)).cast("timestamp")


def to_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    text = str(value).strip().replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.astimezone(UTC).date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def look_back_start(as_of, days: int) -> dt.datetime:
    """Midnight UTC of ``date(as_of) - days``: the start of a look-back window."""
    day = to_datetime(as_of).astimezone(UTC).date() - dt.timedelta(days=days)
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def in_window(ts: str | Column, start, end, end_inclusive: bool = True) -> Column:
    """``start <= ts <= end`` (or ``< end``) with literal bounds the scan can push down."""
    ts = col(ts)
    lower = ts >= as_timestamp(start)
    upper = ts <= as_timestamp(end) if end_inclusive else ts < as_timestamp(end)
    return lower & upper


def epoch_period_start(ts: str | Column, seconds: int) -> Column:
    """Start of the ``seconds``-long period, aligned to the epoch, holding ``ts``."""
    micros = F.unix_micros(col(ts))
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = 6371.0) -> Column:
    """Great-circle distance on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * radius_km * F.asin(F.sqrt(a))


def utc_parts(ts: str | Column) -> dict[str, Column]:
    """year, month, day, hour of a timestamp in UTC, as ints."""
    ts = col(ts)
    return {
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "hour": F.hour(ts).cast("int"),
    }
