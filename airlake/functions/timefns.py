"""Calendar arithmetic in UTC.

Everything is computed from epoch seconds, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date_of_epoch(dt: Column | str) -> Column:
    """UTC calendar DATE of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(dt) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour_of_epoch(dt: Column | str) -> Column:
    """UTC hour 0-23 (INT) of epoch seconds."""
    return F.floor(F.pmod(_col(dt), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def epoch_of_ts(ts: Column | str) -> Column:
    """Epoch seconds (BIGINT) of a TIMESTAMP instant."""
    return F.unix_seconds(_col(ts))


def utc_date_of_ts(ts: Column | str) -> Column:
    """UTC calendar DATE of a TIMESTAMP instant."""
    return utc_date_of_epoch(epoch_of_ts(ts))


def day_of_week(date: Column | str) -> Column:
    """Weekday of a DATE numbered Sunday 1 ... Saturday 7.

    Training rows and scored rows both use this one expression.
    """
    return F.dayofweek(_col(date)).cast("int")


def to_epoch(now: datetime | int | float | str) -> int:
    """Epoch seconds of a UTC instant given as datetime, number or ISO text."""
    if isinstance(now, (int, float)):
        return int(now)
    if isinstance(now, str):
        now = datetime.fromisoformat(now.replace("Z", "+00:00"))
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    return int(now.timestamp())


def latest_cutoff_epoch(now: datetime | int | float | str, hour: int = 23) -> int:
    """Epoch seconds of the latest ``hour``:00:00 UTC not after ``now``."""
    t = to_epoch(now)
    offset = hour * 3600
    return (t - offset) // SECONDS_PER_DAY * SECONDS_PER_DAY + offset
