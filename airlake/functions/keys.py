"""Surrogate keys of the star schema.

Keys are Spark's 32-bit Murmur3 ``hash`` (seed 42, each argument's hash
seeding the next). The hash depends on argument types, so the types are
pinned here: coordinates as DOUBLE, ``date_id`` as BIGINT, hour and
``location_id`` as INT.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def location_key(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """INT key of a grid cell: hash of (lat, lon) as doubles."""
    return F.hash(_col(lat).cast("double"), _col(lon).cast("double"))


def fact_key(
    date_id: Column | str = "date_id",
    hour: Column | str = "hour",
    location_id: Column | str = "location_id",
) -> Column:
    """INT hash of (date_id BIGINT, hour INT, location_id INT).

    Only 32 bits wide, so distinct hourly keys can share it: never join or
    deduplicate on it.
    """
    return F.hash(
        _col(date_id).cast("long"), _col(hour).cast("int"), _col(location_id).cast("int")
    )


def date_key(date: Column | str = "date") -> Column:
    """BIGINT year * 10000 + month * 100 + day of a DATE."""
    d = _col(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")
