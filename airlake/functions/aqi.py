"""PM2.5 air quality index as native Column expressions.

The index is piecewise linear over fixed concentration bands. Building it as
a ``when`` chain keeps it in whole-stage codegen instead of a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# PM2.5 bands: (concentration low, concentration high, index low, index high),
# in µg/m³ and index points, both ends of each band included.
PM25_BANDS = (
    (0.0, 12.0, 0, 50),
    (12.1, 35.4, 51, 100),
    (35.5, 55.4, 101, 150),
    (55.5, 150.4, 151, 200),
    (150.5, 250.4, 201, 300),
    (250.5, 350.4, 301, 400),
    (350.5, 500.4, 401, 500),
)

# Index given to concentrations that fall in no band (gaps such as 12.05,
# negatives, values above 500.4).
NO_BAND_INDEX = 8.5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def aqi_pm25(
    pm25: Column | str, fallback: float | None = NO_BAND_INDEX, strict: bool = False
) -> Column:
    """Index of a DOUBLE concentration.

    The first band with ``lo <= p <= hi`` gives
    ``((ihi - ilo) / (hi - lo)) * (p - lo) + ilo`` in double arithmetic, in
    that order, unrounded. No band gives ``fallback``; NULL and NaN give NULL.

    ``strict`` is an opt-in mode that closes the gaps instead of falling back:
    the concentration is truncated to one decimal place first (so 12.05 reads
    as 12.0), values above the top band give 500 and negatives give NULL.
    """
    p = _col(pm25)
    if strict:
        top = PM25_BANDS[-1][1]
        truncated = F.floor(p * F.lit(10.0)) / F.lit(10.0)
        return (
            F.when(p.isNull() | F.isnan(p) | (p < F.lit(0.0)), F.lit(None).cast("double"))
            .when(truncated > F.lit(top), F.lit(float(PM25_BANDS[-1][3])))
            .otherwise(aqi_pm25(truncated, fallback=None))
        )
    expr = F.when(p.isNull() | F.isnan(p), F.lit(None).cast("double"))
    for lo, hi, ilo, ihi in PM25_BANDS:
        slope = (ihi - ilo) / (hi - lo)
        expr = expr.when(
            (p >= F.lit(lo)) & (p <= F.lit(hi)),
            F.lit(slope) * (p - F.lit(lo)) + F.lit(float(ilo)),
        )
    return expr.otherwise(F.lit(fallback).cast("double"))


def aqi_pm25_decimal(pm25_dec: Column | str) -> Column:
    """Index of a DECIMAL(5,2) concentration as DECIMAL(5,2).

    ``ilo + (ihi - ilo) * (p - lo) / (hi - lo)`` is computed exactly (the
    division keeps 18 places, far beyond what can move a half-cent), then
    rounded half away from zero to two places. No band or NULL gives NULL.
    """
    p = _col(pm25_dec)
    expr = None
    for lo, hi, ilo, ihi in PM25_BANDS:
        d_lo, d_hi = Decimal(str(lo)), Decimal(str(hi))
        numerator = (F.lit(ihi - ilo) * (p - F.lit(d_lo))).cast("decimal(30,12)")
        value = numerator / F.lit(d_hi - d_lo) + F.lit(ilo)
        cond = (p >= F.lit(d_lo)) & (p <= F.lit(d_hi))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.round(expr, 2).cast("decimal(5,2)")
