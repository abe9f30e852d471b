"""Value clean-up for concentrations and coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """DOUBLE with NaN turned into NULL."""
    x = _col(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def round2_half_even(c: Column | str) -> Column:
    """Two places by rounding the double ``x * 100`` half to even, then / 100.

    This is the load-time rounding (0.125 -> 0.12, 1.015 -> 1.01,
    2.675 -> 2.68); NaN becomes NULL.
    """
    return F.rint(nan_to_null(c) * F.lit(100.0)) / F.lit(100.0)


def to_decimal2(c: Column | str) -> Column:
    """DECIMAL(5,2) of a double's shortest decimal form, half away from zero.

    NULL, NaN and values whose rounded magnitude is 1000 or more give NULL.
    """
    return nan_to_null(c).try_cast("decimal(5,2)")


def snap_to_grid(c: Column | str, step: float = 0.25) -> Column:
    """Nearest multiple of ``step`` (halves away from zero) as DECIMAL(5,2)."""
    x = _col(c)
    return (F.round(x / F.lit(step), 0) * F.lit(step)).try_cast("decimal(5,2)")
