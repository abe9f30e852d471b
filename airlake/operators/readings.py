"""Clean-up of staged readings before they enter the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions import round2_half_even, utc_date_of_epoch
from airlake.schemas import CONCENTRATIONS, LAKE_COLUMNS, READING_COLUMNS

READING_KEY = ["dt", "lat", "lon"]


def normalize_readings(staged: DataFrame) -> DataFrame:
    """Rows with ``dt`` present, coordinates and concentrations rounded.

    NaN becomes NULL; lat, lon and the eight concentrations are rounded to two
    places half to even (``rint(x * 100) / 100``); ``aqi_level`` and
    ``fetched_at`` are kept as they are.
    """
    cols = [F.col("dt").cast("long").alias("dt")]
    cols += [round2_half_even(c).alias(c) for c in ["lat", "lon", *CONCENTRATIONS]]
    cols += [F.col("aqi_level").cast("long").alias("aqi_level")]
    if "fetched_at" in staged.columns:
        cols.append(F.col("fetched_at"))
    else:
        cols.append(F.lit(None).cast("timestamp").alias("fetched_at"))
    return staged.where(F.col("dt").isNotNull()).select(*cols)


def latest_per_hour(rows: DataFrame) -> DataFrame:
    """One row per (dt, lat, lon): the one fetched last.

    Ties on ``fetched_at`` are broken by the values themselves, so a rerun
    picks the same row. ``row_number() == 1`` lets Spark keep only the best
    row per key within each task before the shuffle, so repeated hours shrink
    map-side.
    """
    order = [F.col("fetched_at").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in [*CONCENTRATIONS, "aqi_level"]
    ]
    w = Window.partitionBy(*READING_KEY).orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def with_day_parts(rows: DataFrame) -> DataFrame:
    """Add INT year, month, day of the UTC date of ``dt``."""
    d = utc_date_of_epoch("dt")
    return rows.withColumns(
        {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}
    )


def lake_rows(staged: DataFrame) -> DataFrame:
    """Staged rows as the lake holds them: normalized, newest per hour and
    cell, with day parts and ``fetched_at`` kept for later merges."""
    rows = latest_per_hour(normalize_readings(staged))
    return with_day_parts(rows).select(*LAKE_COLUMNS, "year", "month", "day")


def lake_view(lake: DataFrame) -> DataFrame:
    """The public lake columns: the twelve reading columns and the day parts."""
    return lake.select(*READING_COLUMNS, "year", "month", "day")
