"""Star schema of hourly air quality.

dim_location (lat, lon, location_id), dim_date (date, year, month, day,
date_id), fact_air_quality (one row per hour and cell with the PM2.5 index)
and daily_avg (per day and cell). Keys are derived from natural keys by pure
expressions, so facts never need a lookup join to get them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions import (
    aqi_pm25,
    date_key,
    fact_key,
    location_key,
    utc_date_of_epoch,
    utc_hour_of_epoch,
)

FACT_COLUMNS = [
    "date_id",
    "hour",
    "location_id",
    "pm2_5",
    "pm10",
    "o3",
    "so2",
    "no2",
    "co",
    "aqi",
    "aqi_level",
    "fact_id",
]

DAILY_MEASURES = ["aqi", "pm2_5", "pm10", "o3", "so2", "no2", "co"]


def dim_location(lake: DataFrame) -> DataFrame:
    """Each distinct cell of the given lake rows with its INT hash key."""
    cells = lake.select("lat", "lon").distinct()
    return cells.select("lat", "lon", location_key("lat", "lon").alias("location_id"))


def dim_date(lake: DataFrame) -> DataFrame:
    """Each observed UTC date (no gap filling) with parts and BIGINT key."""
    dates = lake.select(utc_date_of_epoch("dt").alias("date")).distinct()
    return dates.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        date_key("date").alias("date_id"),
    )


def fact_air_quality(lake: DataFrame, fallback: float | None = 8.5) -> DataFrame:
    """Hourly fact from lake rows: keys, six measures, PM2.5 index, class.

    ``date_id`` and ``location_id`` come from the row itself (the same
    expressions that build the dimensions), so no join is needed; ``no``,
    ``nh3`` and ``dt`` are dropped.
    """
    d = utc_date_of_epoch("dt")
    keyed = lake.select(
        date_key(d).alias("date_id"),
        utc_hour_of_epoch("dt").alias("hour"),
        location_key("lat", "lon").alias("location_id"),
        "pm2_5",
        "pm10",
        "o3",
        "so2",
        "no2",
        "co",
        aqi_pm25("pm2_5", fallback).alias("aqi"),
        "aqi_level",
    )
    return keyed.withColumn("fact_id", fact_key("date_id", "hour", "location_id")).select(
        *FACT_COLUMNS
    )


def daily_avg(fact: DataFrame) -> DataFrame:
    """Unrounded daily means per (date_id, location_id), NULLs ignored.

    The AQI column is the mean of hourly indices, not the index of the mean
    PM2.5. Partial aggregation runs before the shuffle, so a busy cell or day
    is reduced map-side.
    """
    return fact.groupBy("date_id", "location_id").agg(
        *[F.avg(c).alias(f"daily_avg_{c}") for c in DAILY_MEASURES]
    )


def daily_avg_by_cell(lake: DataFrame, fallback: float | None = 8.5) -> DataFrame:
    """The daily means of lake rows per (date_id, lat, lon).

    Cells are told apart by their coordinates, so two cells whose hash keys
    collide keep their own means.
    """
    hourly = lake.withColumns(
        {"date_id": date_key(utc_date_of_epoch("dt")), "aqi": aqi_pm25("pm2_5", fallback)}
    )
    return hourly.groupBy("date_id", "lat", "lon").agg(
        *[F.avg(c).alias(f"daily_avg_{c}") for c in DAILY_MEASURES]
    )


def star_view(fact: DataFrame, dates: DataFrame, locations: DataFrame) -> DataFrame:
    """Fact rows joined to both dimensions, one output row per fact row.

    Dimension rows appended twice must not repeat fact rows, so each dimension
    is reduced to one row per key first. Both dimensions are small (days and
    grid cells); Spark broadcasts them when their measured size is under the
    broadcast threshold and shuffles otherwise.
    """
    d = dates.dropDuplicates(["date_id"]).select("date_id", "date")
    loc = locations.dropDuplicates(["location_id"]).select("location_id", "lat", "lon")
    return fact.join(d, "date_id", "inner").join(loc, "location_id", "inner")


def location_collisions(locations: DataFrame) -> DataFrame:
    """Pairs of different cells sharing one location_id.

    Cells are first reduced to the keys held by more than one cell, so only
    those few groups are paired.
    """
    cells = locations.select("lat", "lon", "location_id").distinct()
    shared = cells.groupBy("location_id").count().where("count > 1").select("location_id")
    hit = cells.join(shared, "location_id", "left_semi")
    a = hit.select("location_id", F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
    b = hit.select("location_id", F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"))
    return a.join(b, "location_id").where(
        (F.col("lat_a") < F.col("lat_b"))
        | ((F.col("lat_a") == F.col("lat_b")) & (F.col("lon_a") < F.col("lon_b")))
    )


def fact_id_collisions(fact: DataFrame) -> DataFrame:
    """fact_id values shared by two or more distinct hourly keys."""
    keys = fact.select("fact_id", "date_id", "hour", "location_id").distinct()
    return (
        keys.groupBy("fact_id")
        .agg(F.count(F.lit(1)).alias("n_keys"))
        .where("n_keys > 1")
    )
