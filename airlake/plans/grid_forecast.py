"""One forecast of the hourly index for the whole grid.

A forecast is the cell's own level plus a weekly pattern. Every cell has its mean and its
own hours of the day; the weekday and hour pattern is learnt from all cells together. An
effect counts less the fewer readings it rests on, so cells with a short history lean on
the grid. All of it comes from a few grouped means over the training rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.functions import utc_date_of_epoch, utc_hour_of_epoch
from airlake.functions.aqi import aqi_pm25
from airlake.functions.timefns import day_of_week

#: An effect of this many readings counts half.
WEIGHT = 30.0


def indexed_hours(lake: DataFrame, fallback: float | None = 8.5) -> DataFrame:
    """date, lat, lon, hour and index of all lake rows that have one."""
    rows = lake.select(utc_date_of_epoch("dt").alias("date"), "lat", "lon", utc_hour_of_epoch("dt").alias("hour"), aqi_pm25("pm2_5", fallback).alias("aqi"))
    return rows.where(F.col("aqi").isNotNull())


def split_last_days(rows: DataFrame, days: int = 7) -> DataFrame:
    """Mark the last ``days`` dates of each cell as ``held_out``, and count its earlier ones.

    Cells without earlier dates are left out. Dates are ranked from one row for each
    cell and date.
    """
    dates = rows.select("lat", "lon", "date").distinct()
    cell = Window.partitionBy("lat", "lon")
    ranked = dates.select(
        "*", F.row_number().over(cell.orderBy(F.desc("date"))).alias("rank"), (F.count("*").over(cell) - days).alias("training_dates")
    )
    marked = ranked.where("training_dates > 0").select("lat", "lon", "date", "training_dates", (F.col("rank") <= days).alias("held_out"))
    return rows.join(marked, ["lat", "lon", "date"])


def _shrunk(values: str) -> F.Column:
    return F.sum(values) / (F.count("*") + WEIGHT)


def fit_grid(training: DataFrame, path: str) -> None:
    """Learn the forecast from date, lat, lon, hour and aqi, and save it under ``path``.

    ``cells`` has a row for each cell with its mean and its hour effects, ``pattern`` one
    for each weekday and hour (at most 168), with the range of all training values.
    """
    spark = training.sparkSession
    rows = training.select("lat", "lon", day_of_week("date").alias("weekday"), "hour", "aqi")
    means = rows.groupBy("lat", "lon").agg(F.avg("aqi").alias("mean"))
    means.write.parquet(f"{path}/means")
    around = rows.join(spark.read.parquet(f"{path}/means"), ["lat", "lon"]).withColumn("left", F.col("aqi") - F.col("mean"))
    span = training.agg(F.min("aqi").alias("lowest"), F.max("aqi").alias("highest"))
    pattern = around.groupBy("weekday", "hour").agg(_shrunk("left").alias("shared"))
    pattern.join(F.broadcast(span)).coalesce(1).write.parquet(f"{path}/pattern")
    rest = around.join(F.broadcast(spark.read.parquet(f"{path}/pattern")), ["weekday", "hour"]).withColumn("left", F.col("left") - F.col("shared"))
    hours = rest.groupBy("lat", "lon", "hour").agg(_shrunk("left").alias("own"))
    effects = hours.groupBy("lat", "lon").agg(F.map_from_entries(F.collect_list(F.struct("hour", "own"))).alias("hours"))
    spark.read.parquet(f"{path}/means").join(effects, ["lat", "lon"]).write.parquet(f"{path}/cells")


def forecast_grid(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Add ``predicted_aqi`` and the cell's ``mean`` to rows with date, lat, lon and hour.

    Forecasts keep to the range of the training values. Rows of unknown cells are left out.
    """
    cells, pattern = (spark.read.parquet(f"{path}/{name}") for name in ("cells", "pattern"))
    ask = wanted.withColumn("weekday", day_of_week("date")).join(cells, ["lat", "lon"])
    found = ask.join(F.broadcast(pattern), ["weekday", "hour"], "left")
    value = F.col("mean") + F.coalesce("shared", F.lit(0.0)) + F.coalesce(F.col("hours")[F.col("hour")], F.lit(0.0))
    value = F.least(F.greatest(value, F.coalesce("lowest", "mean")), F.coalesce("highest", "mean"))
    return found.select(*wanted.columns, value.alias("predicted_aqi"), "mean")


def backtest(lake: DataFrame, path: str, days: int = 7) -> DataFrame:
    """Forecast the last ``days`` dates of every cell from its earlier ones.

    Returns the held-out hours with their forecast and stores the mean squared error
    beside that of the cell means, over cells with at least 56 training dates, as ``errors``.
    """
    spark = lake.sparkSession
    split_last_days(indexed_hours(lake), days).write.partitionBy("held_out").parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows").withColumn("held_out", F.col("held_out").cast("boolean"))
    fit_grid(rows.where("not held_out"), path)
    scored = forecast_grid(spark, path, rows.where("held_out").select("date", "lat", "lon", "hour", "aqi", "training_dates"))

    def error(column: str) -> F.Column:
        return F.avg((F.col("aqi") - F.col(column)) ** 2)

    errors = scored.where("training_dates >= 56").agg(error("predicted_aqi").alias("forecast"), error("mean").alias("cell_means"))
    errors.write.parquet(f"{path}/errors")
    return scored.select("date", "lat", "lon", "hour", "aqi", "predicted_aqi")
