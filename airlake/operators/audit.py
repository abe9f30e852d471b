"""Audits of the staged readings: repeated hours, late fetches and grid
coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions import utc_date_of_epoch, utc_hour_of_epoch
from airlake.operators.grid import GridSpec, on_grid
from airlake.schemas import CONCENTRATIONS


def reading_revisions(staged: DataFrame) -> DataFrame:
    """Hours (dt, lat, lon as stored) that arrived more than once.

    copies = rows; versions = distinct value tuples (NULL equals NULL, NaN
    equals NaN); fetches = distinct ``fetched_at``; first and last fetch;
    changed = more than one version.
    """
    values = F.struct(*[F.col(c) for c in [*CONCENTRATIONS, "aqi_level"]])
    agg = (
        staged.where(F.col("dt").isNotNull())
        .groupBy("dt", "lat", "lon")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(values).alias("versions"),
            F.count_distinct("fetched_at").alias("fetches"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
    )
    return agg.where("copies >= 2").withColumn("changed", F.col("versions") > 1)


def late_readings(staged: DataFrame, lag_hours: float = 48) -> DataFrame:
    """Per UTC day of ``dt``: rows, rows fetched more than ``lag_hours`` after
    their hour, and the largest delay in hours."""
    delay_us = F.unix_micros("fetched_at") - F.col("dt") * F.lit(1_000_000)
    return (
        staged.where(F.col("dt").isNotNull())
        .groupBy(utc_date_of_epoch("dt").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(delay_us > F.lit(int(lag_hours * 3600 * 1_000_000))).alias("late_rows"),
            F.max(delay_us / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
        )
    )


def grid_coverage(
    spark: SparkSession, staged: DataFrame, grid: GridSpec | None = None
) -> DataFrame:
    """Hours present and missing for every grid cell and UTC day.

    Days run from the earliest to the latest date of ``dt``. The cell x day
    skeleton is generated by ``spark.range`` (index arithmetic, no join) and
    left-joined to the per-cell, per-day count of distinct hours; off-grid
    rows count nowhere and repeats count once.
    """
    grid = grid or GridSpec()
    rows = staged.where(F.col("dt").isNotNull()).select(
        "lat", "lon", utc_date_of_epoch("dt").alias("date"), utc_hour_of_epoch("dt").alias("hour")
    )
    present = (
        rows.where(on_grid(grid))
        .groupBy("lat", "lon", "date")
        .agg(F.count_distinct("hour").cast("int").alias("hours_present"))
    )
    bounds = rows.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame(
            [], "lat DOUBLE, lon DOUBLE, date DATE, hours_present INT, hours_missing INT"
        )
    n_days = (bounds["hi"] - bounds["lo"]).days + 1
    n_cells = grid.n_lat * grid.n_lon
    ids = spark.range(n_cells * n_days)
    cell = F.floor(F.col("id") / n_days)
    skeleton = ids.select(
        grid.lat_of(F.floor(cell / grid.n_lon)).alias("lat"),
        grid.lon_of(F.pmod(cell, F.lit(grid.n_lon))).alias("lon"),
        F.date_add(F.lit(bounds["lo"]), F.pmod(F.col("id"), F.lit(n_days)).cast("int")).alias("date"),
    )
    joined = skeleton.join(present, ["lat", "lon", "date"], "left")
    hp = F.coalesce(F.col("hours_present"), F.lit(0)).cast("int")
    return joined.select("lat", "lon", "date", hp.alias("hours_present"), (F.lit(24) - hp).alias("hours_missing"))
