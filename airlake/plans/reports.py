"""Report queries over the star schema.

Reports take the fact or daily averages as DataFrames. Surrogate keys of the
requested date and cell are computed from the parameters (the same hash the
load uses), so a report filters on keys instead of joining dimensions, and
repeated dimension rows can never repeat report rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.functions import aqi_pm25, location_key, utc_date_of_epoch, utc_hour_of_epoch
from airlake.functions.timefns import day_of_week
from airlake.operators.grid import GridSpec
from airlake.schemas import CONCENTRATIONS


def _date_id(d: date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def _location_id(lat: float, lon: float) -> F.Column:
    return location_key(F.lit(float(lat)), F.lit(float(lon)))


def date_of_key(date_id: str = "date_id") -> F.Column:
    """DATE of a yyyymmdd BIGINT key."""
    return F.make_date(
        (F.col(date_id) / 10000).cast("int"),
        (F.pmod(F.col(date_id), F.lit(10000)) / 100).cast("int"),
        F.pmod(F.col(date_id), F.lit(100)).cast("int"),
    )


def daily_report(fact: DataFrame, day: date | str, lat: float, lon: float) -> DataFrame:
    """Hourly aqi, so2, no2, co of one cell on one UTC date, by hour."""
    d = date.fromisoformat(str(day))
    rows = fact.where(
        (F.col("date_id") == F.lit(_date_id(d))) & (F.col("location_id") == _location_id(lat, lon))
    )
    return rows.select("hour", "aqi", "so2", "no2", "co").orderBy("hour")


def daily_report_by_coordinates(view: DataFrame, day: date | str, lat: float, lon: float) -> DataFrame:
    """The daily report with date and coordinates, from the star view."""
    d = date.fromisoformat(str(day))
    rows = view.where(
        (F.col("date") == F.lit(d)) & (F.col("lat") == F.lit(float(lat))) & (F.col("lon") == F.lit(float(lon)))
    )
    return rows.select("date", "lat", "lon", "hour", "aqi", "so2", "no2", "co").orderBy("hour")


def monthly_report(daily: DataFrame, year: int, month: int, lat: float, lon: float) -> DataFrame:
    """Daily means of one cell for each day of a month with data, by date."""
    lo = year * 10000 + month * 100
    rows = daily.where(
        F.col("date_id").between(lo + 1, lo + 31) & (F.col("location_id") == _location_id(lat, lon))
    )
    return rows.select(
        date_of_key().alias("date"),
        "daily_avg_aqi",
        "daily_avg_so2",
        "daily_avg_no2",
        "daily_avg_co",
        "daily_avg_o3",
    ).orderBy("date")


def _monthly_means(daily: DataFrame, keys: list) -> DataFrame:
    return daily.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"),
        F.round(F.avg("daily_avg_aqi"), 2).alias("avg_aqi"),
        F.round(F.avg("daily_avg_so2"), 2).alias("avg_so2"),
        F.round(F.avg("daily_avg_no2"), 2).alias("avg_no2"),
    )


def yearly_report(daily: DataFrame, year: int, lat: float, lon: float) -> DataFrame:
    """Monthly means of the daily means of one cell and year, each day
    weighted equally, rounded to two places; months without data absent."""
    rows = daily.where(
        F.col("date_id").between(year * 10000 + 101, year * 10000 + 1231)
        & (F.col("location_id") == _location_id(lat, lon))
    )
    month = (F.pmod(F.col("date_id"), F.lit(10000)) / 100).cast("int").alias("month")
    return _monthly_means(rows, [month]).select("month", "avg_aqi", "avg_so2", "avg_no2").orderBy("month")


def monthly_means_all_cells(daily: DataFrame) -> DataFrame:
    """The yearly report's monthly means for every cell and month at once,
    from daily means per cell coordinates."""
    year = (F.col("date_id") / 10000).cast("int").alias("year")
    month = (F.pmod(F.col("date_id"), F.lit(10000)) / 100).cast("int").alias("month")
    return _monthly_means(daily, ["lat", "lon", year, month]).select(
        "lat", "lon", "year", "month", "days", "avg_aqi", "avg_so2", "avg_no2"
    )


def hourly_rows(lake: DataFrame, fallback: float | None = 8.5) -> DataFrame:
    """Lake rows with their UTC date, hour and PM2.5 index."""
    return lake.select(
        "*",
        utc_date_of_epoch("dt").alias("date"),
        utc_hour_of_epoch("dt").alias("hour"),
        aqi_pm25("pm2_5", fallback).alias("aqi"),
    )


def daily_aqi_stats(lake: DataFrame) -> DataFrame:
    """Mean, min, max and sample standard deviation of hourly AQI per UTC
    day and cell; hours counts the hourly rows."""
    rows = hourly_rows(lake)
    return rows.groupBy("date", "lat", "lon").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("aqi").alias("mean_aqi"),
        F.min("aqi").alias("min_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.stddev_samp("aqi").alias("std_aqi"),
    )


def monthly_aqi_quantiles(lake: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of hourly AQI per cell and month.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    partial-aggregated before the shuffle; with the default accuracy the rank
    error is at most n / 10000. Every returned value is one of the group's.
    """
    rows = hourly_rows(lake).where(F.col("aqi").isNotNull())
    q = F.percentile_approx("aqi", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy(
        "lat", "lon", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "lat", "lon", "year", "month", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def training_set(lake: DataFrame, lat: float = 21.0, lon: float = 105.75, month: int = 4) -> DataFrame:
    """Model rows of one cell in one calendar month of every year: date,
    day_of_week (Sunday 1 ... Saturday 7), hour and AQI (present only)."""
    rows = hourly_rows(lake).where(
        (F.col("lat") == F.lit(float(lat)))
        & (F.col("lon") == F.lit(float(lon)))
        & (F.month("date") == F.lit(month))
        & F.col("aqi").isNotNull()
    )
    return rows.select("date", day_of_week("date").alias("day_of_week"), "hour", "aqi")


def hourly_raster(
    spark: SparkSession,
    lake: DataFrame,
    day: date | str,
    attribute: str = "pm2_5",
    grid: GridSpec | None = None,
) -> DataFrame:
    """One day's attribute as hourly grids: one row per hour and grid latitude
    with the values along every grid longitude (NULL where no reading).

    Of several readings of a cell within an hour the last one counts.
    Readings are grouped per (hour, lat) into a longitude-index map; each
    group holds at most one value per grid longitude, so it is bounded by the
    grid width. The hour x latitude skeleton comes from ``spark.range``.
    """
    if attribute not in CONCENTRATIONS:
        raise ValueError(f"attribute must be one of {CONCENTRATIONS}")
    grid = grid or GridSpec()
    d = date.fromisoformat(str(day))
    lats, lons = grid.latitudes(), grid.longitudes()
    lon_index = F.try_element_at(F.map_from_arrays(F.array(*[F.lit(x) for x in lons]), F.sequence(F.lit(0), F.lit(len(lons) - 1))), F.col("lon"))
    rows = (
        lake.where((utc_date_of_epoch("dt") == F.lit(d)) & F.col("lat").isin(lats) & F.col("lon").isin(lons))
        .groupBy(utc_hour_of_epoch("dt").alias("hour"), "lat", lon_index.alias("i"))
        .agg(F.max_by(attribute, "dt").alias("v"))
    )
    cells = rows.groupBy("hour", "lat").agg(F.map_from_entries(F.collect_list(F.struct("i", "v"))).alias("m"))
    ids = spark.range(24 * grid.n_lat)
    skeleton = ids.select(
        (F.col("id") / grid.n_lat).cast("int").alias("hour"),
        grid.lat_of(F.pmod(F.col("id"), F.lit(grid.n_lat))).alias("lat"),
    )
    joined = skeleton.join(cells, ["hour", "lat"], "left")
    values = F.transform(F.sequence(F.lit(0), F.lit(len(lons) - 1)), lambda i: F.try_element_at(F.col("m"), i))
    return joined.select("hour", "lat", values.cast("array<double>").alias("values")).orderBy(
        F.col("hour"), F.col("lat").desc()
    )


def readings_preview(lake: DataFrame, n: int = 20) -> DataFrame:
    """The n lake rows smallest in (dt, lat, lon), in that order (a top-n:
    each task keeps its own n best before they are merged)."""
    from airlake.schemas import READING_COLUMNS

    return lake.select(*READING_COLUMNS).orderBy("dt", "lat", "lon").limit(n)


def monthly_exceedance_days(daily: DataFrame) -> DataFrame:
    """Per cell and month: days with a daily mean, days whose mean AQI is over
    100 (unhealthy for sensitive groups) and over 150 (unhealthy), and the
    worst day (highest daily mean AQI; the earliest such day on ties).

    One aggregation with partial aggregation before the shuffle; the worst
    day is picked with ``max_by`` instead of a second pass.
    """
    aqi = F.col("daily_avg_aqi")
    year = (F.col("date_id") / 10000).cast("int").alias("year")
    month = (F.pmod(F.col("date_id"), F.lit(10000)) / 100).cast("int").alias("month")
    worst_key = F.when(aqi.isNotNull(), F.struct(aqi, -F.col("date_id")))
    agg = daily.groupBy("lat", "lon", year, month).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(aqi > 100).alias("days_over_100"),
        F.count_if(aqi > 150).alias("days_over_150"),
        F.max_by("date_id", worst_key).alias("worst_date_id"),
        F.max(aqi).alias("worst_aqi"),
    )
    return agg.select(
        "lat",
        "lon",
        "year",
        "month",
        "days",
        "days_over_100",
        "days_over_150",
        date_of_key("worst_date_id").alias("worst_date"),
        "worst_aqi",
    )


def station_grid_comparison(decoded: DataFrame, lake: DataFrame, step: float = 0.25) -> DataFrame:
    """Station AQI beside the grid's PM2.5 index, per grid cell and hour.

    Station observations (distinct over their six fields, numeric AQI only)
    are snapped to the nearest grid point and truncated to the hour, then
    reduced to one row per (cell, hour) before the join, so the join sees
    two key-unique sides however busy a station is. Output: lat, lon, hour
    (the hour's instant), stations (distinct uids), station_aqi (their mean
    AQI), grid_aqi (the index of the cell's reading for that hour) and
    difference = station_aqi - grid_aqi. Only cells and hours present on
    both sides appear.
    """
    from airlake.functions.measures import snap_to_grid
    from airlake.schemas import STATION_COLUMNS

    obs = decoded.select(*STATION_COLUMNS).distinct().where(
        F.col("time").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    snapped = obs.select(
        "uid",
        snap_to_grid("lat", step).cast("double").alias("lat"),
        snap_to_grid("lon", step).cast("double").alias("lon"),
        F.unix_seconds(F.date_trunc("hour", "time")).alias("dt"),
        F.col("aqi").try_cast("double").alias("aqi_value"),
    ).where(F.col("aqi_value").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    stations = snapped.groupBy("lat", "lon", "dt").agg(
        F.count_distinct("uid").alias("stations"), F.avg("aqi_value").alias("station_aqi")
    )
    grid = lake.select("lat", "lon", "dt", aqi_pm25("pm2_5").alias("grid_aqi")).where(
        F.col("grid_aqi").isNotNull()
    )
    joined = stations.join(grid, ["lat", "lon", "dt"])
    return joined.select(
        "lat",
        "lon",
        F.timestamp_seconds("dt").alias("hour"),
        "stations",
        "station_aqi",
        "grid_aqi",
        (F.col("station_aqi") - F.col("grid_aqi")).alias("difference"),
    )


def pollution_episodes(lake: DataFrame, limit: float = 55.4) -> DataFrame:
    """Unbroken spells of hourly PM2.5 above ``limit`` in each cell.

    A missing hour, a NULL or a value at or below the limit ends a spell. Both
    windows share one shuffle by cell, whose rows are bounded by its hours.
    """
    by_time = Window.partitionBy("lat", "lon").orderBy("dt")
    above = F.coalesce(F.col("pm2_5") > limit, F.lit(False))
    goes_on = F.lag("above").over(by_time) & (F.col("dt") - F.lag("dt").over(by_time) == 3600)
    rows = lake.select("lat", "lon", "dt", "pm2_5", above.alias("above"))
    rows = rows.withColumn("first", (F.col("above") & ~F.coalesce(goes_on, F.lit(False))).cast("int"))
    spells = rows.withColumn("spell", F.sum("first").over(by_time)).where("above").groupBy("lat", "lon", "spell")
    return spells.agg(
        F.timestamp_seconds(F.min("dt")).alias("first_hour"),
        F.timestamp_seconds(F.max("dt")).alias("last_hour"),
        F.count("*").alias("hours"),
        F.avg("pm2_5").alias("mean_pm2_5"),
        F.max("pm2_5").alias("peak_pm2_5"),
    ).drop("spell")
