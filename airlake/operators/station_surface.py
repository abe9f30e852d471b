"""A full surface of the station-reported index, from the stations around each grid point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.operators.grid import GridSpec

NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def station_hours(rows: DataFrame) -> DataFrame:
    """The last usable observation of every station in each UTC hour: hour, lat, lon, aqi.

    Usable are rows with uid, time, place and a finite number as index. Ties go to the
    latest broker timestamp, then the larger partition, then the larger offset.
    """
    value = F.when(F.col("aqi").rlike(NUMBER), F.trim(F.col("aqi")).try_cast("double"))
    usable = rows.withColumn("value", value).where(
        "uid is not null and time is not null and lat is not null and lon is not null and value is not null and abs(value) < double('Infinity')"
    )
    newest = F.max_by(F.struct("lat", "lon", "value"), F.struct("time", "timestamp", "partition", "offset"))
    hours = usable.groupBy("uid", F.timestamp_seconds(F.floor(F.unix_seconds("time") / 3600) * 3600).alias("hour")).agg(newest.alias("n"))
    return hours.select("hour", "n.lat", "n.lon", F.col("n.value").alias("aqi"))


def station_surface(rows: DataFrame, reach: float = 0.5, grid: GridSpec | None = None) -> DataFrame:
    """Index of every grid point and hour with a station within ``reach`` degrees.

    ``stations`` is their number, ``aqi`` their mean weighted by the inverse squared
    distance, or the plain mean of stations right at the point. Each station is sent to
    the few points around it, so nothing is compared with the whole grid.
    """
    grid = grid or GridSpec()

    def near(c: str, values: list[float]) -> Column:
        """Grid coordinates within reach of a station's."""
        low, step = values[0], grid.step
        first = F.greatest(F.ceil((F.col(c) - reach - low) / step) - 1, F.lit(0))
        last = F.least(F.floor((F.col(c) + reach - low) / step) + 1, F.lit(len(values) - 1))
        points = F.transform(F.sequence(first, F.greatest(first, last)), lambda i: low + i * step)
        return F.explode(F.when(first <= last, points))

    seen = station_hours(rows).withColumnsRenamed({"lat": "station_lat", "lon": "station_lon"})
    points = seen.withColumn("lat", near("station_lat", grid.latitudes())).withColumn("lon", near("station_lon", grid.longitudes()))
    squared = (F.col("lat") - F.col("station_lat")) ** 2 + (F.col("lon") - F.col("station_lon")) ** 2
    points = points.withColumn("d2", squared).where(F.sqrt("d2") <= reach)
    away = F.when(F.col("d2") > 0, 1 / F.col("d2"))
    return points.groupBy("hour", "lat", "lon").agg(
        F.count("*").alias("stations"),
        F.coalesce(F.avg(F.when(F.col("d2") == 0, F.col("aqi"))), F.sum(F.col("aqi") * away) / F.sum(away)).alias("aqi"),
    )
