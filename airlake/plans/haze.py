"""Haze: unhealthy air followed over neighbouring cells and hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.operators.components import connected_components
from airlake.sources.tables import stored

#: Cells whose coordinates differ by at most this many hundredths of a degree are neighbours.
REACH = 25
_LATS, _LONS = 18_001, 36_001


def _spell_id(dt: Column, lat: Column, lon: Column) -> Column:
    """A number for an hour and cell; numbers are in order of hour, latitude and longitude."""
    return (dt * _LATS + lat + _LATS // 2) * _LONS + lon + _LONS // 2


def haze_events(lake: DataFrame, limit: float = 55.4) -> DataFrame:
    """Events of PM2.5 above ``limit`` that go on in time or over to a neighbouring cell.

    Readings of the same hour touch if both coordinates differ by at most 0.25 degrees,
    diagonals included, and those of one cell if they are an hour apart. An event is all
    that is connected by touching. ``lake`` has one row for each hour and cell. Returns
    ``first_hour``, ``start_lat``, ``start_lon`` (the lowest latitude, then longitude, in
    that hour), ``last_hour``, ``cells``, ``cell_hours``, ``widest`` (most cells in one
    hour) and ``peak_pm2_5``.

    Unbroken hours of a cell are first made one spell, named by its first hour and cell,
    so only touching spells have to be connected, and the lowest name is the event's start.
    """
    by_time = Window.partitionBy("lat", "lon").orderBy("dt")
    rows = lake.where(F.col("pm2_5") > limit).select(
        "dt", *((F.round(F.col(c) * 100)).cast("long").alias(c) for c in ("lat", "lon")), "pm2_5"
    )
    begins = F.when(F.coalesce(F.col("dt") - F.lag("dt").over(by_time) != 3600, F.lit(True)), F.col("dt"))
    rows = rows.withColumn("begins", begins).withColumn("begins", F.last("begins", ignorenulls=True).over(by_time))
    rows = stored(rows.select("*", _spell_id(F.col("begins"), F.col("lat"), F.col("lon")).alias("spell")).drop("begins"), "haze-hours")

    # Neighbours lie in the same square of REACH or the next one; half of the squares
    # around suffice, as the others look back from their side.
    squares = rows.select("dt", "lat", "lon", "spell", F.floor(F.col("lat") / REACH).alias("row"), F.floor(F.col("lon") / REACH).alias("column"))
    around = F.expr("inline(array((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))) as (up, across)")
    here = squares.select("*", around).select(
        "dt", (F.col("row") + F.col("up")).alias("row"), (F.col("column") + F.col("across")).alias("column"),
        F.col("lat").alias("lat1"), F.col("lon").alias("lon1"), F.col("spell").alias("a"),
    )
    near = (F.abs(F.col("lat") - F.col("lat1")) <= REACH) & (F.abs(F.col("lon") - F.col("lon1")) <= REACH)
    touching = here.join(squares, ["dt", "row", "column"]).where(near & (F.col("a") != F.col("spell")))
    roots = connected_components(touching.select("a", F.col("spell").alias("b")))

    found = rows.join(roots.withColumnRenamed("node", "spell"), "spell", "left").withColumn("event", F.coalesce("root", "spell"))
    hours = found.groupBy("event", "dt").agg(F.count("*").alias("wide"), F.max("pm2_5").alias("peak"))
    extent = hours.groupBy("event").agg(
        F.max("dt").alias("last"), F.sum("wide").alias("cell_hours"), F.max("wide").alias("widest"), F.max("peak").alias("peak_pm2_5")
    )
    cells = found.select("event", "lat", "lon").distinct().groupBy("event").agg(F.count("*").alias("cells"))
    place = F.expr(f"event div {_LONS}")
    return extent.join(cells, "event").select(
        F.timestamp_seconds(F.expr(f"event div {_LONS} div {_LATS}")).alias("first_hour"),
        ((place % _LATS - _LATS // 2) / 100).alias("start_lat"),
        ((F.col("event") % _LONS - _LONS // 2) / 100).alias("start_lon"),
        F.timestamp_seconds("last").alias("last_hour"),
        "cells", "cell_hours", "widest", "peak_pm2_5",
    )
