from datetime import date

import pytest
from pyspark.sql import functions as F

from airlake.functions import (
    aqi_pm25,
    aqi_pm25_decimal,
    date_key,
    day_of_week,
    fact_key,
    latest_cutoff_epoch,
    location_key,
    round2_half_even,
    snap_to_grid,
    to_decimal2,
    utc_date_of_epoch,
    utc_hour_of_epoch,
)


def one(spark, expr, value, ddl="x DOUBLE"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("y")).first()["y"]


@pytest.mark.parametrize(
    "p,expected",
    [
        (0.0, 0.0), (6.0, 25.0), (12.0, 50.0), (12.1, 51.0), (35.4, 100.0), (35.5, 101.0),
        (55.4, 150.0), (55.5, 151.0), (150.4, 200.0), (150.5, 201.0), (250.4, 300.0),
        (250.5, 301.0), (350.4, 400.0), (350.5, 401.0), (500.4, 500.0),
        (20.0, 67.61373390557941), (100.0, 173.9768177028451),
        (-1.0, 8.5), (12.05, 8.5), (35.45, 8.5), (500.41, 8.5),
        (None, None), (float("nan"), None),
    ],
)
def test_aqi_bands(spark, p, expected):
    got = one(spark, aqi_pm25(F.col("x")), p)
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, abs=1e-9)


def test_aqi_exact_doubles(spark):
    assert one(spark, aqi_pm25(F.col("x")), 20.0) == 67.61373390557941
    assert one(spark, aqi_pm25(F.col("x")), 100.0) == 173.9768177028451


@pytest.mark.parametrize(
    "p,dec,aqi",
    [(20.0, "20.00", "67.61"), (100.0, "100.00", "173.98"), (12.05, "12.05", None),
     (500.41, "500.41", None), (2.675, "2.68", "11.17"), (0.0, "0.00", "0.00"),
     (1000.5, None, None), (None, None, None)],
)
def test_aqi_decimal(spark, p, dec, aqi):
    d = to_decimal2(F.col("x"))
    row = spark.createDataFrame([(p,)], "x DOUBLE").select(d.alias("d"), aqi_pm25_decimal(d).alias("a")).first()
    assert (str(row["d"]) if row["d"] is not None else None) == dec
    assert (str(row["a"]) if row["a"] is not None else None) == aqi


def test_hash_keys(spark):
    df = spark.createDataFrame(
        [(21.75, 105.0), (16.0, 106.0), (21.0, 105.75)], "lat DOUBLE, lon DOUBLE"
    )
    assert [r[0] for r in df.select(location_key()).collect()] == [688953053, -191076491, 943103903]
    k = spark.createDataFrame([(20250607, 0, 688953053)], "date_id BIGINT, hour INT, location_id INT")
    assert k.select(fact_key()).first()[0] == -822546388


@pytest.mark.parametrize("x,y", [(0.125, 0.12), (1.015, 1.01), (2.675, 2.68), (16.004, 16.0)])
def test_load_rounding(spark, x, y):
    assert one(spark, round2_half_even(F.col("x")), x) == y


def test_rounding_nan_is_null(spark):
    assert one(spark, round2_half_even(F.col("x")), float("nan")) is None


@pytest.mark.parametrize("x,y", [(0.125, "0.13"), (1.015, "1.02"), (2.675, "2.68"), (-999.994, "-999.99")])
def test_decimal_half_away(spark, x, y):
    assert str(one(spark, to_decimal2(F.col("x")), x)) == y


@pytest.mark.parametrize("x,y", [(16.125, "16.25"), (-16.125, "-16.25"), (21.0491, "21.00"), (105.875, "106.00")])
def test_snap(spark, x, y):
    assert str(one(spark, snap_to_grid(F.col("x")), x)) == y


def test_utc_parts(spark):
    df = spark.createDataFrame([(1749279600,)], "dt BIGINT")
    row = df.select(utc_date_of_epoch("dt").alias("d"), utc_hour_of_epoch("dt").alias("h")).first()
    assert row["d"] == date(2025, 6, 7) and row["h"] == 7
    assert df.select(date_key(utc_date_of_epoch("dt"))).first()[0] == 20250607


def test_day_of_week_sunday_first(spark):
    df = spark.createDataFrame([(date(2025, 6, 14),), (date(2025, 6, 15),)], "d DATE")
    assert [r[0] for r in df.select(day_of_week("d")).collect()] == [7, 1]


def test_cutoff_is_latest_2300():
    assert latest_cutoff_epoch("2025-07-01T22:59:00Z") == latest_cutoff_epoch("2025-07-01T06:00:00Z")
    assert latest_cutoff_epoch("2025-07-01T23:00:00Z") - latest_cutoff_epoch("2025-07-01T22:59:00Z") == 86400
