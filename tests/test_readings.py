"""Normalization and newest-per-hour on built rows, odd ones included."""

from datetime import datetime

from airlake.operators.readings import lake_rows, latest_per_hour, normalize_readings
from airlake.schemas import STAGED_SCHEMA

NAN = float("nan")


def r(dt, lat=16.0, pm=20.0, co=300.0, fetched=datetime(2025, 6, 8), level=2):
    return (dt, lat, 106.0, co, 0.1, 5.0, 60.0, 2.0, pm, 30.0, 1.0, level, fetched)


def test_normalize(spark):
    rows = [r(1, pm=2.675), r(2, pm=NAN, co=1000.126), r(None), r(3, lat=16.004), r(4, pm=-1.0, level=None)]
    out = {x["dt"]: x for x in normalize_readings(spark.createDataFrame(rows, STAGED_SCHEMA)).collect()}
    assert set(out) == {1, 2, 3, 4}
    assert out[1]["pm2_5"] == 2.68 and out[2]["pm2_5"] is None and out[2]["co"] == 1000.13
    assert out[3]["lat"] == 16.0 and out[4]["pm2_5"] == -1.0 and out[4]["aqi_level"] is None


def test_newest_fetch_wins_and_ties_are_stable(spark):
    early, late = datetime(2025, 6, 8), datetime(2025, 6, 20)
    rows = [
        r(10, pm=1.0, fetched=early), r(10, pm=2.0, fetched=late), r(10, pm=2.0, fetched=late),
        r(11, pm=5.0, fetched=late), r(11, pm=7.0, fetched=late),
        r(12, lat=16.001, pm=3.0, fetched=early), r(12, lat=15.999, pm=4.0, fetched=late),
    ]
    df = spark.createDataFrame(rows, STAGED_SCHEMA)
    out = {x["dt"]: x for x in latest_per_hour(normalize_readings(df)).collect()}
    assert len(out) == 3
    assert out[10]["pm2_5"] == 2.0 and out[11]["pm2_5"] == 7.0
    assert out[12]["pm2_5"] == 4.0 and out[12]["lat"] == 16.0
    again = {x["dt"]: x["pm2_5"] for x in latest_per_hour(normalize_readings(df.repartition(3))).collect()}
    assert again == {k: v["pm2_5"] for k, v in out.items()}
    parts = lake_rows(df).collect()
    assert {(x["year"], x["month"], x["day"]) for x in parts} == {(1970, 1, 1)}
