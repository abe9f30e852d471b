"""Request plans, star queries and exports, pollution episodes and the batch
flow, on literal rows with worked-out answers."""

import json
from datetime import date, datetime

import pytest

from airlake import jobs
from airlake.plans.extract import fetch_plan
from airlake.plans.reports import pollution_episodes
from airlake.plans.warehouse import AQI_BY_WEEKDAY_AND_HOUR, export_star, read_export, warehouse_query
from airlake.schemas import STAGED_SCHEMA

HOUR = 3600
START = 1743465600  # 2025-04-01 00:00 UTC, a Tuesday


def reading(dt, pm, lat=16.0, fetched=datetime(2025, 7, 1)):
    return (dt, lat, 106.0, 300.0, 0.1, 5.0, 60.0, 2.0, pm, 30.0, 1.0, 2, fetched)


def staged_folder(spark, scratch, rows):
    spark.createDataFrame(rows, STAGED_SCHEMA).write.parquet(f"{scratch}/staged_readings.parquet")
    return scratch


def test_fetch_plan_covers_each_window_once(spark):
    windows = [(16.0, 106.0, 0, 2 * HOUR), (16.25, 106.0, 50, 50), (16.5, 106.0, 9, 8), (16.75, 106.0, 0, 4 * HOUR - 1)]
    frame = spark.createDataFrame(windows, "lat DOUBLE, lon DOUBLE, start_dt BIGINT, end_dt BIGINT")
    rows = fetch_plan(frame, max_hours=2, budget=2).collect()
    got = sorted((r["lat"], r["start_dt"], r["end_dt"]) for r in rows)
    assert got == [(16.0, 0, 7199), (16.0, 7200, 7200), (16.25, 50, 50), (16.75, 0, 7199), (16.75, 7200, 14399)]
    tasks = [r["task"] for r in rows]
    assert sorted(tasks) == [0, 0, 1, 1, 2]


def test_episodes_end_at_gaps_nulls_and_the_limit(spark):
    values = [60.0, 70.0, None, 80.0, 55.4, 600.0]
    rows = [(START + 23 * HOUR + k * HOUR, 16.0, 106.0, v) for k, v in enumerate(values)]
    rows += [(START + 40 * HOUR, 16.0, 106.0, 90.0), (START + 42 * HOUR, 16.0, 106.0, 90.0), (START, 17.0, 106.0, 1.0)]
    frame = spark.createDataFrame(rows, "dt BIGINT, lat DOUBLE, lon DOUBLE, pm2_5 DOUBLE")
    got = {r["first_hour"]: (r["hours"], r["mean_pm2_5"], r["peak_pm2_5"]) for r in pollution_episodes(frame).collect()}
    assert sorted(got.values()) == [(1, 80.0, 80.0), (1, 90.0, 90.0), (1, 90.0, 90.0), (1, 600.0, 600.0), (2, 65.0, 70.0)]


def test_question_over_stored_star(spark, scratch):
    # 12.0 and 35.4 are band ends, with an index of 50 and 100.
    week = 7 * 24 * HOUR
    root = staged_folder(spark, scratch, [reading(START, 12.0), reading(START + week, 35.4), reading(START + 40 * 24 * HOUR, 12.0)])
    (row,) = jobs.warehouse_query(spark, root).collect()
    assert (row["lat"], row["lon"], row["day_of_week"], row["hour"], row["hours"]) == (16.0, 106.0, 3, 0, 2)
    assert row["mean_aqi"] == pytest.approx(75.0)
    named = jobs.warehouse_query(spark, root, "SELECT :x AS x, count(*) AS n FROM dim_date", x="' OR 1=1 --").first()
    assert tuple(named) == ("' OR 1=1 --", 3)


def test_no_data_gives_no_answer(spark, scratch):
    assert warehouse_query(spark, f"{scratch}/none", AQI_BY_WEEKDAY_AND_HOUR, first=date(2025, 4, 1), last=date(2025, 4, 2)).isEmpty()
