"""Fetch stages with in-process transports, extraction windows and
cursors, staging files, and SQL over the stored star tables."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from airlake import jobs
from airlake.functions import aqi_pm25
from airlake.plans.extract import extract_history, extraction_windows
from airlake.plans.warehouse import export_star, warehouse_query
from airlake.operators.grid import GridSpec
from airlake.sources.files import read_staging_json, read_staging_lines, write_staging_json
from airlake.sources.stations import fetch_station_boxes
from airlake.sources.tables import read_table
from tests.helpers import spark_rows


def test_fetch_station_boxes_lands_failures(spark):
    def transport(a, b, c, d):
        # Made-up station-map replies; the south box times out.
        if a < 16.0:
            raise TimeoutError("no reply")
        return 200, json.dumps({"status": "ok", "data": []})

    boxes = spark.createDataFrame([("north", 16.0, 102.0, 23.5, 110.0), ("south", 8.0, 102.0, 16.0, 110.0)],
                                  "region STRING, lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE")
    out = {r["region"]: r for r in fetch_station_boxes(boxes, transport).collect()}
    assert out["north"]["status"] == 200 and out["south"]["status"] is None


@pytest.mark.parametrize("p,want", [(12.05, 50.0), (35.45, 100.0), (500.5, 500.0), (-1.0, None), (20.0, 67.61373390557941)])
def test_strict_aqi(spark, p, want):
    got = spark.createDataFrame([(p,)], "x DOUBLE").select(aqi_pm25("x", strict=True)).first()[0]
    assert got == (pytest.approx(want) if want is not None else None)


def test_extraction_window_cursor_dirt(spark):
    grid = GridSpec(16.0, 16.25, 106.0, 106.25, 0.25)
    rows = [
        (16.0, 106.0, "100", datetime(2025, 6, 1)),
        (16.0, 106.0, " 1751238000 \n", datetime(2025, 6, 2)),
        (16.25, 106.0, "abc", datetime(2025, 6, 1)),
        (16.0, 106.25, "NaN", datetime(2025, 6, 1)),
        (16.25, 106.25, None, datetime(2025, 6, 1)),
        (30.0, 106.0, "5", datetime(2025, 6, 1)),
    ]
    cursors = spark.createDataFrame(rows, "lat DOUBLE, lon DOUBLE, cursor STRING, updated_at TIMESTAMP")
    out = {(r["lat"], r["lon"]): (r["start_dt"], r["end_dt"]) for r in
           extraction_windows(spark, cursors, "2025-07-01T22:59:00Z", grid).collect()}
    end = 1751324400
    assert out == {(16.0, 106.0): (1751238000, end), (16.25, 106.0): (1672531200, end),
                   (16.0, 106.25): (1672531200, end), (16.25, 106.25): (1672531200, end)}


def test_history_extract_cursors_and_staging(spark, data_dir, scratch):
    replies = read_table(spark, f"{data_dir}/sf0.01", "history_responses")
    extract_history(spark, replies, scratch)
    rows = spark.read.parquet(f"{scratch}/staged_rows")
    assert read_staging_lines(spark, f"{scratch}/staging").count() == rows.count()
    cursors = {(r["lat"], r["lon"]): int(r["cursor"]) for r in spark.read.parquet(f"{scratch}/cursors").collect()}
    ok = replies.where("status = 200").join(rows.select("request_id").distinct(), "request_id", "left_semi")
    want = {(r["lat"], r["lon"]): r["m"] for r in ok.groupBy("lat", "lon").agg(F.max("end_dt").alias("m")).collect()}
    assert cursors == want
    assert spark.read.parquet(f"{scratch}/validation").where("rule = 'suite'").count() == 1


def test_run_extraction_end_to_end(spark, scratch):
    from airlake.plans.extract import current_cursors, run_extraction

    grid = GridSpec(16.0, 16.25, 106.0, 106.0, 0.25)

    def transport(lat, lon, start, end):
        # Made-up history service: two hourly entries per window.
        entries = [{"dt": start + 3600 * i, "main": {"aqi": 2}, "components": {"pm2_5": 10.0 + i}} for i in range(2)]
        return 200, {}, json.dumps({"coord": {"lat": lat, "lon": lon}, "list": entries})

    cursors = spark.createDataFrame([(16.0, 106.0, "1751238000", datetime(2025, 6, 30))],
                                    "lat DOUBLE, lon DOUBLE, cursor STRING, updated_at TIMESTAMP")
    landed = run_extraction(spark, cursors, transport, scratch, "2025-07-01T23:30:00Z", grid=grid, parallelism=2)
    assert landed.count() == 2
    staged = spark.read.parquet(f"{scratch}/staged_rows")
    assert staged.count() == 4
    new = spark.read.parquet(f"{scratch}/cursors").unionByName(cursors)
    cur = {(r["lat"], r["lon"]): r["start_dt"] for r in current_cursors(new).collect()}
    assert cur == {(16.0, 106.0): 1751410800, (16.25, 106.0): 1751410800}


def test_staging_arrays_are_split_into_bounded_files(spark, scratch):
    rows = spark.range(0, 1000, numPartitions=3).selectExpr("id AS dt", "IF(id % 7 = 0, double('NaN'), id / 4) AS lat", "nullif(id % 3, 0) AS aqi_level")
    write_staging_json(rows, f"{scratch}/staging", rows_per_file=111)
    files = spark.read.text(f"{scratch}/staging", wholetext=True).collect()
    arrays = [json.loads(f["value"]) for f in files]
    assert sorted(map(len, arrays)) == [1, 111, 111, 111, 111, 111, 111, 111, 111, 111]
    back = read_staging_json(spark, f"{scratch}/staging").select("dt", "lat", "aqi_level")
    assert spark_rows(back) == spark_rows(rows.withColumn("lat", F.nanvl("lat", F.lit(None).cast("double"))))
