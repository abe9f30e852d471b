"""Lake and star loads: merges, reruns, splits and partition layout."""

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from airlake.operators.readings import lake_view
from airlake.plans.lake_load import load_into_lake
from airlake.schemas import STAGED_SCHEMA
from airlake.sources.lake import partition_catalog, scan_lake
from airlake.sources.tables import read_table
from tests.helpers import spark_rows


def reading(dt, lat=16.0, lon=106.0, pm=20.0, fetched=datetime(2025, 6, 8), aqi_level=2):
    return (dt, lat, lon, 300.0, 0.1, 5.0, 60.0, 2.0, pm, 30.0, 1.0, aqi_level, fetched)


def day_rows(day: date, fetched, pm=20.0):
    start = int((day - date(1970, 1, 1)).days) * 86400
    return [reading(start + h * 3600, pm=pm, fetched=fetched) for h in range(24)]


def test_full_day_then_late_hour_keeps_24_rows(spark, scratch):
    lake = f"{scratch}/lake"
    day = date(2025, 6, 7)
    load_into_lake(spark, spark.createDataFrame(day_rows(day, datetime(2025, 6, 8)), STAGED_SCHEMA), lake, scratch)
    last = int((day - date(1970, 1, 1)).days) * 86400 + 23 * 3600
    again = spark.createDataFrame([reading(last, pm=99.0, fetched=datetime(2025, 6, 9))], STAGED_SCHEMA)
    load_into_lake(spark, again, lake, scratch)
    rows = scan_lake(spark, lake).collect()
    assert len(rows) == 24
    assert [r["pm2_5"] for r in rows if r["dt"] == last] == [99.0]
    older = spark.createDataFrame([reading(last, pm=1.0, fetched=datetime(2025, 6, 1))], STAGED_SCHEMA)
    load_into_lake(spark, older, lake, scratch)
    assert [r["pm2_5"] for r in scan_lake(spark, lake).collect() if r["dt"] == last] == [99.0]


def test_untouched_days_not_rewritten(spark, scratch):
    lake = f"{scratch}/lake"
    d1, d2 = date(2025, 6, 7), date(2025, 6, 9)
    load_into_lake(spark, spark.createDataFrame(day_rows(d1, datetime(2025, 6, 10)) + day_rows(d2, datetime(2025, 6, 10)), STAGED_SCHEMA), lake, scratch)
    folder = f"{lake}/year=2025/month=6/day=7"
    before = sorted(os.listdir(folder))
    load_into_lake(spark, spark.createDataFrame(day_rows(d2, datetime(2025, 6, 11), pm=50.0), STAGED_SCHEMA), lake, scratch)
    assert sorted(os.listdir(folder)) == before
    assert os.path.isdir(f"{lake}/year=2025/month=6/day=9")


def test_batches_and_rerun_equal_one_load(spark, data_dir, scratch):
    staged = read_table(spark, f"{data_dir}/odd", "staged_readings")
    one = f"{scratch}/one"
    load_into_lake(spark, staged, one, f"{scratch}/s1")
    split = f"{scratch}/split"
    cuts = [datetime(2025, 4, 1), datetime(2025, 5, 15)]
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = staged
        if lo:
            part = part.where(F.col("fetched_at") >= F.lit(lo))
        if hi:
            part = part.where(F.col("fetched_at") < F.lit(hi))
        load_into_lake(spark, part, split, f"{scratch}/s2")
    a = spark_rows(lake_view(scan_lake(spark, one)))
    assert a == spark_rows(lake_view(scan_lake(spark, split)))
    load_into_lake(spark, staged, one, f"{scratch}/s1")
    assert a == spark_rows(lake_view(scan_lake(spark, one)))
    lineage = spark.read.parquet(f"{scratch}/s1/lineage").collect()
    assert len(lineage) == 2 and lineage[0]["rows_written"] == len(a)
    assert lineage[0]["rows_read"] == staged.count()


def test_catalog_compares_dates_not_text(spark, scratch):
    lake = f"{scratch}/lake"
    rows = day_rows(date(2025, 9, 30), datetime(2025, 10, 2)) + day_rows(date(2025, 10, 1), datetime(2025, 10, 2))
    load_into_lake(spark, spark.createDataFrame(rows, STAGED_SCHEMA), lake, scratch)
    out = partition_catalog(spark, lake, date(2025, 9, 1)).collect()
    assert [(r["date"], r["is_latest"]) for r in out] == [(date(2025, 10, 1), True), (date(2025, 9, 30), False)]
    assert partition_catalog(spark, lake, date(2025, 11, 1)).count() == 0


def test_raise_mode_leaves_lake_untouched(spark, scratch):
    import pytest

    from airlake.plans.lake_load import ValidationFailed

    lake = f"{scratch}/lake"
    rows = day_rows(date(2025, 6, 7), datetime(2025, 6, 8))
    rows[3] = reading(rows[3][0], pm=1500.0)
    df = spark.createDataFrame(rows, STAGED_SCHEMA)
    with pytest.raises(ValidationFailed):
        load_into_lake(spark, df, lake, scratch, on_failure="raise")
    assert not os.path.exists(lake)
    result = load_into_lake(spark, df, lake, scratch, on_failure="quarantine")
    assert result.quarantined == 1 and scan_lake(spark, lake).count() == 23
