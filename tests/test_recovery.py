"""A stopped lake merge, stray folders, early days, colliding keys and odd messages."""

import os
import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from airlake.operators.star import daily_avg_by_cell
from airlake.plans.reports import monthly_means_all_cells
from airlake.sources import lake as lake_module
from airlake.sources.lake import merge_batch, partition_catalog, scan_lake
from airlake.sources.stations import decode_messages

READING = (
    "dt BIGINT, lat DOUBLE, lon DOUBLE, co DOUBLE, no DOUBLE, no2 DOUBLE, o3 DOUBLE, so2 DOUBLE, "
    "pm2_5 DOUBLE, pm10 DOUBLE, nh3 DOUBLE, aqi_level BIGINT, fetched_at TIMESTAMP"
)


def readings(spark, hours, pm2_5=10.0, cell=(16.0, 106.0), fetched="2025-05-01 00:00:00"):
    rows = [(h * 3600, *cell, 1.0, 1.0, 1.0, 1.0, 1.0, pm2_5, 1.0, 1.0, 1, None) for h in hours]
    return spark.createDataFrame(rows, READING).withColumn("fetched_at", F.lit(fetched).cast("timestamp"))


def test_stopped_merge_keeps_every_hour(spark, scratch, monkeypatch):
    root, day = f"{scratch}/lake", 20_000 * 24
    merge_batch(spark, readings(spark, range(day, day + 24)), root, f"{scratch}/a")
    write = lake_module.write_days

    def stopped(rows, path, replace_days=True, lay_out=True):
        if not lay_out:
            d = date.fromordinal(date(1970, 1, 1).toordinal() + 20_000)
            shutil.rmtree(os.path.join(path, f"year={d.year}", f"month={d.month}", f"day={d.day}"))
            raise RuntimeError("stopped between delete and move")
        write(rows, path, replace_days, lay_out)

    batch = readings(spark, [day], pm2_5=50.0, fetched="2025-06-01 00:00:00")
    with monkeypatch.context() as patch:
        patch.setattr(lake_module, "write_days", stopped)
        with pytest.raises(RuntimeError):
            merge_batch(spark, batch, root, f"{scratch}/b")
    assert scan_lake(spark, root).count() == 24
    merge_batch(spark, batch, root, f"{scratch}/c")
    assert scan_lake(spark, root).count() == 24
    assert scan_lake(spark, root).where("pm2_5 = 50").count() == 1
    assert lake_module.pending_merge(spark, root) is None


def test_cells_with_one_key_keep_their_own_means(spark):
    # These two cells have the same 32-bit hash key.
    rows = readings(spark, [480_000], 10.0, (8.07, 109.86)).union(readings(spark, [480_000], 100.0, (8.19, 102.82)))
    means = monthly_means_all_cells(daily_avg_by_cell(rows)).collect()
    assert len({(r["lat"], r["avg_aqi"]) for r in means}) == 2


def test_odd_messages_decode_to_nulls(spark):
    # Made-up message values.
    values = ['{"uid":1} junk', '{"uid":1},{"uid":2}', "null", "[]", "{bad", '{"uid":3,"time":"12:30"}',
              '{"uid":4,"time":"2025"}', '{"uid":5,"time":"2025-04-01T07:00:00+07:00"}']
    rows = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition INT, offset BIGINT, value BINARY")
    found = [(r["uid"], r["time"] is not None) for r in decode_messages(rows).orderBy("offset").collect()]
    assert found == [(None, False)] * 5 + [("3", False), ("4", False), ("5", True)]
