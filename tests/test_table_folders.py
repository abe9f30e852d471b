"""Streaming jobs over tables that are folders of several files."""

import json
from datetime import datetime

from airlake import jobs
from airlake.schemas import HISTORY_RESPONSE_SCHEMA, MESSAGE_SCHEMA, STATION_RESPONSE_SCHEMA
from tests.helpers import spark_rows


def land(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{root}/{name}.parquet")


def test_history_replies_of_all_files_are_flattened(spark, scratch):
    # Made-up replies of the history service.
    replies = [
        (i, 16.0, 106.0, 0, 3600, datetime(2025, 7, 1, i), 200, None, json.dumps({"list": [{"dt": 3600 * i, "main": {"aqi": 2}}]}))
        for i in range(4)
    ]
    land(spark, scratch, "history_responses", replies, HISTORY_RESPONSE_SCHEMA)
    got = spark_rows(jobs.history_reply_stream(spark, scratch))
    assert len(got) == 4 and got == spark_rows(jobs.history_extract(spark, scratch))


def poll(i, *uids):
    """A made-up reply of the station map."""
    station = {"name": "S", "time": f"2025-07-01T0{i}:00:00Z"}
    data = [{"uid": u, "lat": 16.0, "lon": 106.0, "aqi": "40", "station": station} for u in uids]
    return i, "north", 16.0, 102.0, 23.5, 110.0, datetime(2025, 7, 1, i), 200, json.dumps({"status": "ok", "data": data})


POLLS = [poll(0, 1, 2), poll(1, 1), poll(2, 2, 3), poll(3, 1)]


def test_replies_of_all_files_reach_the_live_map(spark, scratch):
    land(spark, scratch, "station_responses", POLLS, STATION_RESPONSE_SCHEMA)
    rows = jobs.replies_to_live_map(spark, scratch).collect()
    assert sorted((r["uid"], r["time"].hour, r["messages"]) for r in rows) == [("1", 3, 3), ("2", 2, 2), ("3", 2, 1)]


def test_replies_of_all_files_become_messages(spark, scratch):
    land(spark, scratch, "station_responses", POLLS, STATION_RESPONSE_SCHEMA)
    got = spark_rows(jobs.station_producer_stream(spark, scratch))
    assert len(got) == 6 and got == spark_rows(jobs.station_producer(spark, scratch))


def message(offset, uid):
    """A made-up station message."""
    value = json.dumps({"uid": uid, "lat": 16.0, "lon": 106.0, "aqi": "50", "time": "2025-06-07T01:00:00Z", "station": "S"})
    return str(uid).encode(), value.encode(), "aq_stations", 0, offset, datetime(2025, 6, 7, 1), 0


MESSAGES = [message(0, 1), message(1, 1), message(2, 2), message(3, 1)]


def test_messages_of_all_files_are_ingested(spark, scratch):
    land(spark, scratch, "station_messages", MESSAGES, MESSAGE_SCHEMA)
    rows = jobs.station_stream_ingest(spark, scratch).collect()
    assert sorted((r["offset"], r["uid"]) for r in rows) == [(0, "1"), (1, "1"), (2, "2"), (3, "1")]
    assert sorted((r["uid"], r["offset"]) for r in jobs.current_stations(spark, scratch).collect()) == [("1", 3), ("2", 2)]


def test_messages_of_all_files_are_deduplicated(spark, scratch):
    land(spark, scratch, "station_messages", MESSAGES, MESSAGE_SCHEMA)
    assert sorted(r["uid"] for r in jobs.stream_distinct_observations(spark, scratch).collect()) == ["1", "2"]
