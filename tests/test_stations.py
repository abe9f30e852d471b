import json
from datetime import datetime

from airlake.operators import stations
from airlake.schemas import MESSAGE_SCHEMA
from airlake.sources.stations import decode_messages, encode_messages, station_items


def messages(spark, values):
    rows = [
        (b"k", v.encode("utf-8"), "aq_stations", 0, i, datetime(2025, 6, 7), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decode_edges(spark):
    # Made-up messages for the test: one good object and broken values.
    good = '{"uid": 100039, "lat": 11.0489, "lon": 108.07, "aqi": "48", "time": "2025-06-15T14:00:00+07:00", "station": "Tra\\u0323m"}'
    values = [good, "{bad", "", "null", "[]", '{"uid": 1, "lat": 16.1', '{"uid": "7", "time": "x"}',
              '{"uid": 8, "time": "2025-06-15T14:00:00Z"}']
    out = {r["offset"]: r for r in decode_messages(messages(spark, values)).collect()}
    assert out[0]["uid"] == "100039" and out[0]["aqi"] == "48"
    assert out[0]["time"] == datetime(2025, 6, 15, 7, 0)
    assert out[0]["station"] == "Trạm"
    for i in range(1, 6):
        assert all(out[i][c] is None for c in ["uid", "lat", "lon", "aqi", "time", "station"])
    assert out[6]["uid"] == "7" and out[6]["time"] is None
    assert out[7]["time"] == datetime(2025, 6, 15, 14, 0)


def replies(spark, bodies):
    rows = [(i, "north", 16.0, 102.0, 23.5, 110.0, datetime(2025, 7, 1, i), status, body)
            for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(
        rows,
        "poll_id BIGINT, region STRING, lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE, "
        "polled_at TIMESTAMP, status INT, body STRING",
    )


def test_producer_roundtrip(spark):
    # Made-up station replies for the test.
    items = [
        {"uid": 1, "lat": 21.03, "lon": 105.85, "aqi": "57", "station": {"name": "Bắc \"N\"", "time": "2025-06-07T14:00:00+07:00"}},
        {"uid": 2, "lat": 10.78, "lon": 106.7, "aqi": "-", "station": {"name": "South", "time": "2025-06-07T14:00:00+07:00"}},
        {"uid": "x7", "lat": 12.0, "lon": 107.0, "aqi": "40", "station": {"name": "Text uid"}},
        {"lat": 13.0, "lon": 108.0, "aqi": "33", "station": {"name": "No uid", "time": "2025-06-07T14:00:00Z"}},
        {"uid": 3, "lat": 13.5, "lon": 108.5, "station": {"name": "No aqi"}},
    ]
    bodies = [
        (200, json.dumps({"status": "ok", "data": items}, ensure_ascii=False)),
        (200, json.dumps({"status": "error", "data": "bad key"})),
        (502, "<html>bad gateway</html>"),
        (None, None),
        (200, json.dumps({"status": "ok", "data": []})),
    ]
    msgs = encode_messages(station_items(replies(spark, bodies))).collect()
    assert len(msgs) == 3
    by_key = {bytes(m["key"]).decode(): json.loads(bytes(m["value"]).decode()) for m in msgs}
    assert set(by_key) == {"1", "x7", "None"}
    assert by_key["1"] == {"uid": 1, "lat": 21.03, "lon": 105.85, "aqi": "57", "time": "2025-06-07T14:00:00+07:00", "station": "Bắc \"N\""}
    assert by_key["x7"]["uid"] == "x7" and by_key["x7"]["time"] is None
    assert by_key["None"]["uid"] is None
    raw = spark.createDataFrame(
        [(m["key"], m["value"], "aq_stations", 0, i, datetime(2025, 7, 1), 0) for i, m in enumerate(msgs)],
        MESSAGE_SCHEMA,
    )
    back = {r["uid"]: r for r in decode_messages(raw).collect()}
    assert back["1"]["station"] == "Bắc \"N\"" and back["1"]["time"] == datetime(2025, 6, 7, 7, 0)


def decoded(spark, rows):
    return spark.createDataFrame(
        rows, "partition INT, offset BIGINT, uid STRING, lat DOUBLE, lon DOUBLE, aqi STRING, time TIMESTAMP, station STRING"
    )


def test_recent_window_and_frames(spark):
    now = datetime(2024, 1, 30, 12, 0)
    rows = [
        (0, 0, "1", 16.0, 106.0, "50", datetime(2024, 1, 30, 12, 0), "A"),
        (0, 1, "1", 16.0, 106.0, "50", datetime(2024, 1, 30, 12, 0), "A"),  # exact repeat
        (0, 2, "1", 16.0, 106.0, "55", datetime(2024, 1, 30, 12, 0), "A"),  # revised aqi
        (1, 0, "2", 16.0, 106.0, "-", datetime(2024, 1, 30, 6, 0), "B"),  # now - 6 h
        (1, 1, "3", 16.0, 106.0, "9", datetime(2024, 1, 30, 5, 59, 59), "C"),  # outside
        (1, 2, "4", 16.0, 106.0, "9", None, "D"),
    ]
    recent = stations.recent_stations(decoded(spark, rows), now, 6)
    assert recent.count() == 3
    frames = stations.replay_frames(recent).collect()
    assert sorted((r["frame_no"], r["aqi"]) for r in frames) == [(1, "-"), (2, "50"), (2, "55")]
    first = stations.earliest_frame(recent).collect()
    assert len(first) == 1 and first[0]["weight"] is None
    steps = stations.replay_steps(recent).collect()
    assert [s["step_no"] for s in steps] == [1, 2]
    empty = stations.recent_stations(decoded(spark, rows), datetime(2020, 1, 1), 6)
    assert stations.replay_frames(empty).count() == 0 and stations.earliest_frame(empty).count() == 0


def test_distinct_observations_null_equal(spark):
    rows = [(0, i, None, None, None, None, None, None) for i in range(3)] + [
        (0, 9, "1", 1.0, 2.0, "5", datetime(2025, 1, 1), "S")
    ]
    out = stations.distinct_observations(decoded(spark, rows)).collect()
    assert sorted(r["copies"] for r in out) == [1, 3]


def test_day_events_inclusive_bounds(spark):
    rows = [
        (0, 0, "1", 1.0, 1.0, "5", datetime(2025, 6, 7, 0, 0), "S"),
        (0, 1, "1", 1.0, 1.0, "5", datetime(2025, 6, 7, 23, 0), "S"),
        (0, 2, "1", 1.0, 1.0, "5", datetime(2025, 6, 7, 23, 0, 1), "S"),
        (0, 3, "1", 1.0, 1.0, "5", datetime(2025, 6, 6, 23, 59, 59), "S"),
    ]
    out = stations.day_events(decoded(spark, rows), "2025-06-07").collect()
    assert [r["offset"] for r in out] == [0, 1]


def test_region_boxes_share_latitude_16(spark):
    rows = [(0, 0, "1", 16.0, 105.0, "5", None, "S"), (0, 1, "2", None, 105.0, "5", None, "S")]
    df = decoded(spark, rows)
    assert stations.region_filter(df, 16.0, 102.0, 23.5, 110.0).count() == 1
    assert stations.region_filter(df, 8.0, 102.0, 16.0, 110.0).count() == 1


def test_daily_station_counts_exact_when_small(spark):
    rows = [(0, i, str(i % 40), 1.0, 1.0, "5", datetime(2025, 6, 7, i % 24), "S") for i in range(400)]
    out = stations.daily_station_counts(decoded(spark, rows)).collect()
    assert out[0]["messages"] == 400 and out[0]["stations"] == 40


def test_snap_requires_coordinates(spark):
    rows = [(0, 0, "1", 16.125, 105.87, "5", None, "S"), (0, 1, "1", None, 105.0, "5", None, "S")]
    out = stations.snap_stations(decoded(spark, rows)).collect()
    assert len(out) == 1 and str(out[0]["grid_lat"]) == "16.25" and str(out[0]["grid_lon"]) == "105.75"


def test_each_message_is_parsed_once_whatever_is_filtered(spark, data_dir):
    from airlake import jobs

    for job in (jobs.recent_stations, jobs.day_events, jobs.region_filter, jobs.earliest_frame):
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == plan.count("Relation ["), job.__name__
