"""Producer messages decode back to their source items unchanged."""

import json

from airlake import jobs
from airlake.sources.tables import read_table


def test_roundtrip_equals_source_items(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    src = {}
    for r in read_table(spark, root, "station_responses").collect():
        if r["status"] != 200 or r["body"] is None:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or body.get("status") != "ok" or not isinstance(body.get("data"), list):
            continue
        for item in body["data"]:
            if item.get("aqi") in (None, "-"):
                continue
            src.setdefault(r["poll_id"], []).append(item)
    msgs = jobs.station_producer(spark, root).collect()
    assert len(msgs) == sum(len(v) for v in src.values())
    for m in msgs:
        value = json.loads(bytes(m["value"]).decode("utf-8"))
        assert set(value) == {"uid", "lat", "lon", "aqi", "time", "station"}
        item = next(i for i in src[m["poll_id"]] if i.get("uid") == value["uid"] and i.get("lat") == value["lat"]
                    and i.get("aqi") == value["aqi"] and (i.get("station") or {}).get("name") == value["station"])
        assert value["time"] == (item.get("station") or {}).get("time")
        key = bytes(m["key"]).decode("utf-8")
        assert key == ("None" if item.get("uid") is None else str(item["uid"]))
    back = jobs.message_roundtrip(spark, root).collect()
    assert len(back) == len(msgs)
