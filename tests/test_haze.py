"""Haze events against a search from reading to reading."""

import random

from airlake.plans.haze import haze_events


def events_of(rows, limit):
    left, found = {r[:3] for r in rows if r[3] is not None and r[3] > limit}, []
    value = {r[:3]: r[3] for r in rows}
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            dt, lat, lon = here = todo.pop()
            group.add(here)
            near = {
                o for o in left
                if (o[0] == dt and abs(o[1] - lat) < 0.251 and abs(o[2] - lon) < 0.251) or (o[1:] == here[1:] and abs(o[0] - dt) == 3600)
            }
            left -= near
            todo += near
        hours = [dt for dt, _, _ in group]
        found.append((*min(group), max(hours), len({g[1:] for g in group}), len(group), max(map(hours.count, hours)), max(value[g] for g in group)))
    return sorted(found)


def test_events_match_a_search_from_reading_to_reading(spark):
    g = random.Random(4)
    lats, lons = [-0.5, -0.25, 0.0, 0.1, 0.25, 0.5, 1.0], [106.0, 106.25, 106.5, 107.0, 107.25]
    rows = [
        (1_743_000_000 + 3600 * h, lat, lon, g.choice([None, 10.0, 20.0, 55.4, 60.0, 70.0, 99.5]))
        for h in range(30) for lat in lats for lon in lons if g.random() < 0.6
    ]
    lake = spark.createDataFrame(rows, "dt long, lat double, lon double, pm2_5 double")
    for limit in (55.4, 65.0, 1000.0):
        got = haze_events(lake, limit).selectExpr(
            "unix_seconds(first_hour)", "start_lat", "start_lon", "unix_seconds(last_hour)", "cells", "cell_hours", "widest", "peak_pm2_5"
        )
        assert sorted(map(tuple, got.collect())) == events_of(rows, limit)
