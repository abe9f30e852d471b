from datetime import datetime

from airlake.operators.audit import grid_coverage, late_readings, reading_revisions
from airlake.operators.grid import GridSpec
from airlake.operators.quality import extract_rules, load_rules, quarantine, quarantine_rules, run_suite
from airlake.plans.validation import checkpoint_results
from airlake.schemas import STAGED_SCHEMA

NAN = float("nan")


def row(dt=1749279600, lat=16.0, pm=20.0, level=2, fetched=datetime(2025, 6, 8)):
    return (dt, lat, 106.0, 300.0, 0.1, 5.0, 60.0, 2.0, pm, 30.0, 1.0, level, fetched)


def test_rule_edges(spark):
    rows = [row(), row(dt=None), row(level=6), row(level=None), row(pm=1000.01), row(pm=1000.0),
            row(pm=None), row(pm=NAN), row(lat=8.1), row(pm=-1.0)]
    df = spark.createDataFrame(rows, STAGED_SCHEMA)
    ext = {r["rule"]: r["failed"] for r in run_suite(df, extract_rules()).collect()}
    assert ext == {"dt_not_null": 1, "aqi_level_between": 1, "lat_in_grid": 1, "suite": 3}
    load = {r["rule"]: r["failed"] for r in run_suite(df, load_rules()).collect()}
    assert load == {"pm2_5_between": 2, "dt_not_null": 1, "aqi_level_in_set": 1, "suite": 4}
    bad, good = quarantine(df, quarantine_rules())
    assert bad.count() + good.count() == len(rows)
    reasons = sorted(tuple(r["reasons"]) for r in bad.collect())
    assert ("aqi_level_in_set",) in reasons and ("lat_in_grid",) in reasons
    cp = {(r["suite"], r["rule"]): list(r["unexpected"]) for r in checkpoint_results(df).collect()}
    assert cp[("extract", "dt_not_null")] == ["null"]
    assert cp[("load", "pm2_5_between")] == ["-1.0", "1000.01"]
    assert cp[("extract", "lat_in_grid")] == ["8.1"]
    assert cp[("load", "dt_not_null")] == ["null"]


def test_revisions_and_late(spark):
    t = datetime(2025, 6, 7, 12)
    rows = [row(fetched=t), row(fetched=t), row(pm=21.0, fetched=datetime(2025, 6, 20)), row(dt=1749283200, fetched=t)]
    df = spark.createDataFrame(rows, STAGED_SCHEMA)
    rev = reading_revisions(df).collect()
    assert len(rev) == 1 and rev[0]["copies"] == 3 and rev[0]["versions"] == 2 and rev[0]["fetches"] == 2
    late = late_readings(df).collect()
    assert late[0]["rows"] == 4 and late[0]["late_rows"] == 1


def test_grid_coverage_small_grid(spark):
    grid = GridSpec(16.0, 16.25, 106.0, 106.0, 0.25)
    rows = [row(dt=1749279600 + h * 3600) for h in range(3)] + [row(dt=1749279600, lat=16.1)]
    rows.append(row(dt=1749279600))
    out = grid_coverage(spark, spark.createDataFrame(rows, STAGED_SCHEMA), grid).collect()
    got = {(r["lat"], r["date"].isoformat()): (r["hours_present"], r["hours_missing"]) for r in out}
    assert got == {(16.0, "2025-06-07"): (3, 21), (16.25, "2025-06-07"): (0, 24)}
