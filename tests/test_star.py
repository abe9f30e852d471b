"""Keyed star outputs checked by brute force: keys recomputed in Python,
measures compared with the reference SQL on natural keys."""

from collections import Counter, defaultdict

from airlake import jobs
from airlake.operators.star import location_collisions
from airlake.oracle import DAILY_SQL, HOURLY_SQL
from tests.helpers import duck, duck_rows, rows_of
from tests.murmur import fact_id, location_id


def test_murmur_vectors():
    assert location_id(21.75, 105.0) == 688953053
    assert location_id(16.0, 106.0) == -191076491
    assert location_id(21.0, 105.75) == 943103903
    assert fact_id(20250607, 0, 688953053) == -822546388


def test_dim_location_keys(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = jobs.dim_location(spark, root).collect()
    assert len({(r["lat"], r["lon"]) for r in rows}) == len(rows)
    assert all(r["location_id"] == location_id(r["lat"], r["lon"]) for r in rows)
    want = {tuple(r) for r in duck(root).execute(f"SELECT DISTINCT lat, lon FROM ({HOURLY_SQL})").fetchall()}
    assert {(r["lat"], r["lon"]) for r in rows} == want


def test_fact_and_daily_avg_by_natural_keys(spark, data_dir):
    root = f"{data_dir}/odd"
    cells = {r["location_id"]: (r["lat"], r["lon"]) for r in jobs.dim_location(spark, root).collect()}
    fact = jobs.incremental_star_load(spark, root).collect()
    got = []
    for r in fact:
        lat, lon = cells[r["location_id"]]
        assert r["fact_id"] == fact_id(r["date_id"], r["hour"], r["location_id"])
        assert r["location_id"] == location_id(lat, lon)
        got.append((r["date_id"], lat, lon, r["hour"], r["pm2_5"], r["pm10"], r["o3"], r["so2"], r["no2"], r["co"], r["aqi"], r["aqi_level"]))
    con = duck(root)
    want = duck_rows(con, f"""SELECT CAST(strftime(date, '%Y%m%d') AS BIGINT), lat, lon, hour, pm2_5, pm10, o3, so2, no2, co,
                                 aqi, aqi_level FROM ({HOURLY_SQL})""")
    assert rows_of(got) == want
    daily = []
    for r in jobs.daily_avg(spark, root).collect():
        lat, lon = cells[r["location_id"]]
        daily.append((r["date_id"], lat, lon, *[r[c] for c in r.asDict() if c.startswith("daily_avg_")]))
    want_daily = duck_rows(con, f"""SELECT CAST(strftime(date, '%Y%m%d') AS BIGINT), lat, lon, daily_avg_aqi, daily_avg_pm2_5,
                                   daily_avg_pm10, daily_avg_o3, daily_avg_so2, daily_avg_no2, daily_avg_co FROM ({DAILY_SQL})""")
    assert rows_of(daily) == want_daily


def test_fact_id_collisions_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    fact = jobs.fact(spark, root).select("date_id", "hour", "location_id").distinct().collect()
    keys = defaultdict(set)
    for r in fact:
        keys[fact_id(r["date_id"], r["hour"], r["location_id"])].add(tuple(r))
    want = sorted((k, len(v)) for k, v in keys.items() if len(v) > 1)
    got = sorted(tuple(r) for r in jobs.fact_id_collisions(spark, root).collect())
    assert got == want


def test_location_collision_pairs(spark):
    dim = spark.createDataFrame(
        [(16.0, 106.0, 7), (15.0, 106.0, 7), (15.0, 105.0, 7), (20.0, 100.0, 9)],
        "lat DOUBLE, lon DOUBLE, location_id INT",
    )
    got = sorted(tuple(r) for r in location_collisions(dim).select("location_id", "lat_a", "lon_a", "lat_b", "lon_b").collect())
    assert got == [(7, 15.0, 105.0, 15.0, 106.0), (7, 15.0, 105.0, 16.0, 106.0), (7, 15.0, 106.0, 16.0, 106.0)]


def test_quantiles_within_rank_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    groups = defaultdict(list)
    for r in duck(root).execute(f"SELECT lat, lon, year(date), month(date), aqi FROM ({HOURLY_SQL}) WHERE aqi IS NOT NULL").fetchall():
        groups[(r[0], r[1], r[2], r[3])].append(r[4])
    out = jobs.monthly_aqi_quantiles(spark, root).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = sorted(groups[(r["lat"], r["lon"], r["year"], r["month"])])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_station_counts_close_to_exact(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    dec = jobs.decoded_messages(spark, root).where("time IS NOT NULL AND uid IS NOT NULL").collect()
    exact = defaultdict(set)
    msgs = Counter()
    for r in dec:
        d = r["time"].date()
        exact[d].add(r["uid"])
        msgs[d] += 1
    for r in jobs.daily_station_count_approx(spark, root).collect():
        e = len(exact[r["date"]])
        assert r["messages"] == msgs[r["date"]]
        assert (r["stations"] == e) if e < 100 else abs(r["stations"] - e) <= 0.05 * e


def test_forecast_training_laws(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    ts = Counter((r["day_of_week"], r["hour"], r["aqi"]) for r in jobs.training_set(spark, root).collect())
    out = jobs.forecast_training(spark, root).collect()
    assert Counter((r["day_of_week"], r["hour"], r["aqi"]) for r in out) == ts
    test = [r for r in out if r["split"] == "test"]
    train = [r for r in out if r["split"] == "train"]
    assert abs(len(test) / len(out) - 0.2) <= 0.05
    labels = [r["aqi"] for r in train]
    assert all(min(labels) <= r["prediction"] <= max(labels) for r in out)
    mean = sum(labels) / len(labels)
    var = sum((x - mean) ** 2 for x in labels) / len(labels)
    mse = sum((r["prediction"] - r["aqi"]) ** 2 for r in train) / len(train)
    assert mse < var
    h = jobs.holdout_evaluation(spark, root).first()
    assert h["train_rows"] + h["test_rows"] == len(out) and h["reloaded_equal"] and h["mse"] >= 0
    days = jobs.forecast_day(spark, root).collect()
    assert len(days) == 24 and {r["day_of_week"] for r in days} == {7}


def test_star_view_ignores_repeated_dimension_rows(spark, data_dir):
    from airlake.operators.star import dim_date, dim_location, fact_air_quality, star_view

    lake = jobs.lake(spark, f"{data_dir}/sf0.001")
    fact = fact_air_quality(lake)
    dates, cells = dim_date(lake), dim_location(lake)
    once = star_view(fact, dates, cells)
    # Dimension rows stored twice, as an append without a key check would.
    twice = star_view(fact, dates.unionByName(dates), cells.unionByName(cells))
    assert twice.count() == fact.count()
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_exceedance_worst_day_ties_take_the_earliest(spark):
    from airlake.plans.reports import monthly_exceedance_days

    daily = spark.createDataFrame(
        [
            (20250403, 16.0, 106.0, 120.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
            (20250401, 16.0, 106.0, 160.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
            (20250402, 16.0, 106.0, 160.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
            (20250404, 16.0, 106.0, None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
            (20250405, 16.0, 106.0, 90.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        ],
        "date_id BIGINT, lat DOUBLE, lon DOUBLE, daily_avg_aqi DOUBLE, daily_avg_pm2_5 DOUBLE, daily_avg_pm10 DOUBLE, "
        "daily_avg_o3 DOUBLE, daily_avg_so2 DOUBLE, daily_avg_no2 DOUBLE, daily_avg_co DOUBLE",
    )
    row = monthly_exceedance_days(daily).collect()
    assert len(row) == 1
    r = row[0]
    assert (r["days"], r["days_over_100"], r["days_over_150"], r["worst_aqi"]) == (5, 3, 2, 160.0)
    assert str(r["worst_date"]) == "2025-04-01"
