"""Forecast laws on data with a planted hour-of-day signal."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from airlake.plans import forecast


def planted(spark):
    rows = []
    d0 = date(2025, 4, 1)
    for k in range(30):
        d = d0 + timedelta(days=k)
        for h in range(24):
            rows.append((d, h, 40.0 + 3.0 * h + (k % 5)))
    df = spark.createDataFrame(rows, "date DATE, hour INT, aqi DOUBLE")
    return df.withColumn("day_of_week", F.dayofweek("date"))


def test_forest_beats_mean_and_stays_in_range(spark, scratch):
    run = forecast.train(planted(spark))
    scored = run.scored.collect()
    n = len(scored)
    test = [r for r in scored if r["split"] == "test"]
    assert abs(len(test) / n - 0.2) <= 0.05
    train_labels = [r["aqi"] for r in scored if r["split"] == "train"]
    lo, hi = min(train_labels), max(train_labels)
    assert all(lo <= r["prediction"] <= hi for r in scored)
    m = forecast.holdout_metrics(spark, run.scored, True).first()
    assert m["train_rows"] + m["test_rows"] == n and m["mse"] < m["baseline_mse"]
    reloaded = forecast.save_and_reload(run.model, f"{scratch}/model")
    a = sorted(r["prediction"] for r in forecast.predictions(run.model, run.split).collect())
    b = sorted(r["prediction"] for r in forecast.predictions(reloaded, run.split).collect())
    assert a == b
    days = forecast.forecast_days(spark, reloaded, [date(2025, 6, 14), date(2025, 6, 15)]).collect()
    assert len(days) == 48
    assert {r["day_of_week"] for r in days if r["date"] == date(2025, 6, 14)} == {7}
    assert all(lo <= r["predicted_aqi"] <= hi for r in days)
    assert forecast.forecast_days(spark, reloaded, []).count() == 0
