"""The forecast of the whole grid against cell means."""

from datetime import date, timedelta

from airlake.plans import grid_forecast as grid


def hours(spark, shift=0.0):
    """Made-up index of three cells: a level for each, a shared daily course, and one short history."""
    rows = []
    for lat, level, days in ((16.0, 50.0, 70), (17.0, 90.0, 65), (18.0, 70.0, 8), (19.0, 60.0, 7)):
        for d in range(days):
            day = date(2025, 3, 1) + timedelta(days=d)
            late = shift if d >= days - 7 else 0.0
            rows += [(day, lat, 106.0, h, level + (h - 12) * 1.5 + (10 if day.weekday() > 4 else 0) + d % 3 + late) for h in range(0, 24, 3)]
    return spark.createDataFrame(rows, "date date, lat double, lon double, hour int, aqi double")


def test_held_out_week_is_forecast_better_than_by_cell_means(spark, scratch):
    found = {}
    for name, shift in (("as is", 0.0), ("moved", 500.0)):
        rows = grid.split_last_days(hours(spark, shift))
        path = f"{scratch}/{name.replace(' ', '-')}"
        grid.fit_grid(rows.where("not held_out"), path)
        found[name] = grid.forecast_grid(spark, path, rows.where("held_out")).collect()
    rows = found["as is"]
    assert {r["lat"] for r in rows} == {16.0, 17.0, 18.0} and len(rows) == 3 * 7 * 8
    forecasts = {(r["lat"], r["date"].weekday(), r["hour"]): r["predicted_aqi"] for r in rows}
    assert all(forecasts[r["lat"], r["date"].weekday(), r["hour"]] == r["predicted_aqi"] for r in rows)
    known = [r for r in rows if r["training_dates"] >= 56]
    assert {r["lat"] for r in known} == {16.0, 17.0}
    assert sum((r["aqi"] - r["predicted_aqi"]) ** 2 for r in known) < 0.5 * sum((r["aqi"] - r["mean"]) ** 2 for r in known)

    def predicted(rows):
        return sorted((r["lat"], r["date"], r["hour"], round(r["predicted_aqi"], 9)) for r in rows)

    assert predicted(found["moved"]) == predicted(rows)
