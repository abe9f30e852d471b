"""Ready-to-run jobs over a folder of raw tables.

Every function takes ``(spark, root)``, where ``root`` holds the raw tables
as ``<name>.parquet`` (staged_readings, station_messages, history_responses,
station_responses, cell_cursors), and returns a DataFrame. Jobs that store
something (a lake, star tables, results, models) write under a fresh folder
of the session's ``spark.checkpoint.dir`` and return what they stored.
Parameters have the defaults of the dashboard and the load schedule.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions import aqi_pm25, aqi_pm25_decimal, nan_to_null, to_decimal2
from airlake.operators import audit, quality, stations
from airlake.operators.readings import lake_rows, lake_view, normalize_readings, with_day_parts
from airlake.operators.star import (
    DAILY_MEASURES,
    daily_avg as build_daily_avg,
    daily_avg_by_cell,
    dim_date as build_dim_date,
    dim_location as build_dim_location,
    fact_air_quality,
    fact_id_collisions as find_fact_id_collisions,
    location_collisions,
    star_view,
)
from airlake.plans import forecast, reports, warehouse
from airlake.plans.history_load import load_replies
from airlake.plans.lake_load import load_into_lake
from airlake.plans.star_load import LocationKeyCollision, load_star, next_cursor, read_fact
from airlake.schemas import CONCENTRATIONS
from airlake.session import work_dir
from airlake.sources import history
from airlake.sources.lake import partition_catalog as lake_catalog
from airlake.sources.lake import scan_lake
from airlake.sources.stations import decode_messages, encode_messages, message_text, station_items
from airlake.sources.tables import read_table

# Defaults of the report pages and schedules.
DAILY_REPORT_DEFAULT = (date(2025, 6, 7), 21.75, 105.0)
MONTHLY_REPORT_DEFAULT = (2025, 4, 16.0, 106.0)
YEARLY_REPORT_DEFAULT = (2025, 16.0, 106.0)
TRAINING_CELL = (21.0, 105.75, 4)
FORECAST_DATES = [date(2025, 6, 14)]
STAR_CURSOR_DEFAULT = date(2025, 6, 9)
NORTH_BOX = (16.0, 102.0, 23.5, 110.0)
SOUTH_BOX = (8.0, 102.0, 16.0, 110.0)
# A fixed "now" for the station dashboard views, at the end of the data.
STATION_NOW = "2025-06-30T18:00:00+00:00"
EXTRACTION_NOW = "2025-07-01T06:00:00+00:00"
EVENT_DAY = date(2025, 6, 7)
RASTER_DAY = date(2025, 4, 15)
SCAN_DAYS = (date(2025, 4, 1), date(2025, 4, 30))
STAR_EXPORT_COLUMNS = [
    "table_name", "date", "year", "month", "day", "date_id", "lat", "lon", "location_id", "hour",
    "pm2_5", "pm10", "o3", "so2", "no2", "co", "aqi", "aqi_level", "fact_id", *[f"daily_avg_{c}" for c in DAILY_MEASURES],
]


# ---------------------------------------------------------------- inputs


def staged(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staged_readings")


def decoded_messages(spark: SparkSession, root: str) -> DataFrame:
    return decode_messages(read_table(spark, root, "station_messages"))


def lake(spark: SparkSession, root: str) -> DataFrame:
    """The lake rows that loading staged_readings gives, as a plan."""
    return lake_view(lake_rows(staged(spark, root)))


def every_reading(spark: SparkSession, root: str) -> DataFrame:
    """Normalized readings with repeated hours, for what does not depend on the
    copy that wins, such as the distinct cells and dates."""
    return lake_view(with_day_parts(normalize_readings(staged(spark, root))))


def fact(spark: SparkSession, root: str) -> DataFrame:
    return fact_air_quality(lake(spark, root))


# ---------------------------------------------------------------- functions


def aqi_pm25_table(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 index of every distinct concentration in staged readings."""
    values = staged(spark, root).select(nan_to_null("pm2_5").alias("pm2_5")).distinct()
    return values.select("pm2_5", aqi_pm25("pm2_5").alias("aqi"))


def aqi_pm25_decimal_table(spark: SparkSession, root: str) -> DataFrame:
    """Two-place decimal index of every distinct concentration."""
    values = staged(spark, root).select(nan_to_null("pm2_5").alias("pm2_5")).distinct()
    dec = to_decimal2("pm2_5")
    return values.select("pm2_5", dec.alias("pm2_5_dec"), aqi_pm25_decimal(dec).alias("aqi_dec"))


def decimal_readings(spark: SparkSession, root: str) -> DataFrame:
    """Staged concentrations as DECIMAL(5,2), invalid or too large -> NULL."""
    s = staged(spark, root)
    return s.select("dt", "lat", "lon", "fetched_at", *[to_decimal2(c).alias(c) for c in CONCENTRATIONS])


# ---------------------------------------------------------------- star


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_location(every_reading(spark, root))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_date(every_reading(spark, root))


def daily_avg(spark: SparkSession, root: str) -> DataFrame:
    return build_daily_avg(fact(spark, root))


def location_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    return location_collisions(dim_location(spark, root)).select(
        "location_id", "lat_a", "lon_a", "lat_b", "lon_b"
    )


def fact_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    return find_fact_id_collisions(fact(spark, root))


def hourly_star_view(spark: SparkSession, root: str) -> DataFrame:
    """Fact joined to both dimensions, one row per fact row (dimension rows
    stored twice never repeat a fact row)."""
    lk = lake(spark, root)
    cells = dim_location(spark, root)
    if not location_collisions(cells).isEmpty():
        raise LocationKeyCollision("two cells share a location_id; the star cannot tell them apart")
    view = star_view(fact_air_quality(lk), dim_date(spark, root), cells)
    return view.select(
        "date", "lat", "lon", "hour", "aqi", "pm2_5", "pm10", "o3", "so2", "no2", "co", "aqi_level"
    )


# ---------------------------------------------------------------- reports


def _cell_rows(spark: SparkSession, root: str, lat: float, lon: float) -> DataFrame:
    """Lake rows of one cell. The raw-coordinate band is pushed to the
    Parquet scan; rounding then picks the exact cell."""
    s = staged(spark, root).where(
        F.col("lat").between(lat - 0.006, lat + 0.006) & F.col("lon").between(lon - 0.006, lon + 0.006)
    )
    rows = lake_view(lake_rows(s))
    return rows.where((F.col("lat") == F.lit(float(lat))) & (F.col("lon") == F.lit(float(lon))))


def _between_days(first: date, after: date) -> Column:
    """Hours from ``first`` to before ``after``, as a filter that the scan takes."""
    low, high = ((d - date(1970, 1, 1)).days * 86400 for d in (first, after))
    return (F.col("dt") >= low) & (F.col("dt") < high)


def daily_report(spark: SparkSession, root: str, day=None, lat=None, lon=None) -> DataFrame:
    d0, la0, lo0 = DAILY_REPORT_DEFAULT
    day, lat, lon = day or d0, lat if lat is not None else la0, lon if lon is not None else lo0
    d = date.fromisoformat(str(day))
    start = int((d - date(1970, 1, 1)).days) * 86400
    rows = _cell_rows(spark, root, lat, lon).where(F.col("dt").between(start, start + 86399))
    return reports.daily_report(fact_air_quality(rows), d, lat, lon)


def daily_report_by_coordinates(spark: SparkSession, root: str, day=None, lat=None, lon=None) -> DataFrame:
    """The daily report through the star view. The cell's coordinate band
    and the day's hours are pushed to the scan first; the view of those rows
    holds exactly the fact rows the report keeps."""
    d0, la0, lo0 = DAILY_REPORT_DEFAULT
    day, lat, lon = day or d0, lat if lat is not None else la0, lon if lon is not None else lo0
    d = date.fromisoformat(str(day))
    start = int((d - date(1970, 1, 1)).days) * 86400
    rows = _cell_rows(spark, root, lat, lon).where(F.col("dt").between(start, start + 86399))
    view = star_view(fact_air_quality(rows), build_dim_date(rows), build_dim_location(rows))
    return reports.daily_report_by_coordinates(view, d, lat, lon)


def monthly_report(spark: SparkSession, root: str, year=None, month=None, lat=None, lon=None) -> DataFrame:
    y0, m0, la0, lo0 = MONTHLY_REPORT_DEFAULT
    year, month = year or y0, month or m0
    lat, lon = lat if lat is not None else la0, lon if lon is not None else lo0
    first, after = date(year, month, 1), date(year + month // 12, month % 12 + 1, 1)
    rows = _cell_rows(spark, root, lat, lon).where(_between_days(first, after))
    return reports.monthly_report(build_daily_avg(fact_air_quality(rows)), year, month, lat, lon)


def yearly_report(spark: SparkSession, root: str, year=None, lat=None, lon=None) -> DataFrame:
    y0, la0, lo0 = YEARLY_REPORT_DEFAULT
    year = year or y0
    lat, lon = lat if lat is not None else la0, lon if lon is not None else lo0
    rows = _cell_rows(spark, root, lat, lon).where(_between_days(date(year, 1, 1), date(year + 1, 1, 1)))
    return reports.yearly_report(build_daily_avg(fact_air_quality(rows)), year, lat, lon)


def monthly_means_all_cells(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_means_all_cells(daily_avg_by_cell(lake(spark, root)))


def monthly_exceedance_days(spark: SparkSession, root: str) -> DataFrame:
    """Days per cell and month over AQI 100 and 150, and the worst day."""
    return reports.monthly_exceedance_days(daily_avg_by_cell(lake(spark, root)))


def daily_aqi_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_aqi_stats(lake(spark, root))


def monthly_aqi_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_aqi_quantiles(lake(spark, root))


def pollution_episodes(spark: SparkSession, root: str, limit: float = 55.4) -> DataFrame:
    """Unbroken spells of unhealthy air per cell, with length, mean and peak."""
    return reports.pollution_episodes(lake(spark, root), limit)


def training_set(spark: SparkSession, root: str, lat=None, lon=None, month=None) -> DataFrame:
    la0, lo0, m0 = TRAINING_CELL
    lat, lon, month = lat if lat is not None else la0, lon if lon is not None else lo0, month or m0
    return reports.training_set(_cell_rows(spark, root, lat, lon), lat, lon, month)


def hourly_raster(spark: SparkSession, root: str, day=None, attribute: str = "pm2_5") -> DataFrame:
    d = date.fromisoformat(str(day or RASTER_DAY))
    start = int((d - date(1970, 1, 1)).days) * 86400
    rows = lake_view(lake_rows(staged(spark, root).where(F.col("dt").between(start, start + 86399))))
    return reports.hourly_raster(spark, rows, d, attribute)


def readings_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` lake rows in key order. They lie in the first ``n`` hours, so only
    the readings of these are brought into lake form."""
    raw = staged(spark, root)
    hours = raw.where(F.col("dt").isNotNull()).select("dt").distinct().orderBy("dt").limit(n)
    last = hours.agg(F.max("dt")).first()[0]
    return reports.readings_preview(lake_view(lake_rows(raw.where(F.col("dt") <= F.lit(last)))), n)


# ---------------------------------------------------------------- quality


def extract_validation(spark: SparkSession, root: str) -> DataFrame:
    """The extract's suite over all staged rows; the result is stored and
    returned, and nothing is blocked."""
    result = quality.run_suite(staged(spark, root), quality.extract_rules())
    path = work_dir(spark, "extract_validation")
    result.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def daily_load_validation(spark: SparkSession, root: str) -> DataFrame:
    from airlake.plans.lake_load import daily_validation

    return daily_validation(staged(spark, root))


def validation_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """Both suites with their distinct failing values, appended to a results
    table for this run and read back."""
    from airlake.plans.validation import run_checkpoint

    path = work_dir(spark, "validation_results")
    run_checkpoint(spark, staged(spark, root), path)
    return spark.read.parquet(path).drop("run_id", "executed_at")


def quarantine_bad_readings(spark: SparkSession, root: str) -> DataFrame:
    """Load with quarantine: failing rows go to their own table, the rest to
    the lake. Returns the quarantined rows."""
    state = work_dir(spark, "quarantine_load")
    load_into_lake(spark, staged(spark, root), f"{state}/lake", state, quarantine_bad=True)
    return spark.read.parquet(f"{state}/quarantine").drop("load_id")


def distinct_value_check(spark: SparkSession, root: str, allowed=(1, 2, 3, 4, 5)) -> DataFrame:
    return quality.offending_values(staged(spark, root), "aqi_level", allowed)


def reading_revisions(spark: SparkSession, root: str) -> DataFrame:
    return audit.reading_revisions(staged(spark, root))


def late_readings(spark: SparkSession, root: str, lag_hours: float = 48) -> DataFrame:
    return audit.late_readings(staged(spark, root), lag_hours)


def grid_coverage(spark: SparkSession, root: str) -> DataFrame:
    return audit.grid_coverage(spark, staged(spark, root))


# ---------------------------------------------------------------- lake


def lake_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all staged readings into an empty lake; return the lake."""
    state = work_dir(spark, "lake_load")
    load_into_lake(spark, staged(spark, root), f"{state}/lake", state)
    return lake_view(scan_lake(spark, f"{state}/lake"))


def _loaded_lake(spark: SparkSession, root: str) -> str:
    state = work_dir(spark, "lake")
    load_into_lake(spark, staged(spark, root), f"{state}/lake", state)
    return f"{state}/lake"


def lineage_record(spark: SparkSession, root: str) -> DataFrame:
    state = work_dir(spark, "lineage")
    load_into_lake(spark, staged(spark, root), f"{state}/lake", state)
    return spark.read.parquet(f"{state}/lineage")


def partition_catalog(spark: SparkSession, root: str, start=None) -> DataFrame:
    return lake_catalog(spark, _loaded_lake(spark, root), start or STAR_CURSOR_DEFAULT)


def lake_scan_days(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    lo, hi = SCAN_DAYS
    rows = scan_lake(spark, _loaded_lake(spark, root), first or lo, last or hi)
    return lake_view(rows)


def star_load_cursor(spark: SparkSession, root: str, start=None) -> DataFrame:
    return next_cursor(spark, _loaded_lake(spark, root), start or STAR_CURSOR_DEFAULT)


def incremental_star_load(spark: SparkSession, root: str, start=None) -> DataFrame:
    """Load the lake, then the star from ``start`` (default: every day);
    return the stored fact."""
    lake_root = _loaded_lake(spark, root)
    wh = work_dir(spark, "warehouse")
    load_star(spark, lake_root, wh, start)
    return read_fact(spark, wh)


def _loaded_star(spark: SparkSession, root: str) -> str:
    warehouse = work_dir(spark, "warehouse")
    load_star(spark, _loaded_lake(spark, root), warehouse)
    return warehouse


def warehouse_query(spark: SparkSession, root: str, text: str | None = None, **values) -> DataFrame:
    """Any SQL question with named values over the stored star tables; by
    default the typical index of each cell by weekday and hour in April 2025."""
    if text is None:
        text, values = warehouse.AQI_BY_WEEKDAY_AND_HOUR, {"first": SCAN_DAYS[0], "last": SCAN_DAYS[1]} | values
    return warehouse.warehouse_query(spark, _loaded_star(spark, root), text, **values)


def star_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the star tables as files and return the rows of the export."""
    path = work_dir(spark, "star_export")
    warehouse.export_star(spark, _loaded_star(spark, root), path)
    return warehouse.read_export(spark, path).select(*STAR_EXPORT_COLUMNS)


# ---------------------------------------------------------------- history


def history_to_star(spark: SparkSession, root: str) -> DataFrame:
    """Take landed history replies through staging, lake and star tables; return
    the daily averages with their hours."""
    state = work_dir(spark, "history_to_star")
    load_replies(spark, read_table(spark, root, "history_responses"), state)
    stored = f"{state}/warehouse"
    hours = read_fact(spark, stored).groupBy("date_id", "location_id").agg(F.count("*").alias("hours"))
    days = warehouse.read_daily_avg(spark, stored).join(hours, ["date_id", "location_id"])
    days = days.join(warehouse.read_dim(spark, stored, "dim_date", warehouse.DIM_DATE_DDL), "date_id")
    days = days.join(warehouse.read_dim(spark, stored, "dim_location", warehouse.DIM_LOCATION_DDL), "location_id")
    return days.select("date", "lat", "lon", "hours", *[f"daily_avg_{c}" for c in DAILY_MEASURES])


def history_fetch_plan(spark: SparkSession, root: str, now=None, max_hours: int = 720, budget: int = 100) -> DataFrame:
    """Bounded requests for every cell's next window, shared out to tasks."""
    from airlake.plans.extract import fetch_plan

    return fetch_plan(extraction_window(spark, root, now), max_hours, budget)


def history_extract(spark: SparkSession, root: str) -> DataFrame:
    """Flatten landed replies into staging (JSON Lines), advance cell
    cursors and store the extract's validation; returns the staged rows."""
    from airlake.plans.extract import extract_history

    state = work_dir(spark, "history_extract")
    extract_history(spark, read_table(spark, root, "history_responses"), state)
    return spark.read.parquet(f"{state}/staged_rows")


def history_reply_audit(spark: SparkSession, root: str) -> DataFrame:
    return history.reply_audit(read_table(spark, root, "history_responses"))


def extraction_window(spark: SparkSession, root: str, now=None) -> DataFrame:
    from airlake.plans.extract import extraction_windows

    return extraction_windows(spark, read_table(spark, root, "cell_cursors"), now or EXTRACTION_NOW)


# ---------------------------------------------------------------- stations


def station_producer(spark: SparkSession, root: str) -> DataFrame:
    return encode_messages(station_items(read_table(spark, root, "station_responses")))


def message_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Producer messages decoded back into typed rows."""
    msgs = station_producer(spark, root)
    raw = msgs.select("poll_id", F.col("key").cast("string").alias("key_text"), "value")
    return decode_messages(raw, keys=("poll_id", "key_text"))


def message_replay(spark: SparkSession, root: str) -> DataFrame:
    return message_text(read_table(spark, root, "station_messages"))


def station_message_counts(spark: SparkSession, root: str) -> DataFrame:
    msgs = read_table(spark, root, "station_messages")
    return stations.message_counts(msgs, msgs.count())


def distinct_observations(spark: SparkSession, root: str) -> DataFrame:
    return stations.distinct_observations(decoded_messages(spark, root))


def recent_stations(spark: SparkSession, root: str, now=None, hours: float = 6) -> DataFrame:
    return stations.recent_stations(decoded_messages(spark, root), now or STATION_NOW, hours)


def replay_steps(spark: SparkSession, root: str, now=None, hours: float = 6) -> DataFrame:
    return stations.replay_steps(recent_stations(spark, root, now, hours))


def station_replay_frames(spark: SparkSession, root: str, now=None, hours: float = 6) -> DataFrame:
    return stations.replay_frames(recent_stations(spark, root, now, hours))


def earliest_frame(spark: SparkSession, root: str, now=None, hours: float = 6) -> DataFrame:
    return stations.earliest_frame(recent_stations(spark, root, now, hours))


def day_events(spark: SparkSession, root: str, day=None) -> DataFrame:
    return stations.day_events(decoded_messages(spark, root), day or EVENT_DAY)


def region_filter(spark: SparkSession, root: str, box=NORTH_BOX) -> DataFrame:
    return stations.region_filter(decoded_messages(spark, root), *box)


def snap_stations_to_grid(spark: SparkSession, root: str) -> DataFrame:
    return stations.snap_stations(decoded_messages(spark, root))


def stale_station_clocks(spark: SparkSession, root: str, min_gap_hours: float = 1.0) -> DataFrame:
    """Stations repeating one observation time across polls an hour or more apart."""
    msgs = read_table(spark, root, "station_messages")
    decoded = decode_messages(msgs, keys=("partition", "offset", "timestamp"))
    return stations.stale_station_clocks(decoded, min_gap_hours)


def station_grid_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Station AQI against the grid's PM2.5 index per cell and hour."""
    return reports.station_grid_comparison(decoded_messages(spark, root), lake(spark, root))


def station_heat_surface(spark: SparkSession, root: str, reach: float = 0.5) -> DataFrame:
    """Index of every grid point and hour, estimated from the stations around it."""
    from airlake.operators.station_surface import station_surface

    rows = decode_messages(read_table(spark, root, "station_messages"), keys=("partition", "offset", "timestamp"))
    return station_surface(rows, reach)


def daily_station_count_approx(spark: SparkSession, root: str) -> DataFrame:
    return stations.daily_station_counts(decoded_messages(spark, root))


# ---------------------------------------------------------------- forecast


def _training_run(spark: SparkSession, root: str):
    return forecast.train(training_set(spark, root))


def forecast_training(spark: SparkSession, root: str) -> DataFrame:
    """Fit the forest, check a saved and reloaded copy predicts the same, and
    return every training row with its split and prediction."""
    run = _training_run(spark, root)
    path = work_dir(spark, "forest")
    reloaded = forecast.save_and_reload(run.model, path)
    return forecast.predictions(reloaded, run.split).select("day_of_week", "hour", "aqi", "split", "prediction")


def holdout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    run = _training_run(spark, root)
    reloaded = forecast.save_and_reload(run.model, work_dir(spark, "forest"))
    test = run.split.where("split = 'test'")
    a = forecast.predictions(run.model, test).select("day_of_week", "hour", "aqi", F.col("prediction").alias("p1"))
    b = forecast.predictions(reloaded, test).select(F.col("prediction").alias("p2"))
    same = a.select("p1").exceptAll(b.select(F.col("p2").alias("p1"))).isEmpty()
    return forecast.holdout_metrics(spark, run.scored, same)


def forecast_day(spark: SparkSession, root: str, days=None) -> DataFrame:
    run = _training_run(spark, root)
    model = forecast.save_and_reload(run.model, work_dir(spark, "forest"))
    return forecast.forecast_days(spark, model, FORECAST_DATES if days is None else days)


def grid_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The last week of every cell, forecast from its earlier readings."""
    from airlake.plans.grid_forecast import backtest

    return backtest(lake(spark, root), work_dir(spark, "grid_forecast"))


# ---------------------------------------------------------------- streams


def _table_stream(spark: SparkSession, root: str, name: str, schema):
    """``<root>/<name>.parquet`` as a stream, whether it is one file or a folder of files.

    A plain path to one file is refused by file streams; a pattern that only this name
    matches is accepted for both.
    """
    from airlake.streaming import stream_table

    return stream_table(spark, f"{root.rstrip('/')}/{name}.parque[t]", schema)


def station_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The station topic (landed as Parquet) streamed into the station
    table; drained once and read back."""
    from airlake.schemas import MESSAGE_SCHEMA
    from airlake.streaming import run_until_idle
    from airlake.streaming.stations import ingest_station_messages

    state = work_dir(spark, "station_table")
    src = _table_stream(spark, root, "station_messages", MESSAGE_SCHEMA)
    run_until_idle(ingest_station_messages(src, f"{state}/table", f"{state}/checkpoint", "available-now"))
    return spark.read.parquet(f"{state}/table").drop("batch_id")


def stream_distinct_observations(spark: SparkSession, root: str) -> DataFrame:
    from airlake.schemas import MESSAGE_SCHEMA
    from airlake.streaming import run_until_idle
    from airlake.streaming.stations import stream_distinct_observations as run

    state = work_dir(spark, "distinct_stream")
    src = _table_stream(spark, root, "station_messages", MESSAGE_SCHEMA)
    run_until_idle(run(src, f"{state}/table", f"{state}/checkpoint", "available-now"))
    return spark.read.parquet(f"{state}/table")


def history_reply_stream(spark: SparkSession, root: str) -> DataFrame:
    from airlake.schemas import HISTORY_RESPONSE_SCHEMA
    from airlake.streaming import run_until_idle
    from airlake.streaming.readings import stream_history_replies

    state = work_dir(spark, "history_stream")
    src = _table_stream(spark, root, "history_responses", HISTORY_RESPONSE_SCHEMA)
    run_until_idle(stream_history_replies(src, f"{state}/staged", f"{state}/checkpoint"))
    return spark.read.parquet(f"{state}/staged")


def station_producer_stream(spark: SparkSession, root: str) -> DataFrame:
    from airlake.schemas import STATION_RESPONSE_SCHEMA
    from airlake.streaming import run_until_idle
    from airlake.streaming.stations import publish_station_replies

    state = work_dir(spark, "producer_stream")
    src = _table_stream(spark, root, "station_responses", STATION_RESPONSE_SCHEMA)
    run_until_idle(publish_station_replies(src, f"{state}/messages", f"{state}/checkpoint"))
    return spark.read.parquet(f"{state}/messages")


def current_stations(spark: SparkSession, root: str) -> DataFrame:
    """The newest observation of every station, kept up to date by the stream."""
    from airlake.schemas import MESSAGE_SCHEMA
    from airlake.streaming import run_until_idle
    from airlake.streaming import station_table as table

    state = work_dir(spark, "current_stations")
    src = _table_stream(spark, root, "station_messages", MESSAGE_SCHEMA)
    run_until_idle(table.track_current_stations(src, f"{state}/table", f"{state}/checkpoint", "available-now"))
    return table.current_stations(spark, f"{state}/table")


def hourly_station_map(spark: SparkSession, root: str, hours: int = 6) -> DataFrame:
    """The station map at every full hour, from the station table kept by day."""
    from airlake.schemas import MESSAGE_SCHEMA
    from airlake.streaming import run_until_idle
    from airlake.streaming import station_table as table
    from airlake.streaming.stations import ingest_station_messages

    state = work_dir(spark, "station_map")
    src = _table_stream(spark, root, "station_messages", MESSAGE_SCHEMA)
    keys = ("partition", "offset", "timestamp")
    run_until_idle(ingest_station_messages(src, f"{state}/appends", f"{state}/checkpoint", "available-now", keys))
    table.compact_station_table(spark, f"{state}/appends", f"{state}/table")
    return table.hourly_station_map(table.station_table(spark, f"{state}/appends", f"{state}/table"), hours)


def haze_events(spark: SparkSession, root: str, limit: float = 55.4) -> DataFrame:
    """Spells of unhealthy air followed over neighbouring cells, with start, extent and peak."""
    from airlake.plans import haze

    return haze.haze_events(lake(spark, root), limit)


def replies_to_live_map(spark: SparkSession, root: str) -> DataFrame:
    """Landed poll replies through topic and station table to the newest observation of every station."""
    from airlake.streaming import live_map, run_until_idle

    state = work_dir(spark, "live_map")
    replies = _table_stream(spark, root, "station_responses", read_table(spark, root, "station_responses").schema)
    run_until_idle(live_map.publish_replies(replies, f"{state}/topic", f"{state}/published"))
    run_until_idle(live_map.ingest_replies(spark, f"{state}/topic", f"{state}/table", f"{state}/ingested"))
    return live_map.live_map(spark.read.parquet(f"{state}/table"))
