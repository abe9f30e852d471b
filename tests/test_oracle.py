"""Jobs against their reference SQL on the smallest scale and on the
tables with nulls, repeated rows and repeated keys."""

import pytest

from airlake import jobs
from airlake.oracle import ORACLE_SQL
from tests.helpers import diff, duck, duck_rows, spark_rows

JOB = {
    "validation_checkpoint": jobs.validation_checkpoint,
    "hourly_raster": jobs.hourly_raster,
    "stale_station_clocks": jobs.stale_station_clocks,
    "station_grid_comparison": jobs.station_grid_comparison,
    "decimal_readings": jobs.decimal_readings,
    "aqi_pm25_decimal": jobs.aqi_pm25_decimal_table,
    "snap_stations_to_grid": jobs.snap_stations_to_grid,
    "aqi_pm25": jobs.aqi_pm25_table,
    "dim_date": jobs.dim_date,
    "daily_report": jobs.daily_report,
    "daily_report_by_coordinates": jobs.daily_report_by_coordinates,
    "monthly_report": jobs.monthly_report,
    "yearly_report": jobs.yearly_report,
    "monthly_means_all_cells": jobs.monthly_means_all_cells,
    "daily_aqi_stats": jobs.daily_aqi_stats,
    "monthly_exceedance_days": jobs.monthly_exceedance_days,
    "training_set": jobs.training_set,
    "hourly_star_view": jobs.hourly_star_view,
    "readings_preview": jobs.readings_preview,
    "lake_load": jobs.lake_load,
    "lake_scan_days": jobs.lake_scan_days,
    "partition_catalog": jobs.partition_catalog,
    "star_load_cursor": jobs.star_load_cursor,
    "extract_validation": jobs.extract_validation,
    "daily_load_validation": jobs.daily_load_validation,
    "distinct_value_check": jobs.distinct_value_check,
    "quarantine_bad_readings": jobs.quarantine_bad_readings,
    "reading_revisions": jobs.reading_revisions,
    "late_readings": jobs.late_readings,
    "grid_coverage": jobs.grid_coverage,
    "history_reply_audit": jobs.history_reply_audit,
    "history_extract": jobs.history_extract,
    "history_reply_stream": jobs.history_reply_stream,
    "extraction_window": jobs.extraction_window,
    "message_replay": jobs.message_replay,
    "station_message_counts": jobs.station_message_counts,
    "station_stream_ingest": jobs.station_stream_ingest,
    "distinct_observations": jobs.distinct_observations,
    "stream_distinct_observations": jobs.stream_distinct_observations,
    "region_filter": jobs.region_filter,
    "day_events": jobs.day_events,
    "recent_stations": jobs.recent_stations,
    "replay_steps": jobs.replay_steps,
    "station_replay_frames": jobs.station_replay_frames,
    "earliest_frame": jobs.earliest_frame,
}


def test_every_statement_has_a_job():
    assert set(ORACLE_SQL) == set(JOB)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    got = spark_rows(JOB[name](spark, root))
    want = duck_rows(duck(root), ORACLE_SQL[name])
    assert got == want, diff(got, want)
