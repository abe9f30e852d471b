"""Reference SQL (DuckDB dialect) stating what jobs return, over the raw
tables registered as views under their names. Tests run a job and the
statement of the same name and compare the results.

Only jobs whose result SQL can state without Spark's Murmur3 keys are here;
jobs keyed by ``location_id`` or ``fact_id`` are checked by their laws.
"""

from __future__ import annotations

from airlake.functions.aqi import NO_BAND_INDEX, PM25_BANDS


def _no_nan(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def _r2(c: str) -> str:
    return f"(round_even({_no_nan(c)} * 100, 0) / 100)"


def _aqi(p: str) -> str:
    parts = [f"CASE WHEN {p} IS NULL OR isnan({p}) THEN NULL"]
    for lo, hi, ilo, ihi in PM25_BANDS:
        parts.append(
            f" WHEN {p} >= CAST('{lo}' AS DOUBLE) AND {p} <= CAST('{hi}' AS DOUBLE)"
            f" THEN (CAST({ihi - ilo} AS DOUBLE) / (CAST('{hi}' AS DOUBLE) - CAST('{lo}' AS DOUBLE)))"
            f" * ({p} - CAST('{lo}' AS DOUBLE)) + CAST({ilo} AS DOUBLE)"
        )
    parts.append(f" ELSE CAST('{NO_BAND_INDEX}' AS DOUBLE) END")
    return "".join(parts)


_DATE = "(DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER))"
_HOUR = "CAST(((dt % 86400 + 86400) % 86400) // 3600 AS INTEGER)"

# Lake rows: dt present, NaN as NULL, coordinates and concentrations rounded
# half-even to 2 places, newest fetched_at per (dt, lat, lon); rows fetched at
# the same instant are ordered by their values, as the load does.
LAKE_SQL = f"""
SELECT dt, lat, lon, co, no, no2, o3, so2, pm2_5, pm10, nh3, aqi_level, fetched_at,
       CAST(year({_DATE}) AS INTEGER) AS year, CAST(month({_DATE}) AS INTEGER) AS month,
       CAST(day({_DATE}) AS INTEGER) AS day
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY dt, lat, lon
      ORDER BY fetched_at DESC NULLS LAST, co DESC NULLS LAST, no DESC NULLS LAST,
               no2 DESC NULLS LAST, o3 DESC NULLS LAST, so2 DESC NULLS LAST,
               pm2_5 DESC NULLS LAST, pm10 DESC NULLS LAST, nh3 DESC NULLS LAST,
               aqi_level DESC NULLS LAST) AS rn
  FROM (
    SELECT CAST(dt AS BIGINT) AS dt, {_r2('lat')} AS lat, {_r2('lon')} AS lon,
           {_r2('co')} AS co, {_r2('no')} AS no, {_r2('no2')} AS no2, {_r2('o3')} AS o3,
           {_r2('so2')} AS so2, {_r2('pm2_5')} AS pm2_5, {_r2('pm10')} AS pm10, {_r2('nh3')} AS nh3,
           CAST(aqi_level AS BIGINT) AS aqi_level, fetched_at
    FROM staged_readings WHERE dt IS NOT NULL
  )
) WHERE rn = 1
"""

# Hourly rows of the lake with UTC date, hour and PM2.5 index.
HOURLY_SQL = f"""
SELECT *, {_DATE} AS date, {_HOUR} AS hour, {_aqi('pm2_5')} AS aqi FROM ({LAKE_SQL})
"""

DAILY_SQL = f"""
SELECT date, lat, lon, avg(aqi) AS daily_avg_aqi, avg(pm2_5) AS daily_avg_pm2_5,
       avg(pm10) AS daily_avg_pm10, avg(o3) AS daily_avg_o3, avg(so2) AS daily_avg_so2,
       avg(no2) AS daily_avg_no2, avg(co) AS daily_avg_co
FROM ({HOURLY_SQL}) GROUP BY date, lat, lon
"""

AQI_PM25_SQL = f"""
SELECT pm2_5, {_aqi('pm2_5')} AS aqi
FROM (SELECT DISTINCT {_no_nan('pm2_5')} AS pm2_5 FROM staged_readings)
"""

DIM_DATE_SQL = f"""
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day,
       CAST(year(date) * 10000 + month(date) * 100 + day(date) AS BIGINT) AS date_id
FROM (SELECT DISTINCT {_DATE} AS date FROM staged_readings WHERE dt IS NOT NULL)
"""

DAILY_REPORT_SQL = f"""
SELECT hour, aqi, so2, no2, co FROM ({HOURLY_SQL})
WHERE date = DATE '2025-06-07' AND lat = 21.75 AND lon = 105.0 ORDER BY hour
"""

DAILY_REPORT_BY_COORDINATES_SQL = f"""
SELECT date, lat, lon, hour, aqi, so2, no2, co FROM ({HOURLY_SQL})
WHERE date = DATE '2025-06-07' AND lat = 21.75 AND lon = 105.0 ORDER BY hour
"""

MONTHLY_REPORT_SQL = f"""
SELECT date, daily_avg_aqi, daily_avg_so2, daily_avg_no2, daily_avg_co, daily_avg_o3
FROM ({DAILY_SQL})
WHERE year(date) = 2025 AND month(date) = 4 AND lat = 16.0 AND lon = 106.0 ORDER BY date
"""

YEARLY_REPORT_SQL = f"""
SELECT CAST(month(date) AS INTEGER) AS month, round(avg(daily_avg_aqi), 2) AS avg_aqi,
       round(avg(daily_avg_so2), 2) AS avg_so2, round(avg(daily_avg_no2), 2) AS avg_no2
FROM ({DAILY_SQL})
WHERE year(date) = 2025 AND lat = 16.0 AND lon = 106.0
GROUP BY 1 ORDER BY 1
"""

MONTHLY_MEANS_ALL_CELLS_SQL = f"""
SELECT lat, lon, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS days, round(avg(daily_avg_aqi), 2) AS avg_aqi,
       round(avg(daily_avg_so2), 2) AS avg_so2, round(avg(daily_avg_no2), 2) AS avg_no2
FROM ({DAILY_SQL}) GROUP BY 1, 2, 3, 4
"""

MONTHLY_EXCEEDANCE_DAYS_SQL = f"""
SELECT lat, lon, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS days, count_if(daily_avg_aqi > 100) AS days_over_100,
       count_if(daily_avg_aqi > 150) AS days_over_150,
       arg_max(date, CASE WHEN daily_avg_aqi IS NOT NULL
                          THEN (daily_avg_aqi, -(year(date) * 10000 + month(date) * 100 + day(date))) END)
           AS worst_date,
       max(daily_avg_aqi) AS worst_aqi
FROM ({DAILY_SQL}) GROUP BY 1, 2, 3, 4
"""

DAILY_AQI_STATS_SQL = f"""
SELECT date, lat, lon, count(*) AS hours, avg(aqi) AS mean_aqi, min(aqi) AS min_aqi,
       max(aqi) AS max_aqi, stddev_samp(aqi) AS std_aqi
FROM ({HOURLY_SQL}) GROUP BY date, lat, lon
"""

TRAINING_SET_SQL = f"""
SELECT date, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, hour, aqi
FROM ({HOURLY_SQL})
WHERE lat = 21.0 AND lon = 105.75 AND month(date) = 4 AND aqi IS NOT NULL
"""

HOURLY_STAR_VIEW_SQL = f"""
SELECT date, lat, lon, hour, aqi, pm2_5, pm10, o3, so2, no2, co, aqi_level FROM ({HOURLY_SQL})
"""

READINGS_PREVIEW_SQL = f"""
SELECT dt, lat, lon, co, no, no2, o3, so2, pm2_5, pm10, nh3, aqi_level
FROM ({LAKE_SQL}) ORDER BY dt, lat, lon LIMIT 20
"""

LAKE_LOAD_SQL = f"""
SELECT dt, lat, lon, co, no, no2, o3, so2, pm2_5, pm10, nh3, aqi_level, year, month, day
FROM ({LAKE_SQL})
"""

LAKE_SCAN_DAYS_SQL = f"""
SELECT * FROM ({LAKE_LOAD_SQL})
WHERE make_date(year, month, day) BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'
"""

PARTITION_CATALOG_SQL = f"""
SELECT date, year, month, day, date = max(date) OVER () AS is_latest
FROM (SELECT DISTINCT make_date(year, month, day) AS date, year, month, day FROM ({LAKE_SQL}))
WHERE date >= DATE '2025-06-09' ORDER BY date DESC
"""

STAR_LOAD_CURSOR_SQL = f"""
SELECT count(*) AS loaded_days, coalesce(max(date) + 1, DATE '2025-06-09') AS next_start
FROM (SELECT DISTINCT {_DATE} AS date FROM ({LAKE_SQL})) WHERE date >= DATE '2025-06-09'
"""

_GRID_LATS = "(SELECT 8.0 + 0.25 * i AS v FROM range(63) t(i))"

EXTRACT_VALIDATION_SQL = f"""
WITH f AS (
  SELECT dt IS NULL AS f1,
         coalesce(aqi_level IS NOT NULL AND (aqi_level < 1 OR aqi_level > 5), false) AS f2,
         coalesce(lat IS NOT NULL AND NOT isnan(lat) AND lat NOT IN {_GRID_LATS}, false) AS f3
  FROM staged_readings
), a AS (
  SELECT count(*) AS n, count_if(f1) AS c1, count_if(f2) AS c2, count_if(f3) AS c3,
         count_if(f1 OR f2 OR f3) AS c4 FROM f
)
SELECT 'dt_not_null' AS rule, 'dt' AS column_name, n AS rows, c1 AS failed, c1 = 0 AS success FROM a
UNION ALL SELECT 'aqi_level_between', 'aqi_level', n, c2, c2 = 0 FROM a
UNION ALL SELECT 'lat_in_grid', 'lat', n, c3, c3 = 0 FROM a
UNION ALL SELECT 'suite', NULL, n, c4, c4 = 0 FROM a
"""

DAILY_LOAD_VALIDATION_SQL = f"""
WITH f AS (
  SELECT {_DATE} AS date,
         coalesce(pm2_5 IS NOT NULL AND NOT isnan(pm2_5) AND (pm2_5 < 0 OR pm2_5 > 1000), false) AS f1,
         false AS f2,
         coalesce(aqi_level IS NOT NULL AND aqi_level NOT IN (1, 2, 3, 4, 5), false) AS f3
  FROM staged_readings WHERE dt IS NOT NULL
), a AS (
  SELECT date, count(*) AS n, count_if(f1) AS c1, count_if(f2) AS c2, count_if(f3) AS c3,
         count_if(f1 OR f2 OR f3) AS c4 FROM f GROUP BY date
)
SELECT date, 'pm2_5_between' AS rule, n AS rows, c1 AS failed, c1 = 0 AS success FROM a
UNION ALL SELECT date, 'dt_not_null', n, c2, c2 = 0 FROM a
UNION ALL SELECT date, 'aqi_level_in_set', n, c3, c3 = 0 FROM a
UNION ALL SELECT date, 'suite', n, c4, c4 = 0 FROM a
"""

DISTINCT_VALUE_CHECK_SQL = """
SELECT aqi_level, count(*) AS rows FROM staged_readings
WHERE aqi_level IS NOT NULL AND aqi_level NOT IN (1, 2, 3, 4, 5) GROUP BY aqi_level
"""

QUARANTINE_BAD_READINGS_SQL = f"""
SELECT * FROM (
  SELECT *, list_sort(list_filter([
      CASE WHEN aqi_level IS NOT NULL AND aqi_level NOT IN (1, 2, 3, 4, 5) THEN 'aqi_level_in_set' END,
      CASE WHEN dt IS NULL THEN 'dt_not_null' END,
      CASE WHEN lat IS NOT NULL AND NOT isnan(lat) AND lat NOT IN {_GRID_LATS} THEN 'lat_in_grid' END,
      CASE WHEN pm2_5 IS NOT NULL AND NOT isnan(pm2_5) AND (pm2_5 < 0 OR pm2_5 > 1000)
           THEN 'pm2_5_between' END], lambda x: x IS NOT NULL)) AS reasons
  FROM staged_readings
) WHERE len(reasons) > 0
"""

READING_REVISIONS_SQL = """
SELECT dt, lat, lon, count(*) AS copies,
       count(DISTINCT (co, no, no2, o3, so2, pm2_5, pm10, nh3, aqi_level)) AS versions,
       count(DISTINCT fetched_at) AS fetches, min(fetched_at) AS first_fetched,
       max(fetched_at) AS last_fetched,
       count(DISTINCT (co, no, no2, o3, so2, pm2_5, pm10, nh3, aqi_level)) > 1 AS changed
FROM staged_readings WHERE dt IS NOT NULL GROUP BY dt, lat, lon HAVING count(*) >= 2
"""

LATE_READINGS_SQL = f"""
SELECT {_DATE} AS date, count(*) AS rows,
       count_if(epoch_us(fetched_at) - dt * 1000000 > CAST(48 AS BIGINT) * 3600 * 1000000) AS late_rows,
       max((epoch_us(fetched_at) - dt * 1000000) / 3600000000.0) AS max_delay_hours
FROM staged_readings WHERE dt IS NOT NULL GROUP BY 1
"""

GRID_COVERAGE_SQL = f"""
WITH r AS (SELECT lat, lon, {_DATE} AS date, {_HOUR} AS hour FROM staged_readings WHERE dt IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS date FROM (SELECT min(date) AS lo, max(date) AS hi FROM r),
         generate_series(lo, hi, INTERVAL 1 DAY) t(d)),
cells AS (SELECT 8.0 + 0.25 * i AS lat, 102.0 + 0.25 * j AS lon FROM range(63) a(i), range(35) b(j)),
p AS (SELECT lat, lon, date, count(DISTINCT hour) AS h FROM r GROUP BY 1, 2, 3)
SELECT c.lat, c.lon, d.date, CAST(coalesce(p.h, 0) AS INTEGER) AS hours_present,
       CAST(24 - coalesce(p.h, 0) AS INTEGER) AS hours_missing
FROM cells c CROSS JOIN days d LEFT JOIN p ON p.lat = c.lat AND p.lon = c.lon AND p.date = d.date
"""

HISTORY_REPLY_AUDIT_SQL = """
WITH g AS (
  SELECT lat, lon, start_dt, end_dt, count(*) AS attempts, count_if(status = 429) AS rate_limited,
         arg_max(status, (requested_at, request_id)) AS final_status,
         arg_max(body, (requested_at, request_id)) AS final_body
  FROM history_responses GROUP BY 1, 2, 3, 4
)
SELECT lat, lon, start_dt, end_dt, attempts, rate_limited, final_status,
       CAST(CASE WHEN json_valid(final_body) AND json_type(final_body) = 'OBJECT'
                      AND json_type(final_body, '$.list') = 'ARRAY'
                 THEN json_array_length(final_body, '$.list') ELSE 0 END AS INTEGER) AS entries,
       final_status = 200 AND entries > 0 AS success
FROM g
"""

_HISTORY_ROWS = """
SELECT request_id, CAST(json_extract(e, '$.dt') AS BIGINT) AS dt, lat, lon,
       TRY_CAST(json_extract(e, '$.components.co') AS DOUBLE) AS co,
       TRY_CAST(json_extract(e, '$.components.no') AS DOUBLE) AS no,
       TRY_CAST(json_extract(e, '$.components.no2') AS DOUBLE) AS no2,
       TRY_CAST(json_extract(e, '$.components.o3') AS DOUBLE) AS o3,
       TRY_CAST(json_extract(e, '$.components.so2') AS DOUBLE) AS so2,
       TRY_CAST(json_extract(e, '$.components.pm2_5') AS DOUBLE) AS pm2_5,
       TRY_CAST(json_extract(e, '$.components.pm10') AS DOUBLE) AS pm10,
       TRY_CAST(json_extract(e, '$.components.nh3') AS DOUBLE) AS nh3,
       TRY_CAST(json_extract(e, '$.main.aqi') AS BIGINT) AS aqi_level,
       requested_at AS fetched_at
FROM (
  SELECT request_id, lat, lon, requested_at, unnest(CAST(json_extract(body, '$.list') AS JSON[])) AS e
  FROM history_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.list') = 'ARRAY'
)
"""

EXTRACTION_WINDOW_SQL = """
WITH cells AS (SELECT 8.0 + 0.25 * i AS lat, 102.0 + 0.25 * j AS lon FROM range(63) a(i), range(35) b(j)),
cur AS (
  SELECT lat, lon, arg_max(cursor, updated_at) AS c FROM cell_cursors GROUP BY 1, 2
),
parsed AS (
  SELECT lat, lon, CASE WHEN regexp_matches(trim(c, E' \\t\\n\\r'), '^[+-]?[0-9]+$')
                        THEN TRY_CAST(trim(c, E' \\t\\n\\r') AS BIGINT) END AS s
  FROM cur
)
SELECT c.lat, c.lon, CAST(coalesce(p.s, 1672531200) AS BIGINT) AS start_dt,
       CAST(1751324400 AS BIGINT) AS end_dt
FROM cells c LEFT JOIN parsed p ON p.lat = c.lat AND p.lon = c.lon
"""

MESSAGE_REPLAY_SQL = """
SELECT "partition", "offset", "timestamp", decode(key) AS key_text, decode(value) AS value_text
FROM station_messages
"""

STATION_MESSAGE_COUNTS_SQL = """
SELECT decode(key) AS key_text, count(*) AS messages,
       count(*) / (SELECT count(*) FROM station_messages)::DOUBLE AS share,
       count(DISTINCT "partition") AS partitions, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen
FROM station_messages GROUP BY 1
"""

# Decoded station messages: JSON objects only, uid as text, time as instant.
def _decoded(extra: str = "") -> str:
    return f"""
SELECT "partition", "offset", {extra}
       json_extract_string(v, '$.uid') AS uid,
       TRY_CAST(json_extract(v, '$.lat') AS DOUBLE) AS lat,
       TRY_CAST(json_extract(v, '$.lon') AS DOUBLE) AS lon,
       json_extract_string(v, '$.aqi') AS aqi,
       timezone('UTC', TRY_CAST(json_extract_string(v, '$.time') AS TIMESTAMPTZ)) AS time,
       json_extract_string(v, '$.station') AS station
FROM (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN json_valid(d) THEN (CASE WHEN json_type(d) = 'OBJECT' THEN d END) END AS v
  FROM (SELECT "partition", "offset", "timestamp", decode(value) AS d FROM station_messages)
)
"""


# Decoded station messages: JSON objects only, uid as text, time as instant.
_DECODED = _decoded()

STALE_STATION_CLOCKS_SQL = f"""
WITH g AS (
  SELECT uid, time, count(*) AS polls,
         (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 3600000000.0 AS span
  FROM ({_decoded('"timestamp",')}) WHERE uid IS NOT NULL AND time IS NOT NULL GROUP BY uid, time
)
SELECT uid AS station_id, sum(polls) AS messages, count_if(span >= 1.0) AS frozen_times,
       sum(CASE WHEN span >= 1.0 THEN polls - 1 ELSE 0 END) AS repeated_messages,
       max(CASE WHEN span >= 1.0 THEN span END) AS longest_freeze_hours
FROM g GROUP BY uid HAVING count_if(span >= 1.0) > 0
"""

STATION_GRID_COMPARISON_SQL = f"""
WITH obs AS (
  SELECT DISTINCT uid, lat, lon, aqi, time, station FROM ({_DECODED})
  WHERE time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
), s AS (
  SELECT uid, CAST(TRY_CAST(round(lat / 0.25) * 0.25 AS DECIMAL(5,2)) AS DOUBLE) AS lat,
         CAST(TRY_CAST(round(lon / 0.25) * 0.25 AS DECIMAL(5,2)) AS DOUBLE) AS lon,
         CAST(epoch(date_trunc('hour', time)) AS BIGINT) AS dt, TRY_CAST(aqi AS DOUBLE) AS v
  FROM obs
), a AS (
  SELECT lat, lon, dt, count(DISTINCT uid) AS stations, avg(v) AS station_aqi FROM s
  WHERE v IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY lat, lon, dt
), g AS (
  SELECT lat, lon, dt, aqi AS grid_aqi FROM ({HOURLY_SQL}) WHERE aqi IS NOT NULL
)
SELECT a.lat, a.lon, make_timestamp(a.dt * 1000000) AS hour, stations, station_aqi, grid_aqi,
       station_aqi - grid_aqi AS difference
FROM a JOIN g ON a.lat = g.lat AND a.lon = g.lon AND a.dt = g.dt
"""

STATION_STREAM_INGEST_SQL = _DECODED

DISTINCT_OBSERVATIONS_SQL = f"""
SELECT uid, lat, lon, aqi, time, station, count(*) AS copies FROM ({_DECODED})
GROUP BY ALL
"""

STREAM_DISTINCT_OBSERVATIONS_SQL = f"""
SELECT DISTINCT uid, lat, lon, aqi, time, station FROM ({_DECODED})
"""

REGION_FILTER_SQL = f"""
SELECT "partition", "offset", uid, lat, lon, aqi FROM ({_DECODED})
WHERE lat BETWEEN 16.0 AND 23.5 AND lon BETWEEN 102.0 AND 110.0
"""

DAY_EVENTS_SQL = f"""
SELECT time, "partition", "offset", uid, lat, lon, aqi, station FROM ({_DECODED})
WHERE time BETWEEN TIMESTAMP '2025-06-07 00:00:00' AND TIMESTAMP '2025-06-07 23:00:00'
ORDER BY time, "partition", "offset"
"""

RECENT_STATIONS_SQL = f"""
SELECT DISTINCT uid AS station_id, lat AS latitude, lon AS longitude, aqi, time AS ts, station
FROM ({_DECODED})
WHERE time BETWEEN TIMESTAMP '2025-06-30 12:00:00' AND TIMESTAMP '2025-06-30 18:00:00'
"""

REPLAY_STEPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY minute) AS INTEGER) AS step_no, minute
FROM (SELECT DISTINCT date_trunc('minute', ts) AS minute FROM ({RECENT_STATIONS_SQL}))
ORDER BY minute
"""

STATION_REPLAY_FRAMES_SQL = f"""
SELECT CAST(dense_rank() OVER (ORDER BY date_trunc('minute', ts)) AS INTEGER) AS frame_no,
       date_trunc('minute', ts) AS frame, station_id, latitude, longitude, aqi,
       TRY_CAST(aqi AS DOUBLE) AS weight
FROM ({RECENT_STATIONS_SQL})
"""

EARLIEST_FRAME_SQL = f"""
SELECT station_id, latitude, longitude, aqi, TRY_CAST(aqi AS DOUBLE) AS weight
FROM ({RECENT_STATIONS_SQL})
WHERE date_trunc('minute', ts) = (SELECT min(date_trunc('minute', ts)) FROM ({RECENT_STATIONS_SQL}))
"""

def _dec2(c: str) -> str:
    # Shortest decimal text of the double, rounded half away to 2 places.
    return f"TRY_CAST(CAST({_no_nan(c)} AS VARCHAR) AS DECIMAL(5,2))"


def _aqi_dec(d: str) -> str:
    # Exact band formula in integer cents, rounded half away from zero.
    cents = f"CAST({d} * 100 AS BIGINT)"
    parts = ["CASE"]
    for lo, hi, ilo, ihi in PM25_BANDS:
        lo_c, hi_c = round(lo * 100), round(hi * 100)
        num = f"(CAST({ihi - ilo} AS HUGEINT) * 100 * ({cents} - {lo_c}))"
        den = hi_c - lo_c
        parts.append(
            f" WHEN {cents} BETWEEN {lo_c} AND {hi_c} THEN CAST(({ilo * 100} + (2 * {num} + {den}) // {2 * den})"
            f" AS DECIMAL(18,0)) / 100"
        )
    parts.append(" END")
    return f"CAST({''.join(parts)} AS DECIMAL(5,2))"


DECIMAL_READINGS_SQL = f"""
SELECT dt, lat, lon, fetched_at, {_dec2('co')} AS co, {_dec2('no')} AS no, {_dec2('no2')} AS no2,
       {_dec2('o3')} AS o3, {_dec2('so2')} AS so2, {_dec2('pm2_5')} AS pm2_5, {_dec2('pm10')} AS pm10,
       {_dec2('nh3')} AS nh3
FROM staged_readings
"""

AQI_PM25_DECIMAL_SQL = f"""
SELECT pm2_5, pm2_5_dec, {_aqi_dec('pm2_5_dec')} AS aqi_dec
FROM (SELECT pm2_5, {_dec2('pm2_5')} AS pm2_5_dec
      FROM (SELECT DISTINCT {_no_nan('pm2_5')} AS pm2_5 FROM staged_readings))
"""

SNAP_STATIONS_TO_GRID_SQL = f"""
SELECT "partition", "offset", lat, lon,
       TRY_CAST(round(lat / 0.25) * 0.25 AS DECIMAL(5,2)) AS grid_lat,
       TRY_CAST(round(lon / 0.25) * 0.25 AS DECIMAL(5,2)) AS grid_lon
FROM ({_DECODED}) WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

VALIDATION_CHECKPOINT_SQL = f"""
WITH f AS (
  SELECT 'extract' AS suite, 'dt_not_null' AS rule, CASE WHEN dt IS NULL THEN 'null' END AS bad FROM staged_readings
  UNION ALL
  SELECT 'extract', 'aqi_level_between',
         CASE WHEN aqi_level < 1 OR aqi_level > 5 THEN CAST(aqi_level AS VARCHAR) END FROM staged_readings
  UNION ALL
  SELECT 'extract', 'lat_in_grid',
         CASE WHEN NOT isnan(lat) AND lat NOT IN {_GRID_LATS} THEN CAST(lat AS VARCHAR) END FROM staged_readings
  UNION ALL
  SELECT 'load', 'pm2_5_between',
         CASE WHEN NOT isnan(pm2_5) AND (pm2_5 < 0 OR pm2_5 > 1000) THEN CAST(pm2_5 AS VARCHAR) END
  FROM staged_readings
  UNION ALL
  SELECT 'load', 'dt_not_null', CASE WHEN dt IS NULL THEN 'null' END FROM staged_readings
  UNION ALL
  SELECT 'load', 'aqi_level_in_set',
         CASE WHEN aqi_level NOT IN (1, 2, 3, 4, 5) THEN CAST(aqi_level AS VARCHAR) END FROM staged_readings
)
SELECT suite, rule, count(*) AS rows, count(bad) AS failed, count(bad) = 0 AS success,
       list_sort(coalesce(list(DISTINCT bad) FILTER (WHERE bad IS NOT NULL), [])) AS unexpected
FROM f GROUP BY suite, rule
"""

HOURLY_RASTER_SQL = f"""
WITH r AS (
  SELECT hour, lat, lon, pm2_5 AS v FROM ({HOURLY_SQL}) WHERE date = DATE '2025-04-15'
), cells AS (
  SELECT h AS hour, 8.0 + 0.25 * i AS lat, j, 102.0 + 0.25 * j AS lon
  FROM range(24) t(h), range(63) a(i), range(35) b(j)
)
SELECT CAST(c.hour AS INTEGER) AS hour, c.lat, list(r.v ORDER BY c.j) AS "values"
FROM cells c LEFT JOIN r ON r.hour = c.hour AND r.lat = c.lat AND r.lon = c.lon
GROUP BY c.hour, c.lat ORDER BY c.hour, c.lat DESC
"""

ORACLE_SQL: dict[str, str] = {
    "validation_checkpoint": VALIDATION_CHECKPOINT_SQL,
    "hourly_raster": HOURLY_RASTER_SQL,
    "stale_station_clocks": STALE_STATION_CLOCKS_SQL,
    "station_grid_comparison": STATION_GRID_COMPARISON_SQL,
    "snap_stations_to_grid": SNAP_STATIONS_TO_GRID_SQL,
    "decimal_readings": DECIMAL_READINGS_SQL,
    "aqi_pm25_decimal": AQI_PM25_DECIMAL_SQL,
    "aqi_pm25": AQI_PM25_SQL,
    "dim_date": DIM_DATE_SQL,
    "daily_report": DAILY_REPORT_SQL,
    "daily_report_by_coordinates": DAILY_REPORT_BY_COORDINATES_SQL,
    "monthly_report": MONTHLY_REPORT_SQL,
    "yearly_report": YEARLY_REPORT_SQL,
    "monthly_means_all_cells": MONTHLY_MEANS_ALL_CELLS_SQL,
    "daily_aqi_stats": DAILY_AQI_STATS_SQL,
    "monthly_exceedance_days": MONTHLY_EXCEEDANCE_DAYS_SQL,
    "training_set": TRAINING_SET_SQL,
    "hourly_star_view": HOURLY_STAR_VIEW_SQL,
    "readings_preview": READINGS_PREVIEW_SQL,
    "lake_load": LAKE_LOAD_SQL,
    "lake_scan_days": LAKE_SCAN_DAYS_SQL,
    "partition_catalog": PARTITION_CATALOG_SQL,
    "star_load_cursor": STAR_LOAD_CURSOR_SQL,
    "extract_validation": EXTRACT_VALIDATION_SQL,
    "daily_load_validation": DAILY_LOAD_VALIDATION_SQL,
    "distinct_value_check": DISTINCT_VALUE_CHECK_SQL,
    "quarantine_bad_readings": QUARANTINE_BAD_READINGS_SQL,
    "reading_revisions": READING_REVISIONS_SQL,
    "late_readings": LATE_READINGS_SQL,
    "grid_coverage": GRID_COVERAGE_SQL,
    "history_reply_audit": HISTORY_REPLY_AUDIT_SQL,
    "history_extract": _HISTORY_ROWS,
    "history_reply_stream": _HISTORY_ROWS,
    "extraction_window": EXTRACTION_WINDOW_SQL,
    "message_replay": MESSAGE_REPLAY_SQL,
    "station_message_counts": STATION_MESSAGE_COUNTS_SQL,
    "station_stream_ingest": STATION_STREAM_INGEST_SQL,
    "distinct_observations": DISTINCT_OBSERVATIONS_SQL,
    "stream_distinct_observations": STREAM_DISTINCT_OBSERVATIONS_SQL,
    "region_filter": REGION_FILTER_SQL,
    "day_events": DAY_EVENTS_SQL,
    "recent_stations": RECENT_STATIONS_SQL,
    "replay_steps": REPLAY_STEPS_SQL,
    "station_replay_frames": STATION_REPLAY_FRAMES_SQL,
    "earliest_frame": EARLIEST_FRAME_SQL,
}
