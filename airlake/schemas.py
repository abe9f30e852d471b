"""Schemas of the inputs and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight pollutant concentrations of a reading, µg/m³.
CONCENTRATIONS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]

# The twelve columns of a reading, in stored order.
READING_COLUMNS = ["dt", "lat", "lon", *CONCENTRATIONS, "aqi_level"]

# Partition columns of the lake, taken from the UTC date of ``dt``.
DAY_PARTS = ["year", "month", "day"]

# Lake rows also keep ``fetched_at`` so later merges can let the newest win.
LAKE_COLUMNS = [*READING_COLUMNS, "fetched_at"]

READING_SCHEMA = T.StructType(
    [T.StructField("dt", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in ["lat", "lon", *CONCENTRATIONS]]
    + [T.StructField("aqi_level", T.LongType())]
)

STAGED_SCHEMA = T.StructType(
    READING_SCHEMA.fields + [T.StructField("fetched_at", T.TimestampType())]
)

LAKE_SCHEMA = T.StructType(
    STAGED_SCHEMA.fields + [T.StructField(c, T.IntegerType()) for c in DAY_PARTS]
)

# One reply of the pollution history service.
HISTORY_BODY_SCHEMA = (
    "coord STRUCT<lon: DOUBLE, lat: DOUBLE>, "
    "list ARRAY<STRUCT<dt: BIGINT, main: STRUCT<aqi: BIGINT>, "
    "components: STRUCT<co: DOUBLE, no: DOUBLE, no2: DOUBLE, o3: DOUBLE, so2: DOUBLE, "
    "pm2_5: DOUBLE, pm10: DOUBLE, nh3: DOUBLE>>>"
)

# One reply of the station-map service; items stay raw JSON text so that
# each field's JSON type can be inspected.
STATION_BODY_SCHEMA = "status STRING, data ARRAY<STRING>"

STATION_ITEM_SCHEMA = (
    "uid STRING, lat DOUBLE, lon DOUBLE, aqi STRING, station STRUCT<name: STRING, time: STRING>"
)

# JSON value of a station topic message.
MESSAGE_VALUE_SCHEMA = (
    "uid STRING, lat DOUBLE, lon DOUBLE, aqi STRING, time STRING, station STRING"
)

# Columns of a message as a Kafka source (or its landed copy) presents it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

HISTORY_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("start_dt", T.LongType()),
        T.StructField("end_dt", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("retry_after", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

STATION_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("lat1", T.DoubleType()),
        T.StructField("lon1", T.DoubleType()),
        T.StructField("lat2", T.DoubleType()),
        T.StructField("lon2", T.DoubleType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Decoded station observation, the station table's row.
STATION_COLUMNS = ["uid", "lat", "lon", "aqi", "time", "station"]
