"""Views over decoded station observations (uid, lat, lon, aqi, time,
station): look-back windows, replay frames, repeats and per-day counts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions import utc_date_of_ts
from airlake.functions.measures import snap_to_grid
from airlake.functions.timefns import to_epoch
from airlake.schemas import STATION_COLUMNS


def _instant(epoch: int) -> F.Column:
    return F.timestamp_seconds(F.lit(epoch))


def recent_stations(decoded: DataFrame, now: datetime | str | int, hours: float = 6) -> DataFrame:
    """Distinct observations with ``now - hours <= time <= now``, renamed for
    the dashboard: station_id, latitude, longitude, aqi, ts, station.

    Distinct is over all six fields, so a revised AQI for the same station and
    time stays, and so do names differing only in Unicode form or padding.
    """
    hi = to_epoch(now)
    lo = hi - int(round(hours * 3600))
    window = decoded.where(F.col("time").between(_instant(lo), _instant(hi)))
    return window.select(*STATION_COLUMNS).distinct().select(
        F.col("uid").alias("station_id"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "aqi",
        F.col("time").alias("ts"),
        "station",
    )


def _numbered_minutes(recent: DataFrame) -> DataFrame:
    # Minutes of a look-back window: at most hours * 60 + 1 rows, so numbering
    # them in one task and broadcasting the result is bounded by the window.
    minutes = recent.select(F.date_trunc("minute", "ts").alias("minute")).distinct()
    return minutes.withColumn(
        "step_no", F.row_number().over(Window.orderBy("minute")).cast("int")
    )


def replay_steps(recent: DataFrame) -> DataFrame:
    """Sorted distinct observation minutes, numbered from 1."""
    return _numbered_minutes(recent).select("step_no", "minute").orderBy("minute")


def replay_frames(recent: DataFrame) -> DataFrame:
    """Every recent row with its minute frame and the frame's number, and a
    numeric weight (the AQI text read as a number, NULL when it is none)."""
    steps = F.broadcast(_numbered_minutes(recent))
    framed = recent.withColumn("minute", F.date_trunc("minute", "ts"))
    return framed.join(steps, "minute").select(
        F.col("step_no").alias("frame_no"),
        F.col("minute").alias("frame"),
        "station_id",
        "latitude",
        "longitude",
        "aqi",
        F.col("aqi").try_cast("double").alias("weight"),
    )


def earliest_frame(recent: DataFrame) -> DataFrame:
    """All recent rows at the earliest minute (ties kept), as weighted points."""
    framed = recent.withColumn("minute", F.date_trunc("minute", "ts"))
    first = framed.agg(F.min("minute").alias("minute"))
    return framed.join(F.broadcast(first), "minute").select(
        "station_id",
        "latitude",
        "longitude",
        "aqi",
        F.col("aqi").try_cast("double").alias("weight"),
    )


def distinct_observations(decoded: DataFrame) -> DataFrame:
    """One row per distinct (uid, lat, lon, aqi, time, station), NULL equal
    to NULL, with the number of messages carrying it. Exact repeats of a busy
    station are counted map-side before the shuffle."""
    return decoded.groupBy(*STATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def day_events(decoded: DataFrame, day: date | str) -> DataFrame:
    """Observations of one UTC day from 00:00:00 to 23:00:00 inclusive, in
    time order (then partition, offset)."""
    d = date.fromisoformat(str(day))
    start = to_epoch(datetime(d.year, d.month, d.day))
    end = start + 23 * 3600
    rows = decoded.where(F.col("time").between(_instant(start), _instant(end)))
    return rows.select(
        "time", "partition", "offset", "uid", "lat", "lon", "aqi", "station"
    ).orderBy("time", "partition", "offset")


def region_filter(decoded: DataFrame, lat1: float, lon1: float, lat2: float, lon2: float) -> DataFrame:
    """Observations inside the box, bounds included; NULL coordinates out."""
    inside = F.col("lat").between(F.lit(lat1), F.lit(lat2)) & F.col("lon").between(
        F.lit(lon1), F.lit(lon2)
    )
    return decoded.where(inside).select("partition", "offset", "uid", "lat", "lon", "aqi")


def snap_stations(decoded: DataFrame, step: float = 0.25) -> DataFrame:
    """Station coordinates snapped to the nearest grid point (DECIMAL(5,2))."""
    rows = decoded.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return rows.select(
        "partition",
        "offset",
        "lat",
        "lon",
        snap_to_grid("lat", step).alias("grid_lat"),
        snap_to_grid("lon", step).alias("grid_lon"),
    )


def daily_station_counts(decoded: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC day: exact message count and approximate distinct stations.

    Stations are counted with a mergeable HLL sketch (about 0.8% relative
    error at the default size, exact for small days), so the per-day state
    stays a few kilobytes however many messages a day holds.
    """
    rows = decoded.where(F.col("time").isNotNull() & F.col("uid").isNotNull())
    return rows.groupBy(utc_date_of_ts("time").alias("date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.hll_sketch_estimate(F.hll_sketch_agg("uid", lg_config_k)).alias("stations"),
    )


def message_counts(messages: DataFrame, total: int) -> DataFrame:
    """Messages per key (UTF-8 text; ``None`` is an ordinary key) with their
    share of ``total``, partitions used and first and last broker time."""
    keyed = messages.select(
        F.col("key").cast("string").alias("key_text"), "partition", "timestamp"
    )
    agg = keyed.groupBy("key_text").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    share = F.col("messages") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return agg.select(
        "key_text", "messages", share.alias("share"), "partitions", "first_seen", "last_seen"
    )


def stale_station_clocks(decoded: DataFrame, min_gap_hours: float = 1.0) -> DataFrame:
    """Stations whose observation time stays frozen across polls.

    Input: decoded messages with the broker ``timestamp``. An observation
    time is frozen when messages carrying it arrived at least
    ``min_gap_hours`` apart (a station inside two poll boxes repeats a time
    within seconds, which is not a freeze). One row per station with a
    frozen time: messages (with a time), frozen_times, repeated_messages
    (messages beyond the first for frozen times) and longest_freeze_hours.

    Two aggregations, both partial-aggregated before their shuffles, so a
    station holding a tenth of all messages is reduced map-side.
    """
    rows = decoded.where(F.col("uid").isNotNull() & F.col("time").isNotNull())
    per_time = rows.groupBy("uid", "time").agg(
        F.count(F.lit(1)).alias("polls"),
        ((F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))) / F.lit(3_600_000_000.0)).alias(
            "span_hours"
        ),
    )
    frozen = F.col("span_hours") >= F.lit(float(min_gap_hours))
    per_station = per_time.groupBy("uid").agg(
        F.sum("polls").alias("messages"),
        F.count_if(frozen).alias("frozen_times"),
        F.sum(F.when(frozen, F.col("polls") - 1).otherwise(0)).alias("repeated_messages"),
        F.max(F.when(frozen, F.col("span_hours"))).alias("longest_freeze_hours"),
    )
    return per_station.where("frozen_times > 0").select(
        F.col("uid").alias("station_id"),
        "messages",
        "frozen_times",
        "repeated_messages",
        "longest_freeze_hours",
    )
