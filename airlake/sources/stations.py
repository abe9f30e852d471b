"""Station-map replies and station topic messages.

Replies of the station-map service are turned into keyed messages (the
producer side); messages are decoded into typed station rows (the consumer
side). Both directions are Column expressions over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.schemas import MESSAGE_VALUE_SCHEMA, STATION_BODY_SCHEMA, STATION_ITEM_SCHEMA


def station_items(responses: DataFrame, *keep: str) -> DataFrame:
    """One row per reported station with a usable AQI.

    Only HTTP 200 replies whose body is a JSON object with status ``ok`` and
    an array ``data`` count; errors, timeouts, HTML and non-objects give
    nothing. Items whose ``aqi`` is ``-``, null or absent are dropped and
    nothing else is filtered, so a station inside two boxes stays twice.
    Columns: poll_id, place in the reply, raw item JSON, uid text, whether uid is
    a JSON number, lat, lon, aqi, time, name, and the columns of the reply named in ``keep``.
    """
    body = F.from_json(F.col("body"), STATION_BODY_SCHEMA)
    ok = responses.where((F.col("status") == 200) & F.col("body").isNotNull()).select(
        "poll_id", *keep, body.alias("b")
    )
    ok = ok.where((F.col("b.status") == "ok") & F.col("b.data").isNotNull())
    items = ok.select("poll_id", *keep, F.posexplode("b.data").alias("item_no", "item"))
    # Parse each item once into a struct, then expand it: extracting fields
    # straight from the parse expression would parse the text once per field.
    parsed = items.select(
        "poll_id",
        *keep,
        "item_no",
        "item",
        F.from_json(F.col("item"), STATION_ITEM_SCHEMA).alias("p"),
        F.from_json(F.col("item"), "uid DOUBLE").alias("n"),
    )
    out = parsed.select(
        "poll_id",
        *keep,
        "item_no",
        "item",
        F.col("p.uid").alias("uid"),
        (
            F.col("n.uid").isNotNull()
            & ~F.col("p.uid").isin("NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF", "INF")
        ).alias("uid_is_number"),
        F.col("p.lat").alias("lat"),
        F.col("p.lon").alias("lon"),
        F.col("p.aqi").alias("aqi"),
        F.col("p.station.time").alias("time"),
        F.col("p.station.name").alias("station"),
    )
    return out.where(F.col("aqi").isNotNull() & (F.col("aqi") != "-"))


def encode_messages(items: DataFrame, *keep: str) -> DataFrame:
    """Keyed topic messages of station items: poll_id, key, value and the columns in ``keep``.

    key is the UTF-8 uid text (``None`` when absent). value is a UTF-8 JSON
    object with exactly uid, lat, lon, aqi, time and station, absent fields
    written as null, and uid keeping its JSON type (number or text).
    """
    uid = F.col("uid")
    # to_json of a one-element array quotes and escapes the text: ["..."].
    quoted = F.to_json(F.array(uid))
    uid_json = (
        F.when(uid.isNull(), F.lit("null"))
        .when(F.col("uid_is_number"), uid)
        .otherwise(F.expr("substring(_quoted, 2, length(_quoted) - 2)"))
    )
    rest = F.to_json(
        F.struct("lat", "lon", "aqi", "time", "station"), {"ignoreNullFields": "false"}
    )
    value = F.concat(F.lit('{"uid":'), uid_json, F.lit(","), F.expr("substring(_rest, 2)"))
    key = F.coalesce(uid, F.lit("None"))
    return (
        items.withColumns({"_quoted": quoted, "_rest": rest})
        .select(
            "poll_id",
            F.encode(key, "UTF-8").alias("key"),
            F.encode(value, "UTF-8").alias("value"),
            *keep,
        )
    )


#: ISO-8601 text with a date, a time and an offset.
FULL_TIME = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)\s*$"


def decode_messages(messages: DataFrame, keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Typed station rows of topic messages, one per message, identified by
    ``keys`` (partition and offset by default).

    The value is UTF-8 JSON; a JSON number uid becomes its decimal text,
    absent fields are NULL, and a value that is not a JSON object gives a row
    whose six fields are all NULL. ``time`` is an instant parsed from
    ISO-8601 text with its offset; unparseable text gives NULL. Text is kept
    as decoded: no trimming, case folding or Unicode normalization.
    """
    # Read as the only element of an array, text after the object is an error.
    inside = F.concat(F.lit("["), F.col("value").cast("string"), F.lit("]"))
    found = F.from_json(inside, f"array<struct<{MESSAGE_VALUE_SCHEMA}>>")
    instant = F.transform(found, lambda v: v.withField("time", F.when(v["time"].rlike(FULL_TIME), F.try_to_timestamp(v["time"]))))
    # Filters on the fields stay above the generator, so each message is parsed once.
    parsed = messages.select(*keys, instant.alias("found"))
    return parsed.select(*keys, F.inline_outer(F.when(F.size("found") == 1, F.col("found"))))


def message_text(messages: DataFrame) -> DataFrame:
    """Messages with key and value as UTF-8 text, unchanged otherwise."""
    return messages.select(
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
    )


def fetch_station_boxes(boxes: DataFrame, transport, clock=None) -> DataFrame:
    """Poll the station-map service once for every region box, in parallel.

    ``boxes`` has (region, lat1, lon1, lat2, lon2); each row is one request,
    made from an executor by ``transport(lat1, lon1, lat2, lon2)``, which
    returns (HTTP status, body) — (None, None) on timeout. Any fetch error is
    landed as a row with NULL status, so a failed poll yields no stations
    later but is still recorded. Output rows are the raw replies (region,
    box, polled_at, status, body), to be landed before parsing.
    """
    import time as _time

    import pandas as pd

    now = clock or _time.time

    def call(batches):
        for pdf in batches:
            out = []
            for region, a, b, c, d in pdf[["region", "lat1", "lon1", "lat2", "lon2"]].itertuples(index=False):
                at = pd.Timestamp(int(now() * 1_000_000), unit="us", tz="UTC")
                try:
                    status, body = transport(a, b, c, d)
                except Exception:
                    status, body = None, None
                out.append((region, a, b, c, d, at, status, body))
            yield pd.DataFrame(
                out, columns=["region", "lat1", "lon1", "lat2", "lon2", "polled_at", "status", "body"]
            )

    schema = (
        "region STRING, lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE, "
        "polled_at TIMESTAMP, status INT, body STRING"
    )
    return boxes.select("region", "lat1", "lon1", "lat2", "lon2").mapInPandas(call, schema)
