"""From landed poll replies to the live map, over the station topic.

Each message carries in its headers which entry of which reply it comes from. A stopped
micro-batch publishes its messages again when it restarts; readers know the copies by these
headers and count each entry once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from airlake.schemas import MESSAGE_SCHEMA, STATION_COLUMNS
from airlake.sources.stations import encode_messages, station_items
from airlake.sources.topic import publish
from airlake.streaming.common import stream_table, with_trigger
from airlake.streaming.stations import ingest_station_messages

HEADER = StructType([StructField("key", StringType()), StructField("value", BinaryType())])
TOPIC_SCHEMA = StructType([*MESSAGE_SCHEMA.fields, StructField("headers", ArrayType(HEADER))])
ENTRY = ("poll_id", "item_no")


def _header(name: str) -> Column:
    value = F.get(F.filter("headers", lambda h: h["key"] == name), F.lit(0))["value"]
    return value.cast("string").cast("long").alias(name)


def publish_replies(responses: DataFrame, topic: str, checkpoint: str, connect=None, trigger: str | None = "available-now") -> StreamingQuery:
    """Publish the stations of all replies to the topic as they land.

    ``connect`` is that of ``publish``: a refused message is logged and left out.
    """

    def send(batch: DataFrame, batch_id: int) -> None:
        items = station_items(batch, "polled_at").withColumnRenamed("polled_at", "timestamp")
        headers = F.array(*(F.struct(F.lit(c).alias("key"), F.encode(F.col(c).cast("string"), "UTF-8").alias("value")) for c in ENTRY))
        publish(encode_messages(items.withColumn("headers", headers), "timestamp", "headers"), topic, connect)

    writer = responses.writeStream.foreachBatch(send).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def ingest_replies(spark: SparkSession, topic: str, table: str, checkpoint: str, trigger: str | None = "available-now") -> StreamingQuery:
    """Append what arrives on the topic to the station table, with the entry it comes from."""
    messages = stream_table(spark, topic, TOPIC_SCHEMA)
    return ingest_station_messages(messages.select("value", "timestamp", *map(_header, ENTRY)), table, checkpoint, trigger, ("timestamp", *ENTRY))


def live_map(table: DataFrame) -> DataFrame:
    """The newest observation of every station, with its ``messages`` and distinct ``observations``.

    Of observations with the latest time, the one polled last counts, then that of the
    larger ``poll_id``. Rows without uid or time count nowhere. A busy station's rows are
    first brought together by observation.
    """
    rows = table.where("uid is not null and time is not null").dropDuplicates(list(ENTRY))
    distinct = rows.groupBy(*STATION_COLUMNS).agg(F.count("*").alias("messages"), F.max(F.struct("timestamp", "poll_id")).alias("polled"))
    return (
        distinct.groupBy("uid")
        .agg(
            F.max_by(F.struct("time", "lat", "lon", "aqi", "station"), F.struct("time", "polled")).alias("newest"),
            F.sum("messages").alias("messages"), F.count("*").alias("observations"),
        )
        .select("uid", "newest.*", "messages", "observations")
    )
