"""Publishing to a keyed topic whose messages are kept as files.

Messages are sent one by one from the executors, so a refused one is logged and skipped
and all others arrive. Accepted messages get the next offsets of their topic partition.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airlake.schemas import MESSAGE_SCHEMA
from airlake.session import work_dir

Send = Callable[[bytes, bytes], None]


def _deliver(connect: Callable[[], Send]):
    def deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send, log = connect(), logging.getLogger(__name__)
        for batch in batches:
            errors = []
            for key, value in zip(batch.column("key").to_pylist(), batch.column("value").to_pylist(), strict=True):
                try:
                    send(key, value)
                    errors.append(None)
                except Exception as problem:
                    log.warning("message with key %r was not sent: %s", key, problem)
                    errors.append(str(problem) or type(problem).__name__)
            yield batch.append_column("error", pa.array(errors, pa.string()))

    return deliver


def send_messages(messages: DataFrame, connect: Callable[[], Send]) -> DataFrame:
    """Send every message (``key``, ``value``) and add its ``error``, null if it was accepted.

    ``connect`` is called once in each task, for example to open a producer; what it
    returns takes a key and a value and raises if the message is refused. A task that
    Spark runs again sends its messages again.
    """
    return messages.mapInArrow(_deliver(connect), StructType([*messages.schema.fields, StructField("error", StringType())]))


def read_topic(spark: SparkSession, root: str) -> DataFrame:
    """All messages of a topic, with the columns of a Kafka source."""
    try:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], MESSAGE_SCHEMA)


def publish(
    messages: DataFrame, root: str, connect: Callable[[], Send] | None = None, partitions: int = 4, topic: str = "aq_stations"
) -> DataFrame:
    """Publish ``messages`` to the topic under ``root`` and report what became of each.

    Returns the messages with ``sent``, ``partition`` and ``offset`` (null if not sent).
    Equal keys share a partition. Columns ``timestamp`` and ``headers``, if there are any, are
    the broker time and the headers of a message. Offsets go on from the topic's last ones without gaps. They are given
    in parallel: rows are sorted by partition over all tasks, and each run of rows
    starts where the runs before it end, so a busy key or partition is no single task's work.
    """
    spark = messages.sparkSession
    tried = send_messages(messages, connect) if connect else messages.withColumn("error", F.lit(None).cast("string"))
    # Sending again may end differently, so its outcome is stored before it is used.
    path = work_dir(spark, "sends")
    target = F.when(F.col("error").isNull(), F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    tried.select("*", target.alias("partition"), F.monotonically_increasing_id().alias("row")).write.parquet(f"{path}/tried")
    tried = spark.read.parquet(f"{path}/tried")
    (
        tried.where("error is null")
        .repartitionByRange("partition", "row")
        .sortWithinPartitions("partition", "row")
        .withColumn("place", F.monotonically_increasing_id())
        .write.parquet(f"{path}/accepted")
    )
    accepted = spark.read.parquet(f"{path}/accepted")
    run = F.shiftright("place", 33).alias("run")
    runs = accepted.groupBy("partition", run).agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = Window.partitionBy("partition").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    ends = read_topic(spark, root).groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    starts = runs.join(ends, "partition", "left").select(
        "partition", "run", (F.coalesce("end", F.lit(0)) + F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")
    )
    # One row for each task and topic partition.
    numbered = accepted.select("*", run).join(F.broadcast(starts), ["partition", "run"]).withColumn("offset", F.col("place") + F.col("shift"))
    numbered.drop("run", "place", "shift").write.parquet(f"{path}/numbered")
    numbered = spark.read.parquet(f"{path}/numbered")
    time = F.col("timestamp") if "timestamp" in messages.columns else F.current_timestamp()
    numbered.select(
        "key", "value", F.lit(topic).alias("topic"), "partition", "offset", time.alias("timestamp"), F.lit(0).alias("timestampType"),
        *(c for c in messages.columns if c == "headers"),
    ).write.mode("append").parquet(root)
    refused = tried.where("error is not null").withColumn("offset", F.lit(None).cast("long"))
    return numbered.unionByName(refused).select(*messages.columns, F.col("error").isNull().alias("sent"), "partition", "offset")
