"""Hourly polls of the station-map service as a streaming source.

A Python Data Source whose offsets are poll numbers: poll ``n`` is due at
``n * interval`` seconds since the epoch. Each micro-batch makes the latest
poll that is due, with one input partition per region box, so the regions are
fetched in parallel on executors; polls missed before it are left out. Replies are
returned raw (status and body; NULL status when the call fails) to be
landed before parsing, e.g. by a file sink that the producer stream reads.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

POLL_SCHEMA = (
    "poll_no BIGINT, region STRING, lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE, "
    "polled_at TIMESTAMP, status INT, body STRING"
)

# Region boxes polled by default: (name, lat1, lon1, lat2, lon2); both share
# latitude 16.0.
DEFAULT_BOXES = (("north", 16.0, 102.0, 23.5, 110.0), ("south", 8.0, 102.0, 16.0, 110.0))


class PollPartition(InputPartition):
    def __init__(self, poll_no: int, box: tuple):
        self.poll_no = poll_no
        self.box = box


def station_map_source(
    transport: Callable[[float, float, float, float], tuple[int | None, str | None]],
    boxes: Sequence[tuple] = DEFAULT_BOXES,
    interval_seconds: int = 3600,
    start_epoch: int | None = None,
    clock: Callable[[], float] = time.time,
    name: str = "station_map",
) -> type[DataSource]:
    """A Data Source class polling ``boxes`` every ``interval_seconds``.

    ``transport(lat1, lon1, lat2, lon2)`` returns (HTTP status, body); an
    exception lands as a NULL status. Polling starts at the poll due at
    ``start_epoch`` (default: the current one). Register the class with
    ``spark.dataSource.register`` and read it with ``readStream.format(name)``.
    """
    box_list = [tuple(b) for b in boxes]

    class StationMapStreamReader(DataSourceStreamReader):
        def __init__(self, first_poll: int):
            self.first_poll = first_poll

        def initialOffset(self) -> dict:
            return {"poll": self.first_poll}

        def latestOffset(self) -> dict:
            # Exclusive end: every poll whose time has come.
            return {"poll": int(clock() // interval_seconds) + 1}

        def partitions(self, start: dict, end: dict):
            # The service only has the current state, so of several due polls
            # (after a stop, say) the latest alone can still be made.
            if int(end["poll"]) <= int(start["poll"]):
                return []
            return [PollPartition(int(end["poll"]) - 1, box) for box in box_list]

        def read(self, partition: PollPartition):
            from datetime import datetime, timezone

            region, a, b, c, d = partition.box
            try:
                status, body = transport(a, b, c, d)
            except Exception:
                status, body = None, None
            polled_at = datetime.fromtimestamp(clock(), tz=timezone.utc)
            yield (partition.poll_no, region, a, b, c, d, polled_at, status, body)

        def commit(self, end: dict) -> None:
            return None

    class StationMapSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return POLL_SCHEMA

        def streamReader(self, schema) -> DataSourceStreamReader:
            first = start_epoch if start_epoch is not None else clock()
            return StationMapStreamReader(int(first // interval_seconds))

    return StationMapSource


def station_poll_stream(spark: SparkSession, source: type[DataSource]) -> DataFrame:
    """Register ``source`` and return its stream of raw poll replies."""
    spark.dataSource.register(source)
    return spark.readStream.format(source.name()).load()


def start_station_feed(
    spark: SparkSession,
    source: type[DataSource],
    root: str,
    trigger: str | None = "10 seconds",
    kafka_options: dict[str, str] | None = None,
):
    """Start the station feed as two checkpointed queries under ``root``.

    The first lands every poll reply raw in ``<root>/replies``; the second
    reads the landed replies as they appear and publishes one keyed message
    per reported station (to Kafka with ``kafka_options``, else to
    ``<root>/messages``). Landing first means a restarted publisher never
    needs the service again. Returns both queries.
    """
    from airlake.schemas import STATION_RESPONSE_SCHEMA
    from airlake.streaming.common import stream_table, with_trigger
    from airlake.streaming.stations import publish_station_replies

    polls = station_poll_stream(spark, source).withColumnRenamed("poll_no", "poll_id")
    writer = (
        polls.writeStream.format("parquet")
        .option("path", f"{root}/replies")
        .option("checkpointLocation", f"{root}/checkpoints/replies")
    )
    landing = with_trigger(writer, trigger).start()
    if trigger is None or trigger == "available-now":
        landing.awaitTermination()
    landed = stream_table(spark, f"{root}/replies", STATION_RESPONSE_SCHEMA)
    publishing = publish_station_replies(
        landed, f"{root}/messages", f"{root}/checkpoints/messages", trigger, kafka_options
    )
    return landing, publishing
