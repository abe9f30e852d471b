"""Fetching a plan of history requests in passes, with a stored queue of refused ones.

Every pass sends each queued request once and lands all replies together. What is still
queued follows from the plan and the landed replies alone, so a stopped run goes on where
it was, and a request that got its final reply is never sent again.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.sources.history import Transport, fetch_history

REQUEST = ["lat", "lon", "start_dt", "end_dt"]
REPLY = (
    "lat DOUBLE, lon DOUBLE, start_dt BIGINT, end_dt BIGINT, attempt INT, requested_at TIMESTAMP, "
    "status INT, retry_after INT, body STRING, pass INT"
)
RATE_LIMITED = 429


def landed_replies(spark: SparkSession, root: str) -> DataFrame:
    """All replies that the passes have landed, raw."""
    try:
        return spark.read.schema(REPLY).parquet(f"{root}/replies")
    except AnalysisException:
        return spark.createDataFrame([], REPLY)


def request_states(spark: SparkSession, plan: DataFrame, root: str) -> DataFrame:
    """Every request of ``plan`` with its ``sends``, last ``status`` and ``outcome``:
    ``fetched`` (200), ``open`` (not sent yet, or rate-limited) or ``skipped``."""
    last = landed_replies(spark, root).groupBy(*REQUEST).agg(
        F.count("*").cast("int").alias("sends"),
        F.max_by(F.struct("status", "requested_at", "retry_after"), "pass").alias("last"),
    )
    status = F.col("last.status")
    waits = F.col("sends").isNull() | F.coalesce(status == RATE_LIMITED, F.lit(False))
    outcome = F.when(status == 200, "fetched").when(waits, "open").otherwise("skipped")
    return plan.select(*REQUEST).join(last, REQUEST, "left").select(
        *REQUEST, F.coalesce("sends", F.lit(0)).alias("sends"), status.alias("status"), outcome.alias("outcome"),
        F.unix_timestamp("last.requested_at").alias("sent_at"), F.col("last.retry_after").alias("retry_after"),
    )


def run_pass(
    spark: SparkSession,
    plan: DataFrame,
    transport: Transport,
    root: str,
    default_wait: int = 60,
    sleep: Callable[[float], None] = time.sleep,
    clock: Callable[[], float] = time.time,
    **limits,
) -> int:
    """Send every open request once and land the replies; returns how many were sent.

    The pass starts when all refusals have been waited for, ``default_wait`` seconds
    where they name no time. ``limits`` are those of ``fetch_history``.
    """
    queue = request_states(spark, plan, root).where("outcome = 'open'")
    due = F.max(F.col("sent_at") + F.coalesce("retry_after", F.lit(default_wait)))
    count, ready = queue.agg(F.count("*"), due).first()
    if not count:
        return 0
    if ready is not None and ready > clock():
        sleep(ready - clock())
    number = (landed_replies(spark, root).agg(F.max("pass")).first()[0] or 0) + 1
    # A single attempt: refused requests stay in the queue, so nobody waits inside a task.
    replies = fetch_history(queue, transport, max_attempts=1, sleep=_no_wait, **limits)
    replies.write.mode("overwrite").parquet(f"{root}/replies/pass={number}")
    return count


def _no_wait(seconds: float) -> None:
    """Refused requests are not waited for within a pass."""
