"""History extraction: request windows per cell, and landed replies turned
into staged readings with per-cell cursors.

Cursors are one row per cell (lat, lon, cursor, updated_at); the current
cursor of a cell is its row with the latest ``updated_at``. A cell's cursor
only moves after its rows are written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.functions.timefns import latest_cutoff_epoch
from airlake.operators.grid import GridSpec, coordinate_grid
from airlake.operators.quality import extract_rules, run_suite
from airlake.sources.history import flatten_history

# First window start for a cell without a usable cursor: 2023-01-01 00:00 UTC.
DEFAULT_START = 1672531200
# Groups of cells whose requests are numbered side by side.
PLAN_GROUPS = 1024


def current_cursors(cursors: DataFrame) -> DataFrame:
    """The latest cursor row per cell, parsed to epoch seconds.

    Surrounding white space (spaces, tabs, newlines) is removed; text that is
    not a whole number gives NULL.
    """
    latest = cursors.groupBy("lat", "lon").agg(
        F.max_by("cursor", "updated_at").alias("cursor")
    )
    text = F.regexp_replace(F.col("cursor"), r"^\s+|\s+$", "")
    parsed = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("long"))
    return latest.select("lat", "lon", parsed.alias("start_dt"))


def extraction_windows(
    spark: SparkSession,
    cursors: DataFrame,
    now: datetime | str | int,
    grid: GridSpec | None = None,
) -> DataFrame:
    """Next request window of every grid cell: start from its cursor (or
    the default start), end at the latest 23:00 UTC not after ``now``.
    Cursor rows of cells outside the grid are ignored."""
    end = latest_cutoff_epoch(now)
    cells = coordinate_grid(spark, grid)
    joined = cells.join(current_cursors(cursors), ["lat", "lon"], "left")
    return joined.select(
        "lat",
        "lon",
        F.coalesce(F.col("start_dt"), F.lit(DEFAULT_START)).cast("long").alias("start_dt"),
        F.lit(end).cast("long").alias("end_dt"),
    )


def fetch_plan(windows: DataFrame, max_hours: int = 720, budget: int = 100) -> DataFrame:
    """Cut ``windows`` (lat, lon, start_dt, end_dt, both ends included) into
    requests of at most ``max_hours`` hours and share them out to tasks of at
    most ``budget`` requests.

    Requests are numbered in groups of cells: each group starts where the ones
    before it end, so no task sorts them all and only the last may be part full.
    A window that starts after its end needs no request.
    """
    size = max_hours * 3600
    pieces = windows.where("start_dt <= end_dt").select(
        "lat", "lon", "end_dt",
        F.explode(F.expr(f"transform(sequence(0L, (end_dt - start_dt) div {size}), k -> start_dt + k * {size})")).alias("start_dt"),
    )
    requests = pieces.select(
        "lat", "lon", "start_dt", F.least(F.col("start_dt") + (size - 1), "end_dt").alias("end_dt"),
        F.pmod(F.xxhash64("lat", "lon"), F.lit(PLAN_GROUPS)).alias("part"),
    )
    before = requests.groupBy("part").count().selectExpr("part", "sum(count) over (order by part) - count as before")
    nth = F.row_number().over(Window.partitionBy("part").orderBy("lat", "lon", "start_dt")) - 1
    return requests.withColumn("nth", nth).join(before, "part").select(
        "lat", "lon", "start_dt", "end_dt", F.floor((F.col("before") + F.col("nth")) / budget).cast("int").alias("task")
    )


def stage_history(spark: SparkSession, responses: DataFrame, state_root: str) -> DataFrame:
    """Write the readings of landed replies under ``state_root`` and return them.

    ``staging`` gets the staged rows as JSON Lines (overwriting the previous
    staging) and ``staged_rows`` the same rows as Parquet; ``validation``
    gets the extract suite's result (reported, not blocking).
    """
    rows = flatten_history(responses)
    rows.write.mode("overwrite").parquet(f"{state_root}/staged_rows")
    written = spark.read.parquet(f"{state_root}/staged_rows")
    written.drop("request_id").write.mode("overwrite").json(f"{state_root}/staging")
    run_suite(written, extract_rules()).write.mode("append").parquet(f"{state_root}/validation")
    return written


def advance_cursors(responses: DataFrame, written: DataFrame, state_root: str) -> None:
    """Append to ``cursors``, per cell, the largest ``end_dt`` of its successful
    replies. Call it only after their rows are stored."""
    done = (
        responses.where(F.col("status") == 200)
        .join(written.select("request_id").distinct(), "request_id", "left_semi")
        .groupBy("lat", "lon")
        .agg(F.max("end_dt").alias("end_dt"))
    )
    done.select(
        "lat",
        "lon",
        F.col("end_dt").cast("string").alias("cursor"),
        F.current_timestamp().alias("updated_at"),
    ).write.mode("append").parquet(f"{state_root}/cursors")


def extract_history(spark: SparkSession, responses: DataFrame, state_root: str) -> None:
    """Land one extraction under ``state_root``: staged rows, then cursors."""
    advance_cursors(responses, stage_history(spark, responses, state_root), state_root)


def run_extraction(
    spark: SparkSession,
    cursors: DataFrame,
    transport,
    state_root: str,
    now: datetime | str | int,
    grid: GridSpec | None = None,
    parallelism: int | None = None,
    requests_per_second: float | None = None,
    max_attempts: int = 5,
) -> DataFrame:
    """One scheduled extraction, end to end.

    Windows come from the current cursors and ``now``; cells whose window is
    empty (start after end) are skipped. Every request is sent from the
    executors (``parallelism`` concurrent callers sharing
    ``requests_per_second``), every attempt is landed raw under
    ``<state_root>/replies`` with a request id, and the landed replies are
    then flattened into staging with the extract suite and cursors, as in
    ``extract_history``. Returns the landed replies of this run.
    """
    from airlake.sources.history import fetch_history

    windows = extraction_windows(spark, cursors, now, grid).where(F.col("start_dt") <= F.col("end_dt"))
    replies = fetch_history(
        windows,
        transport,
        max_attempts=max_attempts,
        parallelism=parallelism,
        requests_per_second=requests_per_second,
    )
    landed_path = f"{state_root}/replies"
    run = datetime.now().strftime("%Y%m%d%H%M%S%f")
    keyed = replies.withColumn(
        "request_id",
        F.xxhash64(F.lit(run), "lat", "lon", "start_dt", "end_dt", "attempt"),
    )
    keyed.write.mode("append").parquet(f"{landed_path}/run={run}")
    landed = spark.read.parquet(f"{landed_path}/run={run}")
    extract_history(spark, landed, state_root)
    return landed
