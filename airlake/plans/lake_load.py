"""Loading staged readings into the day-partitioned lake.

One load: validate each UTC day of the batch (reported, not blocking unless
quarantine is asked for), merge the batch into the lake so the newest fetch
of every hour wins, then append one lineage row. Rerunning a load, or loading
the same rows in any split into batches in fetched_at order, gives the same
lake.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.functions import utc_date_of_epoch
from airlake.operators.grid import GridSpec
from airlake.operators.quality import load_rules, quarantine, quarantine_rules, run_suite_by
from airlake.sources.lake import merge_batch

LINEAGE_SCHEMA = T.StructType(
    [
        T.StructField("feature_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("transformation_description", T.StringType()),
        T.StructField("transformation_code_uri", T.StringType()),
        T.StructField("executed_at", T.TimestampType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_written", T.LongType()),
    ]
)

HISTORY_SERVICE = "air pollution history API (hourly readings per 0.25 degree cell)"
LOAD_DESCRIPTION = (
    "NaN to NULL; coordinates and concentrations rounded half-even to 2 places; "
    "rows without dt dropped; newest fetched_at kept per (dt, lat, lon); "
    "written to year=/month=/day= Parquet folders, touched days merged"
)


class ValidationFailed(RuntimeError):
    """Raised by a load in ``raise`` mode when a day fails a rule."""


@dataclass
class LoadResult:
    days: list
    rows_read: int
    rows_written: int
    quarantined: int


def daily_validation(staged: DataFrame) -> DataFrame:
    """The load's rule suite per UTC day of the staged rows that have a day
    (dt present), repeats counted: one row per (date, rule) plus ``suite``."""
    rows = staged.where(F.col("dt").isNotNull())
    return run_suite_by(rows, [utc_date_of_epoch("dt").alias("date")], load_rules())


def load_into_lake(
    spark: SparkSession,
    staged: DataFrame,
    lake_root: str,
    state_root: str,
    quarantine_bad: bool = False,
    grid: GridSpec | None = None,
    code_uri: str = "airlake/plans/lake_load.py",
    on_failure: str = "report",
) -> LoadResult:
    """Validate, merge and record one batch of staged readings.

    ``state_root`` holds this load's side tables: ``validation`` (appended
    per load), ``quarantine`` (when quarantining), ``lineage`` and a fresh
    ``staging`` folder for the merge.

    ``on_failure`` says what failed rules do: ``report`` (default) only
    stores the results and loads everything; ``raise`` stops before the lake
    is touched; ``quarantine`` (or ``quarantine_bad=True``) sets failing rows
    aside in their own table and loads the rest.
    """
    if on_failure not in ("report", "raise", "quarantine"):
        raise ValueError("on_failure must be report, raise or quarantine")
    quarantine_bad = quarantine_bad or on_failure == "quarantine"
    return _load(spark, staged, lake_root, state_root, quarantine_bad, grid, code_uri, on_failure)


def _load(
    spark: SparkSession,
    staged: DataFrame,
    lake_root: str,
    state_root: str,
    quarantine_bad: bool,
    grid: GridSpec | None,
    code_uri: str,
    on_failure: str,
) -> LoadResult:
    run_id = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    # One pass over the batch: the suite per UTC day, plus a group for rows
    # without dt, whose counts give the rows read. The result has four rows
    # per calendar day, so it is collected rather than cached.
    suite = run_suite_by(staged, [utc_date_of_epoch("dt").alias("date")], load_rules())
    per_day = suite.collect()
    dated = [r for r in per_day if r["date"] is not None]
    if dated:
        spark.createDataFrame(dated, suite.schema).withColumn("load_id", F.lit(run_id)).write.mode(
            "append"
        ).parquet(f"{state_root}/validation")
    totals = {
        "rows": sum(r["rows"] for r in per_day if r["rule"] == "suite"),
        "bad_days": sum(1 for r in dated if r["rule"] == "suite" and not r["success"]),
    }
    rows_read = int(totals["rows"])
    if on_failure == "raise" and totals["bad_days"]:
        raise ValidationFailed(f"{totals['bad_days']} day(s) failed validation; lake unchanged")

    bad_count = 0
    batch = staged
    if quarantine_bad:
        bad, good = quarantine(staged, quarantine_rules(grid))
        bad_count = bad.count()
        bad.withColumn("load_id", F.lit(run_id)).write.mode("append").parquet(f"{state_root}/quarantine")
        batch = good

    days, written = merge_batch(spark, batch, lake_root, f"{state_root}/staging/{run_id}")
    lineage = spark.createDataFrame(
        [
            (
                "aqi",
                "v1",
                HISTORY_SERVICE,
                lake_root,
                "lake_load",
                LOAD_DESCRIPTION,
                code_uri,
                datetime.now(timezone.utc),
                rows_read,
                written,
            )
        ],
        LINEAGE_SCHEMA,
    )
    # Appended only once the lake write above has committed.
    lineage.write.mode("append").parquet(f"{state_root}/lineage")
    return LoadResult(days, rows_read, written, bad_count)
