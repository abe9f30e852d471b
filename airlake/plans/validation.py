"""Validation checkpoint: the extract and load suites run together, with
every distinct failing value, appended to a results table per run."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.operators.quality import Rule, extract_rules, load_rules, unexpected_values


def suites() -> dict[str, list[Rule]]:
    return {"extract": extract_rules(), "load": load_rules()}


def checkpoint_results(rows: DataFrame) -> DataFrame:
    """One row per (suite, rule): rows, failed, success and the sorted
    distinct failing values as text (empty when none)."""
    s = suites()
    counts = [F.count(F.lit(1)).alias("rows")]
    for suite, rules in s.items():
        for r in rules:
            counts.append(F.count_if(r.fails).alias(f"{suite}|{r.name}"))
    agg = rows.agg(*counts)
    entries = [
        F.struct(
            F.lit(suite).alias("suite"),
            F.lit(r.name).alias("rule"),
            F.col(f"`{suite}|{r.name}`").alias("failed"),
        )
        for suite, rules in s.items()
        for r in rules
    ]
    table = agg.select("rows", F.inline(F.array(*entries)))
    values = unexpected_values(rows, s)
    joined = table.join(values, ["suite", "rule"], "left")
    return joined.select(
        "suite",
        "rule",
        "rows",
        "failed",
        (F.col("failed") == 0).alias("success"),
        F.coalesce(F.col("unexpected"), F.array().cast("array<string>")).alias("unexpected"),
    )


def run_checkpoint(spark: SparkSession, rows: DataFrame, results_path: str) -> str:
    """Append this run's results to ``results_path``; returns the run id."""
    run_id = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    out = checkpoint_results(rows).withColumns(
        {"run_id": F.lit(run_id), "executed_at": F.current_timestamp()}
    )
    out.write.mode("append").parquet(results_path)
    return run_id
