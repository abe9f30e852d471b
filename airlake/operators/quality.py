"""Data-quality rules over staged readings.

A rule is a named boolean Column that is true on a failing row. A suite runs
all of its rules in one aggregation pass (``count_if`` per rule), so checking
any number of rules costs one scan and one tiny shuffle. Results are
reported; loading goes on whatever they say unless a caller opts into
quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.operators.grid import GridSpec


@dataclass(frozen=True)
class Rule:
    """A check: ``fails`` is true for rows that break it."""

    name: str
    column: str
    fails: Column
    # Value reported for a failing row when listing unexpected values.
    shown: Column


def _present(c: str) -> Column:
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) if c != "aqi_level" else col.isNotNull()


def _plain_text(column: str) -> Column:
    """A value in its shortest decimal form, without an exponent."""
    text = F.col(column).cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,10)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(digits, text)).otherwise(text)


def expect_not_null(column: str, name: str | None = None) -> Rule:
    """Fails where the column is NULL."""
    return Rule(name or f"{column}_not_null", column, F.col(column).isNull(), F.lit("null"))


def expect_between(column: str, lo: float, hi: float, name: str | None = None) -> Rule:
    """Fails where the value is present and outside [lo, hi]; NULL and NaN pass."""
    col = F.col(column)
    fails = F.coalesce(_present(column) & ~col.between(F.lit(lo), F.lit(hi)), F.lit(False))
    return Rule(name or f"{column}_between", column, fails, _plain_text(column))


def expect_in_set(column: str, values, name: str | None = None) -> Rule:
    """Fails where the value is present and not one of ``values``."""
    col = F.col(column)
    fails = F.coalesce(_present(column) & ~col.isin(list(values)), F.lit(False))
    return Rule(name or f"{column}_in_set", column, fails, _plain_text(column))


def extract_rules(grid: GridSpec | None = None) -> list[Rule]:
    """Checks run on a fresh extract: hour present, provider class 1-5,
    latitude exactly on the grid."""
    grid = grid or GridSpec()
    return [
        expect_not_null("dt"),
        expect_between("aqi_level", 1, 5, name="aqi_level_between"),
        expect_in_set("lat", grid.latitudes(), name="lat_in_grid"),
    ]


def load_rules() -> list[Rule]:
    """Checks run per day at load: PM2.5 within 0-1000, hour present,
    provider class in {1,...,5}."""
    return [
        expect_between("pm2_5", 0, 1000, name="pm2_5_between"),
        expect_not_null("dt"),
        expect_in_set("aqi_level", [1, 2, 3, 4, 5], name="aqi_level_in_set"),
    ]


def quarantine_rules(grid: GridSpec | None = None) -> list[Rule]:
    """Every rule a staged row must pass to load in quarantine mode."""
    grid = grid or GridSpec()
    return [
        expect_not_null("dt"),
        expect_in_set("aqi_level", [1, 2, 3, 4, 5], name="aqi_level_in_set"),
        expect_between("pm2_5", 0, 1000, name="pm2_5_between"),
        expect_in_set("lat", grid.latitudes(), name="lat_in_grid"),
    ]


def _unpivot(agg: DataFrame, keys: list[str], rules: list[Rule], with_column: bool) -> DataFrame:
    entries = []
    for r in rules:
        fields = [F.lit(r.name).alias("rule")]
        if with_column:
            fields.append(F.lit(r.column).alias("column_name"))
        fields.append(F.col(f"_f_{r.name}").alias("failed"))
        entries.append(F.struct(*fields))
    suite_fields = [F.lit("suite").alias("rule")]
    if with_column:
        suite_fields.append(F.lit(None).cast("string").alias("column_name"))
    suite_fields.append(F.col("_f_suite").alias("failed"))
    entries.append(F.struct(*suite_fields))
    out = agg.select(*keys, "rows", F.inline(F.array(*entries)))
    success = F.col("failed") == 0
    if with_column:
        out = out.select(*keys, "rule", "column_name", "rows", "failed")
    else:
        out = out.select(*keys, "rule", "rows", "failed")
    return out.withColumn("success", success)


def _fail_counts(rules: list[Rule]) -> list[Column]:
    any_fail = F.lit(False)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for r in rules:
        aggs.append(F.count_if(r.fails).alias(f"_f_{r.name}"))
        any_fail = any_fail | r.fails
    aggs.append(F.count_if(any_fail).alias("_f_suite"))
    return aggs


def run_suite(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule plus a ``suite`` row (failed = rows failing any rule;
    success only if every rule succeeds)."""
    agg = rows.agg(*_fail_counts(rules))
    return _unpivot(agg, [], rules, with_column=True)


def run_suite_by(rows: DataFrame, keys: list[Column | str], rules: list[Rule]) -> DataFrame:
    """``run_suite`` per group (for example per UTC day of the readings)."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    agg = rows.groupBy(*key_cols).agg(*_fail_counts(rules))
    names = [c for c in agg.columns if c != "rows" and not c.startswith("_f_")]
    return _unpivot(agg, names, rules, with_column=False)


def unexpected_values(rows: DataFrame, suites: dict[str, list[Rule]]) -> DataFrame:
    """Distinct failing values per (suite, rule), as text.

    Failing (suite, rule, value) triples are deduplicated by a distributed
    shuffle before they are gathered, so each rule's list holds only
    distinct values; the list is sorted ascending as text.
    """
    entries = []
    for suite, rules in suites.items():
        for r in rules:
            entries.append(
                F.when(
                    r.fails,
                    F.struct(F.lit(suite).alias("suite"), F.lit(r.name).alias("rule"), r.shown.alias("value")),
                )
            )
    failing = rows.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    distinct = failing.select("e.suite", "e.rule", "e.value").distinct()
    return distinct.groupBy("suite", "rule").agg(
        F.array_sort(F.collect_list("value")).alias("unexpected")
    )


def quarantine(rows: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (failing rows with sorted ``reasons``, passing rows)."""
    reasons = F.array_sort(
        F.filter(F.array(*[F.when(r.fails, F.lit(r.name)) for r in rules]), lambda x: x.isNotNull())
    )
    tagged = rows.withColumn("reasons", reasons)
    bad = tagged.where(F.size("reasons") > 0)
    good = tagged.where(F.size("reasons") == 0).drop("reasons")
    return bad, good


def offending_values(rows: DataFrame, column: str, allowed) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``allowed``, with their
    row counts; empty when every value is allowed."""
    col = F.col(column)
    return (
        rows.where(col.isNotNull() & ~col.isin(list(allowed)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
