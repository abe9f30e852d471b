"""The day-partitioned Parquet lake of readings.

Layout: ``<root>/year=Y/month=M/day=D/part-*.parquet`` with unpadded numbers.
Rows keep ``fetched_at`` so that a merge can let the newest fetch of an hour
win. Day folders are the unit of replacement: a merge rewrites only the days
its batch touches and leaves the rest alone.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airlake.functions import utc_date_of_epoch
from airlake.operators.readings import latest_per_hour, normalize_readings, with_day_parts
from airlake.schemas import DAY_PARTS, LAKE_COLUMNS, LAKE_SCHEMA, READING_COLUMNS


#: Folder in the lake that records a staged merge; Spark's scans skip its name.
MERGE_RECORD = "_merge"
MERGE_DDL = "staging string, days array<date>"


def _has_data(spark: SparkSession, root: str) -> bool:
    """Whether ``root`` exists (the reader checks the path when it is
    resolved, before any data is read)."""
    try:
        spark.read.schema("_probe INT").parquet(root)
        return True
    except AnalysisException:
        return False


def folder_date(year: str = "year", month: str = "month", day: str = "day") -> F.Column:
    """DATE named by partition folder values; NULL when they name no date."""
    text = F.concat_ws("-", F.col(year), F.col(month), F.col(day))
    parsed = F.try_to_date(text, "y-M-d")
    same = (
        (F.year(parsed) == F.col(year))
        & (F.month(parsed) == F.col(month))
        & (F.dayofmonth(parsed) == F.col(day))
    )
    return F.when(same, parsed)


def write_days(rows: DataFrame, root: str, replace_days: bool = True, lay_out: bool = True) -> None:
    """Write lake rows (LAKE_COLUMNS + day parts) into day folders.

    With ``replace_days`` the day folders present in ``rows`` are replaced as
    a whole and every other day is left untouched (dynamic partition
    overwrite). With ``lay_out`` rows are rebalanced by day: adaptive
    execution gathers each day into few tasks, splits a busy day over
    several and merges small ones, so a day gets few files; rows are sorted
    by (dt, lat, lon) within files for row-group skipping. Rows read back
    from files written that way already have that layout and are written as
    they are.
    """
    out = rows.select(*LAKE_COLUMNS, *DAY_PARTS)
    if lay_out:
        out = out.hint("rebalance", *DAY_PARTS).sortWithinPartitions("dt", "lat", "lon")
    writer = out.write.partitionBy(*DAY_PARTS)
    if replace_days:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(root)


def _day_folders(spark: SparkSession, root: str) -> DataFrame:
    """Rows of all folders whose names are a date; stray folders are ignored."""
    schema = StructType([StructField(f.name, StringType()) if f.name in DAY_PARTS else f for f in LAKE_SCHEMA])
    df = spark.read.schema(schema).option("basePath", root).parquet(root)
    parts = {part: F.col(part).try_cast("int") for part in DAY_PARTS}
    return df.withColumns(parts).where(folder_date().isNotNull())


def pending_merge(spark: SparkSession, root: str) -> tuple[str, list[date]] | None:
    """Staging path and days of a merge that is staged but not yet switched in."""
    record = f"{root}/{MERGE_RECORD}"
    if not _has_data(spark, record):
        return None
    row = spark.read.schema(MERGE_DDL).parquet(record).first()
    return (row["staging"], row["days"]) if row else None


def finish_merge(spark: SparkSession, root: str) -> None:
    """Switch the days of a staged merge into the lake, if there is one.

    Until the record is cleared, readers take these days from staging, so a
    stop at any point leaves them whole and the switch can be done again.
    """
    if unfinished := pending_merge(spark, root):
        staged = spark.read.schema(LAKE_SCHEMA).parquet(unfinished[0])
        write_days(staged, root, replace_days=True, lay_out=False)
        spark.createDataFrame([], MERGE_DDL).write.mode("overwrite").parquet(f"{root}/{MERGE_RECORD}")


def scan_lake(
    spark: SparkSession,
    root: str,
    first: date | str | None = None,
    last: date | str | None = None,
) -> DataFrame:
    """Lake rows of the days from ``first`` to ``last`` (both included).

    The day filter is on partition columns only, so Spark prunes folders and
    never opens files of other days. Day parts come from the folder names.
    """
    df = _day_folders(spark, root)
    if unfinished := pending_merge(spark, root):
        staging, days = unfinished
        staged = spark.read.schema(LAKE_SCHEMA).parquet(staging)
        df = df.where(~folder_date().isin(days)).unionByName(staged)
    d = folder_date()
    if first is not None:
        df = df.where(d >= F.lit(str(first)).cast("date"))
    if last is not None:
        df = df.where(d <= F.lit(str(last)).cast("date"))
    return df


def scan_lake_or_empty(spark: SparkSession, root: str, **kw) -> DataFrame:
    """``scan_lake``, or an empty frame when the lake has not been written."""
    if not _has_data(spark, root):
        return spark.createDataFrame([], LAKE_SCHEMA)
    return scan_lake(spark, root, **kw)


def partition_catalog(spark: SparkSession, root: str, start: date | str | None = None) -> DataFrame:
    """Day folders holding rows, dated on or after ``start``, newest first.

    Dates come from folder names compared as dates (so 2025-10-1 is later than
    2025-9-30); names that are no date are ignored. ``is_latest`` flags the
    greatest date. Only partition columns are read.
    """
    lake = scan_lake(spark, root, first=start)
    days = lake.select(folder_date().alias("date"), *DAY_PARTS).where("date IS NOT NULL").distinct()
    # One row per calendar day: a whole-set window over it stays small.
    latest = F.max("date").over(Window.partitionBy())
    return days.select(
        "date", "year", "month", "day", (F.col("date") == latest).alias("is_latest")
    ).orderBy(F.col("date").desc())


def scan_parquet_tree(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Every ``*.parquet`` file under ``root`` at any depth, other files
    ignored; partition folders are not turned into columns."""
    cols = columns or READING_COLUMNS
    schema = LAKE_SCHEMA
    fields = [f for f in schema.fields if f.name in cols]
    return (
        spark.read.schema(StructType(fields))
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(root)
        .select(*cols)
    )


def touched_days(staged: DataFrame) -> list[tuple[int, int, int]]:
    """Distinct UTC (year, month, day) of the ``dt`` of staged rows.

    Only ``dt`` is read. The list has one entry per calendar day the batch
    spans, so it is bounded and safe to bring to the driver and turn into a
    partition filter.
    """
    d = utc_date_of_epoch("dt")
    days = staged.where(F.col("dt").isNotNull()).select(
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")
    )
    return sorted(tuple(r) for r in days.distinct().collect())


def count_days(spark: SparkSession, root: str, days: list) -> int:
    """Rows stored in the given day folders (answered from file footers)."""
    return scan_lake(spark, root).where(folder_date().isin([date(*d) for d in days])).count()


def merge_batch(
    spark: SparkSession, staged_batch: DataFrame, root: str, staging: str
) -> tuple[list, int]:
    """Merge a batch of staged readings into the lake; newest fetch wins.

    Only the day folders the batch touches are read and replaced; hours of
    those days that the batch lacks are kept. The merged days are first
    written to ``staging`` (a fresh folder), recorded, and then swapped in, so
    the lake is never read and overwritten by one job, a stopped swap loses
    nothing, and a rerun of the same batch leaves it unchanged. Returns the touched days and the number of rows
    written to them.
    """
    finish_merge(spark, root)
    days = touched_days(staged_batch)
    if not days:
        return [], 0
    batch = with_day_parts(normalize_readings(staged_batch)).select(*LAKE_COLUMNS, *DAY_PARTS)
    if not _has_data(spark, root):
        # Nothing to merge with: day folders are written once each by the
        # job commit, and a rerun after a stop takes the merge path below.
        write_days(latest_per_hour(batch), root, replace_days=True)
        return days, count_days(spark, root, days)
    wanted = folder_date().isin([date(*d) for d in days])
    existing = scan_lake(spark, root).where(wanted).select(*LAKE_COLUMNS, *DAY_PARTS)
    # Repeats within the batch and hours that the lake holds are settled in one pass.
    merged = latest_per_hour(existing.unionByName(batch))
    write_days(merged, staging, replace_days=False)
    # A Parquet row count is answered from file footers, without reading data.
    written = spark.read.schema(LAKE_SCHEMA).parquet(staging).count()
    record = spark.createDataFrame([(staging, [date(*d) for d in days])], MERGE_DDL)
    record.coalesce(1).write.mode("overwrite").parquet(f"{root}/{MERGE_RECORD}")
    finish_merge(spark, root)
    return days, int(written)
