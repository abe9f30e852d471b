"""Raw tables, kept in one folder as one Parquet file each, and intermediate tables of long jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlake.session import work_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps start from these files, so a lost executor costs them no
    recomputation, and joins see the table's real size.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
