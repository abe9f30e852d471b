"""SQL over the stored star tables.

The stored tables are registered as temporary views and queried with
``spark.sql`` and named parameters, so values are bound, never pasted into
the text. Ready-made reports are in ``airlake.plans.reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.plans.star_load import (
    DIM_DATE_DDL,
    DIM_LOCATION_DDL,
    read_daily_avg,
    read_dim,
    read_fact,
)


#: Typical index of each cell by weekday (Sunday 1) and UTC hour, from :first to :last.
AQI_BY_WEEKDAY_AND_HOUR = """
SELECT lat, lon, dayofweek(date) AS day_of_week, hour, count(*) AS hours, avg(aqi) AS mean_aqi
FROM fact_air_quality
JOIN dim_date USING (date_id)
JOIN dim_location USING (location_id)
WHERE date BETWEEN :first AND :last
GROUP BY lat, lon, dayofweek(date), hour
"""


def register_star(spark: SparkSession, warehouse_root: str) -> None:
    """Register the stored star tables as temporary views."""
    read_fact(spark, warehouse_root).createOrReplaceTempView("fact_air_quality")
    read_daily_avg(spark, warehouse_root).createOrReplaceTempView("daily_avg")
    read_dim(spark, warehouse_root, "dim_date", DIM_DATE_DDL).createOrReplaceTempView("dim_date")
    read_dim(spark, warehouse_root, "dim_location", DIM_LOCATION_DDL).createOrReplaceTempView(
        "dim_location"
    )


def warehouse_query(spark: SparkSession, warehouse_root: str, text: str, **params) -> DataFrame:
    """Run a parameterised statement over the stored star tables."""
    register_star(spark, warehouse_root)
    return spark.sql(text, args=params)


def _star_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "dim_date": read_dim(spark, root, "dim_date", DIM_DATE_DDL),
        "dim_location": read_dim(spark, root, "dim_location", DIM_LOCATION_DDL),
        "fact_air_quality": read_fact(spark, root),
        "daily_avg": read_daily_avg(spark, root),
    }


def export_star(spark: SparkSession, warehouse_root: str, export_root: str) -> None:
    """Replace the Parquet copies of the four star tables under ``export_root``
    (the fact and daily averages keep their ``date_id`` partitions)."""
    for name, table in _star_tables(spark, warehouse_root).items():
        writer = table.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if name in ("fact_air_quality", "daily_avg"):
            writer = writer.partitionBy("date_id")
        writer.parquet(f"{export_root}/{name}")


def read_export(spark: SparkSession, export_root: str) -> DataFrame:
    """All exported rows with their ``table_name``; columns a table lacks are NULL."""
    named = [t.withColumn("table_name", F.lit(name)) for name, t in _star_tables(spark, export_root).items()]
    rows = named[0]
    for table in named[1:]:
        rows = rows.unionByName(table, allowMissingColumns=True)
    return rows.select("table_name", *[c for c in rows.columns if c != "table_name"])
