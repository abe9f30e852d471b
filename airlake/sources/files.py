"""Staging files and exports of readings: JSON arrays, JSON Lines, CSV, and
per-batch files whose columns differ."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airlake.functions import nan_to_null
from airlake.schemas import READING_SCHEMA, STAGED_SCHEMA

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_staging_json(spark: SparkSession, path: str, schema: StructType = READING_SCHEMA) -> DataFrame:
    """Read staging files that each hold one JSON array of flat readings.

    ``multiLine`` makes Spark parse each file as a whole document, so the
    first element is not lost; a value of the wrong type gives NULL for that
    field only. A file is one task, so keep staging files bounded in size and
    prefer JSON Lines (``read_staging_lines``), which splits.
    """
    return spark.read.schema(schema).option("multiLine", "true").option("mode", "PERMISSIVE").json(path)


def write_staging_json(rows: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write staging files that each hold one JSON array, one element a line; NULL and NaN as null.

    A reader takes a file as a whole, so an array ends after ``rows_per_file`` elements and
    the next file begins a new one. Elements are written as they come, never gathered.
    """
    fields = [nan_to_null(f.name).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name) for f in rows.schema]

    def to_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            place = (np.arange(batch.num_rows) + done) % rows_per_file
            opening = pc.if_else(pa.array(place == 0), "[", ",")
            closing = pc.if_else(pa.array(place == rows_per_file - 1), "]", "")
            yield pa.record_batch([pc.binary_join_element_wise(opening, batch.column(0), closing, "")], ["value"])
            done += batch.num_rows
        if done % rows_per_file:
            yield pa.record_batch([pa.array(["]"])], ["value"])

    elements = rows.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))
    elements.mapInArrow(to_arrays, "value STRING").write.option("maxRecordsPerFile", rows_per_file).text(path)


def write_staging_lines(rows: DataFrame, path: str) -> None:
    """Overwrite the staging folder with JSON Lines (splittable)."""
    rows.write.mode("overwrite").json(path)


def read_staging_lines(spark: SparkSession, path: str, schema: StructType = STAGED_SCHEMA) -> DataFrame:
    """Read JSON Lines staging with the fixed reading schema."""
    return spark.read.schema(schema).json(path)


def read_readings_csv(spark: SparkSession, path: str, schema: StructType = STAGED_SCHEMA) -> DataFrame:
    """Read headered CSV exports of readings with the declared types; empty
    fields are NULL and ``fetched_at`` is ISO-8601 text."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("timestampFormat", ISO_TIMESTAMP)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_readings_csv(rows: DataFrame, path: str) -> None:
    """Write readings as headered CSV: NULL and NaN as empty fields,
    timestamps as ISO-8601 with offset."""
    cleaned = rows.select(
        *[
            F.nanvl(F.col(f.name), F.lit(None).cast("double")).alias(f.name)
            if f.dataType.typeName() == "double"
            else F.col(f.name)
            for f in rows.schema.fields
        ]
    )
    (
        cleaned.write.mode("overwrite")
        .option("header", "true")
        .option("timestampFormat", ISO_TIMESTAMP)
        .csv(path)
    )


def union_batches(spark: SparkSession, paths: list[str], schema: StructType = STAGED_SCHEMA) -> DataFrame:
    """Rows of every batch file, columns matched by name.

    The Parquet reader matches columns by name against the declared schema
    and gives NULL for a column a file lacks, so all batches are read in one
    distributed scan whatever their column order or column set.
    """
    return spark.read.schema(schema).parquet(*paths)


def union_frames(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name of frames already in hand; columns missing
    from a frame are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
