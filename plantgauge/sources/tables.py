"""Readers for the input tables, each stored as a ``<name>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantgauge.schemas import INPUT_TABLES

# Prevents a backlog from being processed as one oversized micro-batch.
FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream."""
    # The file source requires a directory or a glob. Braces make the path a glob, which also matches a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(INPUT_TABLES[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the booked production records."""
    return read_table(spark, data_dir, "production_records")


def read_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the machines table."""
    return read_table(spark, data_dir, "machines")


def read_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sensor readings."""
    return read_table(spark, data_dir, "sensor_readings")


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all incident form submissions, including edits and duplicates."""
    return read_table(spark, data_dir, "incidents")
