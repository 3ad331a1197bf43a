"""Approximate queries based on sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantgauge.operators import estimates
from plantgauge.sources.outputs import replace_table
from plantgauge.sources.tables import read_machines, read_records
from plantgauge.sources.workspace import resolve_output_dir


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of sensor values and downtime per section."""
    return estimates.estimate_section_quantiles(
        read_records(spark, data_dir), read_machines(spark, data_dir)
    )


def approx_active_machines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct counts of active and failed machines per period."""
    sketches = estimates.daily_machine_sketches(read_records(spark, data_dir))
    return estimates.estimate_machine_counts(
        replace_table(
            sketches, f"{resolve_output_dir(spark, output_dir)}/daily_machine_sketches"
        )
    )


def sampled_oee_estimate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 10 percent sample of the records and use it to estimate OEE per section."""
    records = read_records(spark, data_dir)
    sample = replace_table(
        estimates.sample_records(records),
        f"{resolve_output_dir(spark, output_dir)}/record_sample",
    )
    return estimates.estimate_section_oee(
        records, sample, read_machines(spark, data_dir)
    )
