"""Reliability queries: machine failures, tool life and sensor health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantgauge.operators import reliability
from plantgauge.operators.control_limits import control_limits
from plantgauge.operators.distributions import machine_outliers
from plantgauge.operators.filters import failures
from plantgauge.schemas import RECORD_FIELDS, SENSOR_COLUMNS
from plantgauge.sources.tables import read_machines, read_records


def failure_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that have a failure type."""
    return failures(read_records(spark, data_dir)).select(
        "production_id", *RECORD_FIELDS
    )


def machine_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MTBF, MTTR and the interval between failure dates for each machine in the machines table."""
    return reliability.machine_reliability(
        read_records(spark, data_dir), read_machines(spark, data_dir)
    )


def tool_life_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each tool's life cycle from wear counter resets."""
    return reliability.tool_cycles(read_records(spark, data_dir))


def machine_sensor_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensor values outside their machine's IQR bounds."""
    return machine_outliers(read_records(spark, data_dir), SENSOR_COLUMNS)


def sensor_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sensor control limits per machine, iteratively removing three-sigma outliers until none remain."""
    return control_limits(read_records(spark, data_dir))
