"""Data profiling queries for sensor readings and production records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantgauge.operators import distributions, profiling
from plantgauge.operators.row_oee import with_row_oee
from plantgauge.plans import publishing
from plantgauge.schemas import OEE_RATIOS, SENSOR_COLUMNS
from plantgauge.sources.tables import read_sensor_readings, read_records, read_table
from plantgauge.sources.workspace import resolve_output_dir

_OUTCOME_COLUMNS = ("run_time_min", "downtime_min", "units_produced", "defects")


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema, row count and column count of the production records."""
    shape = profiling.shape(read_records(spark, data_dir))
    return shape.select("column_name", "column_no", "data_type", "n_rows", "n_columns")


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and non-missing values in each column of the production records."""
    return profiling.shape(read_records(spark, data_dir)).select(
        "column_name", "n_missing", "n_values"
    )


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, standard deviation, min, max and exact quartiles of run time, downtime, units and defects."""
    return profiling.describe(read_records(spark, data_dir), _OUTCOME_COLUMNS)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate sensor readings, excluding first occurrences."""
    return profiling.duplicate_count(read_sensor_readings(spark, data_dir))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per product type and records per shift to reveal inconsistent spellings."""
    product_type_counts = profiling.value_counts(
        read_sensor_readings(spark, data_dir), "product_type"
    )
    return product_type_counts.unionByName(
        profiling.value_counts(read_records(spark, data_dir), "shift")
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count planned stops per reason, in descending order of frequency."""
    return profiling.value_counts(
        read_table(spark, data_dir, "planned_stops"), "stop_reason"
    )


def failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the machine failure rate of the readings, overall and per product type."""
    return profiling.failure_rate(read_sensor_readings(spark, data_dir))


def failure_flag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings flagged with each of the five failure causes."""
    return profiling.failure_flag_totals(read_sensor_readings(spark, data_dir))


def failure_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistencies between the readings' cause flags and their overall failure flag."""
    return profiling.check_failure_label_consistency(
        read_sensor_readings(spark, data_dir)
    )


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machine count and date coverage of the production records."""
    return profiling.coverage(read_records(spark, data_dir))


def sensor_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram and the mean for each sensor."""
    return distributions.histograms(
        read_sensor_readings(spark, data_dir), SENSOR_COLUMNS
    )


def oee_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 40-bin histograms and means for row-level OEE and its components."""
    return distributions.histograms(
        with_row_oee(read_records(spark, data_dir)), OEE_RATIOS
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 40-bin histograms and means for run time, downtime, units and defects."""
    return distributions.histograms(read_records(spark, data_dir), _OUTCOME_COLUMNS)


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the five sensors and the failure flag."""
    return distributions.correlations(
        read_sensor_readings(spark, data_dir), (*SENSOR_COLUMNS, "machine_failure")
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among run time, downtime, units, defects and tool wear."""
    return distributions.correlations(
        read_records(spark, data_dir), (*_OUTCOME_COLUMNS, "tool_wear_min")
    )


def sensor_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR bounds and outlier counts for each sensor."""
    return distributions.iqr_outlier_counts(
        read_sensor_readings(spark, data_dir), SENSOR_COLUMNS
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR bounds and outlier counts for run time, downtime, units and defects."""
    return distributions.iqr_outlier_counts(
        read_records(spark, data_dir), _OUTCOME_COLUMNS
    )


def publish_chart_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the data for the eight exploratory charts to CSV and return the manifest."""
    readings = read_sensor_readings(spark, data_dir)
    cleaned = with_row_oee(read_records(spark, data_dir))
    return publishing.publish_chart_data(
        readings, cleaned, resolve_output_dir(spark, output_dir)
    )
