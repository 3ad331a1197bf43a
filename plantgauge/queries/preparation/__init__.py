"""Individual steps that transform sensor readings and production records into the cleaned production file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantgauge.functions.draws import KeyedRandom
from plantgauge.operators import enrichment
from plantgauge.operators.cleaning import with_downtime_ratio
from plantgauge.operators.ordering import chronological_order, number_rows
from plantgauge.operators.row_oee import with_row_oee
from plantgauge.plans import exports
from plantgauge.schemas import OEE_RATIOS, RECORD_FIELDS
from plantgauge.sources.tables import read_machines, read_sensor_readings, read_records
from plantgauge.sources.workspace import resolve_output_dir
from plantgauge.standards import DEFAULT_SEED

_READING_DRAWS = KeyedRandom("udi", DEFAULT_SEED)


def hash_bucket_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading to one of ten machines so that all readings of a product share a machine."""
    return enrichment.assign_machines(read_sensor_readings(spark, data_dir)).select(
        "udi", "product_id", "machine_id"
    )


def balanced_date_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign readings to dates in the reporting year so that daily row counts differ by at most one."""
    shuffled = enrichment.shuffle(read_sensor_readings(spark, data_dir).select("udi"))
    return enrichment.assign_dates(shuffled).select("udi", "shift_date")


def weighted_split_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each reading to the day or night shift, weighted 55/45."""
    return enrichment.assign_shifts(
        read_sensor_readings(spark, data_dir), _READING_DRAWS
    ).select("udi", "shift")


def downtime_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate downtime for each reading from its tool wear and failure flag."""
    estimated = enrichment.estimate_downtime(
        read_sensor_readings(spark, data_dir), _READING_DRAWS
    )
    return estimated.select("udi", "tool_wear_min", "machine_failure", "downtime_min")


def output_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate units produced from each record's run time, as if the machine had no part counter."""
    estimated = enrichment.estimate_output(
        read_records(spark, data_dir), KeyedRandom("production_id", DEFAULT_SEED)
    )
    return estimated.select("production_id", "run_time_min", "units_produced")


def defect_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the defect count for each reading from its failure flag."""
    estimated = enrichment.estimate_defects(
        read_sensor_readings(spark, data_dir), _READING_DRAWS
    )
    return estimated.select("udi", "machine_failure", "defects")


def first_active_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading with its first flagged failure cause, or null if none is flagged."""
    return enrichment.label_failures(read_sensor_readings(spark, data_dir)).select(
        "udi", "failure_type"
    )


def run_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's run time as the standard shift length minus downtime."""
    enriched = enrichment.with_run_time(read_records(spark, data_dir))
    return enriched.select(
        "production_id", "planned_time_min", "downtime_min", "run_time_min"
    )


def row_downtime_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's downtime as a fraction of its planned time."""
    return with_downtime_ratio(read_records(spark, data_dir)).select(
        "production_id", "downtime_pct"
    )


def row_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability, performance, quality and OEE for each record."""
    return with_row_oee(read_records(spark, data_dir)).select(
        "production_id", *OEE_RATIOS
    )


def production_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the records onto the 18-column schema of the cleaned production file."""
    return enrichment.cleaned_columns(with_row_oee(read_records(spark, data_dir)))


def chronological_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers in export order: by date, machine and ID, with nulls last."""
    records = read_records(spark, data_dir).select("production_id", *RECORD_FIELDS)
    return number_rows(
        records, chronological_order("machine_id", "production_id"), "position"
    )


def export_cleaned_production(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the records with row-level OEE as sorted CSV and read the result back."""
    return exports.export_cleaned_production(
        read_records(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the machines table to CSV and read the result back."""
    return exports.export_machines(
        read_machines(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
