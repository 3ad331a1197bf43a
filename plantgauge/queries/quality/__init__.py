"""Data quality queries for import errors and post-load validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantgauge.functions.dates import REPORTING_YEAR, DateRange
from plantgauge.operators import cleaning, validation
from plantgauge.plans.cleansing import cleanse_records
from plantgauge.plans.dashboard_refresh import quarantine_lines
from plantgauge.schemas import INPUT_TABLES, RECORD_FIELDS
from plantgauge.sources.tables import read_machines, read_records, read_table
from plantgauge.sources.workspace import resolve_output_dir


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV lines into typed columns, with nulls where a cast fails."""
    parsed = cleaning.parse_lines(read_table(spark, data_dir, "production_csv_lines"))
    return parsed.select("line_id", *RECORD_FIELDS, "bad_fields")


def remove_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw CSV lines that have no cast errors, with their source location and original text."""
    lines = read_table(spark, data_dir, "production_csv_lines")
    return cleaning.remove_error_rows(cleaning.parse_lines(lines)).select(
        *lines.columns
    )


def import_error_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw CSV lines rejected on import and return each line's source location and rejection reason."""
    lines = read_table(spark, data_dir, "production_csv_lines")
    return quarantine_lines(lines, resolve_output_dir(spark, output_dir)).drop(
        "line_text"
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each input table."""
    return validation.row_counts(
        {name: read_table(spark, data_dir, name) for name in INPUT_TABLES}
    )


def fact_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with a missing machine ID and records with negative downtime."""
    return validation.count_violations(
        read_records(spark, data_dir), validation.fact_load_checks()
    )


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of all declared key and not-null constraints."""
    return validation.constraint_report(
        {
            name: read_table(spark, data_dir, name)
            for name in validation.DECLARED_CONSTRAINTS
        }
    )


def foreign_key_orphans(
    spark: SparkSession, data_dir: str, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """Return records excluded from reports because their machine or date has no matching dimension row."""
    return validation.foreign_key_orphans(
        read_records(spark, data_dir), read_machines(spark, data_dir), calendar
    )


def double_booked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records that were re-entered under a new ID and therefore inflate totals."""
    return validation.find_duplicate_records(read_records(spark, data_dir))


def cleanse_production_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: DateRange = REPORTING_YEAR,
) -> DataFrame:
    """Normalise spellings, write valid records, quarantine invalid ones, and return each record's status."""
    records = read_records(spark, data_dir)
    machines = read_machines(spark, data_dir)
    return cleanse_records(
        records, machines, resolve_output_dir(spark, output_dir), calendar
    )
