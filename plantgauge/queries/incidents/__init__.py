"""Queries over the shift incident log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantgauge.operators import incidents
from plantgauge.plans import exports
from plantgauge.sources.tables import read_machines, read_records, read_submissions
from plantgauge.sources.workspace import resolve_output_dir


def export_incident_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all submissions to CSV in date order, preserving free text, and read the result back."""
    return exports.export_incident_log(
        read_submissions(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def incident_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per severity, with the total and the number of distinct incident types."""
    return incidents.summarise_incidents(read_submissions(spark, data_dir))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incident a consecutive surrogate key and label, ordered by shift date."""
    return incidents.number_incidents(read_submissions(spark, data_dir))


def incident_type_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank incident types by minutes lost within each plant section."""
    return incidents.type_pareto(
        read_submissions(spark, data_dir), read_machines(spark, data_dir)
    )


def incident_downtime_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile incidents with production records per shift to find unreported failures and unexplained downtime."""
    return incidents.reconcile_downtime(
        read_records(spark, data_dir), read_submissions(spark, data_dir)
    )


def failures_after_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failure to its machine's latest prior incident, a possible early warning or failed repair."""
    return incidents.failures_after_incidents(
        read_records(spark, data_dir), read_submissions(spark, data_dir)
    )


def oee_around_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the affected machine's OEE for the week before and the week after each incident."""
    return incidents.oee_around_incidents(
        read_records(spark, data_dir), read_submissions(spark, data_dir)
    )
