"""Streaming jobs that process all available input files and then stop.

Rerunning a job with the same ``output_dir`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantgauge.sources.tables import read_machines, stream_table
from plantgauge.sources.workspace import resolve_output_dir
from plantgauge.streaming.failures import FailureBursts, IncidentFailureMatch
from plantgauge.streaming.intake import FactLoader, ReadingIngestion
from plantgauge.streaming.kpis import DailySectionOee, DowntimeAlerts
from plantgauge.streaming.status import MachineStatus


def stream_fact_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load incoming records into the fact table, quarantine invalid ones, and return each record's status."""
    job = FactLoader(spark, f"{resolve_output_dir(spark, output_dir)}/fact_load")
    return job.run(stream_table(spark, data_dir, "production_records"))


def stream_reading_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and deduplicate sensor readings, and return them with their failure labels."""
    job = ReadingIngestion(
        spark, f"{resolve_output_dir(spark, output_dir)}/reading_intake"
    )
    return job.run(stream_table(spark, data_dir, "sensor_readings"))


def stream_daily_section_oee(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily OEE per section, updating past days with late-arriving records."""
    job = DailySectionOee(
        spark, f"{resolve_output_dir(spark, output_dir)}/daily_section_oee"
    )
    return job.run(
        stream_table(spark, data_dir, "production_records"),
        read_machines(spark, data_dir),
    )


def stream_downtime_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an alert for each machine-week with over 15 percent downtime, excluding late records."""
    job = DowntimeAlerts(
        spark, f"{resolve_output_dir(spark, output_dir)}/downtime_alerts"
    )
    return job.run(stream_table(spark, data_dir, "production_records"))


def stream_machine_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each machine's latest shift, tool wear and most recent failure."""
    job = MachineStatus(
        spark, f"{resolve_output_dir(spark, output_dir)}/machine_status"
    )
    return job.run(stream_table(spark, data_dir, "production_records"))


def stream_incident_failure_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join serious incidents to failures in the same shift, regardless of arrival order."""
    job = IncidentFailureMatch(
        spark, f"{resolve_output_dir(spark, output_dir)}/incident_failure_match"
    )
    return job.run(
        stream_table(spark, data_dir, "incidents"),
        stream_table(spark, data_dir, "production_records"),
    )


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each machine's failures into bursts (sessions) with a maximum gap of two days."""
    job = FailureBursts(
        spark, f"{resolve_output_dir(spark, output_dir)}/failure_bursts"
    )
    return job.run(stream_table(spark, data_dir, "production_records"))
