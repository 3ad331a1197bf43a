"""Incremental batch updates to persisted tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plantgauge.functions.dates import REPORTING_YEAR, DateRange, plant_timestamp_lit
from plantgauge.plans.corrections import CorrectedFact
from plantgauge.plans.incident_log import IncidentLog
from plantgauge.plans.refresh import DailyFact, MonthlyTotals
from plantgauge.plans.restatement import restate
from plantgauge.plans.warehousing import load_star, create_catalog_view
from plantgauge.sources.outputs import replace_report
from plantgauge.sources.tables import (
    read_machines,
    read_records,
    read_submissions,
    read_table,
)
from plantgauge.sources.warehouse import Warehouse
from plantgauge.sources.workspace import resolve_output_dir
from plantgauge.standards import CALENDAR_YEAR

_START_OF_DECEMBER = datetime(CALENDAR_YEAR, 12, 1)


def merge_production_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the fact table, merge late-arriving corrections into it, and return the corrected records."""
    output_path = resolve_output_dir(spark, output_dir)
    fact = CorrectedFact(spark, f"{output_path}/corrected_fact")
    fact.store(read_records(spark, data_dir))
    fact.merge(read_table(spark, data_dir, "production_corrections"))
    corrected, change_counts = fact.records_and_counts()
    replace_report(change_counts, f"{output_path}/change_counts")
    return corrected


def restate_published_oee(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: DateRange = REPORTING_YEAR,
) -> DataFrame:
    """Load a warehouse, apply corrections, and return the machine-months whose published metrics change."""
    output_path = resolve_output_dir(spark, output_dir)
    records = read_records(spark, data_dir)
    machines = read_machines(spark, data_dir)
    warehouse = load_star(
        Warehouse(spark, f"{output_path}/warehouse"), records, machines, calendar
    )
    create_catalog_view(warehouse)
    return restate(
        warehouse, read_table(spark, data_dir, "production_corrections"), output_path
    )


def incremental_month_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the records received each month to the persisted machine-month totals and return the totals with OEE."""
    monthly_totals = MonthlyTotals(
        spark, f"{resolve_output_dir(spark, output_dir)}/month_totals"
    )
    monthly_totals.refresh(read_records(spark, data_dir))
    return monthly_totals.report()


def reload_changed_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = _START_OF_DECEMBER,
) -> DataFrame:
    """Load records received before ``since``, reload the days changed since then, and return a per-day report."""
    records = read_records(spark, data_dir)
    fact = DailyFact(spark, f"{resolve_output_dir(spark, output_dir)}/daily_fact")
    fact.load(records.filter(col("received_at") < plant_timestamp_lit(since)))
    return fact.reload_changed_days(records, since)


def upsert_incident_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert form submissions into the incident table in batches and return the current incidents."""
    incident_log = IncidentLog(
        spark, f"{resolve_output_dir(spark, output_dir)}/current_incidents"
    )
    incident_log.backfill(read_submissions(spark, data_dir))
    return incident_log.incidents()
