"""Publish sets of reports as CSV directories with a manifest."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, greatest, lit, when

from plantgauge.functions.dates import month_start
from plantgauge.functions.measures import REPORT_MEASURES, Measures
from plantgauge.operators import distributions, profiling, reports, row_oee, trends
from plantgauge.operators.totals import totals
from plantgauge.operators.validation import row_counts
from plantgauge.plans.warehousing import register_temp_views
from plantgauge.schemas import OEE_RATIOS, SENSOR_COLUMNS
from plantgauge.sources.outputs import overwrite_outputs, replace_report
from plantgauge.sources.warehouse import MACHINE_TABLE, Warehouse
from plantgauge.sources.workspace import checkpoint


def publish_reports(
    warehouse: Warehouse, output_dir: str, measures: Measures = REPORT_MEASURES
) -> DataFrame:
    """Publish the nine standard reports from a warehouse, and return the manifest.

    Seven of them need only monthly aggregates and share a single scan of the fact table.
    """
    register_temp_views(warehouse, measures)
    facts = warehouse.facts()
    machines = warehouse.table(MACHINE_TABLE)
    calendar = warehouse.calendar()
    # Truncate dates to the month start, clamped to the calendar start. Dates outside the calendar become null.
    period_start = when(
        calendar.contains("shift_date"), greatest(month_start(), lit(calendar.start))
    )
    monthly_totals = checkpoint(
        totals(
            facts,
            "machine_id",
            period_start.alias("shift_date"),
            "shift",
            "failure_type",
        )
    )
    view = reports.machine_month_view(monthly_totals, machines, calendar, measures)
    standard_reports = {
        "oee_scorecard": reports.scorecard(monthly_totals, measures),
        "top_downtime_machines": reports.top_downtime_machines(
            monthly_totals, machines
        ),
        "weekly_defect_trend": reports.weekly_defect_trend(facts, calendar),
        "shift_comparison": reports.shift_comparison(facts, measures),
        "failure_pareto": reports.failure_pareto(monthly_totals),
        "oee_machine_month_report": reports.machine_month_report(view),
        "failure_matrix": reports.failure_matrix(monthly_totals, machines),
        "monthly_oee_mom": reports.monthly_oee_change(
            monthly_totals, calendar, measures
        ),
        "section_summary": reports.section_summary(monthly_totals, machines, measures),
    }
    return _publish(standard_reports, output_dir)


def publish_chart_data(
    readings: DataFrame, cleaned_records: DataFrame, output_dir: str
) -> DataFrame:
    """Publish the data for the eight exploratory charts, and return the manifest.

    Args:
        cleaned_records: Production records with their row-level OEE.
    """
    charts = {
        "sensor_histograms": distributions.histograms(readings, SENSOR_COLUMNS),
        "sensor_correlations": distributions.correlations(
            readings, (*SENSOR_COLUMNS, "machine_failure")
        ),
        "failure_flag_totals": profiling.failure_flag_totals(readings),
        "oee_histograms": distributions.histograms(cleaned_records, OEE_RATIOS),
        "machine_oee_ranking": row_oee.machine_ranking(cleaned_records),
        "monthly_mean_oee": row_oee.monthly_means(cleaned_records),
        "machine_downtime_ranking": reports.fleet_downtime_ranking(cleaned_records),
        "weekly_defect_resample": trends.weekly_defect_series(cleaned_records),
    }
    return _publish(charts, output_dir)


def _publish(results: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Write the reports, then a manifest with the row count read back from each report directory."""
    manifest = row_counts(
        overwrite_outputs(results, output_dir, replace_report)
    ).select(
        col("table_name").alias("report_name"),
        array_position(lit(list(results)), col("table_name"))
        .cast("int")
        .alias("report_no"),
        "n_rows",
    )
    return replace_report(
        manifest.coalesce(1).sortWithinPartitions("report_no"), f"{output_dir}/manifest"
    )
