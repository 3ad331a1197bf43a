"""Dashboard refresh jobs: import the data model and compute the tables for both dashboard pages.

Each job overwrites Parquet tables with fixed names in the given output directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from plantgauge.functions.dates import REPORTING_YEAR, DateRange, month_start
from plantgauge.functions.measures import DASHBOARD_MEASURES, Measures
from plantgauge.operators import cleaning, dashboard
from plantgauge.operators.dimensions import date_dimension, machine_dimension
from plantgauge.operators.slicers import NO_FILTERS, Slicers
from plantgauge.operators.totals import totals
from plantgauge.operators.validation import Constraints, constraint_report
from plantgauge.schemas import RECORD_FIELDS
from plantgauge.sources.outputs import overwrite_outputs, replace_table
from plantgauge.sources.warehouse import DATE_TABLE, FACT_TABLE, MACHINE_TABLE
from plantgauge.sources.workspace import checkpoint

_DIMENSION_CONSTRAINTS = {
    MACHINE_TABLE: Constraints("machine_id"),
    DATE_TABLE: Constraints("date_key"),
}


def import_model(
    lines: DataFrame,
    machines: DataFrame,
    submissions: DataFrame,
    output_dir: str,
    calendar: DateRange = REPORTING_YEAR,
) -> DataFrame:
    """Write the valid, parsed production rows along with the machine, incident and date tables.

    Returns the stored production rows, keyed by ``line_id``.

    Raises:
        ValueError: If a dimension has duplicate keys, which would fan out fact rows in joins.
            The previous import is left unchanged.
    """
    dimensions = {
        MACHINE_TABLE: machine_dimension(machines),
        DATE_TABLE: date_dimension(lines.sparkSession, calendar),
    }
    violations = constraint_report(dimensions, _DIMENSION_CONSTRAINTS).filter(
        "rule = 'unique' AND violations > 0"
    )
    non_unique_keys = [
        f"{row.table_name}.{row.column_name}" for row in violations.collect()
    ]
    if non_unique_keys:
        raise ValueError(f"dimension keys are not unique: {', '.join(non_unique_keys)}")

    valid_records = cleaning.remove_error_rows(cleaning.parse_lines(lines)).select(
        "line_id", *RECORD_FIELDS
    )
    model = {
        FACT_TABLE: cleaning.with_downtime_ratio(valid_records),
        **dimensions,
        "incidents": submissions,
    }
    return overwrite_outputs(model, output_dir)[FACT_TABLE]


def quarantine_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the lines rejected by ``import_model`` with their source location, rejection reason and raw text."""
    rejected = cleaning.error_rows(cleaning.parse_lines(lines))
    columns = ("line_id", "file_name", "line_no", "reason", "bad_fields", "line_text")
    return replace_table(rejected.select(*columns), f"{output_dir}/quarantine")


def refresh_summary_page(
    records: DataFrame, output_dir: str, measures: Measures = DASHBOARD_MEASURES
) -> DataFrame:
    """Write the gauge, cards, downtime ranking and defect trend from a single scan, and return the cards."""
    monthly_totals = checkpoint(_aggregate_by_machine_month(records))
    visuals = {
        "gauge": dashboard.status_bands(monthly_totals, measures=measures),
        "cards": dashboard.period_summary(monthly_totals, measures),
        "downtime_by_machine": dashboard.downtime_alert_ranking(monthly_totals),
        "defect_trend": dashboard.defect_trendline(monthly_totals),
    }
    return overwrite_outputs(visuals, output_dir)["cards"]


def refresh_drilldown_page(
    records: DataFrame,
    machines: DataFrame,
    output_dir: str,
    slicers: Slicers = NO_FILTERS,
    measures: Measures = DASHBOARD_MEASURES,
) -> DataFrame:
    """Write the failure matrix, OEE decomposition and failure mix from a single scan, and return the matrix."""
    monthly_totals = _aggregate_by_machine_month(
        slicers.by_record(records), "shift", "failure_type"
    )
    filtered_totals = checkpoint(slicers.by_machine(monthly_totals, machines))
    visuals = {
        "matrix": dashboard.failure_cells(filtered_totals, measures),
        "decomposition": dashboard.oee_decomposition(
            filtered_totals, machines, measures=measures
        ),
        "failure_mix": dashboard.monthly_failure_mix(filtered_totals),
    }
    return overwrite_outputs(visuals, output_dir)["matrix"]


def _aggregate_by_machine_month(records: DataFrame, *extra_keys: str) -> DataFrame:
    """Pre-aggregate by machine and month, with the month start as ``shift_date``; no visual needs a finer date grain."""
    return totals(records, "machine_id", month_start().alias("shift_date"), *extra_keys)
