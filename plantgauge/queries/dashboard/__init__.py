"""Dashboard queries: data import, summary and drill-down pages, visuals and measures."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plantgauge.functions.dates import REPORTING_YEAR, DateRange
from plantgauge.functions.measures import DASHBOARD_MEASURES, MEASURE_NAMES
from plantgauge.operators import dashboard, star
from plantgauge.operators.slicers import NO_FILTERS, Slicers
from plantgauge.plans import dashboard_refresh
from plantgauge.sources.tables import (
    read_machines,
    read_records,
    read_submissions,
    read_table,
)
from plantgauge.sources.workspace import resolve_output_dir
from plantgauge.standards import CALENDAR_YEAR, SHIFTS

# Initial slicer selection for the drill-down page.
DEFAULT_SLICERS = Slicers(
    dates=DateRange(date(CALENDAR_YEAR, 4, 1), date(CALENDAR_YEAR, 9, 30)),
    sections=("Machining", "Pressing"),
    machine_types=("L", "M"),
    shifts=SHIFTS,
)

# Bookmarked slicer selections: a partial month, a quarter, and a range crossing the year boundary.
SAVED_SLICES = {
    "march": Slicers(DateRange(date(CALENDAR_YEAR, 3, 10), date(CALENDAR_YEAR, 3, 20))),
    "quarter": Slicers(
        DateRange(date(CALENDAR_YEAR, 4, 1), date(CALENDAR_YEAR, 6, 30)),
        machine_types=("L", "H"),
    ),
    "new_year": Slicers(
        DateRange(date(CALENDAR_YEAR, 12, 27), date(CALENDAR_YEAR + 1, 1, 7)),
        shifts=("Night",),
    ),
}


def import_dashboard_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: DateRange = REPORTING_YEAR,
) -> DataFrame:
    """Import raw production CSV lines into the dashboard data model and return the accepted rows."""
    lines = read_table(spark, data_dir, "production_csv_lines")
    machines = read_machines(spark, data_dir)
    submissions = read_submissions(spark, data_dir)
    return dashboard_refresh.import_model(
        lines, machines, submissions, resolve_output_dir(spark, output_dir), calendar
    )


def executive_summary_page(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the summary page and return its monthly and overall KPIs."""
    return dashboard_refresh.refresh_summary_page(
        read_records(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def drilldown_page(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    slicers: Slicers = DEFAULT_SLICERS,
) -> DataFrame:
    """Refresh the drill-down page with the given slicers and return its machine, shift and failure matrix."""
    records = read_records(spark, data_dir)
    machines = read_machines(spark, data_dir)
    return dashboard_refresh.refresh_drilldown_page(
        records, machines, resolve_output_dir(spark, output_dir), slicers
    )


def oee_status_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each machine's OEE as green, yellow or red relative to the target."""
    return dashboard.status_bands(read_records(spark, data_dir), ["machine_id"])


def monthly_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability, performance and quality per month."""
    return dashboard.monthly_cards(read_records(spark, data_dir))


def downtime_alert_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank machines by downtime ratio and flag those above 15 percent."""
    return dashboard.downtime_alert_ranking(read_records(spark, data_dir))


def monthly_defect_trendline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly defect rate with a linear trend line."""
    return dashboard.defect_trendline(read_records(spark, data_dir))


def failure_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record count and downtime ratio per machine and shift, pivoted by failure type."""
    return dashboard.failure_pivot(read_records(spark, data_dir))


def oee_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OEE at each drill-down level: plant, section, line, machine and shift."""
    return dashboard.oee_decomposition(
        read_records(spark, data_dir), read_machines(spark, data_dir)
    )


def monthly_failure_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per month and failure type."""
    return dashboard.monthly_failure_mix(read_records(spark, data_dir))


def measure_cube(
    spark: SparkSession, data_dir: str, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """Compute all nine measures for every combination of section, machine type, quarter and shift."""
    return dashboard.measure_cube(
        read_records(spark, data_dir), read_machines(spark, data_dir), calendar
    )


def calendar_daily_totals(
    spark: SparkSession, data_dir: str, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """Compute daily production totals for the reporting year, including days with no production."""
    return dashboard.daily_totals(read_records(spark, data_dir), calendar)


def dashboard_week_measures(
    spark: SparkSession, data_dir: str, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """Compute weekly record count and OEE for both Sunday-start and Monday-start locales."""
    return dashboard.week_measures(
        read_records(spark, data_dir), calendar=calendar
    ).drop("year")


def sliced_dashboard_measures(
    spark: SparkSession,
    data_dir: str,
    slicers: Slicers | None = None,
    ideal_rate: float | None = None,
) -> DataFrame:
    """Compute all ten measures per section for the given slicers, or for each saved slice by default.

    If set, ``ideal_rate`` applies to all machines. Otherwise, each machine type uses its own rate.
    """
    records = read_records(spark, data_dir)
    machines = read_machines(spark, data_dir)
    if ideal_rate is None:
        rate_kwargs = {"rates": read_table(spark, data_dir, "ideal_rates")}
    else:
        rate_kwargs = {"measures": replace(DASHBOARD_MEASURES, ideal_rate=ideal_rate)}

    def evaluate_slice(name: str, selection: Slicers) -> DataFrame:
        measure_names = [
            *MEASURE_NAMES,
            *(star.MONTHLY_CHANGE_COLUMNS if selection.dates else ()),
        ]
        sections = star.evaluate_measures(
            records,
            machines,
            measure_names,
            ["plant_section"],
            selection,
            **rate_kwargs,
        )
        if not selection.dates:
            sections = sections.withColumns(
                {"prev_oee": lit(None).cast("double"), "mom_change": lit(0.0)}
            )
        return sections.select(lit(name).alias("slice_name"), "*")

    slices = SAVED_SLICES if slicers is None else {"custom": slicers}
    return reduce(
        DataFrame.union,
        [evaluate_slice(name, selection) for name, selection in slices.items()],
    )


def slice_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all nine measures per month, filtered by the drill-down page's date slicer."""
    return _evaluate_visual(
        spark,
        data_dir,
        MEASURE_NAMES,
        ["year", "month"],
        Slicers(dates=DEFAULT_SLICERS.dates),
    )


def slice_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all nine measures per line, filtered by the drill-down page's section, type and shift slicers."""
    return _evaluate_visual(
        spark, data_dir, MEASURE_NAMES, ["line"], replace(DEFAULT_SLICERS, dates=None)
    )


def measure_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability per section and shift."""
    return _evaluate_visual(
        spark, data_dir, ["availability"], ["plant_section", "shift"]
    )


def measure_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute performance per machine type."""
    return _evaluate_visual(spark, data_dir, ["performance"], ["machine_type"])


def measure_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality per line."""
    return _evaluate_visual(spark, data_dir, ["quality"], ["line"])


def measure_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OEE per line and quarter."""
    return _evaluate_visual(spark, data_dir, ["oee"], ["line", "quarter"])


def measure_defect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the defect rate per machine."""
    return _evaluate_visual(spark, data_dir, ["defect_rate"], ["machine_id"])


def measure_total_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum downtime minutes per failure type."""
    return _evaluate_visual(spark, data_dir, ["total_downtime_min"], ["failure_type"])


def measure_downtime_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the downtime ratio per day of the week and shift."""
    return _evaluate_visual(
        spark, data_dir, ["downtime_ratio"], ["day_of_week", "shift"]
    )


def measure_total_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units produced per section and month."""
    return _evaluate_visual(
        spark, data_dir, ["total_units"], ["plant_section", "year", "month"]
    )


def measure_failure_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per section and line."""
    return _evaluate_visual(
        spark, data_dir, ["failure_count"], ["plant_section", "line"]
    )


def _evaluate_visual(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str],
    group_by: Sequence[str],
    slicers: Slicers = NO_FILTERS,
) -> DataFrame:
    return star.evaluate_measures(
        read_records(spark, data_dir),
        read_machines(spark, data_dir),
        measures,
        group_by,
        slicers,
    )
