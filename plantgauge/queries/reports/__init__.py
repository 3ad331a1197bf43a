"""Standard KPI reports and row-level OEE summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantgauge.functions.dates import REPORTING_YEAR, DateRange
from plantgauge.operators import reports, row_oee
from plantgauge.operators.enrichment import label_failures
from plantgauge.sources.tables import read_machines, read_sensor_readings, read_records


def oee_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant-wide OEE and its three components, in percent."""
    return reports.scorecard(read_records(spark, data_dir))


def top_downtime_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five machines by downtime, among those in the machines table."""
    return reports.top_downtime_machines(
        read_records(spark, data_dir), read_machines(spark, data_dir)
    )


def weekly_defect_trend(
    spark: SparkSession, data_dir: str, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """Compute the weekly defect rate for the reporting year."""
    return reports.weekly_defect_trend(read_records(spark, data_dir), calendar)


def shift_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare downtime, output, defects and OEE across shifts."""
    return reports.shift_comparison(read_records(spark, data_dir))


def failure_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank failure types in the production records by frequency, with cumulative percentages."""
    return reports.failure_pareto(read_records(spark, data_dir))


def failure_pareto_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank failure causes flagged in the sensor readings by frequency, with a row-by-row running percentage."""
    return reports.failure_pareto(
        label_failures(read_sensor_readings(spark, data_dir))
    ).drop("cumulative_pct")


def oee_machine_month_view(
    spark: SparkSession, data_dir: str, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """OEE and totals per listed machine and month, also offered to SQL as ``vw_oee_by_machine_month``."""
    view = reports.machine_month_view(
        read_records(spark, data_dir), read_machines(spark, data_dir), calendar
    )
    view.createOrReplaceTempView(reports.MACHINE_MONTH_VIEW)
    return spark.table(reports.MACHINE_MONTH_VIEW)


def oee_machine_month_report(
    spark: SparkSession, data_dir: str, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """Return each known machine's monthly OEE as a percentage, with row numbers in display order."""
    return reports.machine_month_report(
        oee_machine_month_view(spark, data_dir, calendar)
    )


def failure_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate record count, downtime and defects per known machine, shift and failure type."""
    return reports.failure_matrix(
        read_records(spark, data_dir), read_machines(spark, data_dir)
    )


def monthly_oee_mom(
    spark: SparkSession, data_dir: str, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """Compute monthly plant OEE and its change from the latest prior month with records."""
    return reports.monthly_oee_change(read_records(spark, data_dir), calendar)


def section_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank plant sections by OEE and summarise their machines, output, defect rate and downtime."""
    return reports.section_summary(
        read_records(spark, data_dir), read_machines(spark, data_dir)
    )


def machine_downtime_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all machines by total downtime in ascending order."""
    return reports.fleet_downtime_ranking(read_records(spark, data_dir))


def row_oee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted means of row-level OEE and its components, with total units and defects."""
    return row_oee.summarise_oee(row_oee.with_row_oee(read_records(spark, data_dir)))


def monthly_mean_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean row-level OEE per month."""
    return row_oee.monthly_means(row_oee.with_row_oee(read_records(spark, data_dir)))


def machine_oee_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank machines by mean row-level OEE, with the plant mean and the target for comparison."""
    return row_oee.machine_ranking(row_oee.with_row_oee(read_records(spark, data_dir)))
