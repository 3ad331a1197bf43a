"""KPI trend queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantgauge.functions.dates import REPORTING_YEAR, DateRange
from plantgauge.operators import trends
from plantgauge.sources.tables import read_machines, read_records


def weekly_defect_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample defects, output and defect rate to a weekly time series with no gaps."""
    return trends.weekly_defect_series(read_records(spark, data_dir))


def measure_mom_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unrounded monthly plant OEE with the previous calendar month."""
    return trends.month_over_month(read_records(spark, data_dir))


def machine_oee_mom(
    spark: SparkSession, data_dir: str, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """Compare each machine's monthly OEE with the previous calendar month, within the reporting year."""
    return trends.month_over_month(
        read_records(spark, data_dir), ["machine_id"], calendar
    )


def kpi_target_check(
    spark: SparkSession, data_dir: str, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """Check monthly KPIs against the seven targets for each machine in the machines table."""
    return trends.check_kpi_targets(
        read_records(spark, data_dir), read_machines(spark, data_dir), calendar=calendar
    )


def month_to_date_oee(
    spark: SparkSession, data_dir: str, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """Compare month-to-date OEE per section and day with the same period of the previous month."""
    return trends.month_to_date(
        read_records(spark, data_dir), read_machines(spark, data_dir), calendar
    )


def rolling_machine_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's daily OEE and its rolling OEE over the trailing 7 and 28 days."""
    return trends.rolling_oee(read_records(spark, data_dir))


def low_oee_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive production days with a machine's OEE in the red band."""
    return trends.low_oee_streaks(read_records(spark, data_dir))


def defect_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a machine's defect rate breached its three-sigma control limit."""
    return trends.defect_control_chart(read_records(spark, data_dir))
