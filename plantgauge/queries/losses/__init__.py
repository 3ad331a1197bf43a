"""OEE loss analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantgauge.functions.dates import REPORTING_YEAR, DateRange
from plantgauge.operators import losses
from plantgauge.sources.tables import read_machines, read_records, read_table


def oee_with_type_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare OEE per section and line using ideal rates by machine type versus the flat rate."""
    rates = read_table(spark, data_dir, "ideal_rates")
    return losses.oee_at_type_rates(
        read_records(spark, data_dir), read_machines(spark, data_dir), rates
    )


def availability_net_of_planned_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's availability with and without counting planned stops as a loss."""
    return losses.net_availability(
        read_records(spark, data_dir), read_table(spark, data_dir, "planned_stops")
    )


def oee_loss_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minutes lost to downtime, reduced speed and defects per line and month."""
    return losses.loss_breakdown(
        read_records(spark, data_dir), read_machines(spark, data_dir)
    )


def oee_change_attribution(
    spark: SparkSession, data_dir: str, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """Attribute the month-over-month change in plant OEE to individual machines."""
    return losses.change_attribution(read_records(spark, data_dir), calendar)


def top_downtime_machines_per_section(
    spark: SparkSession, data_dir: str, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """Return the top three machines by downtime for each section and month."""
    return losses.top_machines_by_downtime(
        read_records(spark, data_dir), read_machines(spark, data_dir), calendar=calendar
    )
