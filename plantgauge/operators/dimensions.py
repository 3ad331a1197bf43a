"""The machine and date dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, year

from plantgauge.functions.dates import (
    REPORTING_YEAR,
    DateRange,
    calendar_attributes,
    locale_week_number,
)
from plantgauge.schemas import DIM_MACHINE


def machine_dimension(machines: DataFrame) -> DataFrame:
    """Select each machine's id, type, line and section from the master data, dropping any extra columns."""
    return machines.select(*DIM_MACHINE.names)


def date_dimension(
    spark: SparkSession, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """Build the date dimension: one row per calendar day, keyed by ``date_key``, with ISO week numbers."""
    day_offsets = spark.range(calendar.days, numPartitions=1)
    dates = day_offsets.select(
        date_add(lit(calendar.start), col("id").cast("int")).alias("date_key")
    )
    return dates.select("date_key", *calendar_attributes("date_key"))


def locale_date_dimension(
    spark: SparkSession, first_weekday: str, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """Build the date dimension with locale-specific week numbers. The weekend is always Saturday and Sunday."""
    return date_dimension(spark, calendar).withColumn(
        "week_number", locale_week_number("date_key", first_weekday)
    )


def years_covered(records: DataFrame) -> DateRange:
    """Return the range of whole years covering all dated records, or the reporting year if there are none."""
    min_year, max_year = records.agg(
        F.min(year("shift_date")), F.max(year("shift_date"))
    ).first()
    return (
        REPORTING_YEAR
        if min_year is None
        else DateRange(DateRange.year(min_year).start, DateRange.year(max_year).end)
    )
