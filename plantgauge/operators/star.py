"""Dimension joins and measure evaluation over the star schema.

The machine dimension grows with the plant, so it is never broadcast without a size check. Most jobs
aggregate the fact table by machine before joining. Jobs that need individual days or values join the
records directly, as aggregating at that grain barely reduces rows; see ``plantgauge.operators.joins``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)

from plantgauge import schemas
from plantgauge.functions.dates import REPORTING_YEAR, DateRange
from plantgauge.functions.measures import DASHBOARD_MEASURES, MEASURE_NAMES, Measures
from plantgauge.functions.text import empty_to_null
from plantgauge.operators.dimensions import date_dimension
from plantgauge.operators.filters import within
from plantgauge.operators.joins import lookup_machine
from plantgauge.operators.slicers import NO_FILTERS, Slicers
from plantgauge.operators.totals import totals

MACHINE_ATTRIBUTES = tuple(schemas.DIM_MACHINE.names[1:])
DATE_ATTRIBUTES = tuple(schemas.DIM_DATE.names[1:])
MONTHLY_CHANGE_COLUMNS = ("prev_oee", "mom_change")


def join_machine(
    df: DataFrame, machines: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """Join the machine dimension. Unmatched rows are dropped, or get null attributes if ``keep_unmatched``."""
    return lookup_machine(df, machines, "left" if keep_unmatched else "inner")


def join_date(
    df: DataFrame, calendar: DateRange = REPORTING_YEAR, keep_unmatched: bool = False
) -> DataFrame:
    """Join the date dimension on ``shift_date``. Unmatched rows are dropped, or get nulls if ``keep_unmatched``."""
    # Safe to broadcast: one row per calendar day, regardless of the fact table's size.
    dates = broadcast(
        date_dimension(df.sparkSession, calendar).withColumnRenamed(
            "date_key", "shift_date"
        )
    )
    if keep_unmatched:
        return df.join(dates, "shift_date", "left")
    return within(df, calendar).join(dates, "shift_date")


def join_star(
    df: DataFrame,
    machines: DataFrame,
    calendar: DateRange = REPORTING_YEAR,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join the machine and date dimensions."""
    facts = df if keep_unmatched else within(df, calendar)
    return join_date(
        join_machine(facts, machines, keep_unmatched), calendar, keep_unmatched
    )


def wide_table(
    records: DataFrame, machines: DataFrame, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """Denormalize the star schema by inner joining both dimensions, excluding sensor columns."""
    fields = [
        name for name in schemas.RECORD_FIELDS if name not in schemas.SENSOR_COLUMNS
    ]
    facts = records.withColumn("failure_type", empty_to_null("failure_type"))
    return join_star(facts, machines, calendar).select(
        "production_id", *fields, *MACHINE_ATTRIBUTES, *DATE_ATTRIBUTES
    )


def evaluate_measures(
    records: DataFrame,
    machines: DataFrame,
    names: Sequence[str],
    group_by: Sequence[str] = (),
    slicers: Slicers = NO_FILTERS,
    calendar: DateRange = REPORTING_YEAR,
    measures: Measures = DASHBOARD_MEASURES,
    rates: DataFrame | None = None,
) -> DataFrame:
    """Evaluate measures for a dashboard visual with the given grouping and filters.

    ``group_by`` accepts record fields and attributes of either dimension. Only the required
    dimensions are joined, and unmatched facts are kept with null attributes.

    Args:
        names: Measures from ``MEASURE_NAMES`` and ``MONTHLY_CHANGE_COLUMNS``. The latter compare
            each group with itself under the same slicers, with the date range shifted back one month.
        rates: ``units_per_min`` by ``machine_type``. Other types fall back to the rate in ``measures``.

    Raises:
        ValueError: If the monthly change is requested without a date slicer or grouped by a date
            attribute. Use ``trends.month_over_month`` for the latter.
    """
    df, keys = records, list(group_by)
    if "failure_type" in group_by:
        df = df.withColumn("failure_type", empty_to_null("failure_type"))
    needs_comparison = bool(set(names) & set(MONTHLY_CHANGE_COLUMNS))
    if needs_comparison:
        if slicers.dates is None or set(group_by) & {"shift_date", *DATE_ATTRIBUTES}:
            raise ValueError(
                "the monthly change needs a date slicer, and no grouping by date"
            )
        df, keys, slicers = (
            _expand_comparison_periods(df, slicers.dates),
            [*group_by, "is_current"],
            replace(slicers, dates=None),
        )
    df = measures.rated(slicers.by_record(df))
    if set(group_by) & set(DATE_ATTRIBUTES):
        df = join_date(df, calendar, keep_unmatched=True)

    needs_attributes = (
        bool(set(group_by) & set(MACHINE_ATTRIBUTES)) or rates is not None
    )
    if needs_attributes or slicers.selects_machines:
        non_machine_keys = [
            name for name in keys if name not in schemas.DIM_MACHINE.names
        ]
        df = slicers.by_machine(totals(df, "machine_id", *non_machine_keys), machines)
    if rates is not None:
        machines = machines.join(rates, "machine_type", "left")
    if needs_attributes:
        df = join_machine(df, machines, keep_unmatched=True)
    if rates is not None:
        measures = replace(measures, ideal_rate=lit(measures.ideal_rate))
        ideal_units_by_type = col("run_time_min") * col("units_per_min")
        df = measures.rated(df).withColumn(
            "ideal_units", coalesce(ideal_units_by_type, "ideal_units")
        )

    if not needs_comparison:
        return totals(df, *group_by).select(*group_by, *measures.columns(*names))
    current = F.max(when(col("is_current"), struct(*measures.columns(*MEASURE_NAMES))))
    return (
        totals(df, *keys)
        .groupBy(*group_by)
        .agg(
            current.alias("current"),
            F.max(when(~col("is_current"), measures.oee())).alias("prev_oee"),
        )
        .filter(col("current").isNotNull())
        .select(
            *group_by,
            "current.*",
            "prev_oee",
            measures.change("current.oee", "prev_oee").alias("mom_change"),
        )
        .select(*group_by, *names)
    )


def _expand_comparison_periods(records: DataFrame, dates: DateRange) -> DataFrame:
    """Emit each record once per matching period (``dates`` or a month earlier), flagged by ``is_current``."""
    periods = {True: dates, False: dates.month_earlier()}
    flags = [
        when(period.contains("shift_date"), is_current)
        for is_current, period in periods.items()
    ]
    filtered = within(records, DateRange(periods[False].start, dates.end))
    return filtered.withColumn("is_current", explode(array(*flags))).filter(
        col("is_current").isNotNull()
    )
