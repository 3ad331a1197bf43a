"""Aggregations for the dashboard's visuals.

Unlike the reports, the dashboard keeps records of unknown machines, with null dimension attributes,
and shows undefined measures as zero. Every function accepts records or pre-aggregated totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bit_count,
    col,
    date_format,
    first,
    grouping_id,
    lit,
    lower,
    regr_slope,
    trunc,
    when,
)

from plantgauge.functions.arithmetic import exceeds, null_to_zero
from plantgauge.functions.dates import (
    REPORTING_YEAR,
    DateRange,
    month_index,
    month_start,
    quarter_label,
)
from plantgauge.functions.failures import failure_label, is_failure
from plantgauge.functions.measures import (
    DASHBOARD_MEASURES,
    MEASURE_NAMES,
    Measures,
    oee_band,
)
from plantgauge.operators.dimensions import date_dimension, locale_date_dimension
from plantgauge.operators.filters import failures, not_null, within
from plantgauge.operators.ordering import RANKING_DIGITS, number_rows
from plantgauge.operators.star import join_machine
from plantgauge.operators.totals import sum_exprs_for, totals
from plantgauge.schemas import DIM_DATE, OEE_RATIOS
from plantgauge.standards import DOWNTIME_ALERT_THRESHOLD, FAILURE_CODES, OEE_TARGET

ALL_PERIODS = "all"
DRILL_PATH = ("plant_section", "line", "machine_id", "shift")
CUBE_ATTRIBUTES = ("plant_section", "machine_type", "quarter", "shift")


def status_bands(
    rows: DataFrame,
    by: Sequence[str] = (),
    target: float = OEE_TARGET,
    measures: Measures = DASHBOARD_MEASURES,
) -> DataFrame:
    """Return the OEE, target and status band per group for the gauge visual."""
    return (
        totals(measures.rated(rows), *by)
        .select(*by, *measures.columns("oee"), lit(target).alias("target"))
        .withColumn("band", oee_band("oee", target))
    )


def monthly_cards(
    rows: DataFrame, measures: Measures = DASHBOARD_MEASURES
) -> DataFrame:
    """Return monthly availability, performance and quality for the three KPI cards."""
    monthly_totals = totals(not_null(measures.rated(rows), "shift_date"), month_start())
    kpi_columns = measures.columns("availability", "performance", "quality")
    return monthly_totals.select("month_start", *kpi_columns).orderBy("month_start")


def period_summary(
    rows: DataFrame, measures: Measures = DASHBOARD_MEASURES
) -> DataFrame:
    """Return summary KPIs per month (``yyyy-MM``), plus an ``all`` row that also includes undated records."""
    monthly_totals = totals(measures.rated(rows), month_start())
    dated_df = not_null(monthly_totals, "month_start").withColumn(
        "period", date_format("month_start", "yyyy-MM")
    )
    return (
        totals(monthly_totals)
        .withColumn("period", lit(ALL_PERIODS))
        .unionByName(dated_df.drop("month_start"))
        .select(
            "period",
            *measures.columns(*OEE_RATIOS),
            oee_band(measures.oee()),
            *measures.columns(
                "defect_rate", "downtime_ratio", "total_units", "failure_count"
            ),
        )
    )


def downtime_alert_ranking(
    rows: DataFrame, threshold: float = DOWNTIME_ALERT_THRESHOLD
) -> DataFrame:
    """Rank machines by descending downtime ratio and flag those above the alert threshold."""
    downtime_ratios = (
        totals(rows, "machine_id")
        .select("machine_id", *DASHBOARD_MEASURES.columns("downtime_ratio"))
        .withColumn("alert", exceeds("downtime_ratio", threshold))
    )
    sort_keys = [
        F.round("downtime_ratio", RANKING_DIGITS).desc(),
        asc_nulls_last("machine_id"),
    ]
    return number_rows(downtime_ratios, sort_keys, "rank_no")


def defect_trendline(rows: DataFrame) -> DataFrame:
    """Return the monthly defect rate and its least-squares trend line over calendar months."""
    global_window = Window.partitionBy()
    month = month_index("month_start")
    centred_month = month - avg(month).over(global_window)
    return (
        totals(not_null(rows, "shift_date"), month_start())
        .select("month_start", *DASHBOARD_MEASURES.columns("defect_rate"))
        .withColumn("slope", regr_slope("defect_rate", month).over(global_window))
        .withColumn(
            "fitted",
            avg("defect_rate").over(global_window) + col("slope") * centred_month,
        )
        .orderBy("month_start")
    )


def failure_cells(
    rows: DataFrame, measures: Measures = DASHBOARD_MEASURES
) -> DataFrame:
    """Return the long-format failure matrix: record count, downtime ratio and OEE per machine, shift and failure type."""
    cell_totals = totals(measures.rated(rows), "machine_id", "shift", failure_label())
    return cell_totals.select(
        "machine_id",
        "shift",
        "failure_type",
        "record_count",
        *measures.columns("downtime_ratio", "oee"),
    )


def failure_pivot(rows: DataFrame, codes: Sequence[str] = FAILURE_CODES) -> DataFrame:
    """Return the wide-format failure matrix, with a count and a downtime ratio per failure code.

    The schema is fixed: one column pair per code, plus ``no_failure`` and, for unrecognised codes,
    ``other``. A cell without records has a null ratio.
    """
    categories = [*map(str.lower, codes), "no_failure", "other"]
    is_known_code = col("failure_type").isin(*codes)
    category = (
        when(~is_failure(), "no_failure")
        .when(is_known_code, lower("failure_type"))
        .otherwise("other")
    )
    return (
        totals(rows, "machine_id", "shift", category.alias("cell"))
        .groupBy("machine_id", "shift")
        .pivot("cell", categories)
        .agg(
            first("record_count").alias("count"),
            first(DASHBOARD_MEASURES.downtime_ratio()).alias("downtime_ratio"),
        )
        .fillna(0, [f"{name}_count" for name in categories])
    )


def oee_decomposition(
    rows: DataFrame,
    machines: DataFrame,
    path: Sequence[str] = DRILL_PATH,
    measures: Measures = DASHBOARD_MEASURES,
) -> DataFrame:
    """Roll up OEE at every level of a drill-down path, starting with the plant total at ``depth`` 0.

    Lines can span sections, so a node is identified by its full path. ``depth`` distinguishes the
    nulls introduced by the rollup from null dimension attributes.
    """
    leaves = join_machine(
        totals(measures.rated(rows), "machine_id", "shift"),
        machines,
        keep_unmatched=True,
    )
    depth = (len(path) - bit_count(grouping_id())).alias("depth")
    nodes = leaves.rollup(*path).agg(depth, *sum_exprs_for(leaves))
    return nodes.select("depth", *path, "record_count", *measures.columns("oee"))


def monthly_failure_mix(rows: DataFrame) -> DataFrame:
    """Count failures per month and failure type."""
    return (
        totals(failures(not_null(rows, "shift_date")), month_start(), "failure_type")
        .select("month_start", "failure_type", "failure_count")
        .orderBy("month_start", "failure_type")
    )


def measure_cube(
    rows: DataFrame,
    machines: DataFrame,
    calendar: DateRange = REPORTING_YEAR,
    measures: Measures = DASHBOARD_MEASURES,
) -> DataFrame:
    """Compute all measures for every grouping set of section, machine type, quarter and shift.

    ``rolled_up`` is a bitmask of the rolled-up attributes, with section as the most significant bit.
    The cube expands each input row into 16, so the input is pre-aggregated by the four attributes.
    """
    quarter = when(
        calendar.contains("shift_date"), trunc("shift_date", "quarter")
    ).alias("quarter")
    rows = measures.rated(rows)
    machine_totals = join_machine(
        totals(rows, "machine_id", quarter, "shift"), machines, keep_unmatched=True
    )
    return (
        totals(machine_totals, *CUBE_ATTRIBUTES)
        .withColumn("quarter", quarter_label("quarter"))
        .cube(*CUBE_ATTRIBUTES)
        .agg(grouping_id().cast("int").alias("rolled_up"), *sum_exprs_for(rows))
        .select("rolled_up", *CUBE_ATTRIBUTES, *measures.columns(*MEASURE_NAMES))
    )


def daily_totals(rows: DataFrame, calendar: DateRange = REPORTING_YEAR) -> DataFrame:
    """Join daily production totals to the date dimension, zero-filling days without production."""
    return _join_daily_totals(
        date_dimension(rows.sparkSession, calendar), rows, calendar
    ).select(
        *DIM_DATE.names,
        null_to_zero("record_count").alias("record_count"),
        *DASHBOARD_MEASURES.columns("total_units"),
        null_to_zero("defects").alias("total_defects"),
        *DASHBOARD_MEASURES.columns("total_downtime_min"),
    )


def week_measures(
    rows: DataFrame,
    first_weekdays: Sequence[str] = ("Sunday", "Monday"),
    calendar: DateRange = REPORTING_YEAR,
    measures: Measures = DASHBOARD_MEASURES,
) -> DataFrame:
    """Return the record count and OEE of every calendar week, for each week start day in ``first_weekdays``."""
    rows = measures.rated(rows)
    date_dims = [
        locale_date_dimension(rows.sparkSession, weekday, calendar).withColumn(
            "first_weekday", lit(weekday)
        )
        for weekday in first_weekdays
    ]
    return (
        _join_daily_totals(reduce(DataFrame.unionByName, date_dims), rows, calendar)
        .groupBy("first_weekday", "year", "week_number")
        .agg(
            F.min("date_key").alias("first_day"),
            F.max("date_key").alias("last_day"),
            null_to_zero(F.sum(col("record_count") * col("is_weekend"))).alias(
                "weekend_records"
            ),
            *sum_exprs_for(rows),
        )
        .select(
            "first_weekday",
            "year",
            "week_number",
            "first_day",
            "last_day",
            "record_count",
            "weekend_records",
            *measures.columns("oee"),
        )
    )


def _join_daily_totals(
    date_dim: DataFrame, rows: DataFrame, calendar: DateRange
) -> DataFrame:
    return date_dim.join(
        totals(within(rows, calendar), col("shift_date").alias("date_key")),
        "date_key",
        "left",
    )
