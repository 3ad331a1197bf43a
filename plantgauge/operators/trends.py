"""KPI trends: period comparisons, rolling windows, streaks and control charts.

All windows run over daily, weekly or monthly totals, so partition size is bounded by the calendar
regardless of how many records a machine or section has.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    dayofmonth,
    explode,
    expr,
    inline,
    lag,
    last_day,
    lead,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from plantgauge.functions.arithmetic import exceeds, null_to_zero
from plantgauge.functions.dates import (
    REPORTING_YEAR,
    DateRange,
    month_start,
    week_start,
)
from plantgauge.functions.measures import (
    DASHBOARD_MEASURES,
    REPORT_MEASURES,
    Measures,
    meets_target,
    oee_band,
)
from plantgauge.operators.filters import not_null, within
from plantgauge.operators.star import join_machine
from plantgauge.operators.totals import aggregate_by_machine_day, sum_exprs_for, totals
from plantgauge.standards import KPI_TARGETS, KpiTarget

_MAX_DAYS_IN_MONTH = 31


def weekly_defect_series(rows: DataFrame) -> DataFrame:
    """Aggregate defects and output by week ending Sunday, filling missing weeks with zero counts."""
    weekly = totals(
        not_null(rows, "shift_date"), date_add(week_start(), 6).alias("filled_week")
    )
    fill_end = coalesce(
        date_sub(lead("filled_week").over(Window.orderBy("filled_week")), 1),
        "filled_week",
    )
    has_records = col("week_end") == col("filled_week")
    return (
        weekly.withColumn("until", fill_end)
        .withColumn(
            "week_end",
            explode(sequence("filled_week", "until", expr("INTERVAL 7 DAYS"))),
        )
        .select(
            "week_end",
            null_to_zero(when(has_records, col("defects"))).alias("defects"),
            null_to_zero(when(has_records, col("units_produced"))).alias("produced"),
        )
        .withColumn("defect_rate", try_divide("defects", "produced"))
        .orderBy("week_end")
    )


def month_over_month(
    rows: DataFrame,
    group_by: Sequence[str] = (),
    calendar: DateRange | None = None,
    measures: Measures = DASHBOARD_MEASURES,
) -> DataFrame:
    """Compare each group's monthly OEE with the previous calendar month, giving null if that month is missing.

    Includes all records with a date unless ``calendar`` is given. Apply date filters to the result,
    since filtering the input would drop the previous month needed for the comparison.
    """
    filtered = within(rows, calendar) if calendar else not_null(rows, "shift_date")
    monthly = totals(measures.rated(filtered), *group_by, month_start())
    return _with_monthly_change(monthly, group_by, measures).select(
        *group_by, "month_start", "oee", "prev_oee", "mom_change"
    )


def check_kpi_targets(
    rows: DataFrame,
    machines: DataFrame,
    targets: Sequence[KpiTarget] = KPI_TARGETS,
    calendar: DateRange = REPORTING_YEAR,
    measures: Measures = REPORT_MEASURES,
) -> DataFrame:
    """Return the KPI value and whether it meets the target, per machine in ``machines``, month and target."""
    filtered = within(measures.rated(rows), calendar)
    monthly = totals(filtered, "machine_id", month_start()).join(
        machines, "machine_id", "left_semi"
    )
    checks = []
    for target in targets:
        value = (
            col("mom_change")
            if target.kpi == "mom_change"
            else measures.named(target.kpi)
        )
        checks.append(
            struct(
                lit(target.kpi).alias("kpi"),
                value.cast("double").alias("kpi_value"),
                lit(float(target.value)).alias("target"),
                meets_target(value, target).alias("met"),
            )
        )
    monthly_changes = _with_monthly_change(monthly, ["machine_id"], measures)
    return monthly_changes.select("machine_id", "month_start", inline(array(*checks)))


def month_to_date(
    rows: DataFrame,
    machines: DataFrame,
    calendar: DateRange = REPORTING_YEAR,
    measures: Measures = DASHBOARD_MEASURES,
) -> DataFrame:
    """Compare each section's month-to-date OEE with the same period of the previous month.

    The last day of a month is compared with the entire previous month.
    """
    daily = totals(
        join_machine(within(measures.rated(rows), calendar), machines),
        "plant_section",
        "shift_date",
    )

    # Emit each day twice, in its own month and as history in the next, so that one running sum
    # per section and month covers both periods without a self-join.
    is_history = col("is_history")
    is_month_end = ~is_history & (col("shift_date") == last_day("shift_date"))
    window_columns = {
        "month": add_months(month_start(), is_history.cast("int")),
        "day_no": when(is_month_end, _MAX_DAYS_IN_MONTH).otherwise(
            dayofmonth("shift_date")
        ),
    }
    mtd_window = Window.partitionBy("plant_section", "month").orderBy("day_no")
    return (
        daily.withColumn("is_history", explode(lit([False, True])))
        .withColumns(window_columns)
        .select(
            "*",
            *sum_exprs_for(daily, "now_", ~is_history, mtd_window),
            *sum_exprs_for(daily, "then_", is_history, mtd_window),
        )
        .filter(~is_history)
        .select(
            "plant_section",
            "shift_date",
            measures.of("now_").oee().alias("oee"),
            when(col("then_record_count") > 0, measures.of("then_").oee()).alias(
                "prev_oee"
            ),
        )
        .withColumn("mom_change", measures.change("oee", "prev_oee"))
    )


def rolling_oee(
    rows: DataFrame,
    window_days: Sequence[int] = (7, 28),
    measures: Measures = REPORT_MEASURES,
) -> DataFrame:
    """Compute daily and rolling OEE per machine and day with records, using trailing calendar-day windows."""
    machine_window = Window.partitionBy("machine_id").orderBy("day_no")
    daily = aggregate_by_machine_day(measures.rated(rows))
    rolling_sums = [
        sum_exprs_for(
            daily, f"last{days}_", over=machine_window.rangeBetween(1 - days, 0)
        )
        for days in window_days
    ]
    return (
        daily.withColumn("day_no", unix_date("shift_date"))
        .select("*", *chain.from_iterable(rolling_sums))
        .select(
            "machine_id",
            "shift_date",
            measures.oee().alias("oee_1d"),
            *[
                measures.of(f"last{days}_").oee().alias(f"oee_{days}d")
                for days in window_days
            ],
            col(f"last{max(window_days)}_record_count").alias(
                f"records_{max(window_days)}d"
            ),
        )
    )


def low_oee_streaks(
    rows: DataFrame, min_days: int = 3, measures: Measures = REPORT_MEASURES
) -> DataFrame:
    """Find streaks of consecutive production days in the red OEE band, ignoring days without records."""
    is_red = oee_band("oee").eqNullSafe("red")
    streak_id = count_if(~is_red).over(
        Window.partitionBy("machine_id").orderBy("shift_date")
    )
    return (
        aggregate_by_machine_day(measures.rated(rows))
        .select("machine_id", "shift_date", *measures.columns("oee"))
        .withColumn("streak", streak_id)
        .filter(is_red)
        .groupBy("machine_id", "streak")
        .agg(
            F.min("shift_date").alias("first_date"),
            F.max("shift_date").alias("last_date"),
            count("*").alias("n_days"),
            F.min("oee").alias("worst_oee"),
        )
        .filter(col("n_days") >= min_days)
        .drop("streak")
    )


def defect_control_chart(records: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Return days above each machine's p-chart upper control limit. Invalid defect counts are excluded."""
    units = col("units_produced")
    defects = col("defects")
    center = col("center_rate")
    machine_window = Window.partitionBy("machine_id")
    return (
        aggregate_by_machine_day(
            records.filter((units > 0) & defects.between(0, units))
        )
        .select(
            "machine_id",
            "shift_date",
            units.alias("total_units"),
            defects.alias("total_defects"),
            *REPORT_MEASURES.columns("defect_rate"),
            (
                F.sum(defects).over(machine_window) / F.sum(units).over(machine_window)
            ).alias("center_rate"),
        )
        .withColumn(
            "upper_limit",
            center + sigmas * sqrt(center * (1 - center) / col("total_units")),
        )
        .filter(exceeds("defect_rate", col("upper_limit")))
    )


def _with_monthly_change(
    monthly: DataFrame, group_by: Sequence[str], measures: Measures
) -> DataFrame:
    group_window = Window.partitionBy(*group_by).orderBy("month_start")
    has_prev_month = lag("month_start").over(group_window) == add_months(
        "month_start", -1
    )
    return (
        monthly.withColumn("oee", measures.oee())
        .withColumn("prev_oee", when(has_prev_month, lag("oee").over(group_window)))
        .withColumn("mom_change", measures.change("oee", "prev_oee"))
    )
