"""Standard KPI reports over the star schema, sorted for display.

Reports with machine attributes include only machines in the dimension, and weekly or monthly reports
only dates in the calendar. Unpartitioned windows run on one row per month, section or failure type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    desc_nulls_last,
    extract,
    lag,
    lit,
    row_number,
    weekofyear,
)

from plantgauge.functions.arithmetic import null_to_zero, percent, round_half_away
from plantgauge.functions.dates import (
    REPORTING_YEAR,
    DateRange,
    month_attributes,
    month_start,
)
from plantgauge.functions.failures import failure_label, failure_type_or_null
from plantgauge.functions.measures import REPORT_MEASURES, Measures
from plantgauge.operators.filters import failures, not_null, within
from plantgauge.operators.ordering import number_rows
from plantgauge.operators.star import join_machine
from plantgauge.operators.totals import (
    is_aggregated,
    as_totals,
    sum_exprs,
    sum_exprs_for,
    totals,
)
from plantgauge.schemas import OEE_RATIOS

MACHINE_MONTH_VIEW = "vw_oee_by_machine_month"


def scorecard(facts: DataFrame, measures: Measures = REPORT_MEASURES) -> DataFrame:
    """Return a single row of plant-wide availability, performance, quality and OEE percentages."""
    return totals(measures.rated(facts)).select(*scorecard_columns(measures))


def scorecard_columns(measures: Measures = REPORT_MEASURES) -> list[Column]:
    """Build the expressions that compute the four scorecard percentages from totals."""
    return [
        percent(measures.named(name), 2).alias(f"{name}_pct") for name in OEE_RATIOS
    ]


def top_downtime_machines(
    facts: DataFrame, machines: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` machines by rounded total downtime, breaking ties by machine ID."""
    sort_keys = [desc_nulls_last("total_downtime_min"), "machine_id"]
    return (
        join_machine(totals(facts, "machine_id"), machines)
        .select(
            "machine_id",
            "machine_type",
            "plant_section",
            round_half_away(REPORT_MEASURES.total_downtime_min(), 1).alias(
                "total_downtime_min"
            ),
            percent(REPORT_MEASURES.downtime_ratio(), 2).alias("downtime_pct"),
            "failure_count",
        )
        .orderBy(*sort_keys)
        .limit(top_n)
        .withColumn("rank_no", row_number().over(Window.orderBy(*sort_keys)))
    )


def fleet_downtime_ranking(facts: DataFrame) -> DataFrame:
    """Rank all machines with records by ascending downtime, including those missing from the dimension."""
    downtime = totals(not_null(facts, "machine_id"), "machine_id").select(
        "machine_id",
        round_half_away(null_to_zero("downtime_min"), 1).alias("total_downtime_min"),
    )
    return number_rows(downtime, ["total_downtime_min", "machine_id"], "rank_no")


def weekly_defect_trend(
    facts: DataFrame, calendar: DateRange = REPORTING_YEAR, iso_year: bool = False
) -> DataFrame:
    """Compute the defect rate per year and ISO week. ``week_start`` is the first date with records.

    Args:
        iso_year: Pair each week with its ISO year. By default it is paired with the calendar year,
            as in the date dimension, so the first days of January can share week 52 with December.
    """
    year = (
        extract(lit("YEAROFWEEK"), "shift_date") if iso_year else F.year("shift_date")
    )
    return (
        as_totals(within(facts, calendar))
        .groupBy(year.alias("year"), weekofyear("shift_date").alias("week_number"))
        .agg(F.min("shift_date").alias("week_start"), *sum_exprs())
        .select(
            "year",
            "week_number",
            "week_start",
            col("defects").alias("total_defects"),
            col("units_produced").alias("total_produced"),
            percent(REPORT_MEASURES.defect_rate(), 3).alias("defect_rate_pct"),
        )
        .orderBy("year", "week_number")
    )


def shift_comparison(
    facts: DataFrame, measures: Measures = REPORT_MEASURES
) -> DataFrame:
    """Compute each shift's record count, OEE, and average downtime, output and defects.

    Raises:
        ValueError: If ``facts`` is pre-aggregated, since totals lack the non-null counts needed for averages.
    """
    if is_aggregated(facts):
        raise ValueError("means per record need single records, not totals")
    facts = measures.rated(facts)
    return (
        as_totals(facts)
        .groupBy("shift")
        .agg(
            round_half_away(avg("downtime_min"), 1).alias("avg_downtime_min"),
            round_half_away(avg("units_produced"), 1).alias("avg_units"),
            round_half_away(avg("defects"), 2).alias("avg_defects"),
            *sum_exprs_for(facts),
        )
        .select(
            "shift",
            col("record_count").alias("total_shifts"),
            "avg_downtime_min",
            "avg_units",
            "avg_defects",
            percent(measures.oee(), 2).alias("oee_pct"),
        )
        .orderBy(asc_nulls_last("shift"))
    )


def failure_pareto(facts: DataFrame) -> DataFrame:
    """Rank failure types by frequency, with their percentage of the total and two cumulative percentages.

    Tied types have the same ``cumulative_pct``, while ``running_pct`` accumulates row by row.
    """
    count = col("occurrence_count")
    count_window = Window.orderBy(count.desc())
    rank_window = Window.orderBy(count.desc(), "failure_type")
    total_failures = F.sum(count).over(Window.partitionBy())
    return (
        as_totals(failures(facts))
        .groupBy("failure_type")
        .agg(F.sum("record_count").alias("occurrence_count"))
        .withColumns(
            {
                "rank_no": row_number().over(rank_window),
                "pct_of_total": percent(count / total_failures, 1),
                "cumulative_pct": percent(
                    F.sum(count).over(count_window) / total_failures, 1
                ),
                "running_pct": percent(
                    F.sum(count).over(rank_window) / total_failures, 1
                ),
            }
        )
        .orderBy("rank_no")
    )


def machine_month_view(
    facts: DataFrame,
    machines: DataFrame,
    calendar: DateRange = REPORTING_YEAR,
    measures: Measures = REPORT_MEASURES,
) -> DataFrame:
    """Compute totals, OEE and its components per machine and month, with ratios rounded to four decimals."""
    monthly = join_machine(
        totals(within(measures.rated(facts), calendar), "machine_id", month_start()),
        machines,
    )
    return monthly.select(
        "machine_id",
        "machine_type",
        "plant_section",
        *month_attributes("month_start"),
        *[round_half_away(measures.named(name), 4).alias(name) for name in OEE_RATIOS],
        *measures.columns("total_downtime_min", "total_units"),
        col("defects").alias("total_defects"),
        col("record_count").alias("shift_count"),
    )


def machine_month_report(view: DataFrame) -> DataFrame:
    """Convert ``machine_month_view`` ratios to percentages, round again, and number rows in display order."""
    report = view.select(
        "machine_id",
        "year",
        "month",
        "month_name",
        *[percent(name, 1).alias(f"{name}_pct") for name in OEE_RATIOS],
        "total_downtime_min",
        "total_units",
        "total_defects",
    )
    return number_rows(report, ["machine_id", "year", "month"], "row_no")


def failure_matrix(facts: DataFrame, machines: DataFrame) -> DataFrame:
    """Aggregate record counts, downtime and defects by machine, shift and failure type.

    Records without a type are labelled ``No Failure``. Records whose type is that literal string
    count as failures in every other report, so they are kept in a separate row.
    """
    return (
        join_machine(
            totals(facts, "machine_id", "shift", failure_type_or_null()), machines
        )
        .select(
            "machine_id",
            "plant_section",
            "shift",
            failure_label(),
            "record_count",
            col("downtime_min").alias("total_downtime"),
            col("defects").alias("total_defects"),
        )
        .orderBy("machine_id", asc_nulls_last("shift"), "failure_type")
    )


def monthly_oee_change(
    facts: DataFrame,
    calendar: DateRange = REPORTING_YEAR,
    measures: Measures = REPORT_MEASURES,
) -> DataFrame:
    """Compute the rounded monthly OEE percentage and its change from the previous month with records."""
    return (
        totals(within(measures.rated(facts), calendar), month_start())
        .select(
            *month_attributes("month_start"),
            percent(measures.oee(), 2).alias("oee_pct"),
        )
        .withColumn(
            "prev_month_oee", lag("oee_pct").over(Window.orderBy("year", "month"))
        )
        .withColumn(
            "mom_change_pct", percent(measures.change("oee_pct", "prev_month_oee"), 2)
        )
        .orderBy("year", "month")
    )


def section_summary(
    facts: DataFrame, machines: DataFrame, measures: Measures = REPORT_MEASURES
) -> DataFrame:
    """Rank plant sections by descending OEE, with active machine count, output, defects and downtime."""
    rank = row_number().over(
        Window.orderBy(desc_nulls_last("oee_pct"), asc_nulls_last("plant_section"))
    )
    facts = measures.rated(facts)
    return (
        join_machine(totals(facts, "machine_id"), machines)
        .groupBy("plant_section")
        .agg(F.count("*").alias("machines"), *sum_exprs_for(facts))
        .select(
            "plant_section",
            "machines",
            *measures.columns("total_units"),
            col("defects").alias("total_defects"),
            percent(measures.defect_rate(), 2).alias("defect_rate_pct"),
            percent(measures.downtime_ratio(), 2).alias("downtime_pct"),
            percent(measures.oee(), 2).alias("oee_pct"),
        )
        .withColumn("rank_no", rank)
        .orderBy("rank_no")
    )
