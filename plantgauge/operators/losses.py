"""OEE loss analysis, and metrics adjusted for machine type rates and planned stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    inline,
    lag,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from plantgauge.functions.arithmetic import TOLERANCE, null_to_zero, round_half_away
from plantgauge.functions.dates import REPORTING_YEAR, DateRange, month_start
from plantgauge.functions.measures import REPORT_MEASURES, Measures
from plantgauge.operators.filters import not_null, within
from plantgauge.operators.star import join_machine
from plantgauge.operators.totals import sum_exprs_for, totals
from plantgauge.schemas import MACHINE_SHIFT_KEY
from plantgauge.sources.workspace import checkpoint
from plantgauge.standards import IDEAL_UNITS_PER_MINUTE


def oee_at_type_rates(
    rows: DataFrame,
    machines: DataFrame,
    rates: DataFrame,
    measures: Measures = REPORT_MEASURES,
) -> DataFrame:
    """Compute performance and OEE per section and line, using both the flat and per-machine-type ideal rates.

    Machines whose type has no ``units_per_min`` in ``rates`` fall back to the flat rate.
    """
    per_machine = totals(measures.rated(rows), "machine_id")
    units_at_type_rate = coalesce(
        col("run_time_min") * col("units_per_min"), measures.ideal_units()
    )
    ideal_units = col("typed_units")
    return (
        join_machine(per_machine, machines.join(rates, "machine_type", "left"))
        .groupBy("plant_section", "line")
        .agg(
            F.sum(units_at_type_rate).alias("typed_units"), *sum_exprs_for(per_machine)
        )
        .select(
            "plant_section",
            "line",
            ideal_units.alias("ideal_units"),
            measures.performance().alias("performance_flat"),
            measures.performance(ideal_units).alias("performance_typed"),
            measures.oee().alias("oee_flat"),
            measures.oee(ideal_units).alias("oee_typed"),
        )
    )


def net_availability(rows: DataFrame, planned_stops: DataFrame) -> DataFrame:
    """Compute each machine's availability before and after deducting planned stops from planned time.

    The deduction for a shift is capped at its booked downtime. Both sides are aggregated to one row
    per machine shift first, so multiple stops cannot cause join fan-out.
    """
    stop_minutes = (
        not_null(planned_stops, *MACHINE_SHIFT_KEY)
        .filter(col("duration_min") > 0)
        .groupBy(*MACHINE_SHIFT_KEY)
        .agg(F.sum("duration_min").alias("stop_min"))
    )
    deducted_minutes = greatest(
        least(null_to_zero("stop_min"), null_to_zero("downtime_min")), lit(0.0)
    )
    denominators = {
        "gross_availability": col("planned_min"),
        "net_availability": col("planned_min") - col("excused_min"),
    }
    return (
        totals(not_null(rows, *MACHINE_SHIFT_KEY), *MACHINE_SHIFT_KEY)
        .join(stop_minutes, list(MACHINE_SHIFT_KEY), "left")
        .groupBy("machine_id")
        .agg(
            null_to_zero(F.sum("planned_time_min")).alias("planned_min"),
            null_to_zero(F.sum("run_time_min")).alias("run_min"),
            F.sum(deducted_minutes).alias("excused_min"),
        )
        .withColumns(
            {
                name: when(minutes >= TOLERANCE, col("run_min") / minutes)
                for name, minutes in denominators.items()
            }
        )
    )


def loss_breakdown(
    records: DataFrame, machines: DataFrame, ideal_rate: float = IDEAL_UNITS_PER_MINUTE
) -> DataFrame:
    """Split planned minutes per line and month into the three OEE losses and productive time.

    Records with a null in any of the four input metrics are excluded, so the parts sum to the planned time.
    """
    metric_columns = ("planned_time_min", "run_time_min", "units_produced", "defects")
    planned, run, units, defects = map(col, metric_columns)
    losses = {
        "availability": planned - run,
        "performance": run - units / ideal_rate,
        "quality": defects / ideal_rate,
    }
    minute_exprs = {
        "planned_min": planned,
        **{f"{kind}_loss_min": expr for kind, expr in losses.items()},
        "productive_min": (units - defects) / ideal_rate,
    }
    max_loss = greatest(*[f"{kind}_loss_min" for kind in losses])

    machine_months = totals(
        not_null(records, "shift_date", *metric_columns), "machine_id", month_start()
    )
    return (
        totals(join_machine(machine_months, machines), "line", "month_start")
        .select(
            "line",
            "month_start",
            *[
                round_half_away(expr, 1).alias(name)
                for name, expr in minute_exprs.items()
            ],
        )
        .withColumn(
            "main_loss",
            coalesce(
                *[when(col(f"{kind}_loss_min") == max_loss, kind) for kind in losses]
            ),
        )
    )


def change_attribution(
    records: DataFrame,
    calendar: DateRange = REPORTING_YEAR,
    ideal_rate: float = IDEAL_UNITS_PER_MINUTE,
) -> DataFrame:
    """Compute each machine's contribution to the month-over-month change in plant OEE.

    Plant OEE is good units divided by capacity. A machine's monthly surplus is its good units minus
    those expected at the earlier month's plant OEE. Its contribution is the change in that surplus as
    a share of plant capacity. This captures both rate effects (a machine improves) and mix effects
    (an efficient machine runs more), and a month's contributions sum to its ``plant_change``.
    """
    valid = not_null(within(records, calendar), "units_produced", "defects").filter(
        col("planned_time_min") > 0
    )
    machine_months = checkpoint(
        totals(valid, "machine_id", month_start()).select(
            "machine_id",
            col("month_start").alias("own_month"),
            (col("units_produced") - col("defects")).alias("good"),
            (col("planned_time_min") * ideal_rate).alias("capacity"),
        )
    )
    surplus = col("good") - col("baseline") * col("capacity")
    return (
        machine_months.join(broadcast(_month_transitions(machine_months)), "own_month")
        .groupBy("month_start", "machine_id")
        .agg(
            F.sum(surplus * col("weight")).alias("contribution"),
            F.max("plant_change").alias("plant_change"),
        )
    )


def top_machines_by_downtime(
    records: DataFrame,
    machines: DataFrame,
    top_n: int = 3,
    calendar: DateRange = REPORTING_YEAR,
) -> DataFrame:
    """Return the ``top_n`` machines by downtime per section and month, with their share of the section total."""
    machine_months = totals(
        not_null(within(records, calendar), "downtime_min"), "machine_id", month_start()
    )
    downtime = checkpoint(
        join_machine(machine_months, machines).select(
            struct("plant_section", "month_start").alias("section_month"),
            "machine_id",
            round_half_away("downtime_min", 1).alias("total_downtime_min"),
        )
    )
    # Compute totals in a separate aggregation rather than a second window: with only a rank to
    # filter on, Spark applies the per-group top-N limit before the shuffle.
    section_totals = downtime.groupBy("section_month").agg(
        F.round(F.sum("total_downtime_min"), 1).alias("section_min")
    )
    rank = row_number().over(
        Window.partitionBy("section_month").orderBy(
            desc("total_downtime_min"), "machine_id"
        )
    )
    return (
        downtime.withColumn("rank_no", rank)
        .filter(col("rank_no") <= top_n)
        .join(section_totals, "section_month")
        .select(
            "section_month.*",
            "rank_no",
            "machine_id",
            "total_downtime_min",
            try_divide("total_downtime_min", "section_min").alias("section_share"),
        )
    )


def _month_transitions(machine_months: DataFrame) -> DataFrame:
    """Return two rows per pair of consecutive months, so at most two per calendar month.

    The later month of each pair has a positive ``weight`` and the earlier month a negative one.
    """
    month_window = Window.orderBy("month_start")
    previous_month = add_months("month_start", -1)
    month_weights = array(
        struct(
            col("month_start").alias("own_month"), (1 / col("capacity")).alias("weight")
        ),
        struct(
            previous_month.alias("own_month"),
            (-1 / col("before.capacity")).alias("weight"),
        ),
    )
    return (
        machine_months.groupBy(col("own_month").alias("month_start"))
        .agg(
            (F.sum("good") / F.sum("capacity")).alias("oee"),
            F.sum("capacity").alias("capacity"),
        )
        .withColumn(
            "before", lag(struct("month_start", "oee", "capacity")).over(month_window)
        )
        .filter(col("before.month_start") == previous_month)
        .select(
            "month_start",
            col("before.oee").alias("baseline"),
            (col("oee") - col("before.oee")).alias("plant_change"),
            inline(month_weights),
        )
    )
