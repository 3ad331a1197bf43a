"""Forecast next month's OEE for each machine."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    datediff,
    lit,
    try_divide,
    when,
)

from plantgauge.functions.arithmetic import null_to_zero
from plantgauge.functions.measures import REPORT_MEASURES, Measures
from plantgauge.operators.totals import as_totals, sum_exprs_for, totals
from plantgauge.sources.workspace import checkpoint

# Age at which a record's weight halves. Machines drift slowly, and individual shifts are noisy.
HALF_LIFE_DAYS = 45.0
# Weight of the plant-wide prior, in minutes of recent planned time. Stabilizes forecasts with little history.
PRIOR_MINUTES = 480.0


def forecast_oee(
    records_df: DataFrame,
    machines_df: DataFrame,
    month_start: date,
    half_life_days: float = HALF_LIFE_DAYS,
    measures: Measures = REPORT_MEASURES,
) -> DataFrame:
    """Forecast each listed machine's OEE for the month beginning on ``month_start``, using earlier records.

    The forecast is the ratio of good output to capacity, both exponentially weighted by recency.
    It shrinks towards the plant-wide OEE when the machine has little recent history.

    Returns:
        ``machine_id``, ``n_history``, ``forecast_oee``, ``actual_oee`` (null until the month has
        records) and ``plant_guess`` (the baseline forecast: plant-wide OEE over all history).
    """
    is_history = col("shift_date") < lit(month_start)
    good_units = col("units_produced") - col("defects")
    is_valid_history = (
        is_history & good_units.isNotNull() & (col("planned_time_min") > 0)
    )
    decay_weight = when(
        is_valid_history,
        F.pow(lit(0.5), datediff(lit(month_start), "shift_date") / half_life_days),
    )
    ideal_rate = lit(measures.ideal_rate)
    rated_df = measures.rated(
        records_df.filter(col("shift_date") < add_months(lit(month_start), 1))
    )
    machine_totals_df = checkpoint(
        as_totals(rated_df)
        .groupBy("machine_id")
        .agg(
            null_to_zero(F.sum(decay_weight * good_units)).alias("recent_good"),
            null_to_zero(
                F.sum(decay_weight * col("planned_time_min") * ideal_rate)
            ).alias("recent_capacity"),
            avg(when(is_history, ideal_rate)).alias("mean_rate"),
            *sum_exprs_for(rated_df, where=is_history),
            *sum_exprs_for(rated_df, "actual_", ~is_history),
        )
    )

    plant_oee = machine_totals_df.agg(
        null_to_zero(try_divide(F.sum("recent_good"), F.sum("recent_capacity")))
    ).scalar()
    prior_capacity = PRIOR_MINUTES * col("mean_rate")
    return (
        machine_totals_df.filter(col("record_count") > 0)
        .join(machines_df, "machine_id", "left_semi")
        .select(
            "machine_id",
            col("record_count").alias("n_history"),
            (
                (col("recent_good") + prior_capacity * plant_oee)
                / (col("recent_capacity") + prior_capacity)
            ).alias("forecast_oee"),
            measures.of("actual_").oee().alias("actual_oee"),
            totals(machine_totals_df)
            .select(measures.oee())
            .scalar()
            .alias("plant_guess"),
        )
    )


def forecast_errors(forecasts_df: DataFrame) -> DataFrame:
    """Return a single row with the mean absolute errors of the forecast and the plant-wide baseline."""
    actual_oee = col("actual_oee")
    return forecasts_df.agg(
        count(actual_oee).alias("n_machines"),
        avg(F.abs(col("forecast_oee") - actual_oee)).alias("forecast_error"),
        avg(F.abs(col("plant_guess") - actual_oee)).alias("plant_guess_error"),
    )
