"""Per-machine linear model of downtime: a baseline plus a tool wear term plus a failure penalty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from plantgauge.functions.arithmetic import null_to_zero
from plantgauge.functions.failures import is_failure
from plantgauge.operators.filters import not_null

# Estimates below this magnitude are treated as floating-point error and set to zero.
_FIT_TOLERANCE = 1e-5


def fit_downtime(records_df: DataFrame) -> DataFrame:
    """Return the least-squares coefficients and root mean squared error for each machine.

    With a binary regressor, the fit is two parallel lines: one for failed records and one for the rest.
    Their shared slope is derived from the central moments of both groups, so one aggregation fits all
    machines. Estimates are null unless a machine has both groups and wear varies within at least one.
    """
    wear = col("tool_wear_min")
    downtime = col("downtime_min")
    n_records = count("*")
    group_stats_df = (
        not_null(records_df, "machine_id", "downtime_min", "tool_wear_min")
        .groupBy("machine_id", is_failure().alias("failed"))
        .agg(
            n_records.alias("n"),
            avg(wear).alias("wear"),
            avg(downtime).alias("downtime"),
            (F.min(wear) < F.max(wear)).alias("wear_varies"),
            (var_pop(wear) * n_records).alias("sxx"),
            (covar_pop(wear, downtime) * n_records).alias("sxy"),
            (var_pop(downtime) * n_records).alias("syy"),
        )
    )

    def get_group_stat(name: str, failed: bool) -> Column:
        return F.max(when(col("failed") == failed, col(name)))

    def compute_intercept(failed: bool) -> Column:
        return get_group_stat("downtime", failed) - slope * get_group_stat(
            "wear", failed
        )

    slope = try_divide(F.sum("sxy"), F.sum("sxx"))
    residual_sum_of_squares = greatest(F.sum("syy") - slope * F.sum("sxy"), lit(0.0))
    estimates = {
        "base_min": compute_intercept(failed=False),
        "min_per_wear": slope,
        "failure_penalty_min": compute_intercept(failed=True)
        - compute_intercept(failed=False),
        "rmse_min": sqrt(residual_sum_of_squares / F.sum("n")),
    }
    has_unique_solution = (count("*") == 2) & bool_or("wear_varies")
    return (
        group_stats_df.groupBy("machine_id")
        .agg(
            F.sum("n").alias("n_records"),
            null_to_zero(get_group_stat("n", failed=True)).alias("n_failures"),
            *[
                when(has_unique_solution, estimate).alias(name)
                for name, estimate in estimates.items()
            ],
        )
        .withColumns(
            {
                name: when(F.abs(name) < _FIT_TOLERANCE, 0.0).otherwise(col(name))
                for name in estimates
            }
        )
    )
