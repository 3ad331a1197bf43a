"""Row-level OEE and its unweighted means, used by the exploratory charts.

The mean of clipped row values differs from the ratio of sums used in the reports because it weights
short and long shifts equally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, when

from plantgauge.functions.arithmetic import clip, ieee_divide, null_to_zero
from plantgauge.functions.dates import month_start
from plantgauge.operators.filters import not_null
from plantgauge.operators.ordering import RANKING_DIGITS, number_rows
from plantgauge.schemas import OEE_RATIOS
from plantgauge.standards import IDEAL_UNITS_PER_MINUTE, OEE_TARGET


def with_row_oee(
    records: DataFrame, ideal_rate: Column | float = IDEAL_UNITS_PER_MINUTE
) -> DataFrame:
    """Add ``availability``, ``performance``, ``quality`` and ``oee``, each clipped to [0, 1].

    OEE is the product of the three unclipped factors. Output with zero run time gives infinite
    performance, which clips to 1. 0/0 is null, and quality uses a denominator of 1 for zero output.
    """
    run_time = col("run_time_min")
    units = col("units_produced")
    factors = {
        "availability": ieee_divide(run_time, col("planned_time_min")),
        "performance": ieee_divide(units, run_time * ideal_rate),
        "quality": (units - col("defects")) / when(units == 0, 1).otherwise(units),
    }
    return (
        records.withColumns(factors)
        .withColumn("oee", col("availability") * col("performance") * col("quality"))
        .withColumns({name: clip(col(name), 0.0, 1.0) for name in OEE_RATIOS})
    )


def summarise_oee(cleaned: DataFrame) -> DataFrame:
    """Return a single row with the mean of each ratio, total units and defects, and the defect rate."""
    return cleaned.agg(
        *[avg(name).alias(f"mean_{name}") for name in OEE_RATIOS],
        null_to_zero(F.sum("units_produced")).alias("total_units"),
        null_to_zero(F.sum("defects")).alias("total_defects"),
    ).withColumn("defect_rate", try_divide("total_defects", "total_units"))


def monthly_means(cleaned: DataFrame) -> DataFrame:
    """Compute the mean OEE for each month with records."""
    return (
        not_null(cleaned, "shift_date")
        .groupBy(month_start())
        .agg(count("oee").alias("n_values"), avg("oee").alias("mean_oee"))
        .orderBy("month_start")
    )


def machine_ranking(cleaned: DataFrame, target: float = OEE_TARGET) -> DataFrame:
    """Rank machines by descending mean OEE, adding the plant-wide mean and the target."""
    machine_totals = cleaned.groupBy("machine_id").agg(
        F.sum("oee").alias("oee_sum"), count("oee").alias("n_values")
    )
    mean = try_divide("oee_sum", "n_values")
    # Records with a null machine_id count towards the plant mean, so rank them last and drop them afterwards.
    sort_keys = [
        col("machine_id").isNull(),
        F.round(mean, RANKING_DIGITS).desc_nulls_last(),
        "machine_id",
    ]
    ranked = number_rows(machine_totals, sort_keys, "rank_no")
    plant_mean = ranked.agg(try_divide(F.sum("oee_sum"), F.sum("n_values"))).scalar()
    return not_null(ranked, "machine_id").select(
        "machine_id",
        mean.alias("mean_oee"),
        plant_mean.alias("plant_mean"),
        lit(target).alias("target"),
        "rank_no",
    )
