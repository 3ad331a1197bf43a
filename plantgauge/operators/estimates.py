"""Approximate metrics based on sketches and sampling, trading accuracy for speed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from plantgauge.functions.arithmetic import nan_to_null
from plantgauge.functions.draws import KeyedRandom
from plantgauge.functions.failures import is_failure
from plantgauge.functions.measures import REPORT_MEASURES, Measures
from plantgauge.operators.dashboard import ALL_PERIODS
from plantgauge.operators.filters import not_null
from plantgauge.operators.reshape import explode_column_fields
from plantgauge.operators.star import join_machine
from plantgauge.operators.totals import sum_exprs_for, totals
from plantgauge.schemas import SENSOR_COLUMNS
from plantgauge.standards import DEFAULT_SEED

PERCENTILES = (1, 25, 50, 75, 99)
# The relative rank error of an approximate quantile is at most 1/2000.
QUANTILE_ACCURACY = 2000
# 2**14 registers: an HLL sketch of at most 16 kB, with a standard error of 0.8 percent.
SKETCH_BITS = 14
SAMPLE_FRACTION = 0.1


def estimate_section_quantiles(
    records: DataFrame,
    machines: DataFrame,
    columns: Sequence[str] = (*SENSOR_COLUMNS, "downtime_min"),
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles per section and column, using sketches merged across tasks."""

    def percentile_agg(name: str) -> Column:
        estimates = percentile_approx(
            nan_to_null(name), [p / 100 for p in percentiles], QUANTILE_ACCURACY
        )
        return struct(
            count(nan_to_null(name)).alias("n_values"), estimates.alias("estimates")
        ).alias(name)

    return (
        join_machine(records, machines, keep_unmatched=True)
        .groupBy("plant_section")
        .agg(*map(percentile_agg, columns))
        .select(
            "plant_section",
            explode_column_fields(
                {name: [col(name).alias("found")] for name in columns}
            ),
        )
        .select(
            "plant_section",
            "column_name",
            "found.n_values",
            posexplode("found.estimates").alias("place", "estimate"),
        )
        .select(
            "plant_section",
            "column_name",
            lit(list(percentiles))[col("place")].alias("percentile_no"),
            "n_values",
            "estimate",
        )
    )


def daily_machine_sketches(records: DataFrame) -> DataFrame:
    """Return one bounded-size row per day with the record count and HLL sketches of active and failing machines."""
    # HLL sketches ignore empty strings, so hash the ID to make sure an empty one is counted.
    machine_hash = xxhash64("machine_id")
    return (
        not_null(records, "machine_id", "shift_date")
        .groupBy("shift_date")
        .agg(
            count("*").alias("record_count"),
            hll_sketch_agg(machine_hash, SKETCH_BITS).alias("active"),
            hll_sketch_agg(when(is_failure(), machine_hash), SKETCH_BITS).alias(
                "failing"
            ),
        )
    )


def estimate_machine_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct active and failing machines per day, per month and overall."""
    periods = array(
        col("shift_date").cast("string"),
        date_format("shift_date", "yyyy-MM"),
        lit(ALL_PERIODS),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("record_count").alias("record_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_machines")
                for name in ("active", "failing")
            ],
        )
    )


def sample_records(
    records: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample records deterministically by ID, so a record's membership is stable as the table grows."""
    return records.filter(KeyedRandom("production_id", seed).chance("sample", fraction))


def estimate_section_oee(
    records: DataFrame,
    sample: DataFrame,
    machines: DataFrame,
    measures: Measures = REPORT_MEASURES,
) -> DataFrame:
    """Estimate each section's OEE from the sample, and report its total and sampled record counts."""
    record_counts = records.groupBy("machine_id").agg(count("*").alias("n_records"))
    per_machine = record_counts.unionByName(
        totals(measures.rated(sample), "machine_id"), allowMissingColumns=True
    )
    return (
        join_machine(per_machine, machines, keep_unmatched=True)
        .groupBy("plant_section")
        .agg(F.sum("n_records").alias("n_records"), *sum_exprs_for(per_machine))
        .select(
            "plant_section",
            "n_records",
            col("record_count").alias("n_sampled"),
            measures.oee().alias("oee_estimate"),
        )
    )
