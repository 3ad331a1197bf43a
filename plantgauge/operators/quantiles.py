"""Exact quantiles in bounded memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    floor,
    percentile,
    when,
)

from plantgauge.functions.arithmetic import named, nan_to_null
from plantgauge.operators.ordering import number_rows
from plantgauge.operators.reshape import explode_column_fields, unpivot_non_missing

# Maximum number of distinct values held in memory per group (a few megabytes).
MAX_DISTINCT_VALUES = 100_000


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    fractions: Mapping[str, float],
    by: Sequence[str] = (),
    max_distinct: int = MAX_DISTINCT_VALUES,
) -> DataFrame:
    """Compute quantiles per column and group, interpolated linearly at zero-based rank ``(n - 1) * p``.

    Spark's ``percentile`` counts each distinct value in memory. That is fast and robust to skewed
    groups, but only safe for low-cardinality columns, so cardinality is checked first.
    High-cardinality columns use a distributed sort followed by a lookup of the target ranks.

    Returns:
        ``by``, ``column_name`` and one column per key of ``fractions``, for each group and column
        that has a value other than null and NaN.
    """
    low_cardinality, high_cardinality = _split_by_cardinality(
        rows, columns, max_distinct
    )
    results = [
        method(rows, subset, fractions, by)
        for method, subset in (
            (_quantiles_by_counting, low_cardinality),
            (_quantiles_by_sorting, high_cardinality),
        )
        if subset
    ]
    return reduce(DataFrame.unionByName, results)


def _split_by_cardinality(
    rows: DataFrame, columns: Sequence[str], max_distinct: int
) -> tuple[list[str], list[str]]:
    """Split columns into low-cardinality (e.g. a sensor with 0.1 resolution) and high-cardinality lists."""
    distinct_counts = rows.agg(
        *[approx_count_distinct(named(name), 0.2) for name in columns]
    ).first()
    low_cardinality = [
        name
        for name, n_distinct in zip(columns, distinct_counts)
        if n_distinct <= max_distinct
    ]
    return low_cardinality, [name for name in columns if name not in low_cardinality]


def _quantiles_by_counting(
    rows: DataFrame,
    columns: Sequence[str],
    fractions: Mapping[str, float],
    by: Sequence[str],
) -> DataFrame:
    probs = list(fractions.values())
    wide = rows.groupBy(*by).agg(
        *[percentile(nan_to_null(named(name)), probs).alias(name) for name in columns]
    )
    return (
        wide.select(
            *by,
            explode_column_fields(
                {name: [named(name).alias("found")] for name in columns}
            ),
        )
        .filter(col("found").isNotNull())
        .select(
            *by,
            "column_name",
            *[
                col("found")[index].alias(label)
                for index, label in enumerate(fractions)
            ],
        )
    )


def _quantiles_by_sorting(
    rows: DataFrame,
    columns: Sequence[str],
    fractions: Mapping[str, float],
    by: Sequence[str],
) -> DataFrame:
    group_keys = [*by, "column_name"]
    ordered = number_rows(
        unpivot_non_missing(rows, columns, by), [*group_keys, "value"], "position"
    )
    group_ranges = ordered.groupBy(*group_keys).agg(
        F.min("position").alias("first"), count("*").alias("n")
    )

    ranks = {label: (col("n") - 1) * fraction for label, fraction in fractions.items()}
    bounds = [
        col("first") + round_fn(rank)
        for rank in ranks.values()
        for round_fn in (floor, ceil)
    ]
    target_positions = group_ranges.withColumn(
        "position", explode(array_distinct(array(*bounds)))
    )

    def value_at(rank: Column) -> Column:
        return F.max(when(col("position") == col("first") + rank, col("value")))

    def interpolate(rank: Column) -> Column:
        lower = value_at(floor(rank))
        upper = value_at(ceil(rank))
        return when(lower == upper, lower).otherwise(
            lower + (upper - lower) * (rank - floor(rank))
        )

    return (
        target_positions.join(ordered.select("position", "value"), "position")
        .groupBy(*group_keys, "n")
        .agg(*[interpolate(rank).alias(label) for label, rank in ranks.items()])
        .drop("n")
    )
