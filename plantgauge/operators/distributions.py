"""Histograms, correlations and outlier detection for numeric columns. Null and NaN values are ignored."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    explode,
    floor,
    inline,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from plantgauge.functions.arithmetic import (
    TOLERANCE,
    clip,
    exceeds,
    falls_below,
    named,
    nan_to_null,
    null_to_zero,
)
from plantgauge.operators.filters import not_null
from plantgauge.operators.joins import lookup
from plantgauge.operators.quantiles import exact_quantiles
from plantgauge.operators.reshape import explode_column_fields
from plantgauge.sources.workspace import materialize

HISTOGRAM_BINS = 40
FENCE_FACTOR = 1.5


def histograms(
    df: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute each column's mean and equal-width histogram from minimum to maximum, including empty bins.

    Bins include their lower edge, and the last bin also includes the maximum. A constant column's range
    is padded by 0.5 on each side, and a column without values produces no rows. One scan computes the
    ranges of all columns, and a second computes the bin counts.
    """
    values = df.select(*[nan_to_null(named(name)).alias(name) for name in columns])
    stats = values.agg(
        *[_histogram_stats(named(name), bins).alias(name) for name in columns]
    ).first()

    def assign_bin(name: str) -> Column:
        bin_offset = try_divide(
            named(name) - lit(stats[name].low) + TOLERANCE, lit(stats[name].width)
        )
        return when(
            named(name).isNotNull(), least(floor(bin_offset) + 1, lit(bins))
        ).cast("int")

    def get_stat(field: str) -> Column:
        return array(*[lit(stats[name][field]).cast("double") for name in columns])[
            col("column")
        ]

    counts = (
        values.select(
            posexplode(array(*map(assign_bin, columns))).alias("column", "bin_no")
        )
        .transform(not_null, "bin_no")
        .groupBy("column", "bin_no")
        .count()
    )
    counts_by_bin = map_from_entries(collect_list(struct("bin_no", "count")))
    return (
        counts.groupBy("column")
        .agg(counts_by_bin.alias("filled"))
        .withColumn("bin_no", explode(sequence(lit(1), lit(bins))))
        .select(
            lit(list(columns))[col("column")].alias("column_name"),
            "bin_no",
            (get_stat("low") + (col("bin_no") - 1) * get_stat("width")).alias(
                "bin_low"
            ),
            (get_stat("low") + col("bin_no") * get_stat("width")).alias("bin_high"),
            null_to_zero(try_element_at("filled", "bin_no")).alias("n_values"),
            get_stat("mean").alias("column_mean"),
        )
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over pairwise-complete rows, in a single scan.

    ``column_a`` is the one that appears later in ``columns``. The coefficient is null when either column
    is constant on those rows. Rows are aggregated to moments before being exploded into pairs, which
    avoids multiplying the input row count by the number of pairs.
    """
    pairs = [(later, earlier) for earlier, later in combinations(columns, 2)]
    n = col("n")
    pair_window = Window.partitionBy("pair")
    mean_offsets = {
        f"{side}_shift": col(side).total / n
        - F.sum(col(side).total).over(pair_window) / F.sum(n).over(pair_window)
        for side in "ab"
    }
    norms = {
        side: sqrt(F.sum(n * (col(side).variance + col(f"{side}_shift") ** 2)))
        for side in "ab"
    }
    co_moment = F.sum(n * (col("covariance") + col("a_shift") * col("b_shift")))
    coefficient = try_divide(co_moment, norms["a"] * norms["b"])

    # Spark's corr raises on a constant column, and rounding error can make its variance slightly nonzero.
    both_vary = (F.min("a.low") < F.max("a.high")) & (F.min("b.low") < F.max("b.high"))
    correlations_df = (
        _pairwise_moments(df, columns, pairs)
        .withColumns(mean_offsets)
        .groupBy("pair")
        .agg(
            F.sum(n).alias("n_pairs"), when(both_vary, coefficient).alias("correlation")
        )
    )
    all_pairs_df = df.sparkSession.range(len(pairs), numPartitions=1).select(
        col("id").cast("int").alias("pair")
    )
    return all_pairs_df.join(correlations_df, "pair", "left").select(
        lit([a for a, _ in pairs])[col("pair")].alias("column_a"),
        lit([b for _, b in pairs])[col("pair")].alias("column_b"),
        null_to_zero("n_pairs").alias("n_pairs"),
        clip(col("correlation"), -1.0, 1.0).alias("correlation"),
    )


def iqr_fences(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    factor: float = FENCE_FACTOR,
) -> DataFrame:
    """Compute exact quartiles per column and group, with fences ``factor`` times the IQR below Q1 and above Q3."""
    margin = (col("q3") - col("q1")) * factor
    quartiles = exact_quantiles(df, columns, {"q1": 0.25, "q3": 0.75}, by)
    return quartiles.withColumns(
        {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
    )


def iqr_outlier_counts(
    df: DataFrame, columns: Sequence[str], factor: float = FENCE_FACTOR
) -> DataFrame:
    """Return each column's IQR fences, outlier count, and outliers as a percentage of all rows."""
    fences = {
        row.column_name: row.asDict()
        for row in iqr_fences(df, columns, factor=factor).collect()
    }

    def get_stat(name: str, field: str) -> Column:
        return lit(fences.get(name, {}).get(field)).cast("double").alias(field)

    def count_outliers(name: str) -> Column:
        return count_if(
            _is_outlier(
                nan_to_null(named(name)),
                get_stat(name, "lower_fence"),
                get_stat(name, "upper_fence"),
            )
        )

    counts = df.agg(
        count("*").alias("n_rows"),
        array(*map(count_outliers, columns)).alias("outliers"),
    )
    fields_by_column = {
        name: [
            *[
                get_stat(name, field)
                for field in ("q1", "q3", "lower_fence", "upper_fence")
            ],
            col("outliers")[index].alias("n_outliers"),
            try_divide(col("outliers")[index] * 100, "n_rows").alias("outlier_pct"),
        ]
        for index, name in enumerate(columns)
    }
    return counts.select(explode_column_fields(fields_by_column))


def machine_outliers(
    records: DataFrame, columns: Sequence[str], factor: float = FENCE_FACTOR
) -> DataFrame:
    """Return one row per record and column whose value lies outside that machine's IQR fences."""
    records = not_null(records, "machine_id")
    fences = iqr_fences(records, columns, ["machine_id"], factor)
    # Pivot to one row per machine, so that each record is joined once rather than once per column.
    pivot_exprs = [
        F.max(when(col("column_name") == name, col(fence_col))).alias(
            f"{fence_col}_{index}"
        )
        for index, name in enumerate(columns)
        for fence_col in ("lower_fence", "upper_fence")
    ]
    machine_fences = materialize(fences.groupBy("machine_id").agg(*pivot_exprs))
    fields_by_column = {
        name: [
            nan_to_null(named(name)).alias("sensor_value"),
            col(f"lower_fence_{index}").alias("lower_fence"),
            col(f"upper_fence_{index}").alias("upper_fence"),
        ]
        for index, name in enumerate(columns)
    }
    return (
        lookup(records, machine_fences, ["machine_id"])
        .select("production_id", "machine_id", explode_column_fields(fields_by_column))
        .filter(
            _is_outlier(col("sensor_value"), col("lower_fence"), col("upper_fence"))
        )
        .select(
            "production_id",
            "column_name",
            "machine_id",
            "sensor_value",
            "lower_fence",
            "upper_fence",
        )
    )


def _pairwise_moments(
    df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the moments of each ``pair`` within each group of rows that share a null pattern."""
    values = df.select(
        *[nan_to_null(named(name)).cast("double").alias(name) for name in columns]
    )
    agg_funcs = {"total": F.sum, "variance": var_pop, "low": F.min, "high": F.max}
    stats = {
        name: struct(
            *[func(named(name)).alias(field) for field, func in agg_funcs.items()]
        )
        for name in columns
    }
    pair_structs = [
        struct(
            lit(index).alias("pair"),
            stats[a].alias("a"),
            stats[b].alias("b"),
            covar_pop(named(a), named(b)).alias("covariance"),
        )
        for index, (a, b) in enumerate(pairs)
    ]
    # A null bitmask makes a narrow grouping key, which keeps the aggregate eligible for code generation.
    null_bits = [
        named(name).isNull().cast("bigint") * (1 << index % 63)
        for index, name in enumerate(columns)
    ]
    groups = values.groupBy(
        *[sum(null_bits[start : start + 63]) for start in range(0, len(null_bits), 63)]
    )
    moments = groups.agg(
        count("*").alias("n"), array(*pair_structs).alias("pairs")
    ).select("n", inline("pairs"))
    return moments.filter(col("a.total").isNotNull() & col("b.total").isNotNull())


def _is_outlier(value: Column, lower: Column, upper: Column) -> Column:
    return falls_below(value, lower) | exceeds(value, upper)


def _histogram_stats(value: Column, bins: int) -> Column:
    margin = when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    low = F.min(value) - margin
    high = F.max(value) + margin
    return struct(
        low.alias("low"), ((high - low) / bins).alias("width"), avg(value).alias("mean")
    )
