"""Data profiling: shape, missing values, duplicates, summary statistics, value counts and failure flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from plantgauge.functions.arithmetic import (
    named,
    nan_to_null,
    null_to_zero,
    round_half_even,
)
from plantgauge.functions.failures import active_flag_count, first_active_flag
from plantgauge.functions.text import empty_to_null
from plantgauge.operators.filters import not_null
from plantgauge.operators.ordering import number_rows
from plantgauge.operators.quantiles import exact_quantiles
from plantgauge.operators.reshape import explode_column_fields
from plantgauge.standards import FAILURE_CODES, NO_FAILURE

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
STATISTICS = ("mean", "std_dev", "min_value", *QUARTILES, "max_value")


def shape(rows: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, missing and non-missing counts, and the table size.

    Nulls, NaNs and empty strings count as missing.
    """
    non_missing_counts = array(
        *[count(_missing_as_null(field)) for field in rows.schema]
    )
    column_fields = {
        field.name: [
            lit(index + 1).alias("column_no"),
            lit(field.dataType.simpleString()).alias("data_type"),
            col("present")[index].alias("n_values"),
        ]
        for index, field in enumerate(rows.schema)
    }
    return (
        rows.agg(count("*").alias("n_rows"), non_missing_counts.alias("present"))
        .select(
            explode_column_fields(column_fields),
            "n_rows",
            lit(len(column_fields)).alias("n_columns"),
        )
        .withColumn("n_missing", col("n_rows") - col("n_values"))
    )


def duplicate_count(rows: DataFrame) -> DataFrame:
    """Return one row with ``duplicate_rows``: total minus distinct rows, treating missing values as equal."""
    normalized = [
        _missing_as_null(field).alias(f"cell_{index}")
        for index, field in enumerate(rows.schema)
    ]
    return (
        rows.groupBy(*normalized)
        .count()
        .agg(null_to_zero(F.sum(col("count") - 1)).alias("duplicate_rows"))
    )


def describe(
    rows: DataFrame, columns: Sequence[str] | None = None, digits: int = 2
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per non-empty numeric column."""
    columns = _numeric_columns(rows) if columns is None else columns
    agg_funcs = {
        "n_values": count,
        "mean": avg,
        "std_dev": stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }

    def build_stats(name: str) -> Column:
        value = nan_to_null(named(name))
        return struct(
            lit(name).alias("column_name"),
            *[fn(value).alias(label) for label, fn in agg_funcs.items()],
        )

    stats = rows.agg(array(*map(build_stats, columns)).alias("moments")).select(
        inline("moments")
    )
    return stats.join(exact_quantiles(rows, columns, QUARTILES), "column_name").select(
        "column_name",
        "n_values",
        *[round_half_even(name, digits).alias(name) for name in STATISTICS],
    )


def profile(rows: DataFrame) -> DataFrame:
    """Combine ``shape``, ``duplicate_count`` and ``describe`` into one row per column.

    ``inferred_kind`` is ``number`` for numeric or entirely missing columns, and ``text`` otherwise.
    """
    numeric_columns = _numeric_columns(rows)
    if numeric_columns:
        column_stats = shape(rows).join(
            describe(rows, numeric_columns).drop("n_values"), "column_name", "left"
        )
    else:
        column_stats = shape(rows).withColumns(
            {name: lit(None).cast("double") for name in STATISTICS}
        )
    is_numeric_or_empty = col("column_name").isin(numeric_columns) | (
        col("n_values") == 0
    )
    return column_stats.select(
        "column_name",
        "column_no",
        when(is_numeric_or_empty, "number").otherwise("text").alias("inferred_kind"),
        "n_rows",
        "n_columns",
        duplicate_count(rows).scalar().alias("duplicate_rows"),
        "n_missing",
        "n_values",
        *STATISTICS,
    ).orderBy("column_no")


def value_counts(rows: DataFrame, column: str) -> DataFrame:
    """Count occurrences of each non-null value in a column, most frequent first."""
    categories = not_null(rows.select(named(column).alias("category")), "category")
    counts = categories.groupBy("category").agg(count("*").alias("n_rows"))
    ranked = number_rows(counts, [desc("n_rows"), "category"], "rank_no")
    return ranked.select(
        lit(column).alias("column_name"),
        "category",
        "n_rows",
        col("rank_no").cast("int"),
    )


def coverage(records: DataFrame) -> DataFrame:
    """Return one row with the record count, distinct machine and day counts, and first and last dates."""
    return records.agg(
        count("*").alias("n_rows"),
        count_distinct("machine_id").alias("n_machines"),
        count_distinct("shift_date").alias("n_days"),
        F.min("shift_date").alias("first_date"),
        F.max("shift_date").alias("last_date"),
    )


def failure_rate(readings: DataFrame) -> DataFrame:
    """Compute the percentage of readings with a machine failure, overall and per product type."""
    count_exprs = {
        "n_rows": count("*"),
        "n_known": count("machine_failure"),
        "n_failures": null_to_zero(F.sum("machine_failure")),
    }
    by_type = readings.groupBy("product_type").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    overall = by_type.agg(
        *[null_to_zero(F.sum(name)).alias(name) for name in count_exprs]
    )
    return (
        by_type.withColumn("scope", lit("type"))
        .unionByName(overall.withColumn("scope", lit("all")), allowMissingColumns=True)
        .select(
            "scope",
            "product_type",
            *count_exprs,
            try_divide(col("n_failures") * 100, "n_known").alias("failure_rate_pct"),
        )
    )


def failure_flag_totals(readings: DataFrame) -> DataFrame:
    """Sum each failure cause flag, least frequent first. A reading with multiple flags counts towards each."""
    flag_totals = readings.agg(
        *[null_to_zero(F.sum(code.lower())).alias(code) for code in FAILURE_CODES]
    )
    rank = row_number().over(Window.orderBy("total", "flag"))
    return flag_totals.unpivot([], list(FAILURE_CODES), "flag", "total").withColumn(
        "rank_no", rank
    )


def check_failure_label_consistency(readings: DataFrame) -> DataFrame:
    """Count readings by failure type, cause flag count and ``machine_failure``, and mark if the last two agree."""
    machine_failure = col("machine_failure")
    n_flags = col("n_flags")
    return (
        readings.groupBy(
            coalesce(first_active_flag(), lit(NO_FAILURE)).alias("failure_type"),
            active_flag_count().alias("n_flags"),
            "machine_failure",
        )
        .agg(count("*").alias("n_rows"))
        .withColumn("agrees", machine_failure == (n_flags > 0).cast("int"))
    )


def _numeric_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def _missing_as_null(field: StructField) -> Column:
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return nan_to_null(named(field.name))
    if isinstance(field.dataType, StringType):
        return empty_to_null(named(field.name))
    return named(field.name)
