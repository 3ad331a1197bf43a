"""Totals: additive aggregates (sums and counts) of production records.

Totals keep their source column names and add ``record_count`` and ``failure_count``. They can be
re-aggregated, so an operator that starts with ``totals`` accepts either raw records or
finer-grained totals. This lets a job aggregate the fact table once, map-side, and then run joins,
windows or rollups on the much smaller result. Spark prunes unused sums and does not read their
source columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from plantgauge.functions.arithmetic import null_to_zero
from plantgauge.functions.failures import is_failure
from plantgauge.operators.filters import not_null
from plantgauge.schemas import TOTALS_TYPES

_COUNT_COLUMNS = ("record_count", "failure_count")
_RATED_TOTAL_COLUMNS = (*TOTALS_TYPES, "ideal_units")


def is_aggregated(df: DataFrame) -> bool:
    """Return whether ``df`` contains totals rather than individual records."""
    return "record_count" in df.columns


def as_totals(df: DataFrame) -> DataFrame:
    """Add per-record counts so records can be treated as totals. Aggregated input is returned unchanged."""
    if is_aggregated(df):
        return df
    return df.withColumns(
        {
            "record_count": lit(1).cast("long"),
            "failure_count": is_failure().cast("long"),
        }
    )


def sum_exprs(
    prefix: str = "", where: Column | None = None, over: WindowSpec | None = None
) -> list[Column]:
    """Build a sum expression for each totals column. With no values, sums are null and counts are 0.

    Args:
        prefix: Prefix for each output column name; see ``Measures.of``.
        where: Condition selecting the rows to sum. Defaults to all rows.
        over: A window to sum over, instead of a group.
    """
    return [_sum_expr(name, where, over).alias(prefix + name) for name in TOTALS_TYPES]


def sum_exprs_for(
    df: DataFrame,
    prefix: str = "",
    where: Column | None = None,
    over: WindowSpec | None = None,
) -> list[Column]:
    """Build the same expressions as ``sum_exprs``, plus the sum of ``ideal_units`` if ``df`` has that column."""
    names = _RATED_TOTAL_COLUMNS if "ideal_units" in df.columns else TOTALS_TYPES
    return [_sum_expr(name, where, over).alias(prefix + name) for name in names]


def totals(df: DataFrame, *group_by: Column | str) -> DataFrame:
    """Aggregate totals per group, or into one row without ``group_by``. Includes ``ideal_units`` if present."""
    return as_totals(df).groupBy(*group_by).agg(*sum_exprs_for(df))


def add_totals(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union and re-aggregate two totals tables with the same grouping columns."""
    return totals(
        first.unionByName(second),
        *[name for name in first.columns if name not in _RATED_TOTAL_COLUMNS],
    )


def aggregate_by_machine_day(df: DataFrame) -> DataFrame:
    """Aggregate totals by machine and date, excluding rows where either is null.

    The result has at most one row per machine and calendar day regardless of record volume, which
    bounds the partition size of per-machine windows.
    """
    return totals(not_null(df, "machine_id", "shift_date"), "machine_id", "shift_date")


def _sum_expr(name: str, where: Column | None, over: WindowSpec | None) -> Column:
    total = F.sum(name if where is None else when(where, col(name)))
    if over is not None:
        total = total.over(over)
    return null_to_zero(total) if name in _COUNT_COLUMNS else total
