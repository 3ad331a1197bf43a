"""Row filters and predicates."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, shiftright

from plantgauge.functions.dates import DateRange
from plantgauge.functions.failures import is_failure
from plantgauge.standards import SHIFTS

# Chronological sort key for a machine's records; see ``filter_valid_shifts``.
SHIFT_ORDER_COLUMNS = ("shift_date", "shift_no", "production_id")


def not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns. Unlike ``dropna``, this allows predicate pushdown."""
    for name in columns:
        rows = rows.filter(col(name).isNotNull())
    return rows


def filter_valid_shifts(records: DataFrame) -> DataFrame:
    """Keep records sortable by ``SHIFT_ORDER_COLUMNS`` and add ``shift_no``, the shift's position in the day."""
    valid_records = not_null(records, "machine_id", "shift_date").filter(
        col("shift").isin(*SHIFTS)
    )
    return valid_records.withColumn(
        "shift_no", array_position(lit(list(SHIFTS)), col("shift"))
    )


def within(rows: DataFrame, date_range: DateRange) -> DataFrame:
    """Keep rows whose ``shift_date`` is in the inclusive date range."""
    return rows.filter(date_range.contains("shift_date"))


def failures(rows: DataFrame) -> DataFrame:
    """Keep rows whose failure type indicates a failure."""
    return rows.filter(is_failure())


def build_id_range_filter(rows: DataFrame, column: str, max_ranges: int = 64) -> Column:
    """Build a range predicate covering all IDs in ``rows``, for pushdown to another table's scan.

    IDs are grouped into buckets, using the smallest candidate width that yields at most ``max_ranges``.
    An outlier ID therefore gets its own range instead of widening another range across the gap.
    """
    for bits in (16, 22, 28, 36, 48, 63):
        id_ranges = (
            rows.groupBy(shiftright(column, bits))
            .agg(F.min(column), F.max(column))
            .take(max_ranges + 1)
        )
        if len(id_ranges) <= max_ranges:
            break
    return reduce(
        or_, [col(column).between(low, high) for _, low, high in id_ranges], lit(False)
    )
