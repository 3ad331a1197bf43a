"""Column expressions that classify failures in production records and sensor readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from plantgauge.standards import FAILURE_CODES, NO_FAILURE


def is_failure() -> Column:
    """Check whether a record has a failure type. The predicate is never null and supports pushdown."""
    return col("failure_type").isNotNull() & (col("failure_type") != "")


def failure_type_or_null() -> Column:
    """Return the failure type for grouping, with empty strings converted to null."""
    return when(is_failure(), col("failure_type")).alias("failure_type")


def failure_label() -> Column:
    """Return the failure type for display, with nulls and empty strings shown as ``No Failure``."""
    return (
        when(is_failure(), col("failure_type"))
        .otherwise(NO_FAILURE)
        .alias("failure_type")
    )


def first_active_flag(codes: Sequence[str] = FAILURE_CODES) -> Column:
    """Return the first failure code whose flag column is 1, or null if no flag is set."""
    return coalesce(*[when(col(code.lower()) == 1, code) for code in codes]).alias(
        "failure_type"
    )


def active_flag_count(codes: Sequence[str] = FAILURE_CODES) -> Column:
    """Count the failure flags set to 1 in a reading."""
    return sum(col(code.lower()).eqNullSafe(1).cast("int") for code in codes)
