"""Division, rounding and comparison that behave the same with and without ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnan,
    least,
    lit,
    nanvl,
    rint,
    signum,
    try_divide,
    when,
)

# Floating-point sums depend on summation order. Values within this tolerance are treated as
# equal, so that bands, alerts and rounded results do not depend on partitioning.
TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0, preserving the data type."""
    return coalesce(value, lit(0))


def nan_to_null(value: Column | str) -> Column:
    """Cast to double and replace NaN with null."""
    return nanvl(as_column(value).cast("double"), lit(None).cast("double"))


def ieee_divide(dividend: Column, divisor: Column) -> Column:
    """Divide with IEEE 754 semantics: x/0 is infinity with the sign of x, and 0/0 is NaN."""
    return when(divisor == 0, dividend * math.inf).otherwise(
        try_divide(dividend, divisor)
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to [low, high], returning null for null and NaN."""
    return when(
        value.isNotNull() & ~isnan(value), least(greatest(value, lit(low)), lit(high))
    )


def round_half_away(value: Column | str, digits: int) -> Column:
    """Round half away from zero, for reports. Values within ``TOLERANCE`` of a tie count as ties."""
    value = as_column(value)
    return F.round(value + signum(value) * TOLERANCE, digits)


def round_half_even(value: Column | str, digits: int) -> Column:
    """Round half to even, for statistics. Values within ``TOLERANCE`` of a tie count as ties."""
    scale = 10.0**digits
    scaled = as_column(value) * scale
    nearest_half = rint(scaled * 2) / 2
    is_near_half = F.abs(scaled - nearest_half) <= TOLERANCE * scale
    # Adding zero normalizes -0.0 to 0.0.
    return rint(when(is_near_half, nearest_half).otherwise(scaled)) / scale + 0.0


def percent(fraction: Column | str, digits: int) -> Column:
    """Convert a fraction to a rounded percentage."""
    return round_half_away(as_column(fraction) * 100, digits)


def exceeds(value: Column | str, threshold: Column | float) -> Column:
    """Check whether the value is above the threshold by more than ``TOLERANCE``."""
    return as_column(value) > threshold + TOLERANCE


def falls_below(value: Column | str, threshold: Column | float) -> Column:
    """Check whether the value is below the threshold by more than ``TOLERANCE``."""
    return as_column(value) < threshold - TOLERANCE
