"""The single source of truth for KPI formulas.

A measure is an expression over a row of *totals*: the sums and counts of a group of records (see
``plantgauge.operators.totals``). It is always a ratio of sums, never a mean of ratios, so it is valid
under any grouping and any filter. Measures are neither clipped nor rounded.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from plantgauge.functions.arithmetic import (
    as_column,
    exceeds,
    falls_below,
    null_to_zero,
)
from plantgauge.standards import (
    IDEAL_UNITS_PER_MINUTE,
    OEE_RED_THRESHOLD,
    OEE_TARGET,
    KpiTarget,
)

MEASURE_NAMES = (
    "availability",
    "performance",
    "quality",
    "oee",
    "defect_rate",
    "total_downtime_min",
    "downtime_ratio",
    "total_units",
    "failure_count",
)

# A change in OEE smaller than this is floating-point noise.
_CHANGE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Measures:
    """KPI column expressions that share one configuration.

    Attributes:
        ideal_rate: Units per minute of run time at which performance is 1. If this is a column,
            pass the records through ``rated`` before aggregating them.
        blank_as_zero: Whether a null sum or division by zero returns 0 instead of null.
        prefix: Prefix of the aggregate column names, for rows with several sets of totals.
    """

    ideal_rate: float | Column = IDEAL_UNITS_PER_MINUTE
    blank_as_zero: bool = False
    prefix: str = ""

    def of(self, prefix: str) -> Measures:
        """Return a copy that reads the aggregate columns prefixed with ``prefix``."""
        return replace(self, prefix=prefix)

    def rated(self, df: DataFrame) -> DataFrame:
        """Add per-row ``ideal_units`` for aggregation, if it is missing and the ideal rate is a column."""
        if isinstance(self.ideal_rate, Column) and "ideal_units" not in df.columns:
            return df.withColumn("ideal_units", col("run_time_min") * self.ideal_rate)
        return df

    def named(self, name: str) -> Column:
        """Look up a measure by name, which must be in ``MEASURE_NAMES``."""
        if name not in MEASURE_NAMES:
            raise ValueError(f"unknown measure {name!r}; choose from {MEASURE_NAMES}")
        return getattr(self, name)()

    def columns(self, *names: str) -> list[Column]:
        """Return the requested measures, each aliased to its name."""
        return [self.named(name).alias(name) for name in names]

    def availability(self) -> Column:
        """Return run time as a fraction of planned time."""
        return self._ratio(self._total("run_time_min"), self._total("planned_time_min"))

    def performance(self, ideal_units: Column | None = None) -> Column:
        """Return the ratio of actual to ideal output, which defaults to run time times the ideal rate."""
        return self._ratio(
            self.total_units(),
            self.ideal_units() if ideal_units is None else ideal_units,
        )

    def ideal_units(self) -> Column:
        """Return the expected output for the run time at the ideal rate."""
        if isinstance(self.ideal_rate, Column):
            return self._total("ideal_units")
        return self._total("run_time_min") * self.ideal_rate

    def quality(self) -> Column:
        """Return the fraction of units without defects."""
        return self._ratio(
            self.total_units() - self._total("defects"), self.total_units()
        )

    def oee(self, ideal_units: Column | None = None) -> Column:
        """Return the product of availability, performance and quality.

        The formula is deliberately not simplified: when zero run time or zero output makes a
        factor null (or 0 with ``blank_as_zero``), that must propagate to the product.
        """
        return self.availability() * self.performance(ideal_units) * self.quality()

    def defect_rate(self) -> Column:
        """Return the fraction of units that are defective."""
        return self._ratio(self._total("defects"), self.total_units())

    def downtime_ratio(self) -> Column:
        """Return recorded downtime as a fraction of planned time."""
        return self._ratio(self.total_downtime_min(), self._total("planned_time_min"))

    def total_downtime_min(self) -> Column:
        """Return total downtime in minutes."""
        return self._total("downtime_min")

    def total_units(self) -> Column:
        """Return total units produced, including defective units."""
        return self._total("units_produced")

    def failure_count(self) -> Column:
        """Return the number of records with a failure type."""
        return self._total("failure_count")

    def change(self, current: Column | str, previous: Column | str) -> Column:
        """Return the change in a measure as a fraction of its previous value."""
        difference = as_column(current) - as_column(previous)
        return self._ratio(
            when(F.abs(difference) < _CHANGE_TOLERANCE, 0.0).otherwise(difference),
            as_column(previous),
        )

    def _total(self, name: str) -> Column:
        return self._blank(col(self.prefix + name))

    def _ratio(self, dividend: Column, divisor: Column) -> Column:
        return self._blank(try_divide(dividend, divisor))

    def _blank(self, value: Column) -> Column:
        return null_to_zero(value) if self.blank_as_zero else value


# Undefined measures are null in reports and zero on the dashboard.
REPORT_MEASURES = Measures()
DASHBOARD_MEASURES = Measures(blank_as_zero=True)


def oee_band(
    oee: Column | str,
    target: float = OEE_TARGET,
    red_threshold: float = OEE_RED_THRESHOLD,
) -> Column:
    """Classify OEE as ``green``, ``yellow`` or ``red``. Boundary values get the lower band, and null stays null."""
    oee = as_column(oee)
    return (
        when(exceeds(oee, target), "green")
        .when(exceeds(oee, red_threshold), "yellow")
        .when(oee.isNotNull(), "red")
        .alias("band")
    )


def meets_target(value: Column | str, target: KpiTarget) -> Column:
    """Check whether a KPI value meets its target, returning null for null input."""
    if target.rule == "at_least":
        return ~falls_below(value, target.value)
    if target.rule == "at_most":
        return ~exceeds(value, target.value)
    return exceeds(value, target.value)
