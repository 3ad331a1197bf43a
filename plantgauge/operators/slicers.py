"""Dashboard slicers for filtering by date, section, machine type and shift."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plantgauge.functions.dates import DateRange
from plantgauge.operators.filters import within
from plantgauge.operators.joins import lookup_machine


@dataclass(frozen=True)
class Slicers:
    """Dashboard filters, combined with OR within a field and AND across fields.

    A field set to None applies no filter, so null values are also kept.
    """

    dates: DateRange | None = None
    sections: Sequence[str] | None = None
    machine_types: Sequence[str] | None = None
    shifts: Sequence[str] | None = None

    @property
    def selects_machines(self) -> bool:
        """Whether any filter depends on the machine dimension."""
        return self.sections is not None or self.machine_types is not None

    def apply(self, df: DataFrame, machines: DataFrame) -> DataFrame:
        """Return the rows that match all filters."""
        return self.by_machine(self.by_record(df), machines)

    def by_record(self, df: DataFrame) -> DataFrame:
        """Apply the date and shift filters, which are pushed down to the scan."""
        if self.dates is not None:
            df = within(df, self.dates)
        return _filter_by_values(df, "shift", self.shifts)

    def by_machine(self, df: DataFrame, machines: DataFrame) -> DataFrame:
        """Apply the section and type filters. Setting either excludes machines missing from the dimension."""
        if not self.selects_machines:
            return df
        selected = _filter_by_values(
            _filter_by_values(machines, "plant_section", self.sections),
            "machine_type",
            self.machine_types,
        )
        return lookup_machine(df, selected, "left_semi").select(*df.columns)


NO_FILTERS = Slicers()


def _filter_by_values(
    df: DataFrame, column: str, values: Sequence[str] | None
) -> DataFrame:
    return df if values is None else df.filter(col(column).isin(list(values)))
