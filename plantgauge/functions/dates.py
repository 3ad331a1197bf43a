"""Date ranges and calendar arithmetic."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    dayofmonth,
    dayofyear,
    floor,
    lit,
    month,
    pmod,
    quarter,
    trunc,
    weekday,
    weekofyear,
)

from plantgauge.functions.arithmetic import as_column
from plantgauge.standards import CALENDAR_YEAR

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"date range ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def year(cls, year: int) -> DateRange:
        """Create a range covering one calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @property
    def days(self) -> int:
        """The number of days in the range."""
        return (self.end - self.start).days + 1

    def month_earlier(self) -> DateRange:
        """Shift the range back one month, clamping days to the month's length. A month-end ``end`` stays at month end."""
        start_prev_month_end, end_prev_month_end = (
            day.replace(day=1) - timedelta(days=1) for day in (self.start, self.end)
        )
        end_day = (
            end_prev_month_end.day
            if (self.end + timedelta(days=1)).day == 1
            else min(self.end.day, end_prev_month_end.day)
        )
        start = start_prev_month_end.replace(
            day=min(self.start.day, start_prev_month_end.day)
        )
        return DateRange(start, end_prev_month_end.replace(day=end_day))

    def contains(self, date_col: Column | str) -> Column:
        """Build a date range predicate that Spark can push down to the scan."""
        return as_column(date_col).between(lit(self.start), lit(self.end))


REPORTING_YEAR = DateRange.year(CALENDAR_YEAR)


def plant_timestamp_lit(timestamp: datetime) -> Column:
    """Build a plant-local ``timestamp_ntz`` literal. A plain literal would be shifted by the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_start(date_col: Column | str = "shift_date") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month").alias("month_start")


def week_start(date_col: Column | str = "shift_date") -> Column:
    """Truncate a date to the Monday that starts its week."""
    return trunc(date_col, "week").alias("week_start")


def month_index(date_col: Column | str) -> Column:
    """Return an index in which consecutive months differ by one, including across year boundaries."""
    return F.year(date_col) * 12 + month(date_col)


def month_name(date_col: Column | str) -> Column:
    """Return the full English month name."""
    return date_format(date_col, "MMMM").alias("month_name")


def quarter_label(date_col: Column | str) -> Column:
    """Return the quarter label, ``Q1`` to ``Q4``."""
    return concat(lit("Q"), quarter(date_col).cast("string")).alias("quarter")


def month_attributes(date_col: Column | str) -> list[Column]:
    """Return the columns that identify a month in reports: ``year``, ``month`` and ``month_name``."""
    return [
        F.year(date_col).alias("year"),
        month(date_col).alias("month"),
        month_name(date_col),
    ]


def locale_week_number(date_col: Column | str, first_weekday: str) -> Column:
    """Return the week of the year, where week 1 contains 1 January and weeks start on ``first_weekday``."""
    if first_weekday not in WEEKDAYS:
        raise ValueError(
            f"first_weekday must be one of {WEEKDAYS}, not {first_weekday!r}"
        )
    first_week_offset = pmod(
        weekday(trunc(date_col, "year")) - WEEKDAYS.index(first_weekday), lit(7)
    )
    return (floor((dayofyear(date_col) - 1 + first_week_offset) / 7) + 1).cast("int")


def calendar_attributes(date_col: Column | str) -> list[Column]:
    """Return the date dimension attributes. ``week_number`` is the ISO week, but ``year`` is the calendar year."""
    return [
        date_format(date_col, "EEEE").alias("day_of_week"),
        dayofmonth(date_col).alias("day_of_month"),
        month(date_col).alias("month"),
        month_name(date_col),
        quarter_label(date_col),
        F.year(date_col).alias("year"),
        weekofyear(date_col).alias("week_number"),
        (weekday(date_col) >= WEEKDAYS.index("Saturday"))
        .cast("int")
        .alias("is_weekend"),
    ]
