"""Derive shift production records from sensor readings, which have no machine, time or output columns.

Each step adds the columns it is named for, so a plant that measures one of them can skip that step.
All random values come from seeded hashes, so the result is deterministic regardless of input order,
partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, try_divide, when, xxhash64

from plantgauge import schemas
from plantgauge.functions.arithmetic import clip, round_half_even
from plantgauge.functions.dates import REPORTING_YEAR, DateRange
from plantgauge.functions.draws import KeyedRandom
from plantgauge.functions.failures import first_active_flag
from plantgauge.operators.cleaning import without_nan
from plantgauge.operators.ordering import format_key_label, number_by_hash
from plantgauge.operators.row_oee import with_row_oee
from plantgauge.standards import DEFAULT_SEED, IDEAL_UNITS_PER_MINUTE, PLANNED_MINUTES

POSITION_COLUMN = "position"

# Estimation model parameters: shift weights, downtime in minutes, efficiency relative to the ideal rate, defects.
SHIFT_WEIGHTS = {"Day": 0.55, "Night": 0.45}
DOWNTIME_AT_FULL_WEAR = 30.0
FAILURE_DOWNTIME_RANGE = (15.0, 60.0)
DOWNTIME_NOISE = {"mean": 5.0, "deviation": 3.0}
DOWNTIME_LIMITS = (0.0, 180.0)
EFFICIENCY_RANGE = (0.75, 0.95)
FAILURE_DEFECT_RANGE = (1, 5)
DEFECT_PROBABILITY = 0.2


@dataclass(frozen=True)
class PlantAssumptions:
    """Assumptions about the plant used to derive production records from readings."""

    seed: int = DEFAULT_SEED
    dates: DateRange = REPORTING_YEAR
    planned_min: float = PLANNED_MINUTES
    ideal_rate: float = IDEAL_UNITS_PER_MINUTE
    n_machines: int = 10


DEFAULT_PLANT_ASSUMPTIONS = PlantAssumptions()


def enrich_readings(
    readings: DataFrame, assumptions: PlantAssumptions = DEFAULT_PLANT_ASSUMPTIONS
) -> DataFrame:
    """Return one cleaned production record per reading, including duplicates, with ``udi`` as the first column."""
    draws = KeyedRandom(POSITION_COLUMN, assumptions.seed)
    return (
        readings.transform(without_nan)
        .transform(shuffle, assumptions.seed)
        .transform(assign_machines, assumptions.seed, assumptions.n_machines)
        .transform(assign_dates, assumptions.dates)
        .transform(assign_shifts, draws)
        .transform(estimate_downtime, draws)
        .transform(with_run_time, assumptions.planned_min)
        .transform(estimate_output, draws, assumptions.ideal_rate)
        .transform(estimate_defects, draws)
        .transform(label_failures)
        .transform(with_row_oee, assumptions.ideal_rate)
        .transform(cleaned_columns, "udi")
    )


def shuffle(readings: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``position``: the 1-based row number in a seeded random ordering of the whole table.

    It is unique even across duplicate readings, so it serves as the key for independent random draws.
    """
    return number_by_hash(
        readings, xxhash64(lit(seed), "udi"), readings.columns, POSITION_COLUMN
    )


def assign_machines(
    readings: DataFrame, seed: int = DEFAULT_SEED, n_machines: int = 10
) -> DataFrame:
    """Add ``machine_id``, starting at ``M001``. All readings of a product are assigned to the same machine."""
    machine_number = KeyedRandom("product_id", seed).integer("machine", 1, n_machines)
    return readings.withColumn(
        "machine_id", format_key_label(machine_number, "M", digits=3)
    )


def assign_dates(shuffled: DataFrame, dates: DateRange = REPORTING_YEAR) -> DataFrame:
    """Add ``shift_date`` by assigning shuffled rows to days round-robin, so the earliest days get the remainder."""
    day_offset = ((col(POSITION_COLUMN) - 1) % dates.days).cast("int")
    return shuffled.withColumn("shift_date", date_add(lit(dates.start), day_offset))


def assign_shifts(
    readings: DataFrame, draws: KeyedRandom, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Add ``shift`` by weighted random sampling."""
    return readings.withColumn("shift", draws.choice("shift", weights or SHIFT_WEIGHTS))


def estimate_downtime(readings: DataFrame, draws: KeyedRandom) -> DataFrame:
    """Add ``downtime_min``: the sum of a tool wear component, a failure penalty and noise.

    Wear is normalised by the maximum in the table. Downtime is null when wear is null.
    """
    max_wear = readings.agg(F.max("tool_wear_min")).scalar()
    raw_downtime = (
        try_divide("tool_wear_min", max_wear) * DOWNTIME_AT_FULL_WEAR
        + when(
            _is_failure(), draws.uniform("repair", *FAILURE_DOWNTIME_RANGE)
        ).otherwise(0.0)
        + draws.normal("noise", **DOWNTIME_NOISE)
    )
    clipped_downtime = round_half_even(clip(col("downtime_min"), *DOWNTIME_LIMITS), 1)
    return readings.withColumn("downtime_min", raw_downtime).withColumn(
        "downtime_min", clipped_downtime
    )


def with_run_time(rows: DataFrame, planned_min: float = PLANNED_MINUTES) -> DataFrame:
    """Add ``planned_time_min`` and ``run_time_min`` (planned time minus downtime)."""
    planned_time = lit(float(planned_min))
    run_time = round_half_even(planned_time - col("downtime_min"), 1)
    return rows.withColumns(
        {"planned_time_min": planned_time, "run_time_min": run_time}
    )


def estimate_output(
    rows: DataFrame,
    draws: KeyedRandom,
    ideal_rate: Column | float = IDEAL_UNITS_PER_MINUTE,
) -> DataFrame:
    """Add ``units_produced``: the product of run time, ideal rate and a random efficiency, truncated to an integer."""
    units = (
        col("run_time_min")
        * ideal_rate
        * draws.uniform("efficiency", *EFFICIENCY_RANGE)
    )
    return rows.withColumn("units_produced", units.cast("long"))


def estimate_defects(readings: DataFrame, draws: KeyedRandom) -> DataFrame:
    """Add ``defects``: a small random count on machine failure, otherwise one defect with ``DEFECT_PROBABILITY``."""
    baseline_defects = draws.chance("defect", DEFECT_PROBABILITY).cast("long")
    failure_defects = draws.integer("scrap", *FAILURE_DEFECT_RANGE)
    return readings.withColumn(
        "defects", when(_is_failure(), failure_defects).otherwise(baseline_defects)
    )


def label_failures(readings: DataFrame) -> DataFrame:
    """Add ``failure_type``: the first cause whose flag is set, regardless of ``machine_failure``."""
    return readings.withColumn("failure_type", first_active_flag())


def cleaned_columns(rows: DataFrame, *keys: str) -> DataFrame:
    """Select the given keys followed by the 18 columns of the cleaned production file, in schema order."""
    return rows.select(*keys, *schemas.CLEANED_PRODUCTION.names)


def _is_failure() -> Column:
    return col("machine_failure") == 1
