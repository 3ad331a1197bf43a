"""Cleanse production records into a fact table that satisfies its constraints, quarantining invalid records."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    struct,
    translate,
    trim,
    when,
)

from plantgauge.functions.dates import REPORTING_YEAR, DateRange
from plantgauge.functions.text import empty_to_null
from plantgauge.operators.joins import lookup
from plantgauge.operators.validation import find_duplicate_records
from plantgauge.schemas import RECORD_FIELDS
from plantgauge.sources.outputs import overwrite_outputs, replace_report
from plantgauge.sources.workspace import materialize
from plantgauge.standards import FAILURE_CODES, SHIFTS

OUTCOME_LOADED = "loaded"

_CODE_COLUMNS = ("machine_id", "shift", "failure_type")
_REQUIRED_COLUMNS = RECORD_FIELDS[: RECORD_FIELDS.index("defects") + 1]


def cleanse_records(
    records: DataFrame,
    machines: DataFrame,
    output_dir: str,
    calendar: DateRange = REPORTING_YEAR,
) -> DataFrame:
    """Normalise code columns, then write valid records to ``fact`` and rejected records to ``quarantine``.

    The quarantine preserves each record's original values along with its ``outcome``, and the
    ``outcomes`` report counts records per outcome. All three outputs are overwritten on each run.
    Cleansing is idempotent: running it on the resulting fact table changes nothing.

    Returns:
        One row per record, read back from the written tables: its id, its three normalised codes,
        a ``repaired`` flag indicating whether any code changed, and its ``outcome``.
    """
    validated = _normalise_codes(records, machines).withColumn(
        "outcome", _first_violation(calendar)
    )
    duplicates = materialize(
        find_duplicate_records(validated.filter(col("outcome").isNull())).drop(
            "n_copies"
        )
    )
    outcome = coalesce(
        "outcome",
        when(col("original_id").isNotNull(), "double_booked").otherwise(OUTCOME_LOADED),
    )
    validated = lookup(validated, duplicates, ["production_id"], "left").withColumn(
        "outcome", outcome
    )

    columns = ["production_id", *RECORD_FIELDS, "repaired"]
    quarantine_exprs = {"repaired_codes": struct(*_CODE_COLUMNS)} | {
        name: col("booked")[name] for name in _CODE_COLUMNS
    }
    rejected = validated.filter(col("outcome") != OUTCOME_LOADED).withColumns(
        quarantine_exprs
    )
    tables = {
        "fact": validated.filter(col("outcome") == OUTCOME_LOADED).select(*columns),
        "quarantine": rejected.select(*columns, "repaired_codes", "outcome"),
    }
    fact, quarantine = overwrite_outputs(tables, output_dir).values()
    outcomes = fact.select(
        "production_id",
        *_CODE_COLUMNS,
        "repaired",
        lit(OUTCOME_LOADED).alias("outcome"),
    ).unionByName(
        quarantine.select("production_id", "repaired_codes.*", "repaired", "outcome")
    )
    replace_report(
        outcomes.groupBy("outcome").agg(count("*").alias("n_records")),
        f"{output_dir}/outcomes",
    )
    return outcomes


def _normalise_codes(records: DataFrame, machines: DataFrame) -> DataFrame:
    """Normalise code columns, keeping the original values in ``booked`` and flagging known machines as ``listed``."""

    def trim_to_null(name: str) -> Column:
        return empty_to_null(trim(name))

    def trim_and_upper(name: str) -> Column:
        return translate(trim_to_null(name), ascii_lowercase, ascii_uppercase)

    def flag_known_machines(df: DataFrame) -> DataFrame:
        known_machines = machines.select("machine_id", lit(True).alias("listed"))
        return lookup(df.drop("listed"), known_machines, ["machine_id"], "left")

    code_exprs = {
        "booked": struct(*_CODE_COLUMNS),
        "machine_id": when(col("listed"), col("machine_id")).otherwise(
            trim_and_upper("machine_id")
        ),
        "shift": coalesce(
            *[
                when(trim_and_upper("shift") == shift.upper(), shift)
                for shift in SHIFTS
            ],
            trim_to_null("shift"),
        ),
        "failure_type": trim_and_upper("failure_type"),
    }
    normalised = flag_known_machines(
        flag_known_machines(records).withColumns(code_exprs)
    )
    return normalised.withColumn("repaired", struct(*_CODE_COLUMNS) != col("booked"))


def _first_violation(calendar: DateRange) -> Column:
    violations = {
        "missing_value": greatest(*map(isnull, _REQUIRED_COLUMNS)),
        "unknown_machine": col("listed").isNull(),
        "unknown_date": ~calendar.contains("shift_date"),
        "unknown_code": ~col("shift").isin(*SHIFTS)
        | ~col("failure_type").isin(*FAILURE_CODES),
        "negative_downtime": col("downtime_min") < 0,
    }
    return coalesce(*[when(condition, name) for name, condition in violations.items()])
