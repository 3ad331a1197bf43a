"""Report violations of constraints that Parquet does not enforce, without failing jobs or dropping rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, xxhash64

from plantgauge import schemas
from plantgauge.functions.arithmetic import null_to_zero
from plantgauge.functions.dates import REPORTING_YEAR, DateRange
from plantgauge.operators.filters import not_null
from plantgauge.operators.joins import lookup, lookup_machine
from plantgauge.sources.workspace import materialize


@dataclass(frozen=True)
class Constraints:
    """A table's primary key (unique and non-null) and its other non-nullable columns."""

    key: str
    required: Sequence[str] = ()


DECLARED_CONSTRAINTS = {
    "production_records": Constraints(
        "production_id",
        (
            *schemas.MACHINE_SHIFT_KEY,
            "planned_time_min",
            "run_time_min",
            "downtime_min",
            "units_produced",
            "defects",
        ),
    ),
    "machines": Constraints("machine_id", ("machine_type", "line", "plant_section")),
    "sensor_readings": Constraints("udi"),
    "incidents": Constraints("incident_id"),
}


def fact_load_checks() -> dict[str, Column]:
    """Return the violation conditions checked on every fact table load, most severe first."""
    return {
        "null_machine_id": col("machine_id").isNull(),
        "negative_downtime": col("downtime_min") < 0,
    }


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table, returning ``table_name`` and ``n_rows``."""
    counts = [
        df.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def count_violations(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each named condition in a single scan. A row may match several."""
    counts = df.agg(
        *[count_if(condition).alias(name) for name, condition in checks.items()]
    )
    return counts.unpivot([], list(checks), "check_name", "violations")


def constraint_report(
    tables: Mapping[str, DataFrame],
    constraints: Mapping[str, Constraints] | None = None,
) -> DataFrame:
    """Count violations of each table's ``unique`` and ``not_null`` rules, including zero counts.

    A key that occurs three times counts as two violations.
    """
    constraints = constraints or DECLARED_CONSTRAINTS
    reports = [
        _count_constraint_violations(name, df, constraints[name])
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def foreign_key_orphans(
    records: DataFrame, machines: DataFrame, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """Return one row per record and non-null foreign key (machine or date) with no match in its dimension."""
    orphans = {
        "machine_id": lookup_machine(
            not_null(records, "machine_id"), machines, "left_anti"
        ),
        "shift_date": records.filter(~calendar.contains("shift_date")),
    }
    reports = [
        df.select(
            "production_id",
            lit(name).alias("column_name"),
            col(name).cast("string").alias("orphan_value"),
        )
        for name, df in orphans.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """Return exact duplicates of a record with a lower ID, along with the original ID and the copy count.

    Duplicates are rare, so a first pass shuffles only a hash of the fields to find candidates.
    These are then compared field by field, so hash collisions cannot cause false positives.
    """
    keyed = records.select(
        "production_id", struct(*schemas.RECORD_FIELDS).alias("fields")
    )
    hashed = keyed.withColumn("fingerprint", xxhash64("fields"))
    duplicate_hashes = materialize(
        hashed.groupBy("fingerprint")
        .count()
        .filter(col("count") > 1)
        .select("fingerprint")
    )
    candidates = materialize(
        lookup(hashed, duplicate_hashes, ["fingerprint"], "left_semi").drop(
            "fingerprint"
        )
    )

    groups = candidates.groupBy("fields").agg(
        F.min("production_id").alias("original_id"), count("*").alias("n_copies")
    )
    # Joining on a struct is null-safe: null fields compare as equal.
    return (
        lookup(candidates, materialize(groups), ["fields"])
        .filter(col("production_id") != col("original_id"))
        .select("production_id", "original_id", "n_copies")
    )


def _count_constraint_violations(
    table_name: str, df: DataFrame, constraints: Constraints
) -> DataFrame:
    key = constraints.key
    null_counts = count_violations(
        df, {name: col(name).isNull() for name in (key, *constraints.required)}
    )
    duplicate_counts = (
        not_null(df, key)
        .groupBy(key)
        .count()
        .agg(null_to_zero(F.sum(col("count") - 1)).alias("violations"))
    )
    return (
        null_counts.select(
            col("check_name").alias("column_name"),
            lit("not_null").alias("rule"),
            "violations",
        )
        .unionByName(
            duplicate_counts.withColumns(
                {"column_name": lit(key), "rule": lit("unique")}
            )
        )
        .select(lit(table_name).alias("table_name"), "*")
    )
