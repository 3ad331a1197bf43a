"""Cast raw text to typed columns, identify error rows, and conform records to the fact table schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    get,
    lit,
    size,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from plantgauge import schemas
from plantgauge.functions.arithmetic import nan_to_null
from plantgauge.functions.text import (
    cast_failed,
    strict_cast,
    split_csv_line,
    empty_to_null,
)
from plantgauge.operators.ordering import format_key_label, number_rows

MALFORMED = "malformed"


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the types in ``schema`` and record cast failures.

    Values that fail to cast become null. ``reason`` names the row's leftmost failed column (null if none
    failed), and ``bad_fields`` counts the failures. Empty values become null and do not count as failures.
    """
    typed_struct = struct(
        *[
            strict_cast(col(field.name), field.dataType).alias(field.name)
            for field in schema
        ]
    )
    cast_failures = {
        field.name: cast_failed(col(field.name), col("_typed")[field.name])
        for field in schema
        if field.dataType != schemas.STRING
    }
    return (
        _with_pushdown_barrier(df, "_typed", typed_struct)
        .withColumns(
            {
                "reason": coalesce(
                    *[when(failed, name) for name, failed in cast_failures.items()],
                    lit(None).cast("string"),
                ),
                "bad_fields": sum(
                    (failed.cast("int") for failed in cast_failures.values()), lit(0)
                ),
                **{name: col("_typed")[name] for name in schema.names},
            }
        )
        .drop("_typed")
    )


def parse_lines(lines: DataFrame, schema: StructType = schemas.RECORD) -> DataFrame:
    """Split ``line_text`` into fields and cast them with ``cast_columns``, skipping each file's header line.

    A line with an unclosed quote or the wrong number of fields gets the reason ``malformed``, and
    its fields and ``bad_fields`` are null.
    """
    split_df = _with_pushdown_barrier(
        lines.filter(col("line_no") > 1), "_fields", split_csv_line(col("line_text"))
    )
    is_well_formed = size("_fields").eqNullSafe(len(schema))
    raw_fields = {
        name: when(is_well_formed, get("_fields", index))
        for index, name in enumerate(schema.names)
    }
    return (
        cast_columns(split_df.withColumns(raw_fields), schema)
        .withColumns(
            {
                "reason": when(is_well_formed, col("reason")).otherwise(MALFORMED),
                "bad_fields": when(is_well_formed, col("bad_fields")),
            }
        )
        .drop("_fields")
    )


def remove_error_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows from the output of ``cast_columns`` or ``parse_lines``."""
    return parsed_df.filter(col("reason").isNull()).drop("reason", "bad_fields")


def error_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that ``remove_error_rows`` filters out."""
    return parsed_df.filter(col("reason").isNotNull())


def with_downtime_ratio(records: DataFrame) -> DataFrame:
    """Add ``downtime_pct``: downtime divided by planned time, a fraction despite its name."""
    return records.withColumn(
        "downtime_pct", try_divide("downtime_min", "planned_time_min")
    )


def without_nan(readings: DataFrame) -> DataFrame:
    """Replace NaN with null in the double-typed sensor columns."""
    return readings.withColumns(
        {
            name: nan_to_null(name)
            for name, dtype in schemas.SENSOR_TYPES.items()
            if dtype == schemas.DOUBLE
        }
    )


def add_surrogate_key(records: DataFrame) -> DataFrame:
    """Add ``fact_no``, a gap-free surrogate key ordered by date, machine and id, and its display label."""
    sort_keys = [
        asc_nulls_last("shift_date"),
        asc_nulls_last("machine_id"),
        "production_id",
    ]
    return number_rows(records, sort_keys, "fact_no").withColumn(
        "fact_label", format_key_label("fact_no", "PRD-")
    )


def conform_fact(records: DataFrame) -> DataFrame:
    """Conform records to the fact table schema, replacing empty failure types with null.

    A missing ``defects`` column defaults to 0. A missing ``production_id`` column is generated by
    numbering records by date and then by their other fields, so that keys are stable across reloads.
    """
    if "defects" not in records.columns:
        records = records.withColumn("defects", lit(0))
    if "production_id" not in records.columns:
        sort_keys = [
            asc_nulls_last(name)
            for name in dict.fromkeys(("shift_date", *schemas.RECORD_FIELDS))
        ]
        records = number_rows(
            records.select(*schemas.RECORD_FIELDS), sort_keys, "production_id"
        )
    renamed_df = records.withColumn(
        "failure_type", empty_to_null("failure_type")
    ).withColumnsRenamed(schemas.FACT_RENAMES)
    return renamed_df.select(
        *[col(field.name).cast(field.dataType) for field in schemas.FACT_PRODUCTION]
    )


def _with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that filters do not recompute it per reference.

    Spark pushes a filter below a projection by inlining the projection's expressions into it. It
    cannot push a filter below the generator that produces the filter's input.
    """
    return df.withColumn(name, explode(array(expr)))
