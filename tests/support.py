"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from plantgauge.schemas import INPUT_TABLES

Fields = Mapping[str, Any]

_SENSOR_DEFAULTS = {
    "air_temp_k": 300.0,
    "process_temp_k": 310.0,
    "rotational_speed_rpm": 1500,
    "torque_nm": 40.0,
    "tool_wear_min": 100,
}
_SHIFT_DEFAULTS = {"machine_id": "M001", "shift_date": date(2023, 3, 1), "shift": "Day"}
_RECORD_DEFAULTS = {
    **_SHIFT_DEFAULTS,
    **_SENSOR_DEFAULTS,
    "planned_time_min": 480.0,
    "run_time_min": 400.0,
    "downtime_min": 80.0,
    "units_produced": 180,
    "defects": 0,
}
_NOON = datetime(2023, 3, 1, 12)
_DEFAULTS = {
    "production_records": {**_RECORD_DEFAULTS, "received_at": _NOON},
    "production_corrections": {
        **_RECORD_DEFAULTS,
        "change_kind": "upsert",
        "issued_at": _NOON,
    },
    "production_csv_lines": {"file_name": "export.csv", "line_no": 2},
    "sensor_readings": {
        **_SENSOR_DEFAULTS,
        **dict.fromkeys(("machine_failure", "twf", "hdf", "pwf", "osf", "rnf"), 0),
        "product_id": "L1",
        "product_type": "L",
    },
    "incidents": {
        **_SHIFT_DEFAULTS,
        "incident_type": "Jam",
        "duration_min": 10,
        "severity": "High",
        "submitted_at": _NOON,
    },
    "planned_stops": {**_SHIFT_DEFAULTS, "stop_reason": "cleaning", "duration_min": 30},
    "machines": {"machine_type": "L", "line": "Line A", "plant_section": "Machining"},
    "ideal_rates": {},
}
_KEY_FORMATS = {"incidents": "INC-{:04d}", "machines": "M{:03d}"}


def arrow_table(table_name: str, rows: Sequence[Fields]) -> pa.Table:
    """Build an Arrow input table, filling omitted fields with defaults. Default keys are sequential from 1."""
    schema = INPUT_TABLES[table_name]
    format_key = _KEY_FORMATS[table_name].format if table_name in _KEY_FORMATS else int
    full_rows = [
        {**_DEFAULTS[table_name], schema.names[0]: format_key(i), **row}
        for i, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(full_rows, to_arrow_schema(schema))


def table(spark: SparkSession, table_name: str, *rows: Fields) -> DataFrame:
    """Build an input table with ``arrow_table`` and return it as a DataFrame."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def records(spark: SparkSession, *rows: Fields) -> DataFrame:
    """Build a DataFrame of production records. The defaults give an OEE of 0.75."""
    return table(spark, "production_records", *rows)


def add_file(data_dir: Path, table_name: str, data: pa.Table) -> None:
    """Append a Parquet part file to an input table in ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        data, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def day(month: int, day_of_month: int = 1, year: int = 2023) -> date:
    """Return a date, defaulting to the reporting year."""
    return date(year, month, day_of_month)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [
        tuple(row[name] for name in columns) if columns else tuple(row)
        for row in df.collect()
    ]


def sort_rows(rows: Sequence[Sequence[Any]]) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error does not reorder them."""

    def sort_key(row: Sequence[Any]) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        rounded_floats = [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]
        return non_floats, rounded_floats, [value is None for value in row]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: Sequence[Sequence[Any]],
    expected: Sequence[Sequence[Any]],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""

    def values_match(left: Any, right: Any) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return left == right

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def arrow_rows(data: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of tuples."""
    return list(zip(*[column.to_pylist() for column in data.columns]))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same column names, types and rows as the SQL result from DuckDB."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(arrow_rows(actual), arrow_rows(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Without this, AQE would coalesce a small test table into one partition and hide partition boundary bugs.
MANY_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` has been collected, this is the final executed plan."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def read_csv_rows(directory: Path) -> list[dict[str, str]]:
    """Read a directory's CSV part files in filename order using Python's ``csv`` module."""
    rows = []
    for part in sorted(directory.glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def list_parquet_files(directory: Path) -> set[str]:
    """Return the relative paths of all Parquet files under ``directory``."""
    return {str(file.relative_to(directory)) for file in directory.rglob("*.parquet")}


class Stopped(Exception):
    """Raised to simulate a job crash."""


def stop(*_arguments: Any, **_options: Any) -> None:
    """Raise ``Stopped``. Patch a function with this to simulate a crash at that point in a job."""
    raise Stopped
