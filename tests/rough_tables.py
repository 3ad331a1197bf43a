"""Dirty copies of the sample tables: extra nulls, duplicates, machine_id skew, shuffled rows and multiple files."""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from plantgauge.schemas import INPUT_TABLES
from tests.support import add_file, arrow_table

_NON_NULLABLE_COLUMNS = {
    "production_records": ("production_id", "received_at"),
    "production_corrections": (
        "correction_id",
        "production_id",
        "change_kind",
        "issued_at",
    ),
    "production_csv_lines": ("line_id", "file_name", "line_no", "line_text"),
    "sensor_readings": ("udi",),
    "incidents": ("incident_id", "submitted_at"),
    "planned_stops": ("stop_id",),
    "machines": ("machine_id",),
    "ideal_rates": ("machine_type", "units_per_min"),
}
_TABLES_ALLOWING_DUPLICATES = ("production_corrections", "sensor_readings", "incidents")
_FIRST_FREE_ID = 10**12

# Synthetic edge-case rows, including deliberately malformed text.
_LINE = "M001,2023-03-01,Day,480.0,400.0,80.0,180,0,,300.0,310.0,1500,40.0,100"
_EXTRA_ROWS = {
    "production_records": [
        dict.fromkeys(INPUT_TABLES["production_records"].names[1:-1]),
        dict.fromkeys(INPUT_TABLES["production_records"].names[1:-1]),
        {
            "machine_id": "Z-idle",
            "planned_time_min": 0.0,
            "run_time_min": 0.0,
            "units_produced": 0,
        },
        {
            "machine_id": "Z-uncounted",
            "units_produced": None,
            "defects": None,
            "downtime_min": None,
        },
        {"machine_id": "Z-unchecked", "defects": None, "torque_nm": math.nan},
        {"machine_id": "Z-unchecked", "defects": None, "torque_nm": math.nan},
        {
            "machine_id": "\N{GEAR}",
            "shift_date": date(2021, 2, 28),
            "failure_type": " ",
        },
        {
            "machine_id": "\N{WRENCH}",
            "shift": 'a "b",\nc',
            "received_at": datetime(2023, 12, 1),
        },
    ],
    "production_corrections": [
        {
            "production_id": 1,
            "change_kind": "DELETE",
            "issued_at": datetime(2025, 1, 1),
        },
        {"production_id": -5, "machine_id": ""},
    ],
    "production_csv_lines": [
        {"line_text": '"' + _LINE},
        {"line_text": _LINE + ","},
        {"line_text": "," * 13},
        {"line_text": _LINE.replace("Day", '" Day, ""late"" "')},
    ],
    "incidents": [
        {
            "incident_id": "no number",
            "notes": "a\r\nb\\",
            "severity": " CRITICAL ",
            "shift_date": None,
        }
    ],
}


def write_dirty_tables(source_dir: Path, target_dir: Path) -> None:
    """Write dirty copies of the input tables while preserving their key constraints."""
    for table_name in INPUT_TABLES:
        source_table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = [_perturb_row(table_name, row) for row in source_table.to_pylist()]
        key_column = source_table.column_names[0]
        extra_rows = [
            {key_column: _FIRST_FREE_ID + i, **row}
            for i, row in enumerate(_EXTRA_ROWS.get(table_name, []))
        ]
        rows += arrow_table(table_name, extra_rows).to_pylist()
        if table_name in _TABLES_ALLOWING_DUPLICATES:
            rows += rows[::10]
        random.Random(table_name).shuffle(rows)
        for part in (rows[::2], rows[1::2]):
            add_file(
                target_dir, table_name, pa.Table.from_pylist(part, source_table.schema)
            )


def _perturb_row(table_name: str, row: dict) -> dict:
    """Inject key skew and nulls, seeding the RNG with the non-nullable columns so duplicates stay identical."""
    rand = random.Random(
        repr([row[column] for column in _NON_NULLABLE_COLUMNS[table_name]])
    ).random
    if table_name != "machines" and "machine_id" in row and rand() < 0.3:
        row["machine_id"] = "M004"
    return {
        column: (
            value
            if column in _NON_NULLABLE_COLUMNS[table_name] or rand() > 0.04
            else None
        )
        for column, value in row.items()
    }
