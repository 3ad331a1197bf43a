"""Tests for reading and exporting CSV files."""

import math

import pytest
from pyspark.sql import functions as F

from plantgauge import schemas
from plantgauge.plans import exports
from plantgauge.sources.csv_files import (
    read_with_inferred_schema,
    read_sensor_file,
    read_with_schema,
)
from plantgauge.sources.tables import read_records
from tests.support import (
    MANY_PARTITIONS,
    read_csv_rows,
    day,
    records,
    settings,
    table,
    collect_tuples,
)

# Synthetic strings that CSV writers and readers often corrupt.
EDGE_CASE_NOTES = [
    "a,b",
    '"',
    'say ""hi""',
    "back\\",
    '\\"',
    "two\nlines",
    "a\r\nb",
    "\r",
    " padded ",
    "#1",
    "点検 🔧",
    "x" * 50_000,
]

SCHEMA = schemas.build_schema(machine_id=schemas.STRING, defects=schemas.LONG)


def test_export_preserves_free_text(spark, tmp_path):
    notes = [*EDGE_CASE_NOTES, "", None]
    incidents_df = table(
        spark,
        "incidents",
        *[{"notes": note, "shift_date": day(1, 1 + n)} for n, note in enumerate(notes)],
    )

    exported_df = exports.export_incident_log(
        incidents_df.orderBy(F.hash("incident_id")).limit(99), str(tmp_path)
    )
    assert [row.notes for row in exported_df.orderBy("incident_id").collect()] == [
        *EDGE_CASE_NOTES,
        None,
        None,
    ]
    assert [
        row["notes"] for row in read_csv_rows(tmp_path / exports.INCIDENT_FILE)
    ] == [*EDGE_CASE_NOTES, "", ""]
    (counts,) = read_csv_rows(tmp_path / "incident_counts")
    assert (counts["severity"], counts["n_incidents"], counts["n_types"]) == (
        "High",
        str(len(notes)),
        "1",
    )


def test_cleaned_export_is_sorted_across_part_files(spark, rough_data, tmp_path):
    with settings(spark, MANY_PARTITIONS):
        exports.export_cleaned_production(
            read_records(spark, rough_data), str(tmp_path)
        )
    export_dir = tmp_path / exports.CLEANED_FILE
    sort_keys = [
        (
            not row["shift_date"],
            row["shift_date"],
            not row["machine_id"],
            row["machine_id"],
        )
        for row in read_csv_rows(export_dir)
    ]
    assert len(list(export_dir.glob("*.csv"))) > 1
    assert sort_keys == sorted(sort_keys)


def test_export_overwrites_previous_output(spark, tmp_path):
    exports.export_cleaned_production(records(spark, {}, {}), str(tmp_path))
    assert exports.export_cleaned_production(records(spark), str(tmp_path)).count() == 0


@pytest.mark.parametrize("nan", ["NaN", "nan"])
def test_reads_sensor_file_with_raw_headers(spark, tmp_path, nan):
    header = ",".join(
        ["UDI", *schemas.RAW_SENSOR_HEADERS, "TWF", "HDF", "PWF", "OSF", "RNF"]
    )
    file = tmp_path / "raw.csv"
    file.write_bytes(
        f"{header}\r\n1,M1,M,298.1,{nan},1551,,0,1,0,1,0,0,0\r\n".encode("utf-8-sig")
    )
    (reading,) = read_sensor_file(spark, str(file)).collect()
    assert (
        reading.udi,
        reading.air_temp_k,
        reading.torque_nm,
        reading.hdf,
        reading.rnf,
    ) == (1, 298.1, None, 1, 0)
    assert math.isnan(reading.process_temp_k)


def test_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("remark,defects,machine_id\nfine,3,M001\n")
    assert collect_tuples(read_with_schema(spark, str(tmp_path), SCHEMA)) == [
        ("M001", 3)
    ]


def test_only_optional_columns_may_be_missing(spark, tmp_path):
    (tmp_path / "a.csv").write_text("machine_id\nM001\n")
    assert read_with_schema(
        spark, str(tmp_path), SCHEMA, optional=["defects"]
    ).columns == ["machine_id"]
    with pytest.raises(ValueError, match="defects"):
        read_with_schema(spark, str(tmp_path), SCHEMA)


@pytest.mark.parametrize(
    "second_part", ["machine_id,defects\nM002,many\n", "defects,machine_id\n2,3\n"]
)
def test_read_fails_on_malformed_value_or_header_mismatch(spark, tmp_path, second_part):
    (tmp_path / "a.csv").write_text("machine_id,defects\n" + "M001,1\n" * 5)
    (tmp_path / "b.csv").write_text(second_part)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_with_schema(spark, str(tmp_path), SCHEMA).collect()


def test_schema_inference_only_recognizes_standard_literals(spark, tmp_path):
    lines = [
        "code,n [x.y],big,real,day,blank",
        "12D,1,3000000000,1e3,2023-03-01,",
        "7F,,2,nan,2023-03-02,",
    ]
    (tmp_path / "unknown.csv").write_text("\n".join(lines))
    inferred_df = read_with_inferred_schema(spark, str(tmp_path / "unknown.csv"))
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "string",
        "int",
        "bigint",
        "double",
        "date",
        "string",
    ]
    assert collect_tuples(inferred_df)[0] == (
        "12D",
        1,
        3_000_000_000,
        1000.0,
        day(3),
        None,
    )
