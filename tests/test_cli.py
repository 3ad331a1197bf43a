"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from plantgauge.cli import main
from plantgauge.sources.csv_files import write_csv
from tests.support import table, collect_tuples


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "Plant-wide OEE and its three components" in capsys.readouterr().out


def test_query_writes_to_given_output_paths(spark, small_data, tmp_path):
    main(
        [
            "query",
            "csv_sink",
            small_data,
            "--output-dir",
            str(tmp_path),
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).count() > 0
        and (tmp_path / "machines").is_dir()
    )


def test_rejects_unknown_query(spark, small_data):
    with pytest.raises(SystemExit, match="no query named"):
        main(["query", "nothing", small_data])


def test_prepare_load_and_sql_end_to_end(spark, tmp_path):
    readings_dir, machines_dir, star_dir, result_dir = (
        str(tmp_path / name) for name in ("readings", "machines", "star", "result")
    )
    write_csv(table(spark, "sensor_readings", *[{}] * 6), readings_dir)
    write_csv(table(spark, "machines", *[{}] * 10), machines_dir)
    date_range_args = ["--start", "2024-02-28", "--end", "2024-03-01"]

    main(["prepare", readings_dir, str(tmp_path), *date_range_args])
    main(
        [
            "load",
            str(tmp_path / "cleaned_production"),
            machines_dir,
            star_dir,
            *date_range_args,
        ]
    )
    main(
        [
            "sql",
            star_dir,
            "SELECT month_name, shift_count FROM vw_oee_by_machine_month",
            "--save",
            result_dir,
        ]
    )
    assert sorted(collect_tuples(spark.read.parquet(result_dir))) == [
        ("February", 4),
        ("March", 2),
    ]
