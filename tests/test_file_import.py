"""Tests for importing dirty CSV files. The test data is synthetic and deliberately malformed."""

import csv
import random
import re

from plantgauge import schemas
from plantgauge.cli import main
from plantgauge.sources.text_files import join_quoted_lines, read_lines
from tests.support import assert_same_rows, physical_plan, settings, collect_tuples

VALID_LINE = "M001,2023-03-01,Day,480.0,400,80.0,180,0,,300.0,310.0,1500,40.0,100"


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "a+b c.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 2001))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = collect_tuples(
            read_lines(spark, str(tmp_path)), "file_name", "line_no", "line_text"
        )
    assert sorted(lines) == [
        ("a+b c.csv", line_no, str(line_no)) for line_no in range(1, 2001)
    ]


def test_multiline_records_are_joined_across_blocks_without_partitioning_by_file_alone(
    spark,
):
    fragments = [
        "a,b",
        "",
        'a,"open',
        'shut",b',
        '"',
        '""',
        'shut","open',
        '5" pipe',
        '"x ""y"""',
    ]
    contents = {
        f"{seed}.csv": random.Random(seed).choices(fragments, k=200)
        for seed in range(5)
    }
    contents["long.csv"] = [
        "a",
        'b,"open',
        *["within"] * 20,
        'shut"',
        'c,"never shut',
        *["rest"] * 20,
    ]
    rows, expected = [], []
    for name, lines in contents.items():
        rows += [(name, line_no, line) for line_no, line in enumerate(lines, 1)]
        reader, start = csv.reader(lines), 0
        for _ in reader:
            expected.append(
                (name, start + 1, "\n".join(lines[start : reader.line_num]))
            )
            start = reader.line_num

    lines_df = spark.createDataFrame(
        rows, "file_name string, line_no bigint, line_text string"
    )
    default_block_df = join_quoted_lines(lines_df)
    assert not re.search(
        r"hashpartitioning\(file_name#\d+, \d+\)", physical_plan(default_block_df)
    )
    for records_df in (
        default_block_df,
        *(join_quoted_lines(lines_df, block_lines) for block_lines in (1, 4)),
    ):
        assert sorted(collect_tuples(records_df)) == sorted(expected)


def test_every_record_is_stored_or_quarantined(spark, tmp_path):
    header = ",".join(schemas.RECORD_FIELDS)
    bad_date = VALID_LINE.replace("03-01", "02-30")
    bad_duration = 'INC-2,M001,2023-03-01,Day,Jam,long,Low,B1,"first\nsecond"'
    contents = {
        "production/march.csv": f'{header}\n{VALID_LINE}\nM001,"open\n{VALID_LINE}\r\n\n{bad_date}\n',
        "production/april.csv": f"{header}\n",
        "machines.csv": 'header\r\nM001,L,A,"Hall,\r\n""1"""\r\nM002,5" pipe\nM003,L,A, x',
        "incidents.csv": f'header\nINC-1,M001,,Day,Jam,5,Low,B1,"a\n\nb"\n{bad_duration}\nINC-3,"cut\nshort\n',
    }
    (tmp_path / "production").mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())

    paths = [
        str(tmp_path / name)
        for name in ("production", "machines.csv", "incidents.csv", "out")
    ]
    main(["import", *paths, "--save", str(tmp_path / "report")])
    expected_report = [
        ("production", "march.csv", 2, 3, 3, 6, 360),
        ("production", "april.csv", 0, 0, None, None, 0),
        ("machines", None, 2, 1, 4, 4, 12),
        ("incidents", None, 1, 2, 5, 7, 4),
    ]
    assert_same_rows(
        collect_tuples(spark.read.parquet(str(tmp_path / "report"))), expected_report
    )
    expected_quarantine = [
        ("march.csv", 3, "malformed", 'M001,"open'),
        ("march.csv", 5, "malformed", ""),
        ("march.csv", 6, "shift_date", bad_date),
        ("machines.csv", 4, "malformed", 'M002,5" pipe'),
        ("incidents.csv", 5, "duration_min", bad_duration),
        ("incidents.csv", 7, "malformed", 'INC-3,"cut\nshort'),
    ]
    assert_same_rows(
        collect_tuples(
            spark.read.parquet(str(tmp_path / "out/quarantine")).drop("kind")
        ),
        expected_quarantine,
    )
