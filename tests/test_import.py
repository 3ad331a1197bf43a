"""Tests for parsing raw CSV lines into typed columns. All lines are synthetic and most are deliberately invalid."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantgauge import schemas
from plantgauge.operators.cleaning import parse_lines
from plantgauge.plans.dashboard_refresh import import_model, quarantine_lines
from tests.support import table, collect_tuples

VALID_FIELDS = dict(
    zip(
        schemas.RECORD_FIELDS,
        "M001,2023-03-01,Day,480.0,400,80.0,180,0,,300.0,310.0,1500,40.0,100".split(
            ","
        ),
    )
)


def line(**overrides):
    return ",".join({**VALID_FIELDS, **overrides}.values())


def make_csv_lines(spark, *texts):
    return table(
        spark, "production_csv_lines", *[{"line_text": text} for text in texts]
    )


@pytest.mark.parametrize(
    ("field", "texts"),
    [
        (
            "shift_date",
            [
                "2023-02-29",
                "2023-03",
                "2023-3-1",
                "01.03.2023",
                "2023-03-01T00",
                "0000-01-01",
            ],
        ),
        (
            "downtime_min",
            [
                "NaN",
                "1e3",
                ".5",
                "5.",
                "+5",
                '"1,5"',
                "1d",
                "\t5",
                "5\N{LINE SEPARATOR}",
            ],
        ),
        ("defects", ["1.0", str(2**63), "\N{ARABIC-INDIC DIGIT THREE}", "-", "1 2"]),
    ],
)
def test_rejects_invalid_or_nonstandard_dates_and_numbers(spark, field, texts):
    parsed_df = parse_lines(
        make_csv_lines(spark, *[line(**{field: text}) for text in texts])
    )
    assert collect_tuples(parsed_df, "reason", "bad_fields", field) == [
        (field, 1, None)
    ] * len(texts)


def test_accepts_padded_quoted_and_empty_fields(spark):
    expected_by_text = {
        " 7 ": 7,
        '" 7"': 7,
        "007": 7,
        str(-(2**63)): -(2**63),
        "": None,
        '""': None,
        "  ": None,
    }
    parsed_df = parse_lines(
        make_csv_lines(
            spark, *[line(defects=text, shift=" day ") for text in expected_by_text]
        )
    )
    assert collect_tuples(parsed_df, "reason", "shift", "defects") == [
        (None, " day ", value) for value in expected_by_text.values()
    ]


def test_wrong_field_count_or_unclosed_quote_is_malformed(spark):
    texts = [
        "",
        line() + ",",
        line()[:30],
        line(shift='"Day'),
        line(tool_wear_min='100,"'),
        '"' + 'a""' * 20_000,
        "x," * 20_000,
    ]
    assert collect_tuples(
        parse_lines(make_csv_lines(spark, *texts)), "reason", "bad_fields"
    ) == [("malformed", None)] * len(texts)


def test_rejection_reason_is_first_invalid_field(spark):
    repeated_header = ",".join(schemas.RECORD_FIELDS)
    assert collect_tuples(
        parse_lines(make_csv_lines(spark, repeated_header)), "reason", "bad_fields"
    ) == [("shift_date", 11)]


def test_long_quoted_field_is_not_truncated(spark):
    assert (
        parse_lines(make_csv_lines(spark, line(shift='"' + 'a,""' * 20_000 + '"')))
        .first()
        .shift
        == 'a,"' * 20_000
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(*[st.text('a ,"\\ö', max_size=6)] * 3), min_size=20, max_size=40)
)
def test_csv_writer_output_round_trips(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    schema = schemas.build_schema(a=schemas.STRING, b=schemas.STRING, c=schemas.STRING)
    parsed_df = parse_lines(
        make_csv_lines(spark, *buffer.getvalue().splitlines()), schema
    )
    assert collect_tuples(parsed_df, "a", "b", "c") == [
        tuple(text or None for text in row) for row in rows
    ]


def test_import_and_quarantine_account_for_every_line(spark, tmp_path):
    header = {"line_no": 1, "line_text": "anything"}
    texts = [line(), line(planned_time_min="0"), line(defects=" many ")]
    raw_df = table(
        spark, "production_csv_lines", header, *[{"line_text": text} for text in texts]
    )

    valid_df = import_model(
        raw_df,
        table(spark, "machines", {}),
        table(spark, "incidents", {}, {}),
        str(tmp_path),
    )
    assert dict(collect_tuples(valid_df, "line_id", "downtime_pct")) == {
        2: pytest.approx(1 / 6),
        3: None,
    }
    assert collect_tuples(
        quarantine_lines(raw_df, str(tmp_path)), "line_id", "reason", "line_text"
    ) == [(4, "defects", texts[2])]
    row_counts = [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("dim_machine", "incidents", "dim_date")
    ]
    assert row_counts == [1, 2, 365]


def test_import_rejects_duplicate_machine_id(spark, tmp_path):
    machines_df = table(spark, "machines", {}, {"machine_id": "M001"})
    with pytest.raises(ValueError, match="dim_machine.machine_id"):
        import_model(
            make_csv_lines(spark, line()),
            machines_df,
            table(spark, "incidents"),
            str(tmp_path),
        )
    assert list(tmp_path.iterdir()) == []
