"""Tests for data profiling, histograms, correlations, outliers and data quality checks."""

import math

import numpy as np
import pandas as pd
import pytest

from plantgauge.operators import distributions, profiling, validation
from plantgauge.plans.preparation import profile_file
from plantgauge.queries.profiling import profile_shape, publish_chart_data
from plantgauge.schemas import INPUT_TABLES
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    records,
    run_sql,
    collect_tuples,
)


def column(spark, *values):
    return spark.createDataFrame(
        [(None if value is None else float(value), None) for value in values],
        "x double, void double",
    )


def test_profile_file_handles_unknown_schema_and_special_characters_in_headers(
    spark, tmp_path
):
    csv_path = tmp_path / "raw.csv"
    csv_path.write_text(
        "Torque [N.m],Product ID,unused\n1,A,\n2,7,\n3,,\n10,A,\nNaN,B,\n,B,\n"
    )
    null_stats = (None,) * 7
    assert collect_tuples(profile_file(spark, str(csv_path))) == [
        (
            "Torque [N.m]",
            1,
            "number",
            6,
            3,
            1,
            2,
            4,
            4.0,
            4.08,
            1.0,
            1.75,
            2.5,
            4.75,
            10.0,
        ),
        ("Product ID", 2, "text", 6, 3, 1, 1, 5, *null_stats),
        ("unused", 3, "number", 6, 3, 1, 6, 0, *null_stats),
    ]


def test_profile_handles_table_without_numeric_columns(spark):
    profile = profiling.profile(spark.createDataFrame([("a",)] * 3, "count string"))
    assert collect_tuples(profile, "inferred_kind", "duplicate_rows", "mean") == [
        ("text", 2, None)
    ]


def test_profile_shape_lists_every_schema_column(spark, rough_data):
    schema = INPUT_TABLES["production_records"]
    n_rows = run_sql("FROM production_records", rough_data).num_rows
    expected = [
        (field.name, position, field.dataType.simpleString(), n_rows, len(schema))
        for position, field in enumerate(schema, 1)
    ]
    assert collect_tuples(profile_shape(spark, rough_data)) == expected


def test_histogram_includes_max_in_last_bin_and_skips_all_null_column(spark):
    bins = distributions.histograms(
        column(spark, *[n / 10 for n in range(41)], None, math.nan), ["x", "void"]
    )
    assert collect_tuples(bins, "column_name", "bin_no", "n_values") == [
        ("x", n, 2 if n == 40 else 1) for n in range(1, 41)
    ]


def test_histogram_pads_constant_column_range_by_half_unit_each_side(spark):
    bins = distributions.histograms(column(spark, 3, 3), ["x"], bins=2)
    assert collect_tuples(bins) == [
        ("x", 1, 2.5, 3.0, 0, 3.0),
        ("x", 2, 3.0, 3.5, 2, 3.0),
    ]


def test_outlier_percentage_uses_total_row_count(spark):
    counts = distributions.iqr_outlier_counts(
        column(spark, 1, 2, 3, 10, math.nan), ["x", "void"]
    )
    assert collect_tuples(counts) == [
        ("x", 1.75, 4.75, -2.75, 9.25, 1, 20.0),
        ("void", None, None, None, None, 0, 0.0),
    ]


def test_correlation_is_null_when_column_is_constant_on_pairwise_complete_rows(spark):
    rows = [
        (1.0, 3.0, 0.1, None),
        (2.0, 2.0, 0.1, None),
        (3.0, 1.0, 0.1, None),
        (math.nan, None, 0.7, None),
    ]
    actual = distributions.correlations(
        spark.createDataFrame(rows, "a double, b double, c double, d double"), "abcd"
    )
    expected = [
        ("b", "a", 3, -1.0),
        ("c", "a", 3, None),
        ("c", "b", 3, None),
        *[("d", other, 0, None) for other in "abc"],
    ]
    assert_same_rows(collect_tuples(actual), expected)


def test_correlations_match_pandas_with_missing_values_and_large_offset(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(400, 4)).cumsum(axis=1) + 1e6
    values[rng.random(values.shape) < 0.3] = np.nan
    pdf = pd.DataFrame(values, columns=["a", "b", "n", "pairs"])
    actual = collect_tuples(
        distributions.correlations(spark.createDataFrame(pdf), list(pdf))
    )
    assert len(actual) == 6
    for a, b, n_pairs, correlation in actual:
        assert n_pairs == len(pdf[[a, b]].dropna())
        assert correlation == pytest.approx(pdf[a].corr(pdf[b]), abs=1e-9)


def test_duplicate_detection_compares_every_field_exactly(spark):
    # These two records have the same hash, since hashing skips nulls.
    colliding_rows = [
        {"defects": None, "units_produced": 5},
        {"defects": 5, "units_produced": None},
    ]
    facts = records(
        spark, {}, {"failure_type": ""}, {}, {"torque_nm": 40.1}, {}, *colliding_rows
    )
    assert sorted(collect_tuples(validation.find_duplicate_records(facts))) == [
        (3, 1, 3),
        (5, 1, 3),
    ]


def test_chart_manifest_row_counts_match_published_files(spark, small_data, tmp_path):
    manifest = dict(
        collect_tuples(
            publish_chart_data(spark, small_data, str(tmp_path)),
            "report_name",
            "n_rows",
        )
    )
    assert manifest == {name: len(read_csv_rows(tmp_path / name)) for name in manifest}
    assert list(manifest.values())[:4] == [200, 15, 5, 160] and len(manifest) == 8
