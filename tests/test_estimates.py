"""Tests that sketch and sample estimates stay within their stated error bounds."""

import math

import pandas as pd

from plantgauge.operators.estimates import PERCENTILES, sample_records
from plantgauge.queries import estimates
from plantgauge.sources.tables import read_records
from plantgauge.sources.workspace import checkpoint
from tests.support import arrow_rows, run_sql, collect_tuples

RECORDS_WITH_MACHINES_SQL = (
    "SELECT * FROM production_records LEFT JOIN machines USING (machine_id)"
)


def sections(data_dir):
    groups = (
        run_sql(RECORDS_WITH_MACHINES_SQL, data_dir)
        .to_pandas()
        .groupby("plant_section", dropna=False)
    )
    return {
        None if pd.isna(section) else section: section_pdf
        for section, section_pdf in groups
    }


def test_approx_quantiles_are_within_rank_error_bound(spark, medium_data):
    records_by_section = sections(medium_data)
    estimated_rows = estimates.approx_sensor_quantiles(spark, medium_data).collect()
    assert len(estimated_rows) == len(records_by_section) * 6 * len(PERCENTILES)
    for row in estimated_rows:
        values = records_by_section[row.plant_section][row.column_name].dropna()
        fraction = row.percentile_no / 100
        assert row.n_values == len(values)
        assert (values < row.estimate).sum() <= (fraction + 0.001) * len(values) + 1
        assert (values <= row.estimate).sum() >= (fraction - 0.001) * len(values) - 1


def test_machine_counts_from_daily_sketches_are_within_tolerance(
    spark, medium_data, tmp_path
):
    exact_counts_sql = """
        SELECT period, count(*), count(DISTINCT machine_id), count(DISTINCT machine_id) FILTER (failure_type <> '')
        FROM (
            SELECT *, unnest([shift_date::VARCHAR, strftime(shift_date, '%Y-%m'), 'all']) AS period
            FROM production_records
            WHERE machine_id IS NOT NULL AND shift_date IS NOT NULL
        )
        GROUP BY period
    """
    exact_rows = sorted(arrow_rows(run_sql(exact_counts_sql, medium_data)))
    estimated_rows = sorted(
        collect_tuples(
            estimates.approx_active_machines(spark, medium_data, str(tmp_path))
        )
    )
    assert [row[:2] for row in estimated_rows] == [row[:2] for row in exact_rows]
    for estimated_row, exact_row in zip(estimated_rows, exact_rows):
        for estimate, count in zip(estimated_row[2:], exact_row[2:]):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_sampled_oee_is_within_tolerance_for_each_section(spark, medium_data, tmp_path):
    records_by_section = sections(medium_data)
    estimated_rows = estimates.sampled_oee_estimate(
        spark, medium_data, str(tmp_path)
    ).collect()
    assert {row.plant_section: row.n_records for row in estimated_rows} == {
        name: len(section_pdf) for name, section_pdf in records_by_section.items()
    }
    assert spark.read.parquet(str(tmp_path / "record_sample")).count() == sum(
        row.n_sampled for row in estimated_rows
    )
    for row in estimated_rows:
        section_pdf = records_by_section[row.plant_section]
        oee = (section_pdf.units_produced.sum() - section_pdf.defects.sum()) / (
            0.5 * section_pdf.planned_time_min.sum()
        )
        assert (
            abs(row.n_sampled - row.n_records / 10)
            <= 1.5 * math.sqrt(row.n_records) + 2
        )
        assert row.n_sampled < 30 or abs(row.oee_estimate - oee) <= 0.8 / math.sqrt(
            row.n_sampled
        )


def test_sample_is_independent_of_row_order(spark, rough_data):
    records_df = read_records(spark, rough_data).select("production_id")
    shuffled_df = checkpoint(records_df.repartition(5))
    assert sorted(collect_tuples(sample_records(records_df))) == sorted(
        collect_tuples(sample_records(shuffled_df))
    )
