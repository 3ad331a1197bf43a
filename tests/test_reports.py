"""Tests for measures and standard reports, using cases small enough to verify by hand."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from plantgauge.functions.measures import DASHBOARD_MEASURES, REPORT_MEASURES, Measures
from plantgauge.operators import reports, row_oee
from plantgauge.operators.totals import totals
from plantgauge.schemas import OEE_RATIOS
from tests.support import assert_same_rows, day, records, table, collect_tuples


def booked(planned_min, run_min, units, defects, **overrides):
    metrics = {
        "planned_time_min": planned_min,
        "run_time_min": run_min,
        "units_produced": units,
        "defects": defects,
    }
    return {**metrics, **overrides}


def test_scorecard_uses_ratio_of_sums_not_mean_of_ratios(spark):
    facts = records(spark, booked(480, 400, 180, 0), booked(240, 200, 60, 0))
    assert reports.scorecard(facts).first().oee_pct == 66.67
    assert row_oee.summarise_oee(
        row_oee.with_row_oee(facts)
    ).first().mean_oee == pytest.approx(0.625)


def test_scorecard_returns_single_null_row_for_empty_input(spark):
    assert collect_tuples(reports.scorecard(records(spark))) == [
        (None, None, None, None)
    ]


def test_ideal_rate_is_configurable(spark):
    assert (
        reports.scorecard(records(spark, {}), Measures(ideal_rate=0.45))
        .first()
        .performance_pct
        == 100.0
    )


def test_division_by_zero_is_null_in_reports_and_zero_on_dashboard(spark):
    totals_df = totals(records(spark, booked(480, 400, 0, 1)))
    assert collect_tuples(
        totals_df.select(*REPORT_MEASURES.columns("quality", "oee"))
    ) == [(None, None)]
    assert collect_tuples(
        totals_df.select(*DASHBOARD_MEASURES.columns("quality", "oee"))
    ) == [(0, 0)]


def test_unknown_measure_raises_value_error():
    with pytest.raises(ValueError, match="unknown measure"):
        REPORT_MEASURES.columns("speed")


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(*[st.integers(1, 700)] * 3, st.integers(0, 50)),
        min_size=1,
        max_size=8,
    )
)
def test_oee_is_good_units_over_capacity(spark, rows):
    planned, _, units, defects = map(sum, zip(*rows))
    facts = records(spark, *[booked(*row) for row in rows])
    assert totals(facts).select(REPORT_MEASURES.oee()).first()[0] == pytest.approx(
        (units - defects) / (0.5 * planned)
    )


def test_row_oee_multiplies_ratios_before_clipping(spark):
    cases = {
        (480, 240, 180, 0): (0.5, 1.0, 1.0, 0.75),
        (480, 240, 0, 1): (0.5, 0.0, 0.0, 0.0),
        (480, 0, 0, 0): (0.0, None, 0.0, None),
        (480, 0, 10, 0): (0.0, 1.0, 1.0, None),
        (0, 240, 60, 0): (1.0, 0.5, 1.0, 1.0),
        (0, 240, 60, 90): (1.0, 0.5, 0.0, 0.0),
        (480, 240, 60, None): (0.5, 0.5, None, None),
    }
    actual = row_oee.with_row_oee(records(spark, *[booked(*row) for row in cases]))
    assert collect_tuples(actual, *OEE_RATIOS) == list(cases.values())


def test_row_oee_accepts_per_record_rate(spark):
    facts = records(spark, booked(480, 400, 100, 0)).withColumn("rate", lit(1.0))
    assert row_oee.with_row_oee(facts, col("rate")).first().performance == 0.25


def test_pareto_ties_share_cumulative_pct_but_not_running_pct(spark):
    codes = ["HDF"] * 5 + ["PWF", "OSF"] * 2 + ["TWF", "", None]
    pareto = reports.failure_pareto(
        records(spark, *[{"failure_type": code} for code in codes])
    )
    expected = [("HDF", 50, 50), ("OSF", 90, 70), ("PWF", 90, 90), ("TWF", 100, 100)]
    assert (
        collect_tuples(pareto, "failure_type", "cumulative_pct", "running_pct")
        == expected
    )


def test_weekly_trend_merges_january_and_december_week_52_unless_iso_year_is_set(spark):
    facts = records(spark, {"shift_date": day(1, 1)}, {"shift_date": day(12, 25)})
    columns = ("year", "week_number", "week_start")
    assert collect_tuples(reports.weekly_defect_trend(facts), *columns) == [
        (2023, 52, day(1, 1))
    ]
    by_iso_year = collect_tuples(
        reports.weekly_defect_trend(facts, iso_year=True), *columns
    )
    assert by_iso_year == [(2022, 52, day(1, 1)), (2023, 52, day(12, 25))]


def test_monthly_report_rounds_twice(spark):
    view = reports.machine_month_view(
        records(spark, booked(100_000, 81_246, 1, 0)), table(spark, "machines", {})
    )
    assert view.first().availability == 0.8125
    assert reports.machine_month_report(view).first().availability_pct == 81.3


def test_monthly_oee_change_skips_months_without_data(spark):
    facts = records(
        spark,
        booked(480, 480, 192, 0, shift_date=day(1)),
        booked(480, 480, 144, 0, shift_date=day(3)),
    )
    assert collect_tuples(
        reports.monthly_oee_change(facts), "oee_pct", "mom_change_pct"
    ) == [(80, None), (60, -25)]


def test_top_downtime_excludes_unknown_machines_breaks_ties_by_id_and_sorts_nulls_last(
    spark,
):
    downtime = {"M001": None, "M002": 10.01, "M003": 10.04, "M004": -5.0, "T001": 99.0}
    facts = records(
        spark,
        *[
            {"machine_id": machine, "downtime_min": minutes}
            for machine, minutes in downtime.items()
        ],
    )
    top = reports.top_downtime_machines(facts, table(spark, "machines", {}, {}, {}, {}))
    assert collect_tuples(top, "rank_no", "machine_id") == [
        (1, "M002"),
        (2, "M003"),
        (3, "M004"),
        (4, "M001"),
    ]


def test_reports_match_for_raw_and_pre_aggregated_input(spark):
    facts = records(
        spark,
        {},
        {"failure_type": "TWF", "defects": 3},
        {"machine_id": "M002", "shift": "Night"},
    )
    totals_df = totals(facts, "machine_id", "shift", "failure_type")
    machines = table(spark, "machines", {}, {"plant_section": None})
    for report in (reports.section_summary, reports.failure_matrix):
        assert_same_rows(
            collect_tuples(report(totals_df, machines)),
            collect_tuples(report(facts, machines)),
        )


def test_per_record_averages_reject_pre_aggregated_input(spark):
    facts = records(spark, {}, {}, {})
    assert reports.shift_comparison(facts).first().avg_downtime_min == 80
    with pytest.raises(ValueError, match="totals"):
        reports.shift_comparison(totals(facts, "shift"))


def test_ideal_rate_accepts_column(spark):
    facts = records(spark, {}, {}).withColumn("rate", col("production_id") / 2)
    assert (
        reports.scorecard(facts, Measures(ideal_rate=col("rate")))
        .first()
        .performance_pct
        == 60
    )


def test_failure_matrix_separates_no_failure_literal_from_missing_type(spark):
    facts = records(
        spark,
        *[{"failure_type": failure_type} for failure_type in (None, "", "No Failure")],
    )
    matrix = reports.failure_matrix(facts, table(spark, "machines", {}))
    assert_same_rows(
        collect_tuples(matrix.select("failure_type", "record_count")),
        [("No Failure", 2), ("No Failure", 1)],
    )
