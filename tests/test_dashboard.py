"""Tests for slicers, visuals, period comparisons and page refreshes."""

import pytest
from pyspark.sql.functions import col, lit, when

from plantgauge.functions.dates import DateRange
from plantgauge.functions.measures import Measures
from plantgauge.operators import dashboard, losses, reports, star, trends
from plantgauge.operators.slicers import Slicers
from plantgauge.plans.dashboard_refresh import (
    refresh_drilldown_page,
    refresh_summary_page,
)
from plantgauge.sources.tables import read_records
from tests.support import assert_same_rows, day, records, table, collect_tuples


def record_with_oee(oee, **overrides):
    return {
        "planned_time_min": 200.0,
        "run_time_min": 170.0,
        "units_produced": round(oee * 100),
        **overrides,
    }


@pytest.fixture
def machines(spark):
    return table(
        spark, "machines", {}, {"plant_section": "Pressing", "machine_type": "H"}
    )


@pytest.fixture
def facts(spark):
    return records(
        spark,
        {"failure_type": "HDF"},
        {
            "machine_id": "M002",
            "shift": "Night",
            "shift_date": day(4, 30),
            "failure_type": "TWF",
        },
        {"machine_id": "T001", "shift_date": day(5, 1)},
        {"machine_id": None, "shift": None, "shift_date": None},
    )


@pytest.mark.parametrize(
    ("slicers", "passing"),
    [
        (Slicers(), [1, 2, 3, 4]),
        (Slicers(dates=DateRange(day(3, 1), day(4, 30))), [1, 2]),
        (Slicers(shifts=["Day"]), [1, 3]),
        (Slicers(sections=["Machining", "Pressing"]), [1, 2]),
        (Slicers(sections=["Machining", "Pressing"], machine_types=["H"]), [2]),
        (Slicers(sections=[]), []),
    ],
)
def test_slicers_use_or_within_field_and_intersect_across_fields(
    facts, machines, slicers, passing
):
    assert (
        sorted(row.production_id for row in slicers.apply(facts, machines).collect())
        == passing
    )


def test_evaluate_measures_groups_unmatched_facts_under_null(facts, machines):
    units_df = star.evaluate_measures(
        facts, machines, ["total_units"], ["plant_section", "quarter"]
    )
    assert_same_rows(
        collect_tuples(units_df),
        [
            ("Machining", "Q1", 180),
            ("Pressing", "Q2", 180),
            (None, "Q2", 180),
            (None, None, 180),
        ],
    )


def test_value_at_threshold_gets_lower_band_but_meets_target(spark, machines):
    facts = records(
        spark,
        record_with_oee(0.85),
        record_with_oee(0.65, machine_id="M002"),
        record_with_oee(0.86, machine_id="M003"),
    )
    bands = dict(
        collect_tuples(
            dashboard.status_bands(facts, ["machine_id"]), "machine_id", "band"
        )
    )
    assert bands == {"M001": "yellow", "M002": "red", "M003": "green"}
    checks_df = trends.check_kpi_targets(facts, machines).filter("kpi = 'oee'")
    assert dict(collect_tuples(checks_df, "machine_id", "met")) == {
        "M001": True,
        "M002": False,
    }


def test_each_decomposition_level_includes_all_records(facts, machines):
    level_counts_df = (
        dashboard.oee_decomposition(facts, machines)
        .groupBy("depth")
        .sum("record_count")
    )
    assert dict(collect_tuples(level_counts_df)) == dict.fromkeys(range(5), 4)


def test_period_summary_returns_one_red_row_for_empty_input(spark):
    summary_df = dashboard.period_summary(records(spark))
    assert collect_tuples(summary_df, "period", "oee", "band", "failure_count") == [
        ("all", 0, "red", 0)
    ]


def test_trendline_counts_missing_months_as_elapsed(spark):
    single_month_rows = [{"shift_date": day(11, year=2022), "defects": 0}]
    trendline_df = dashboard.defect_trendline(
        records(spark, *single_month_rows, {"shift_date": day(2), "defects": 54})
    )
    assert_same_rows(
        collect_tuples(trendline_df, "slope", "fitted"), [(0.1, 0.0), (0.1, 0.3)]
    )
    assert collect_tuples(
        dashboard.defect_trendline(records(spark, *single_month_rows)),
        "slope",
        "fitted",
    ) == [(None, None)]


def test_month_over_month_does_not_compare_across_missing_month(spark):
    facts = records(
        spark,
        *[
            record_with_oee(oee, shift_date=day(month))
            for month, oee in ((1, 0.8), (3, 0.6), (4, 0.9))
        ]
    )
    changes = collect_tuples(
        trends.month_over_month(facts), "month_start", "prev_oee", "mom_change"
    )
    assert_same_rows(
        changes, [(day(1), None, 0.0), (day(3), None, 0.0), (day(4), 0.6, 0.5)]
    )


def test_month_to_date_compares_month_end_with_full_previous_month(spark, machines):
    oee_by_day = {
        day(1, 5): 0.8,
        day(1, 31): 0.4,
        day(2, 4): 0.5,
        day(2, 27): 0.5,
        day(2, 28): 0.8,
        day(3, 30): 0.9,
    }
    facts = records(
        spark,
        *[record_with_oee(oee, shift_date=date) for date, oee in oee_by_day.items()]
    )
    actual = collect_tuples(
        trends.month_to_date(facts, machines), "shift_date", "prev_oee"
    )
    assert_same_rows(actual, list(zip(oee_by_day, [None, None, None, 0.8, 0.6, 0.6])))


def test_weekly_defect_series_fills_missing_weeks(spark):
    weeks = collect_tuples(
        trends.weekly_defect_series(
            records(spark, {"shift_date": day(1, 1)}, {"shift_date": day(12, 25)})
        )
    )
    assert len(weeks) == 53
    assert weeks[:2] == [(day(1, 1), 0, 180, 0.0), (day(1, 8), 0, 0, None)]


def test_low_oee_streak_spans_idle_days_but_ends_on_null_oee(spark):
    low_oee_rows = [
        record_with_oee(0.65, shift_date=day(3, day_of_month))
        for day_of_month in (1, 2, 9, 11, 12)
    ]
    facts = records(
        spark, *low_oee_rows, {"shift_date": day(3, 10), "units_produced": None}
    )
    assert collect_tuples(
        trends.low_oee_streaks(facts), "first_date", "last_date", "n_days"
    ) == [(day(3, 1), day(3, 9), 3)]


def test_contributions_sum_to_plant_change(spark, rough_data):
    monthly_df = (
        losses.change_attribution(read_records(spark, rough_data))
        .groupBy("plant_change")
        .sum("contribution")
    )
    changes, contributions = zip(*collect_tuples(monthly_df))
    assert len(changes) == 11 and contributions == pytest.approx(changes)


def test_summary_page_refresh_overwrites_previous_output(spark, facts, tmp_path):
    refresh_summary_page(facts, str(tmp_path))
    refresh_summary_page(records(spark, {}), str(tmp_path))

    def read_output(name):
        return collect_tuples(spark.read.parquet(str(tmp_path / name)))

    assert_same_rows(read_output("gauge"), [(0.75, 0.85, "yellow")])
    assert_same_rows(read_output("downtime_by_machine"), [("M001", 1 / 6, True, 1)])
    assert read_output("defect_trend") == [(day(3), 0.0, None, None)]
    assert sorted(row[0] for row in read_output("cards")) == ["2023-03", "all"]


def test_drilldown_page_applies_slicers_to_all_visuals(
    spark, facts, machines, tmp_path
):
    matrix_df = refresh_drilldown_page(
        facts, machines, str(tmp_path), Slicers(sections=["Pressing"])
    )
    assert collect_tuples(matrix_df, "machine_id", "shift", "failure_type") == [
        ("M002", "Night", "TWF")
    ]
    assert collect_tuples(spark.read.parquet(str(tmp_path / "failure_mix"))) == [
        (day(4), "TWF", 1)
    ]
    assert (
        collect_tuples(
            spark.read.parquet(str(tmp_path / "decomposition")), "record_count"
        )
        == [(1,)] * 5
    )


def test_null_and_empty_failure_types_are_grouped_together(spark, machines):
    facts = records(
        spark, {"failure_type": None}, {"failure_type": ""}, {"failure_type": "HDF"}
    )
    downtime_df = star.evaluate_measures(
        facts, machines, ["total_downtime_min"], ["failure_type"]
    )
    assert dict(collect_tuples(downtime_df)) == {None: 160, "HDF": 80}


def test_month_over_month_compares_january_with_previous_december(spark):
    facts = records(
        spark,
        record_with_oee(0.5, shift_date=day(12, 30, 2022)),
        record_with_oee(0.6, shift_date=day(1, 2)),
    )
    expected = [(day(12, 1, 2022), 0.5, None, 0.0), (day(1), 0.6, 0.5, 0.2)]
    assert_same_rows(collect_tuples(trends.month_over_month(facts)), expected)


def test_date_slice_is_compared_with_same_days_of_previous_month(spark, machines):
    oee_by_day = {
        day(2, 9): 0.1,
        day(2, 10): 0.4,
        day(2, 20): 0.6,
        day(2, 21): 0.1,
        day(3, 9): 0.1,
        day(3, 20): 0.75,
    }
    rows = [record_with_oee(oee, shift_date=date) for date, oee in oee_by_day.items()]
    facts = records(
        spark, *rows, record_with_oee(0.3, shift_date=day(2, 15), shift="Night")
    )
    slicers = Slicers(DateRange(day(3, 10), day(3, 20)))
    comparison_df = star.evaluate_measures(
        facts, machines, ["oee", *star.MONTHLY_CHANGE_COLUMNS], ["shift"], slicers
    )
    assert_same_rows(collect_tuples(comparison_df), [("Day", 0.75, 0.5, 0.5)])


def test_month_earlier_preserves_month_ends():
    assert DateRange(day(3, 30), day(6, 30)).month_earlier() == DateRange(
        day(2, 28), day(5, 31)
    )
    assert DateRange(day(1, 31), day(3, 29, 2024)).month_earlier() == DateRange(
        day(12, 31, 2022), day(2, 29, 2024)
    )


def test_machine_type_rate_lookup_matches_rate_column(spark, machines):
    facts = records(
        spark, {"machine_id": "M001"}, {"machine_id": "M002"}, {"machine_id": "T001"}
    )
    rates_df = table(spark, "machines", {"machine_type": "H"}).select(
        "machine_type", lit(1.25).alias("units_per_min")
    )
    column_measures = Measures(when(col("machine_id") == "M002", 1.25).otherwise(0.5))
    assert collect_tuples(
        star.evaluate_measures(facts, machines, ["performance"], rates=rates_df)
    ) == [(0.6,)]
    assert collect_tuples(
        star.evaluate_measures(
            facts, machines, ["performance"], measures=column_measures
        )
    ) == [(0.6,)]


RECORD_LEVEL_REPORTS = [
    reports.shift_comparison,
    reports.monthly_oee_change,
    dashboard.status_bands,
    dashboard.monthly_cards,
    dashboard.period_summary,
    dashboard.failure_cells,
    dashboard.week_measures,
]
MACHINE_LEVEL_REPORTS = [
    reports.section_summary,
    dashboard.oee_decomposition,
    dashboard.measure_cube,
]


@pytest.mark.parametrize("visual", RECORD_LEVEL_REPORTS + MACHINE_LEVEL_REPORTS)
def test_reports_and_visuals_accept_rate_column(facts, machines, visual):
    inputs = [
        facts.withColumn("rate", lit(0.75)),
        *([machines] if visual in MACHINE_LEVEL_REPORTS else []),
    ]
    column_result, scalar_result = (
        collect_tuples(visual(*inputs, measures=Measures(rate)))
        for rate in (col("rate"), 0.75)
    )
    assert scalar_result
    assert_same_rows(column_result, scalar_result)


def test_week_keys_are_unique_across_years(spark):
    weeks_df = dashboard.week_measures(
        records(spark, {}), calendar=DateRange(day(1), day(12, 31, 2024))
    )
    keys = collect_tuples(weeks_df, "first_weekday", "year", "week_number")
    assert len(set(keys)) == len(keys) == 212
