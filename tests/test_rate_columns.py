"""Tests that per-record ideal rates propagate to trends, estimates and forecasts."""

import pytest
from pyspark.sql.functions import col, lit

from plantgauge.functions.measures import Measures
from plantgauge.models.forecast import forecast_oee
from plantgauge.operators import estimates, incidents, losses, trends
from plantgauge.operators.totals import add_totals, totals
from tests.support import assert_same_rows, day, records, table, collect_tuples


@pytest.fixture
def by_record(spark):
    return Measures(ideal_rate=col("rate"))


def machines(facts):
    return table(facts.sparkSession, "machines", {})


def incident_log(facts):
    return table(facts.sparkSession, "incidents", {})


def empty_rates(facts):
    return table(facts.sparkSession, "ideal_rates")


OPERATORS = {
    "target check": lambda facts, measures: trends.check_kpi_targets(
        facts, machines(facts), measures=measures
    ),
    "month to date": lambda facts, measures: trends.month_to_date(
        facts, machines(facts), measures=measures
    ),
    "rolling": lambda facts, measures: trends.rolling_oee(facts, measures=measures),
    "streaks": lambda facts, measures: trends.low_oee_streaks(facts, measures=measures),
    "incidents": lambda facts, measures: incidents.oee_around_incidents(
        facts, incident_log(facts), measures=measures
    ),
    "sample": lambda facts, measures: estimates.estimate_section_oee(
        facts, facts, machines(facts), measures
    ),
    "type rates": lambda facts, measures: losses.oee_at_type_rates(
        facts, machines(facts), empty_rates(facts), measures
    ),
    "forecast": lambda facts, measures: forecast_oee(
        facts, machines(facts), day(3), measures=measures
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_constant_rate_column_matches_scalar_rate(spark, by_record, name):
    dates = [day(2), day(2, 27), day(2, 28), day(3), day(3, 2)]
    facts = records(
        spark, *[{"shift_date": date, "defects": date.day} for date in dates]
    )
    expected = collect_tuples(OPERATORS[name](facts, Measures(ideal_rate=0.8)))
    assert expected
    assert_same_rows(
        collect_tuples(OPERATORS[name](facts.withColumn("rate", lit(0.8)), by_record)),
        expected,
    )


def test_rolling_oee_weights_rates_by_run_time(spark, by_record):
    facts = records(
        spark,
        {},
        {"shift_date": day(3, 2), "run_time_min": 200.0, "units_produced": 140},
    )
    rolling_df = trends.rolling_oee(
        facts.withColumn("rate", col("production_id") / 2), measures=by_record
    )
    # Window totals: 600 of 960 planned minutes, and 320 of 400 * 0.5 + 200 * 1.0 ideal units.
    assert_same_rows(
        collect_tuples(rolling_df, "shift_date", "oee_7d"),
        [(day(3), 0.75), (day(3, 2), 0.5)],
    )


def test_forecast_uses_per_machine_rates(spark, by_record):
    facts = records(spark, {}, {"machine_id": "M002", "units_produced": 360})
    facts_with_rate = facts.withColumn("rate", col("production_id") / 2)
    forecasts = forecast_oee(
        facts_with_rate, table(spark, "machines", {}, {}), day(4), measures=by_record
    )
    assert_same_rows(
        collect_tuples(forecasts, "forecast_oee", "plant_guess"), [(0.75, 0.75)] * 2
    )


def test_totals_with_different_rates_merge_into_one_row_per_key(spark, by_record):
    first, second = (
        totals(
            by_record.rated(records(spark, {}).withColumn("rate", lit(rate))),
            "machine_id",
        )
        for rate in (0.5, 1.0)
    )
    assert collect_tuples(
        add_totals(first, second).select("machine_id", "record_count", "ideal_units")
    ) == [("M001", 2, 600)]
