"""Tests for rounding, clipping, date arithmetic and keyed random number generation."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from plantgauge.functions.arithmetic import (
    clip,
    ieee_divide,
    round_half_away,
    round_half_even,
)
from plantgauge.functions.dates import WEEKDAYS, DateRange
from plantgauge.functions.draws import KeyedRandom
from plantgauge.operators.dimensions import date_dimension, locale_date_dimension
from tests.support import settings, collect_tuples


def evaluate(spark, column_fn, *values):
    return list(
        spark.range(1)
        .select(*[column_fn(lit(value).cast("double")) for value in values])
        .first()
    )


def test_round_half_away_rounds_ties_away_from_zero(spark):
    rounded = evaluate(
        spark,
        lambda x: round_half_away(x, 2),
        1.005,
        0.125 - 1e-12,
        -0.125,
        0.125 - 1e-7,
        None,
    )
    assert rounded == [1.01, 0.13, -0.13, 0.12, None]


def test_round_half_even_rounds_ties_to_even(spark):
    rounded = evaluate(
        spark,
        lambda x: round_half_even(x, 2),
        0.125 + 1e-12,
        0.135,
        2.675,
        0.125 + 1e-7,
        -0.001,
    )
    assert list(map(str, rounded)) == ["0.12", "0.14", "2.68", "0.13", "0.0"]


def test_clip_returns_null_for_nan_and_null(spark):
    assert evaluate(
        spark, lambda x: clip(x, 0.0, 1.0), -math.inf, 0.5, 7, math.nan, None
    ) == [0, 0.5, 1, None, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_division_by_zero_returns_signed_infinity(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        quotients = evaluate(spark, lambda x: ieee_divide(x, lit(0.0)), 3, -3, 0, None)
    assert list(map(str, quotients)) == ["inf", "-inf", "nan", "None"]


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        DateRange(date(2023, 2, 1), date(2023, 1, 31))


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati"])
def test_date_dimension_uses_iso_week_and_calendar_year(spark, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        days = collect_tuples(date_dimension(spark))
    assert len(days) == 365
    assert days[0] == (date(2023, 1, 1), "Sunday", 1, 1, "January", "Q1", 2023, 52, 1)


@pytest.mark.parametrize("first_weekday", ["Sunday", "Monday", "Saturday"])
def test_locale_week_numbers_match_reference_implementation(spark, first_weekday):
    calendar = DateRange(date(2019, 1, 1), date(2028, 12, 31))
    expected = []
    for date_key in (
        calendar.start + timedelta(offset) for offset in range(calendar.days)
    ):
        is_new_year = (date_key.month, date_key.day) == (1, 1)
        expected.append(
            (
                date_key,
                (
                    1
                    if is_new_year
                    else expected[-1][1]
                    + (WEEKDAYS[date_key.weekday()] == first_weekday)
                ),
            )
        )
    assert (
        collect_tuples(
            locale_date_dimension(spark, first_weekday, calendar),
            "date_key",
            "week_number",
        )
        == expected
    )


def test_keyed_random_samples_match_distributions_and_are_uncorrelated(spark):
    rng = KeyedRandom("id", seed=7)
    samples_df = spark.range(40_000).select(
        rng.uniform("a", 15, 60).alias("uniform"),
        rng.normal("b", 5, 3).alias("normal"),
        rng.integer("c", 1, 5).alias("integer"),
        rng.choice("d", {"x": 1, "y": 2, "z": 7}).alias("choice"),
    )
    samples_df = samples_df.toPandas()
    assert samples_df.uniform.between(
        15, 60
    ).all() and samples_df.uniform.mean() == pytest.approx(37.5, abs=0.3)
    assert (samples_df.normal.mean(), samples_df.normal.std()) == pytest.approx(
        (5, 3), abs=0.06
    )
    assert samples_df.integer.value_counts(normalize=True).to_dict() == pytest.approx(
        dict.fromkeys(range(1, 6), 0.2), abs=0.01
    )
    assert samples_df.choice.value_counts(normalize=True).to_dict() == pytest.approx(
        {"x": 0.1, "y": 0.2, "z": 0.7}, abs=0.01
    )
    assert np.abs(samples_df.corr(numeric_only=True) - np.eye(3)).max(axis=None) < 0.02
