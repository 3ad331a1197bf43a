"""Tests for deriving production records from sensor readings, per step and end to end."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct

from plantgauge import schemas
from plantgauge.functions.dates import DateRange
from plantgauge.operators.enrichment import (
    DEFAULT_PLANT_ASSUMPTIONS,
    PlantAssumptions,
    enrich_readings,
)
from plantgauge.plans.preparation import prepare_production
from plantgauge.queries import preparation
from plantgauge.sources.csv_files import write_csv
from plantgauge.sources.tables import read_sensor_readings
from tests.support import (
    MANY_PARTITIONS,
    read_csv_rows,
    day,
    sort_rows,
    settings,
    table,
    collect_tuples,
)


def test_products_hash_deterministically_and_uniformly_to_ten_machines(
    spark, medium_data
):
    products = (
        preparation.hash_bucket_assign(spark, medium_data)
        .drop("udi")
        .distinct()
        .toPandas()
    )
    assert products.product_id.is_unique
    expected = {f"M{number:03d}": 0.1 for number in range(1, 11)}
    assert products.machine_id.value_counts(normalize=True).to_dict() == pytest.approx(
        expected, abs=0.02
    )


def test_dates_are_randomised_and_balanced_with_remainder_on_earliest_days(
    spark, medium_data
):
    assigned = preparation.balanced_date_assign(spark, medium_data).toPandas()
    per_day, remainder = divmod(len(assigned), 365)
    assert assigned.groupby("shift_date").size().tolist() == [
        per_day + 1
    ] * remainder + [per_day] * (365 - remainder)
    assert (
        abs(assigned.udi.corr(assigned.shift_date.map(lambda date: date.toordinal())))
        < 0.05
    )


def test_shifts_are_split_by_weight(spark, medium_data):
    shifts = preparation.weighted_split_assign(spark, medium_data).toPandas()["shift"]
    assert shifts.value_counts(normalize=True).to_dict() == pytest.approx(
        {"Day": 0.55, "Night": 0.45}, abs=0.02
    )


def test_downtime_is_scaled_wear_plus_failure_penalty_plus_noise(spark, medium_data):
    pdf = preparation.downtime_estimate(spark, medium_data).toPandas()
    residual = pdf.downtime_min - 30 * pdf.tool_wear_min / pdf.tool_wear_min.max()
    failed = pdf.machine_failure == 1
    assert (residual[~failed].mean(), residual[~failed].std()) == pytest.approx(
        (5, 3), abs=0.1
    )
    assert residual[failed].mean() == pytest.approx(5 + 37.5, abs=2)
    assert pdf.downtime_min.isna().equals(pdf.tool_wear_min.isna())
    assert pdf.downtime_min.min() >= 0 and pdf.downtime_min.equals(
        pdf.downtime_min.round(1)
    )


def test_output_is_ideal_units_scaled_by_random_efficiency(spark, medium_data):
    pdf = (
        preparation.output_estimate(spark, medium_data)
        .where("run_time_min > 0")
        .toPandas()
    )
    ideal_units = 0.5 * pdf.run_time_min
    assert pdf.units_produced.between(
        np.floor(0.75 * ideal_units), 0.95 * ideal_units
    ).all()
    assert (pdf.units_produced + 0.5).sum() / ideal_units.sum() == pytest.approx(
        0.85, abs=0.002
    )


def test_defects_depend_on_machine_failure_flag(spark, medium_data):
    pdf = preparation.defect_estimate(spark, medium_data).toPandas()
    failed = pdf.machine_failure == 1
    assert set(pdf.defects[failed]) == {1, 2, 3, 4, 5} and set(
        pdf.defects[~failed]
    ) == {0, 1}
    assert pdf.defects[~failed].mean() == pytest.approx(0.2, abs=0.015)


def test_enrichment_depends_on_seed_but_not_on_order_or_partitioning(spark, rough_data):
    readings = read_sensor_readings(spark, rough_data)
    baseline = sort_rows(collect_tuples(enrich_readings(readings)))
    with settings(spark, MANY_PARTITIONS):
        assert (
            sort_rows(
                collect_tuples(enrich_readings(readings.repartition(5, "torque_nm")))
            )
            == baseline
        )
    assert (
        sort_rows(
            collect_tuples(
                enrich_readings(readings, replace(DEFAULT_PLANT_ASSUMPTIONS, seed=1))
            )
        )
        != baseline
    )
    assert len(baseline) == readings.count()


def test_duplicate_readings_get_independent_random_values(spark):
    enriched = enrich_readings(table(spark, "sensor_readings", *[{"udi": 1}] * 730))
    assert collect_tuples(
        enriched.agg(*map(count_distinct, ("machine_id", "shift_date", "shift")))
    ) == [(1, 365, 2)]


def test_downtime_and_derived_columns_are_null_when_max_wear_is_zero(spark):
    cleaned = enrich_readings(
        table(spark, "sensor_readings", {"tool_wear_min": 0, "hdf": 1, "osf": 1})
    )
    assert collect_tuples(
        cleaned, "downtime_min", "units_produced", "oee", "failure_type"
    ) == [(None, None, None, "HDF")]


def test_prepare_production_writes_sorted_csv_and_reports(spark, tmp_path):
    write_csv(
        table(spark, "sensor_readings", *[{"product_id": f"L{n}"} for n in range(50)]),
        str(tmp_path / "in"),
    )
    assumptions = PlantAssumptions(
        dates=DateRange(day(2, 27, 2024), day(3, 1, 2024)),
        planned_min=600,
        ideal_rate=2.0,
        n_machines=3,
    )

    cleaned = prepare_production(
        spark, str(tmp_path / "in"), str(tmp_path), assumptions
    ).toPandas()
    assert np.allclose(cleaned.run_time_min + cleaned.downtime_min, 600)
    assert np.allclose(
        cleaned.oee, (cleaned.units_produced - cleaned.defects) / (2.0 * 600)
    )

    output_rows = read_csv_rows(tmp_path / "cleaned_production")
    keys = [(row["shift_date"], row["machine_id"]) for row in output_rows]
    assert (
        list(output_rows[0]) == schemas.CLEANED_PRODUCTION.names
        and len(keys) == 50
        and keys == sorted(keys)
    )
    assert list(read_csv_rows(tmp_path / "coverage")[0].values()) == [
        "50",
        "3",
        "4",
        "2024-02-27",
        "2024-03-01",
    ]
    assert (
        sum(int(row["n_rows"]) for row in read_csv_rows(tmp_path / "shift_counts"))
        == 50
    )
