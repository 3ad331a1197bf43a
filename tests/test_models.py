"""Tests for fitted models, validated against NumPy or on held-out rows."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from plantgauge.models import (
    anomalies,
    downtime,
    failures,
    forecast,
    regimes,
    tool_life,
)
from plantgauge.queries import models, sql_definition
from plantgauge.queries.reliability import tool_life_cycles
from plantgauge.schemas import MACHINE_SHIFT_KEY, SENSOR_COLUMNS
from plantgauge.sources.tables import read_sensor_readings
from plantgauge.standards import FAILURE_CODES
from tests.support import (
    MANY_PARTITIONS,
    assert_same_rows,
    read_csv_rows,
    day,
    records,
    run_sql,
    settings,
    table,
    collect_tuples,
)


def load_complete_readings(data_dir):
    readings = run_sql("SELECT DISTINCT * FROM sensor_readings", data_dir).to_pandas()
    return readings.set_index("udi")[list(SENSOR_COLUMNS)].dropna().sort_index()


def test_downtime_regression_matches_numpy_least_squares(spark, rough_data):
    rows = (
        run_sql("FROM production_records", rough_data)
        .to_pandas()
        .dropna(subset=["downtime_min", "tool_wear_min"])
    )
    expected = []
    for machine, group in rows.groupby("machine_id"):
        failed = group.failure_type.fillna("") != ""
        design = np.column_stack([np.ones(len(group)), group.tool_wear_min, failed])
        coefs, _, rank, _ = np.linalg.lstsq(design, group.downtime_min)
        rmse = math.sqrt(np.mean((design @ coefs - group.downtime_min) ** 2))
        expected.append(
            (
                machine,
                len(group),
                int(failed.sum()),
                *([*coefs.tolist(), rmse] if rank == 3 else [None] * 4),
            )
        )
    assert_same_rows(
        collect_tuples(models.downtime_regression(spark, rough_data)),
        expected,
        tolerance=1e-7,
    )


def test_downtime_fit_has_zero_rmse_when_exact_and_is_null_when_collinear(spark):
    def make_record(machine, wear, failed):
        minutes = 0.1 * wear + 30 * failed
        return {
            "machine_id": machine,
            "tool_wear_min": wear,
            "downtime_min": minutes,
            "failure_type": "OSF" * failed,
        }

    exact = [make_record("exact", wear, wear == 7) for wear in (1, 3, 7, 200)]
    collinear = [make_record("confounded", wear, wear == 9) for wear in (1, 1, 9, 9)]
    fits = collect_tuples(downtime.fit_downtime(records(spark, *exact, *collinear)))
    assert_same_rows(
        fits,
        [
            ("exact", 4, 1, 0.0, 0.1, 30.0, 0.0),
            ("confounded", 4, 2, None, None, None, None),
        ],
    )


def assert_maximum_likelihood(fit, lifetimes, failed):
    def log_likelihood(shape, scale):
        log_hazard = np.log(shape / scale) + (shape - 1) * np.log(lifetimes / scale)
        return log_hazard[failed].sum() - ((lifetimes / scale) ** shape).sum()

    factors = (1 - 1e-5, 1, 1 + 1e-5)
    neighbours = [
        log_likelihood(fit.shape * a, fit.scale_min * b)
        for a in factors
        for b in factors
    ]
    assert log_likelihood(fit.shape, fit.scale_min) == max(neighbours)
    assert math.exp(-((fit.b10_min / fit.scale_min) ** fit.shape)) == pytest.approx(0.9)
    assert (fit.n_tools, fit.n_broken) == (len(lifetimes), failed.sum())


def test_weibull_fit_maximises_censored_likelihood(spark, small_data):
    tools_sql = f"FROM ({sql_definition(tool_life_cycles)}) JOIN machines USING (machine_id) WHERE life_min > 0"
    tools = run_sql(tools_sql, small_data).to_pandas().fillna("")
    fits = models.tool_life_weibull(spark, small_data).collect()
    assert len(fits) == tools.machine_type.nunique()
    for fit in fits:
        group = tools[tools.machine_type == (fit.machine_type or "")]
        lifetimes = group.life_min.to_numpy(float)
        failed = (group.outcome == "broke").to_numpy()
        if len(set(lifetimes[failed])) < 2:
            assert fit.shape is None
        else:
            assert_maximum_likelihood(fit, lifetimes, failed)


def test_weibull_fit_handles_extreme_lifetimes_and_insufficient_data(spark):
    lifetimes = {
        "M001": [1000, 1001, 1001],
        "M002": [1, 900, 10**9],
        "M003": [50, 50, 0],
    }
    rows = [
        (machine, lifetime, "broke")
        for machine, values in lifetimes.items()
        for lifetime in values
    ]
    tools = spark.createDataFrame(
        [*rows, ("M003", 70, "changed")],
        "machine_id string, life_min long, outcome string",
    )
    machines = table(
        spark,
        "machines",
        {"machine_type": "narrow"},
        {"machine_type": None},
        {"machine_type": "few"},
    )

    fits = {
        fit.machine_type: fit
        for fit in tool_life.fit_weibull(tools, machines).collect()
    }
    assert_maximum_likelihood(
        fits["narrow"], np.array(lifetimes["M001"]), np.full(3, True)
    )
    assert_maximum_likelihood(fits[None], np.array(lifetimes["M002"]), np.full(3, True))
    assert tuple(fits["few"]) == ("few", 3, 2, None, None, None)


def test_weibull_fit_distinguishes_large_closely_spaced_lifetimes(spark):
    lifetimes = {"M001": [50_001, 50_002, 50_003], "M002": list(range(30_000, 30_020))}
    rows = [
        (machine, lifetime, "broke")
        for machine, values in lifetimes.items()
        for lifetime in values
    ]
    tools = spark.createDataFrame(
        rows, "machine_id string, life_min long, outcome string"
    )
    fits = tool_life.fit_weibull(
        tools, table(spark, "machines", *[{"machine_type": name} for name in lifetimes])
    )
    for fit, values in zip(sorted(fits.collect()), lifetimes.values(), strict=True):
        assert_maximum_likelihood(fit, np.array(values), np.full(len(values), True))


def test_shift_risk_review_reports_counts_anomaly_scores_and_roc_auc(
    spark, medium_data, tmp_path
):
    review = (
        models.shift_risk_review(spark, medium_data, str(tmp_path))
        .toPandas()
        .set_index(list(MACHINE_SHIFT_KEY))
    )
    facts = run_sql("FROM production_records", medium_data).to_pandas()
    readings = load_complete_readings(medium_data)
    centred = facts[list(SENSOR_COLUMNS)] - readings.mean()
    facts["anomaly"] = (
        (centred @ np.linalg.inv(readings.cov())).to_numpy() * centred
    ).sum(axis=1, skipna=False)
    facts["failed"] = facts.failure_type.fillna("") != ""
    shifts = facts.groupby(list(MACHINE_SHIFT_KEY)).agg(
        {"production_id": "size", "failed": "sum", "anomaly": "max"}
    )
    latest_sql = (
        "SELECT DISTINCT ON (incident_id) * FROM incidents ORDER BY submitted_at DESC"
    )
    shifts["incidents"] = (
        run_sql(latest_sql, medium_data)
        .to_pandas()
        .groupby(list(MACHINE_SHIFT_KEY))
        .size()
    )
    actual = review.loc[
        shifts.index, ["record_count", "failure_count", "max_anomaly", "incident_count"]
    ]
    assert len(review) == len(shifts) and np.allclose(
        actual, shifts.fillna({"incidents": 0}), equal_nan=True
    )

    failed = review.failure_count > 0
    auc = (review.max_risk.rank()[failed].mean() - (failed.sum() + 1) / 2) / (
        ~failed
    ).sum()
    assert auc >= 0.8 and review.max_risk.between(0, 1).all()
    assert float(read_csv_rows(tmp_path / "separation")[0]["roc_auc"]) == pytest.approx(
        auc, abs=1e-9
    )


def test_random_forest_trains_on_all_readings_with_bounded_partition_size(
    spark, tmp_path, monkeypatch
):
    original_fit, partition_sizes = Pipeline.fit, []

    def spy_fit(pipeline, train_df):
        partition_sizes.extend(
            size
            for _, size in collect_tuples(
                train_df.groupBy(spark_partition_id()).count()
            )
        )
        return original_fit(pipeline, train_df)

    monkeypatch.setattr(Pipeline, "fit", spy_fit)
    monkeypatch.setattr(failures, "EXAMPLES_PER_TASK", 200)
    row_id = col("id")
    columns = {
        "udi": when(row_id % 2 == 0, row_id),
        "machine_failure": (row_id >= 3000).cast("int"),
    }
    readings = spark.range(4000).withColumns(
        columns | dict.fromkeys(SENSOR_COLUMNS, row_id.cast("double"))
    )
    scored = failures.score_record_risk(
        readings, readings.where("id IN (0, 3999)"), str(tmp_path)
    )
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 260
    assert dict(collect_tuples(scored, "id", "risk")) == {0: 0.0, 3999: 1.0}


def test_roc_auc_sorts_only_distinct_scores(spark, monkeypatch):
    scores = [(max(n - 900, 0) // 2 / 50, n % 7 == 0 or n > 980) for n in range(1000)]
    scores_df = spark.createDataFrame(scores, "risk double, failed boolean")
    checkpoint_counts = []
    original_checkpoint = type(scores_df).checkpoint

    def spy_checkpoint(df):
        checkpoint_counts.append(df.count())
        return original_checkpoint(df)

    monkeypatch.setattr(type(scores_df), "checkpoint", spy_checkpoint)
    with settings(spark, MANY_PARTITIONS):
        actual = collect_tuples(
            failures.compute_roc_auc(scores_df, col("risk"), col("failed"))
        )
    positives, negatives = (
        np.array([risk for risk, flag in scores if flag == label])
        for label in (True, False)
    )
    assert_same_rows(
        actual,
        [
            (
                1000,
                len(positives),
                float(np.sign(positives[:, None] - negatives).mean() + 1) / 2,
            )
        ],
    )
    assert checkpoint_counts == [50]


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, rough_data):
    readings = load_complete_readings(rough_data)
    centred = readings - readings.mean()
    expected = ((centred @ np.linalg.inv(readings.cov())).to_numpy() * centred).sum(
        axis=1
    )

    scores = (
        models.sensor_anomaly_scores(spark, rough_data)
        .toPandas()
        .set_index("udi", verify_integrity=True)
    )
    assert np.allclose(scores.score[readings.index], expected, rtol=1e-9)
    assert scores.anomalous[readings.index].tolist() == (expected > 20.515).tolist()
    assert len(scores) > len(readings) and scores.drop(readings.index).isna().all(
        axis=None
    )


@pytest.mark.parametrize("process_temperature", ["310.1", "air_temp_k + 10.1"])
def test_anomaly_scores_are_null_for_singular_covariance(
    spark, small_data, process_temperature
):
    readings = read_sensor_readings(spark, small_data).withColumn(
        "process_temp_k", expr(process_temperature)
    )
    assert (
        anomalies.anomaly_scores(readings)
        .where("score IS NOT NULL OR anomalous IS NOT NULL")
        .isEmpty()
    )


def test_regimes_converge_to_compact_clusters(spark, medium_data, tmp_path):
    readings = load_complete_readings(medium_data)
    points = (readings - readings.mean()) / readings.std()
    actual = (
        models.operating_regimes(spark, medium_data, str(tmp_path))
        .toPandas()
        .set_index("udi")
        .sort_index()
    )
    assert actual.index.equals(points.index) and set(actual.regime) == {1, 2, 3, 4}

    centroids = points.groupby(actual.regime).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        actual.distance, distances[np.arange(len(actual)), actual.regime - 1]
    )
    assert (distances.argmin(axis=1) + 1 == actual.regime).mean() >= 0.98
    assert (actual.distance**2).mean() < 2.9

    summary = read_csv_rows(tmp_path / "regimes")
    assert [int(row["n_readings"]) for row in summary] == actual.groupby(
        "regime"
    ).size().tolist()
    assert np.allclose(
        [float(row["torque_nm"]) for row in summary],
        readings.torque_nm.groupby(actual.regime).mean(),
    )


def test_regimes_are_independent_of_partitioning(spark, rough_data):
    readings = read_sensor_readings(spark, rough_data)
    first, second = (
        regimes.assign_regimes(df) for df in (readings, readings.repartition(5))
    )
    assert sorted(collect_tuples(first, "udi", "regime")) == sorted(
        collect_tuples(second, "udi", "regime")
    )


@pytest.mark.parametrize(
    ("torques", "n_regimes"),
    [([], 0), ([40.1] * 3, 1), ([40.0] * 9 + [40.1, 40.2, 900.0], 4)],
)
def test_regime_count_is_capped_by_distinct_points(spark, torques, n_regimes):
    readings = table(
        spark, "sensor_readings", *[{"torque_nm": value} for value in torques]
    )
    actual = regimes.assign_regimes(readings).collect()
    assert {row.regime for row in actual} == set(range(1, n_regimes + 1))
    assert all(row.distance == pytest.approx(0, abs=1e-9) for row in actual)


def test_failure_risk_is_discriminative_and_calibrated_on_held_out_readings(
    spark, medium_data, tmp_path
):
    scored = models.failure_risk_model(spark, medium_data, str(tmp_path)).toPandas()
    assert (
        scored.udi.is_unique
        and scored.risk.between(0, 1).all()
        and scored.held_out.equals(scored.udi % 5 == 0)
    )

    held_out = scored[scored.held_out].dropna()
    positives, negatives = (
        held_out.risk[held_out.machine_failure == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.75
    assert 0.7 <= held_out.risk.mean() / held_out.machine_failure.mean() <= 1.4
    assert float(
        read_csv_rows(tmp_path / "risk_quality")[0]["roc_auc"]
    ) == pytest.approx(auc, abs=1e-9)

    invalid_df = table(
        spark,
        "sensor_readings",
        {**dict.fromkeys(SENSOR_COLUMNS), "torque_nm": math.nan, "product_type": "?"},
    )
    assert (
        PipelineModel.load(str(tmp_path / "risk_model"))
        .transform(invalid_df)
        .first()
        .probability[1]
        >= 0
    )


def test_held_out_labels_and_failure_type_flags_do_not_leak_into_risk(
    spark, rough_data, tmp_path
):
    readings = read_sensor_readings(spark, rough_data)
    flipped_label = when(col("udi") % 5 == 0, 1 - col("machine_failure")).otherwise(
        col("machine_failure")
    )
    modified = readings.withColumns({"machine_failure": flipped_label, "hdf": lit(1)})
    first, second = (
        sorted(
            collect_tuples(
                failures.score_failure_risk(df, str(tmp_path)), "udi", "risk"
            )
        )
        for df in (readings, modified)
    )
    assert first == second


def test_risk_is_zero_when_training_data_has_no_failures(spark, tmp_path):
    readings = table(
        spark, "sensor_readings", *[{"torque_nm": float(value)} for value in range(10)]
    )
    assert set(
        collect_tuples(failures.score_failure_risk(readings, str(tmp_path)), "risk")
    ) == {(0.0,)}


def test_failure_type_model_is_accurate_on_held_out_readings(
    spark, medium_data, tmp_path
):
    predictions = models.failure_type_model(
        spark, medium_data, str(tmp_path)
    ).toPandas()
    failed = run_sql(
        "SELECT DISTINCT udi FROM sensor_readings WHERE 1 IN (machine_failure, twf, hdf, pwf, osf, rnf)",
        medium_data,
    )
    assert sorted(predictions.udi) == sorted(failed["udi"].to_pylist())
    assert predictions.predicted_type.isin(FAILURE_CODES).all()

    held_out = predictions[predictions.held_out].dropna()
    assert (held_out.failure_type == held_out.predicted_type).mean() >= 0.75
    assert sum(
        int(row["n_readings"]) for row in read_csv_rows(tmp_path / "cause_confusion")
    ) == len(held_out)


def test_failure_type_falls_back_to_default_without_training_data(spark, tmp_path):
    predictions = failures.predict_failure_types(
        table(spark, "sensor_readings", {"machine_failure": 1}, {}), str(tmp_path)
    )
    assert collect_tuples(predictions) == [(1, False, None, "TWF")]


def test_forecast_outperforms_plant_wide_baseline(spark, medium_data, tmp_path):
    oee = "(sum(units_produced) - sum(defects)) / (0.5 * sum(planned_time_min))"
    history = "production_records WHERE shift_date < '2023-12-01'"
    expected_sql = f"""
        SELECT machine_id, n, actual, (SELECT {oee} FROM {history}) AS guess
        FROM machines
        JOIN (SELECT machine_id, count(*) AS n FROM {history} GROUP BY 1) USING (machine_id)
        LEFT JOIN (
            SELECT machine_id, {oee} AS actual FROM production_records
            WHERE last_day(shift_date) = '2023-12-31' GROUP BY 1
        ) USING (machine_id)
        ORDER BY machine_id
    """
    expected = run_sql(expected_sql, medium_data).to_pandas()
    result = (
        models.machine_oee_forecast(spark, medium_data, str(tmp_path))
        .orderBy("machine_id")
        .toPandas()
    )
    assert result.n_history.equals(expected.n) and np.allclose(
        result.actual_oee, expected.actual, equal_nan=True
    )

    errors = [
        (predicted - expected.actual).abs().mean()
        for predicted in (result.forecast_oee, expected.guess)
    ]
    assert np.isfinite(result.forecast_oee).all() and errors[0] <= errors[1] / 2
    (reported,) = read_csv_rows(tmp_path / "forecast_errors")
    assert [
        float(reported["forecast_error"]),
        float(reported["plant_guess_error"]),
    ] == pytest.approx(errors)


def test_forecast_uses_only_history_and_falls_back_to_plant_baseline(spark):
    december_rows = [
        {"shift_date": day(12), "units_produced": 24},
        {"machine_id": "M003", "shift_date": day(12)},
    ]
    facts = records(
        spark, {}, {"machine_id": "M002", "units_produced": None}, *december_rows
    )
    forecasts = forecast.forecast_oee(
        facts, table(spark, "machines", {}, {}, {}), day(12)
    ).drop("plant_guess")
    assert_same_rows(
        collect_tuples(forecasts), [("M001", 1, 0.75, 0.1), ("M002", 1, 0.75, None)]
    )
