"""Queries that fit models and return results per tool type, machine or reading."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plantgauge.models import (
    anomalies,
    downtime,
    failures,
    forecast,
    regimes,
    tool_life,
)
from plantgauge.operators.reliability import tool_cycles
from plantgauge.plans.risk_review import review_shift_risk
from plantgauge.sources.outputs import replace_report
from plantgauge.sources.tables import (
    read_machines,
    read_sensor_readings,
    read_records,
    read_submissions,
)
from plantgauge.sources.workspace import resolve_output_dir
from plantgauge.standards import CALENDAR_YEAR

_DECEMBER = date(CALENDAR_YEAR, 12, 1)


def tool_life_weibull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to tool life per machine type and derive the tool replacement interval."""
    return tool_life.fit_weibull(
        tool_cycles(read_records(spark, data_dir)), read_machines(spark, data_dir)
    )


def downtime_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a downtime regression per machine with an intercept, a tool wear coefficient and a failure coefficient."""
    return downtime.fit_downtime(read_records(spark, data_dir))


def sensor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each sensor reading."""
    return anomalies.anomaly_scores(read_sensor_readings(spark, data_dir))


def operating_regimes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster readings into four operating regimes, write a regime summary, and return the cluster assignments."""
    assignments = regimes.assign_regimes(read_sensor_readings(spark, data_dir))
    replace_report(
        regimes.describe_regimes(assignments),
        f"{resolve_output_dir(spark, output_dir)}/regimes",
    )
    return assignments.select("udi", "regime", "distance", "machine_failure")


def failure_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the failure risk model, write its holdout metrics, and return each reading's risk score."""
    output_path = resolve_output_dir(spark, output_dir)
    scored = failures.score_failure_risk(
        read_sensor_readings(spark, data_dir), output_path
    )
    replace_report(failures.risk_quality(scored), f"{output_path}/risk_quality")
    return scored


def failure_type_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the failure cause model, write its confusion matrix, and return each failure's predicted cause."""
    output_path = resolve_output_dir(spark, output_dir)
    predictions = failures.predict_failure_types(
        read_sensor_readings(spark, data_dir), output_path
    )
    replace_report(
        failures.confusion_counts(predictions), f"{output_path}/cause_confusion"
    )
    return predictions


def shift_risk_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all records with models trained on sensor readings and compare shift risk with failures and incidents."""
    readings = read_sensor_readings(spark, data_dir)
    records = read_records(spark, data_dir)
    return review_shift_risk(
        readings,
        records,
        read_submissions(spark, data_dir),
        resolve_output_dir(spark, output_dir),
    )


def machine_oee_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = _DECEMBER,
) -> DataFrame:
    """Forecast each machine's OEE for ``month`` from earlier data and write a forecast error report."""
    forecasts = forecast.forecast_oee(
        read_records(spark, data_dir), read_machines(spark, data_dir), month
    )
    replace_report(
        forecast.forecast_errors(forecasts),
        f"{resolve_output_dir(spark, output_dir)}/forecast_errors",
    )
    return forecasts.drop("plant_guess")
