"""Score production shifts using models trained on sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from plantgauge.functions.arithmetic import null_to_zero
from plantgauge.functions.failures import is_failure
from plantgauge.models.anomalies import squared_mahalanobis_distance
from plantgauge.models.failures import compute_roc_auc, score_record_risk
from plantgauge.models.readings import SensorMoments, deduplicate_readings
from plantgauge.operators.cleaning import without_nan
from plantgauge.operators.filters import not_null
from plantgauge.operators.incidents import current_incidents
from plantgauge.schemas import MACHINE_SHIFT_KEY, SENSOR_COLUMNS
from plantgauge.sources.outputs import replace_report, replace_table


def review_shift_risk(
    readings: DataFrame, records: DataFrame, submissions: DataFrame, output_dir: str
) -> DataFrame:
    """Return each machine shift's maximum failure risk and anomaly score, with record, failure and incident counts.

    Both models are trained only on the readings' sensor features, and are reloaded from ``output_dir``
    for scoring. Overwrites the ``record_scores`` and ``shift_review`` tables and the ``separation``
    report, which measures how well the risk score identifies shifts with failures (ROC AUC).
    """
    spark = records.sparkSession
    moments_path = f"{output_dir}/sensor_moments.json"
    SensorMoments.of(deduplicate_readings(readings)).save(spark, moments_path)
    anomaly_score = squared_mahalanobis_distance(
        SensorMoments.load(spark, moments_path)
    )
    features = without_nan(records).select(
        "production_id",
        *MACHINE_SHIFT_KEY,
        is_failure().alias("failed"),
        *SENSOR_COLUMNS,
    )
    scored = (
        score_record_risk(readings, features, output_dir)
        .withColumn("anomaly", anomaly_score)
        .drop(*SENSOR_COLUMNS)
    )

    incident_counts = (
        current_incidents(submissions, *MACHINE_SHIFT_KEY)
        .groupBy(*MACHINE_SHIFT_KEY)
        .count()
    )
    count_aggs = [
        count("*").alias("record_count"),
        count_if("failed").alias("failure_count"),
    ]
    shift_summary = (
        not_null(
            replace_table(scored, f"{output_dir}/record_scores"), *MACHINE_SHIFT_KEY
        )
        .groupBy(*MACHINE_SHIFT_KEY)
        .agg(
            *count_aggs,
            F.max("risk").alias("max_risk"),
            F.max("anomaly").alias("max_anomaly"),
        )
        .join(incident_counts, list(MACHINE_SHIFT_KEY), "left")
        .withColumn("incident_count", null_to_zero("count"))
        .select(
            *MACHINE_SHIFT_KEY,
            "record_count",
            "failure_count",
            "incident_count",
            "max_risk",
            "max_anomaly",
        )
    )
    review = replace_table(shift_summary, f"{output_dir}/shift_review")
    replace_report(
        compute_roc_auc(review, col("max_risk"), col("failure_count") > 0),
        f"{output_dir}/separation",
    )
    return review
