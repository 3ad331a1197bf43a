"""Multivariate anomaly detection: flag unusual sensor combinations even when no single value is an outlier."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from plantgauge.models.readings import SensorMoments, deduplicate_readings
from plantgauge.sources.workspace import checkpoint

# The 99.9th percentile of the chi-squared distribution with five degrees of freedom.
ANOMALY_THRESHOLD = 20.515

# A correlation matrix with an eigenvalue below this is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def anomaly_scores(
    readings_df: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score readings by squared Mahalanobis distance from the mean and flag those above the threshold.

    The score and flag are null for readings with a missing sensor value, and for all rows if the covariance is singular.
    """
    deduplicated_df = checkpoint(deduplicate_readings(readings_df))
    score = squared_mahalanobis_distance(SensorMoments.of(deduplicated_df))
    return deduplicated_df.select("udi", score.alias("score")).withColumn(
        "anomalous", col("score") > threshold
    )


def squared_mahalanobis_distance(moments: SensorMoments) -> Column:
    """Build the anomaly score as a sum of squares along the principal axes, so rounding cannot make it negative."""
    null_score = lit(None).cast("double")
    if not np.all(moments.deviation > 0):
        return null_score
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments.covariance / np.outer(moments.deviation, moments.deviation)
    )
    if eigenvalues.min() < _SINGULARITY_TOLERANCE:
        return null_score
    z_scores = moments.standardised()
    whitening_matrix = (eigenvectors / np.sqrt(eigenvalues)).T.tolist()
    return sum(
        sum(weight * z_score for weight, z_score in zip(axis, z_scores)) ** 2
        for axis in whitening_matrix
    )
