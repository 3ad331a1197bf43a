"""Deduplication and summary statistics for the sensor readings used as model input."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_samp, lit

from plantgauge.operators.cleaning import without_nan
from plantgauge.operators.filters import not_null
from plantgauge.schemas import SENSOR_COLUMNS
from plantgauge.sources import files


def deduplicate_readings(readings_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per ``udi`` with the sensor and extra columns. Assumes resent readings are exact duplicates."""
    return (
        without_nan(readings_df)
        .select("udi", *SENSOR_COLUMNS, *extra_columns)
        .distinct()
    )


@dataclass(frozen=True)
class SensorMoments:
    """Count, mean vector and sample covariance matrix of the readings that have all five sensor values."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, readings_df: DataFrame) -> SensorMoments:
        """Compute the moments in a single aggregation. A constant sensor gets a variance of exactly zero."""
        index_pairs = list(combinations_with_replacement(range(len(SENSOR_COLUMNS)), 2))
        count, mean, has_variance, pair_covariances = (
            not_null(readings_df, *SENSOR_COLUMNS)
            .agg(
                F.count("*"),
                array(*map(avg, SENSOR_COLUMNS)),
                array(*[F.min(name) < F.max(name) for name in SENSOR_COLUMNS]),
                array(
                    *[
                        covar_samp(SENSOR_COLUMNS[i], SENSOR_COLUMNS[j])
                        for i, j in index_pairs
                    ]
                ),
            )
            .first()
        )
        covariance = np.zeros((len(SENSOR_COLUMNS), len(SENSOR_COLUMNS)))
        for (i, j), pair_covariance in zip(index_pairs, pair_covariances):
            if has_variance[i] and has_variance[j]:
                covariance[i, j] = covariance[j, i] = pair_covariance
        return cls(count, np.array(mean, dtype=float), covariance)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SensorMoments:
        """Load the moments from a JSON file written by ``save``."""
        metadata = files.read_metadata(spark, path)
        return cls(
            metadata["count"],
            np.array(metadata["mean"]),
            np.array(metadata["covariance"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the moments to a JSON file."""
        metadata = {
            "count": self.count,
            "mean": self.mean.tolist(),
            "covariance": self.covariance.tolist(),
        }
        files.write_note(spark, path, metadata)

    @property
    def deviation(self) -> np.ndarray:
        """The sample standard deviation of each sensor."""
        return np.sqrt(np.diag(self.covariance))

    def standardised(self) -> list[Column]:
        """Return a z-score column for each sensor, using 0 for constant sensors."""
        return [
            (col(name) - mean) / stddev if stddev > 0 else lit(0.0)
            for name, mean, stddev in zip(
                SENSOR_COLUMNS, self.mean.tolist(), self.deviation.tolist()
            )
        ]
