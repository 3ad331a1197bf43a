"""Operating regimes: k-means clusters of the standardised sensor readings.

With random initialisation, k-means needs dozens of iterations and may still converge to a poor local
optimum, such as a cluster containing only spikes. Initialisations are therefore evaluated on a
fixed-size grid summary of the readings, and only the best is refined on the full data, in a few
iterations. The iterations are implemented here because MLlib's estimator does not accept initial centres.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    lit,
    rint,
    sqrt,
)

from plantgauge.functions.arithmetic import clip
from plantgauge.models.readings import SensorMoments, deduplicate_readings
from plantgauge.operators.filters import not_null
from plantgauge.schemas import SENSOR_COLUMNS
from plantgauge.sources.workspace import materialize
from plantgauge.standards import DEFAULT_SEED

N_REGIMES = 4
# The fit has converged once no centre moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.02

# Grid cells are one standard deviation wide and the outermost are unbounded, giving at most 5 ** 5 = 3,125 cells.
_CELLS_EACH_SIDE = 2
_N_INIT = 10
_Z_SCORE_COLUMNS = [f"z_{name}" for name in SENSOR_COLUMNS]


def assign_regimes(
    readings: DataFrame, n_regimes: int = N_REGIMES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return deduplicated, complete readings with a 1-based ``regime`` and the ``distance`` to its centre.

    No regime is empty as long as there are at least ``n_regimes`` distinct points. ``machine_failure``
    is passed through but is not a clustering feature.
    """
    complete_df = materialize(
        not_null(deduplicate_readings(readings, "machine_failure"), *SENSOR_COLUMNS)
    )
    moments = SensorMoments.of(complete_df)
    if moments.count == 0:
        return complete_df.withColumns({"regime": lit(1), "distance": lit(0.0)})

    points = complete_df.withColumns(
        dict(zip(_Z_SCORE_COLUMNS, moments.standardised()))
    )
    centres = _initialize_centres(
        *_grid_summary(points), n_regimes, np.random.default_rng(seed)
    )
    while True:
        assigned_df = _assign_nearest_centre(points, centres)
        means = np.array(assigned_df.groupBy("regime").avg(*_Z_SCORE_COLUMNS).collect())
        means = means[means[:, 0].argsort(), 1:]
        if (
            len(means) < n_regimes
            and (new_centre := _farthest_point(points, means)) is not None
        ):
            centres = np.vstack([means, new_centre])
        elif _has_moved(centres, means):
            centres = means
        else:
            distance = sqrt(_squared_distances(means)[col("regime") - 1])
            return assigned_df.select(
                *complete_df.columns, "regime", distance.alias("distance")
            )


def describe_regimes(assigned_df: DataFrame) -> DataFrame:
    """Return each regime's centre in sensor units, reading count and failure rate."""
    return (
        assigned_df.groupBy("regime")
        .agg(
            *[avg(name).alias(name) for name in SENSOR_COLUMNS],
            count("*").alias("n_readings"),
            avg("machine_failure").alias("failure_rate"),
        )
        .orderBy("regime")
    )


def _squared_distances(centres: np.ndarray) -> Column:
    diffs = [
        [col(name) - coord for name, coord in zip(_Z_SCORE_COLUMNS, centre)]
        for centre in centres.tolist()
    ]
    return array(*[sum(diff * diff for diff in centre_diffs) for centre_diffs in diffs])


def _assign_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    nearest = array_position("squared", array_min("squared")).cast("int")
    return points.withColumn("squared", _squared_distances(centres)).withColumn(
        "regime", nearest
    )


def _farthest_point(points: DataFrame, centres: np.ndarray) -> list[float] | None:
    """Return the point farthest from its nearest centre, or None if every point coincides with a centre."""
    distances_df = points.select(
        array_min(_squared_distances(centres)).alias("squared"), *_Z_SCORE_COLUMNS
    )
    sq_distance, *point = distances_df.orderBy(
        desc("squared"), *_Z_SCORE_COLUMNS
    ).first()
    return None if np.isclose(sq_distance, 0, atol=1e-14) else point


def _has_moved(previous: np.ndarray, current: np.ndarray) -> bool:
    return (
        previous.shape != current.shape
        or np.linalg.norm(current - previous, axis=1).max() > CONVERGENCE_TOLERANCE
    )


def _grid_summary(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and point count of each non-empty grid cell, in an order independent of partitioning."""
    cell_keys = [
        clip(rint(name), -_CELLS_EACH_SIDE, _CELLS_EACH_SIDE).cast("int")
        for name in _Z_SCORE_COLUMNS
    ]
    cells = np.array(
        sorted(
            points.groupBy(*cell_keys)
            .agg(*map(avg, _Z_SCORE_COLUMNS), count("*"))
            .collect()
        )
    )
    return cells[:, len(_Z_SCORE_COLUMNS) : -1], cells[:, -1]


def _initialize_centres(
    cells: np.ndarray, counts: np.ndarray, n_centres: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means++ on the grid cells several times and return the centres with the lowest cost."""

    def sq_distances(centres: np.ndarray) -> np.ndarray:
        return np.stack([((cells - centre) ** 2).sum(axis=1) for centre in centres])

    def fit() -> np.ndarray:
        centres = cells[[rng.choice(len(cells), p=counts / counts.sum())]]
        while len(centres) < min(n_centres, len(cells)):
            sampling_weights = counts * sq_distances(centres).min(axis=0)
            centres = np.vstack(
                [
                    centres,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
        while True:
            nearest = sq_distances(centres).argmin(axis=0)
            member_weights = (nearest == np.unique(nearest)[:, None]) * counts
            means = member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
            if not _has_moved(centres, means):
                return means
            centres = means

    return min(
        (fit() for _ in range(_N_INIT)),
        key=lambda centres: round(counts @ sq_distances(centres).min(axis=0), 3),
    )
