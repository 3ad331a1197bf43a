"""Per-machine sensor control limits, computed by iterative sigma clipping.

Each iteration removes values more than three standard deviations from the mean of the remaining
values. Clipping repeats, with no iteration limit, until no values are removed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    greatest,
    isnan,
    least,
    lit,
    pandas_udf,
    size,
    sqrt,
    when,
)

from plantgauge.functions.arithmetic import TOLERANCE, nan_to_null
from plantgauge.operators.filters import not_null
from plantgauge.operators.joins import lookup
from plantgauge.operators.reshape import explode_column_fields, unpivot_non_missing
from plantgauge.sources.workspace import materialize

# Tool wear is excluded because it increases by design and has no stable baseline.
PROCESS_SENSORS = ("air_temp_k", "process_temp_k", "rotational_speed_rpm", "torque_nm")
SIGMAS = 3.0

# Maximum number of records per machine to collect in memory (tens of megabytes).
MAX_RECORDS_IN_MEMORY = 500_000

_GROUP_KEYS = ["machine_id", "column_name"]
_STAT_TYPES = {
    "n_values": "bigint",
    "n_kept": "bigint",
    "n_rounds": "int",
    "center": "double",
    "deviation": "double",
}


def control_limits(
    records: DataFrame,
    columns: Sequence[str] = PROCESS_SENSORS,
    max_records: int = MAX_RECORDS_IN_MEMORY,
) -> DataFrame:
    """Return the centre and control limits for each machine and column with at least two values.

    Records are first counted per machine. Machines with at most ``max_records`` are clipped in memory
    after a single shuffle. Larger machines are never collected in memory: they are reduced to value
    counts, and each iteration runs as a Spark aggregation.
    """
    records = not_null(records, "machine_id").select("machine_id", *columns)
    large_groups = materialize(
        records.groupBy("machine_id").count().where(col("count") > max_records)
    )
    if large_groups.isEmpty():
        results = [_clip_in_memory(records, columns)]
    else:
        results = [
            _clip_in_memory(
                lookup(records, large_groups, ["machine_id"], "left_anti"), columns
            ),
            *_clip_distributed(
                lookup(records, large_groups, ["machine_id"], "left_semi"), columns
            ),
        ]
    margin = SIGMAS * col("deviation")
    return (
        reduce(DataFrame.unionByName, results)
        .withColumns(
            {
                "lower_limit": col("center") - margin,
                "upper_limit": col("center") + margin,
            }
        )
        .drop("deviation")
    )


def _clip_in_memory(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    # collect_list gains nothing from map-side partial aggregation, so shuffle the raw rows first.
    return (
        records.repartition("machine_id")
        .groupBy("machine_id")
        .agg(*[collect_list(nan_to_null(name)).alias(name) for name in columns])
        .select(
            "machine_id",
            explode_column_fields(
                {name: [col(name).alias("values")] for name in columns}
            ),
        )
        .where(size("values") >= 2)
        .select(*_GROUP_KEYS, _make_sigma_clipper()("values").alias("clipped"))
        .select(*_GROUP_KEYS, "clipped.*")
    )


def _make_sigma_clipper() -> Callable[[str], Column]:
    """Build the clipping UDF. It is nested so Spark serialises it by value and executors do not need this package."""

    @pandas_udf(", ".join(f"{name} {dtype}" for name, dtype in _STAT_TYPES.items()))
    def sigma_clip(value_lists: pd.Series) -> pd.DataFrame:
        n_values = value_lists.map(len).to_numpy()
        values = np.concatenate(value_lists.to_numpy())
        group_ids = np.repeat(np.arange(len(value_lists)), n_values)
        n_rounds = np.zeros(len(value_lists), dtype=np.int32)
        while True:
            n_kept = np.bincount(group_ids)
            center = np.bincount(group_ids, values) / n_kept
            distance = np.abs(values - center[group_ids])
            stddev = np.sqrt(np.bincount(group_ids, distance**2) / (n_kept - 1))
            is_outlier = distance > (SIGMAS * stddev + TOLERANCE)[group_ids]
            if not is_outlier.any():
                return pd.DataFrame(
                    dict(zip(_STAT_TYPES, (n_values, n_kept, n_rounds, center, stddev)))
                )
            n_rounds[np.unique(group_ids[is_outlier])] += 1
            values = values[~is_outlier]
            group_ids = group_ids[~is_outlier]

    return sigma_clip


def _clip_distributed(records: DataFrame, columns: Sequence[str]) -> list[DataFrame]:
    """Return the groups that converge in each iteration. Inliers always form one interval, ``low`` to ``high``."""
    counts = materialize(
        unpivot_non_missing(records, columns, ["machine_id"])
        .groupBy(*_GROUP_KEYS, "value")
        .count()
    )
    pending_df = materialize(
        counts.groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("count").alias("n_values"),
            avg("value").alias("origin"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .where(col("n_values") >= 2)
    )
    center = col("center")
    margin = SIGMAS * col("deviation") + TOLERANCE
    has_outliers = ~isnan(margin) & (
        (col("low") < center - margin) | (col("high") > center + margin)
    )
    next_bounds = {
        "origin": center,
        "low": greatest("low", center - margin),
        "high": least("high", center + margin),
    }

    converged_dfs: list[DataFrame] = []
    while not pending_df.isEmpty():
        groups = materialize(_inlier_moments(counts, pending_df))
        converged_dfs.append(
            groups.where(~has_outliers)
            .withColumn("n_rounds", lit(len(converged_dfs)))
            .select(*_GROUP_KEYS, *_STAT_TYPES)
        )
        pending_df = groups.where(has_outliers).withColumns(next_bounds)
    return converged_dfs


def _inlier_moments(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute inlier moments, shifting values by an ``origin`` near their mean for a numerically stable sum of squares."""
    n = F.sum("count")
    offset = col("value") - col("origin")
    mean_offset = F.sum(col("count") * offset) / n
    sum_squares = greatest(
        F.sum(col("count") * offset**2) - n * mean_offset**2, lit(0.0)
    )
    is_constant = F.min("value") == F.max("value")
    return (
        lookup(counts, groups, _GROUP_KEYS)
        .where(col("value").between(col("low"), col("high")))
        .groupBy(*_GROUP_KEYS, "n_values", "origin")
        .agg(
            n.alias("n_kept"),
            when(is_constant, F.min("value"))
            .otherwise(col("origin") + mean_offset)
            .alias("center"),
            when(is_constant, 0.0)
            .otherwise(sqrt(sum_squares / (n - 1)))
            .alias("deviation"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
