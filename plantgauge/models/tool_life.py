"""Tool life per machine type, modelled as a Weibull distribution fitted to right-censored lifetimes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    log1p,
    sequence,
    struct,
    try_divide,
    when,
)

from plantgauge.operators.joins import lookup
from plantgauge.operators.star import join_machine
from plantgauge.sources.workspace import materialize

# The tool change interval is the wear at which this fraction of tools has broken (the B10 life).
B_LIFE_QUANTILE = 0.1

# Search bounds for log(shape), wide enough for any lifetimes in whole minutes. Each pass splits the
# interval into subintervals and keeps one; interpolating within the last is accurate to 1e-11.
_LOG_SHAPE_BOUNDS = {"low": -10.0, "high": 70.0}
_PASSES, _STEPS = 4, 64


def fit_weibull(tools: DataFrame, machines: DataFrame) -> DataFrame:
    """Return the maximum-likelihood ``shape`` and ``scale_min``, and the B10 life, per machine type.

    Only machines listed in ``machines`` are included. Tools that did not break are right-censored at
    their observed usage. Estimates are null for a type whose broken tools have fewer than two distinct
    lifetimes.

    The likelihood depends only on the tool counts at each distinct lifetime, so the input is
    pre-aggregated to those counts, and a few aggregations over them converge on the maximum.

    Args:
        tools: The result of ``plantgauge.operators.reliability.tool_cycles``.
    """
    # Wrap the join key in a struct to make the join null-safe.
    life_counts = materialize(
        join_machine(tools.filter(col("life_min") > 0), machines)
        .groupBy(struct("machine_type").alias("type"), "life_min")
        .agg(count("*").alias("n"), count_if(col("outcome") == "broke").alias("broken"))
    )
    bounds = [lit(bound).alias(name) for name, bound in _LOG_SHAPE_BOUNDS.items()]
    search_intervals = life_counts.groupBy("type").agg(
        F.max("life_min").alias("longest"), *bounds
    )
    for _ in range(_PASSES):
        search_intervals = _narrow_shape_interval(
            lookup(life_counts, materialize(search_intervals), ["type"])
        )

    shape = when(count_if(col("broken") > 0) > 1, exp("peak"))
    scale = col("longest") * try_divide(F.sum(_weight("peak")), F.sum("broken")) ** (
        1 / shape
    )
    return (
        lookup(life_counts, materialize(search_intervals), ["type"])
        .groupBy("type.machine_type", "longest", "peak")
        .agg(
            F.sum("n").alias("n_tools"),
            F.sum("broken").alias("n_broken"),
            shape.alias("shape"),
            scale.alias("scale"),
        )
        .select(
            "machine_type",
            "n_tools",
            "n_broken",
            "shape",
            col("scale").alias("scale_min"),
        )
        .withColumn(
            "b10_min",
            col("scale_min")
            * F.pow(lit(-math.log1p(-B_LIFE_QUANTILE)), 1 / col("shape")),
        )
    )


def _narrow_shape_interval(life_counts: DataFrame) -> DataFrame:
    """Return each type's subinterval that brackets the profile likelihood maximum, and the interpolated ``peak``.

    At the maximum, the mean log lifetime weighted by life ** shape exceeds the unweighted mean log
    lifetime of the broken tools by 1/shape. The residual of this equation, ``gap``, increases with the shape.
    """
    low, high = col("low"), col("high")
    weighted_mean = F.sum(_weight("at") * _log_relative_life()) / F.sum(_weight("at"))
    broken_mean = try_divide(
        F.sum(col("broken") * _log_relative_life()), F.sum("broken")
    )
    point = struct("at", "gap")
    is_above_root = col("gap") > 0
    lower = F.max(when(~is_above_root, point))
    upper = F.min(when(is_above_root, point))
    root = lower.at + (upper.at - lower.at) * lower.gap / (lower.gap - upper.gap)
    return (
        life_counts.withColumn("step", explode(sequence(lit(0), lit(_STEPS))))
        .withColumn("at", low + (high - low) * col("step") / _STEPS)
        .groupBy("type", "longest", "at")
        .agg((weighted_mean - broken_mean - exp(-col("at"))).alias("gap"))
        .groupBy("type", "longest")
        .agg(
            coalesce(lower.at, upper.at),
            coalesce(upper.at, lower.at),
            coalesce(root, lower.at, upper.at),
        )
        .toDF("type", "longest", "low", "high", "peak")
    )


def _weight(log_shape_col: str) -> Column:
    return col("n") * exp(exp(log_shape_col) * _log_relative_life())


def _log_relative_life() -> Column:
    """Return log(life / longest), using log1p to preserve precision when the two are close."""
    life = col("life_min")
    longest = col("longest")
    return when(life > longest / 2, log1p((life - longest) / longest)).otherwise(
        log(life / longest)
    )
