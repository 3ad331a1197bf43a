"""Tests for distributed sorting, row numbering and exact quantiles."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from plantgauge.operators.ordering import (
    format_key_label,
    number_rows,
    sort_with_tiebreaker,
)
from plantgauge.operators.quantiles import exact_quantiles
from tests.support import (
    MANY_PARTITIONS,
    assert_same_rows,
    physical_plan,
    settings,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, MANY_PARTITIONS):
        yield


@pytest.mark.parametrize("size", [0, 3, 5000])
def test_row_numbers_are_consecutive_in_sort_order(spark, size):
    numbered = number_rows(spark.range(size).repartition(5), [desc("id")], "number")
    assert collect_tuples(numbered) == [
        (size - number, number) for number in range(1, size + 1)
    ]


def test_sort_distributes_identical_keys_across_partitions(spark):
    tied_df = spark.range(7000, numPartitions=14).select((col("id") < 0).alias("key"))
    sizes = (
        sort_with_tiebreaker(tied_df, ["key"])
        .withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
    )
    assert max(size for _, size in collect_tuples(sizes)) <= 2000


def test_key_labels_are_zero_padded_without_truncation(spark):
    labels = spark.range(1).select(
        *[format_key_label(lit(number), "PRD-") for number in (7, 12345)]
    )
    assert collect_tuples(labels) == [("PRD-0007", "PRD-12345")]


@pytest.mark.parametrize("max_distinct", [0, 100, 10_000])
def test_quantiles_match_numpy_for_count_sort_and_mixed_strategies(spark, max_distinct):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "group": ["lone", "empty", *rng.choice(["hot", "hot", "other", None], 998)],
            "coarse [K]": [
                1.0,
                math.nan,
                *rng.choice([1.0, 2.0, 2.5, 9.0, math.nan], 998),
            ],
            "fine.value": [2.0, math.nan, *rng.normal(size=998)],
        }
    )
    columns = ["coarse [K]", "fine.value"]
    probabilities = {"least": 0.0, "q1": 0.25, "odd": 0.613, "most": 1.0}
    df = spark.createDataFrame(pdf.to_numpy().tolist(), list(pdf.columns))
    expected = [
        (
            None if pd.isna(key) else key,
            name,
            *np.quantile(group[name].dropna(), list(probabilities.values())).tolist(),
        )
        for key, group in pdf.groupby("group", dropna=False)
        for name in columns
        if key != "empty"
    ]
    assert_same_rows(
        collect_tuples(
            exact_quantiles(df, columns, probabilities, ["group"], max_distinct)
        ),
        expected,
    )


def test_high_cardinality_column_avoids_in_memory_percentile(spark):
    quantiles = exact_quantiles(
        spark.range(1001), ["id"], {"median": 0.5}, max_distinct=100
    )
    assert collect_tuples(quantiles) == [("id", 500.0)]
    assert "percentile" not in physical_plan(quantiles)
