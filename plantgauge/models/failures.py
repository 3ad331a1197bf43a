"""Random forest classifiers that predict machine failures and their causes from sensor readings.

Each model is saved as a complete MLlib pipeline, including feature preparation, so scoring raw
readings requires only ``PipelineModel.load``.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count_if,
    lit,
    spark_partition_id,
    try_divide,
    when,
)

from plantgauge.models.readings import deduplicate_readings
from plantgauge.operators.enrichment import label_failures
from plantgauge.operators.filters import not_null
from plantgauge.schemas import SENSOR_COLUMNS
from plantgauge.sources.workspace import checkpoint, materialize
from plantgauge.standards import DEFAULT_SEED, FAILURE_CODES

# Hold out every fifth reading for model evaluation.
HOLD_OUT_EVERY = 5

# MLlib caches about 220 bytes per example, and each task scans its partition once per tree level.
EXAMPLES_PER_TASK = 250_000

# Raw sensor values, derived features for heat, power and overstrain failures, and the product grade.
FEATURES = {
    **{name: name for name in SENSOR_COLUMNS},
    "heat_gap": "process_temp_k - air_temp_k",
    "power": "torque_nm * rotational_speed_rpm",
    "strain": "torque_nm * tool_wear_min",
    "grade": "array_position(array('L', 'M', 'H'), upper(trim(product_type)))",
}
# Lower than any real value, so a tree split can isolate missing values.
_MISSING_SENTINEL = -1e9

_FOREST_PARAMS = {
    "numTrees": 20,
    "maxDepth": 7,
    "minInstancesPerNode": 3,
    "featureSubsetStrategy": "0.5",
}


def score_failure_risk(
    readings_df: DataFrame, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train a failure probability model, save it as ``risk_model``, and score every distinct reading."""
    failure_flag = col("machine_failure")
    examples_df = _prepare_examples(
        deduplicate_readings(readings_df, "product_type", "machine_failure"),
        when(failure_flag.isin(0, 1), failure_flag),
    )
    scored_df = _train_and_score(examples_df, 2, f"{output_dir}/risk_model", seed)
    return scored_df.select(
        "udi", "held_out", "machine_failure", col("probabilities")[1].alias("risk")
    )


def score_record_risk(
    readings_df: DataFrame,
    records_df: DataFrame,
    output_dir: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on the sensor values of all labelled readings, save ``sensor_risk_model``, and add ``risk`` to the records."""
    failure_flag = col("machine_failure")
    null_product_type = {"product_type": lit(None).cast("string")}
    examples_df = _prepare_examples(
        deduplicate_readings(readings_df, "machine_failure"),
        when(failure_flag.isin(0, 1), failure_flag),
    )
    examples_df = examples_df.withColumns({"held_out": lit(False), **null_product_type})
    scored_df = _train_and_score(
        examples_df,
        2,
        f"{output_dir}/sensor_risk_model",
        seed,
        records_df.withColumns(null_product_type),
    )
    return scored_df.select(*records_df.columns, col("probabilities")[1].alias("risk"))


def compute_roc_auc(df: DataFrame, score: Column, failed: Column) -> DataFrame:
    """Return a single row with ``n_rows``, ``n_failures`` and ``roc_auc``, the exact area under the ROC curve.

    AUC is computed from the ranks of the failures, using the average rank for ties. Most rows share a few
    random forest scores, so rows are aggregated by score and only the distinct scores are sorted.
    """
    score_counts_df = df.groupBy(score.alias("score")).agg(
        F.count("*").alias("n"), count_if(failed).alias("failures")
    )
    sorted_df = checkpoint(
        score_counts_df.orderBy("score").withColumn("block", spark_partition_id())
    )
    partition_counts = dict(sorted_df.groupBy("block").agg(F.sum("n")).collect())
    partition_offsets = lit(
        [
            0,
            *accumulate(
                partition_counts.get(partition_id, 0)
                for partition_id in range(max(partition_counts, default=0))
            ),
        ]
    )
    last_rank = partition_offsets[col("block")] + F.sum("n").over(
        Window.partitionBy("block").orderBy("score")
    )
    ranked_df = sorted_df.withColumn("rank", last_rank - (col("n") - 1) / 2)
    n_rows, n_failures = F.sum("n"), F.sum("failures")
    mean_rank = try_divide(F.sum(col("failures") * col("rank")), n_failures)
    auc = try_divide(mean_rank - (n_failures + 1) / 2, n_rows - n_failures)
    return ranked_df.agg(
        n_rows.alias("n_rows"), n_failures.alias("n_failures"), auc.alias("roc_auc")
    )


def risk_quality(scored_df: DataFrame) -> DataFrame:
    """Return a single row with ROC AUC, Brier score and calibration metrics for the labelled holdout readings."""
    failure_flag = col("machine_failure")
    risk = col("risk")
    holdout_df = materialize(
        scored_df.filter(col("held_out") & failure_flag.isin(0, 1)).select(
            failure_flag, risk
        )
    )
    metric_exprs = {
        "brier_score": (risk - failure_flag) ** 2,
        "mean_risk": risk,
        "failure_share": failure_flag,
    }
    auc_df = compute_roc_auc(holdout_df, risk, failure_flag == 1).withColumnRenamed(
        "n_rows", "n_readings"
    )
    return auc_df.withColumns(
        {
            name: holdout_df.agg(avg(expr)).scalar()
            for name, expr in metric_exprs.items()
        }
    )


def predict_failure_types(
    readings_df: DataFrame, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train a failure type classifier, save it as ``cause_model``, and predict a type for every failed reading."""
    failures_df = label_failures(readings_df).filter(
        (col("machine_failure") == 1) | col("failure_type").isNotNull()
    )
    failure_codes = lit(list(FAILURE_CODES))
    label_index = array_position(failure_codes, col("failure_type")) - 1
    examples_df = _prepare_examples(
        deduplicate_readings(failures_df, "product_type", "failure_type"), label_index
    )
    scored_df = _train_and_score(
        examples_df, len(FAILURE_CODES), f"{output_dir}/cause_model", seed
    )
    predicted_index = array_position("probabilities", array_max("probabilities")) - 1
    return scored_df.select(
        "udi",
        "held_out",
        "failure_type",
        failure_codes[predicted_index].alias("predicted_type"),
    )


def confusion_counts(predictions_df: DataFrame) -> DataFrame:
    """Count the labelled holdout failures by actual and predicted type."""
    return (
        not_null(predictions_df.filter("held_out"), "failure_type")
        .groupBy("failure_type", "predicted_type")
        .agg(F.count("*").alias("n_readings"))
        .orderBy("failure_type", "predicted_type")
    )


def _prepare_examples(readings_df: DataFrame, label: Column) -> DataFrame:
    examples_df = readings_df.withColumns(
        {"held_out": col("udi") % HOLD_OUT_EVERY == 0, "class_no": label.cast("double")}
    )
    # A seeded random forest samples by row position, so reproducibility requires a stable row order.
    return checkpoint(examples_df.sortWithinPartitions("udi"))


def _train_and_score(
    examples_df: DataFrame,
    n_classes: int,
    model_path: str,
    seed: int,
    inference_df: DataFrame | None = None,
) -> DataFrame:
    """Train and save a model, then add its ``probabilities`` to ``inference_df`` (default: ``examples_df``).

    If there is no training data, no model is saved and the probabilities are uniform.
    """
    inference_df = examples_df if inference_df is None else inference_df
    # Declare the class count so that classes missing from the training data are preserved.
    label = col("class_no").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    )
    train_df = not_null(examples_df.filter(~col("held_out")), "class_no")
    if train_df.isEmpty():
        return inference_df.withColumn(
            "probabilities", lit([1 / n_classes] * n_classes)
        )
    _build_forest_pipeline(seed).fit(
        _repartition_examples(train_df).select(*SENSOR_COLUMNS, "product_type", label)
    ).write().overwrite().save(model_path)
    scored_df = PipelineModel.load(model_path).transform(inference_df)
    return scored_df.withColumn("probabilities", vector_to_array(col("probability")))


def _repartition_examples(train_df: DataFrame) -> DataFrame:
    """Repartition if needed to limit each partition to roughly ``EXAMPLES_PER_TASK`` examples.

    Spark sizes partitions by compressed shuffle bytes, which are only a fraction of MLlib's memory footprint.
    """
    partition_counts = [
        count for _, count in train_df.groupBy(spark_partition_id()).count().collect()
    ]
    if max(partition_counts) <= EXAMPLES_PER_TASK:
        return train_df
    n_partitions = max(
        -(-sum(partition_counts) // EXAMPLES_PER_TASK), len(partition_counts)
    )
    return checkpoint(
        train_df.repartition(n_partitions, *train_df.columns).sortWithinPartitions(
            *train_df.columns
        )
    )


def _build_forest_pipeline(seed: int) -> Pipeline:
    feature_exprs = [
        f"nanvl(coalesce(double({expr}), {_MISSING_SENTINEL}), {_MISSING_SENTINEL}) AS x_{name}"
        for name, expr in FEATURES.items()
    ]
    return Pipeline(
        stages=[
            SQLTransformer(
                statement=f"SELECT *, {', '.join(feature_exprs)} FROM __THIS__"
            ),
            VectorAssembler(
                inputCols=[f"x_{name}" for name in FEATURES], outputCol="features"
            ),
            RandomForestClassifier(**_FOREST_PARAMS, seed=seed),
        ]
    )
