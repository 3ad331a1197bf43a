"""Secret detection and redaction, using a random forest to filter out false positives.

A high-recall regex extracts candidates: long tokens, assigned values and private-key blocks. The
forest is trained with MLlib and compiled to a single SQL expression, so each document's candidates
are extracted, scored and redacted within its row, using built-in functions and no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_prepend,
    arrays_zip,
    col,
    concat,
    concat_ws,
    element_at,
    expr,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from plantgauge.llm.columns import let, sanitized_text
from plantgauge.llm.secret_examples import generate_synthetic_findings
from plantgauge.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARS,
    feature_sql,
    frequent_words,
)
from plantgauge.sources import files
from plantgauge.sources.workspace import materialize, get_or_create_checkpoint_dir

REDACTION_MARKER = "[REDACTED]"

_FIELDS = ("value", "before", "after", "path")
_SUM_BLOCK_SIZE = 256


@dataclass(frozen=True)
class SecretForest:
    """SQL expressions for the feature array of candidate ``c`` and the secret probability given features ``x``."""

    features: str
    probability: str


def train_forest(
    findings: DataFrame,
    dictionary: Collection[str],
    trees: int = 24,
    max_depth: int = 9,
    max_findings: int = 200_000,
) -> SecretForest:
    """Train a random forest on labelled findings.

    Args:
        findings: Rows with ``value``, its ``before`` and ``after`` context, ``path`` and ``is_secret``.
            Rows with a null value or label are dropped; other nulls are treated as empty strings.
        dictionary: Common words, such as the corpus's ``frequent_words``.
        trees: Number of trees.
        max_depth: Maximum tree depth.
        max_findings: Maximum number of training rows. Larger inputs are randomly sampled to this size.

    Raises:
        ValueError: If the training sample does not contain both classes.
    """
    features_sql = f"array({', '.join(f'double({sql})' for sql in feature_sql(dictionary).values())})"
    labelled_df = findings.dropna(subset=["value", "is_secret"]).select(
        struct(*[sanitized_text(name).alias(name) for name in _FIELDS]).alias("c"),
        col("is_secret").cast("double").alias("label"),
    )
    sample_df = materialize(labelled_df.orderBy(xxhash64("c")).limit(max_findings))
    sample_df = materialize(sample_df.select(expr(features_sql).alias("x"), "label"))
    if sample_df.select("label").distinct().count() < 2:
        raise ValueError("training needs both secrets and false positives")
    classifier = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.4",
        seed=0,
    )
    model = classifier.fit(sample_df.withColumn("features", array_to_vector("x")))
    return SecretForest(features_sql, _forest_to_sql(findings.sparkSession, model))


def train_baseline_forest(docs: DataFrame) -> SecretForest:
    """Train a forest on synthetic findings and the corpus's frequent words, for use when no triaged findings exist."""
    dictionary = frequent_words(docs)
    return train_forest(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def scan_for_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each row independently and add ``n_candidates``, ``secrets`` and ``redacted`` columns.

    ``secrets`` lists the candidates whose ``probability`` is at least the threshold, each with its
    zero-based ``start`` and its ``length`` in code points. ``redacted`` is the text with those
    candidates replaced by ``REDACTION_MARKER``. Null text has no candidates and stays null. A null
    in ``path_col`` is treated as an empty string.
    """
    scanned_df = _score_and_redact(docs, forest, path_col, threshold)
    segment_lengths = transform(
        "candidates", lambda candidate: length(candidate.gap) + length(candidate.value)
    )
    findings = transform(
        arrays_zip(
            "values", _running_sums(segment_lengths).alias("stop"), "probabilities"
        ),
        lambda candidate: struct(
            (candidate.stop - length(candidate["values"])).alias("start"),
            length(candidate["values"]).alias("length"),
            candidate.probabilities.alias("probability"),
        ),
    )
    result_cols = {
        "n_candidates": size("values"),
        "secrets": F.filter(findings, lambda finding: finding.probability >= threshold),
        "redacted": col("redacted"),
    }
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs.drop(*result_cols).columns
    ]
    return scanned_df.select(
        *passthrough_cols, *[column.alias(name) for name, column in result_cols.items()]
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace ``text`` with the ``redacted`` output of ``scan_for_secrets``, leaving other columns unchanged."""
    scanned_df = _score_and_redact(docs, forest, path_col, threshold)
    columns = [
        col("redacted") if name == "text" else col("row")[name] for name in docs.columns
    ]
    return scanned_df.select(*columns).toDF(*docs.columns)


def _score_and_redact(
    docs: DataFrame, forest: SecretForest, path_col: str, threshold: float
) -> DataFrame:
    """Split each ``row``'s text into candidate ``values`` and ``gaps``, then add ``probabilities`` and ``redacted``."""
    split_df = docs.select(
        struct("*").alias("row"),
        sanitized_text(path_col).alias("path"),
        sanitized_text().alias("text"),
        regexp_extract_all(sanitized_text(), lit(CANDIDATE_PATTERN), 0).alias("values"),
    )
    n = size("values")
    split_df = split_df.withColumn(
        "gaps", when(n > 0, split("text", CANDIDATE_PATTERN)).otherwise(array(lit("")))
    )
    candidates = arrays_zip(
        col("values").alias("value"),
        F.slice(array_prepend("values", ""), 1, n).alias("previous"),
        F.slice("gaps", 1, n).alias("gap"),
        F.slice("gaps", 2, n).alias("next_gap"),
    )
    # Include the previous candidate: a long variable name is both a candidate and context for the next value.
    context_sql = f"""transform(candidates, each -> named_struct(
        'value', each.value,
        'before', right(concat(each.previous, each.gap), {CONTEXT_CHARS}),
        'after', left(each.next_gap, {CONTEXT_CHARS}),
        'path', path))"""
    probabilities = expr(
        f"transform(transform({context_sql}, c -> {forest.features}), x -> {forest.probability})"
    )
    masked_values = zip_with(
        "values",
        "probabilities",
        lambda value, p: when(p >= threshold, REDACTION_MARKER).otherwise(value),
    )
    masked_text = array_join(
        zip_with("gaps", masked_values, lambda gap, value: concat_ws("", gap, value)),
        "",
    )
    redacted = when(array_max("probabilities") >= threshold, masked_text).otherwise(
        col("row.text")
    )
    scored_df = split_df.withColumn("candidates", candidates).withColumn(
        "probabilities", probabilities
    )
    return scored_df.withColumn("redacted", redacted)


def _running_sums(numbers: Column) -> Column:
    """Compute an array's cumulative sums, working in blocks because each append copies the array."""

    def append_block_sums(sums: Column, block: Column) -> Column:
        block_sums = aggregate(
            block,
            F.slice(sums, -1, 1),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        return concat(sums, F.slice(block_sums, 2, _SUM_BLOCK_SIZE))

    def accumulate_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_SUM_BLOCK_SIZE))
        sums = aggregate(
            starts,
            lit([0]),
            lambda acc, start: append_block_sums(
                acc, F.slice(values, start, _SUM_BLOCK_SIZE)
            ),
        )
        return F.slice(sums, 2, size(values))

    return let(numbers, accumulate_blocks)


def _forest_to_sql(spark: SparkSession, model: RandomForestClassificationModel) -> str:
    """Compile the forest to a SQL expression that averages the trees' leaf probabilities.

    The model is saved and read back because MLlib exposes its tree nodes in the saved files.
    """
    model_path = (
        f"{files.make_temp_folder(spark, get_or_create_checkpoint_dir(spark))}/forest"
    )
    model.save(model_path)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{model_path}/data").collect()
    }

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{node.impurityStats[1] / sum(node.impurityStats)!r}D"
        condition = f"x[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D"
        return f"CASE WHEN {condition} THEN {node_to_sql(tree_id, node.leftChild)} ELSE {node_to_sql(tree_id, node.rightChild)} END"

    return f"({' + '.join(node_to_sql(tree_id, 0) for tree_id in range(model.getNumTrees))}) / {model.getNumTrees}"
