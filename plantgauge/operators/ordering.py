"""Global sorting and row numbering without moving all data to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    from_json,
    greatest,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    lpad,
    max_by,
    monotonically_increasing_id,
    raise_error,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from plantgauge.functions.arithmetic import as_column
from plantgauge.operators.joins import lookup
from plantgauge.sources.workspace import checkpoint

# Rank ratios at this precision so that floating-point summation order cannot reorder ties.
RANKING_DIGITS = 9

# A hash bucket is too large for one task if it exceeds both this row count and this multiple of the mean size.
MAX_BUCKET_ROWS = 5_000_000
_MAX_BUCKET_SHARES = 10


def sort_with_tiebreaker(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort globally, avoiding skew when many rows share a sort key.

    Range partitioning sends all rows with the same key to one task. Using the input partition ID as
    a tiebreaker lets Spark split those rows into chunks no larger than an input partition.
    """
    return (
        rows.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def chronological_order(*then_by: str) -> list[Column]:
    """Return sort expressions for ``shift_date`` and then the given columns, all ascending with nulls last."""
    return [asc_nulls_last(name) for name in ("shift_date", *then_by)]


def sort_chronologically(rows: DataFrame, *then_by: str) -> DataFrame:
    """Sort in ``chronological_order``."""
    return sort_with_tiebreaker(rows, chronological_order(*then_by))


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort the rows and add a bigint column of consecutive row numbers starting at 1.

    Rows are numbered within each sorted partition and offset by the sizes of preceding partitions, so
    the driver collects only one row per partition. The sorted rows are checkpointed because range
    boundaries are sampled and would otherwise differ between the counting and numbering passes.
    """
    position_exprs = {
        "_block": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    indexed = checkpoint(
        sort_with_tiebreaker(rows, order_by).withColumns(position_exprs)
    )
    partition_stats = indexed.groupBy("_block").agg(count("*"), F.max("_serial"))

    offsets, cumulative_rows = {}, 0
    for partition_id, row_count, max_row_id in sorted(partition_stats.collect()):
        cumulative_rows += row_count
        offsets[partition_id] = cumulative_rows - max_row_id
    offset_array = lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return indexed.withColumn(
        output_col, col("_serial") + offset_array[col("_block")]
    ).drop(*position_exprs)


def number_by_hash(
    rows: DataFrame, hash_col: Column, then_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number rows ordered first by a 64-bit hash, avoiding the sampling and checkpoint in ``number_rows``.

    The high-order bits of the hash divide the rows into evenly sized range buckets. If duplicate hashes
    cause heavy skew, this falls back to ``number_rows``, which produces the same numbering.
    """
    bits = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()
        + 3,
        18,
    )
    bucket = (shiftright(hash_col, 64 - bits) + (1 << bits - 1)).cast("int")
    counts = dict(rows.groupBy(bucket).count().collect())
    bucket_sizes = [counts.get(bucket_id, 0) for bucket_id in range(1 << bits)]
    if max(bucket_sizes) > max(
        MAX_BUCKET_ROWS, _MAX_BUCKET_SHARES * sum(bucket_sizes) / len(bucket_sizes)
    ):
        return number_rows(rows, [hash_col, *then_by], output_col)
    offsets = from_json(lit(str([0, *accumulate(bucket_sizes)])), "array<bigint>")
    row_in_bucket = row_number().over(
        Window.partitionBy(bucket).orderBy(hash_col, *then_by)
    )
    return rows.withColumn(output_col, offsets[bucket] + row_in_bucket)


def number_file_rows(
    scan: DataFrame, output_col: str, per_file: bool = False
) -> DataFrame:
    """Number the rows of a plain file scan from 1, ordered by file name and then position in the file.

    The first pass counts rows per file split, and the second offsets each row by the preceding splits'
    counts. If the splits differ between passes, the job fails rather than assigning incorrect numbers.
    """
    split_key = {"_file": input_file_name(), "_offset": input_file_block_start()}
    indexed = scan.withColumns({**split_key, "_serial": monotonically_increasing_id()})
    cumulative_window = Window.partitionBy("_file" if per_file else lit(0)).orderBy(
        *split_key
    )
    splits = (
        indexed.groupBy(*split_key)
        .agg(F.min("_serial").alias("_first"), count("*").alias("_size"))
        .withColumn("_before", F.sum("_size").over(cumulative_window) - col("_size"))
    )
    row_in_split = col("_serial") - col("_first") + 1
    mismatch_error = raise_error("the files were split differently on the second pass")
    row_no = when(
        row_in_split.between(1, col("_size")), col("_before") + row_in_split
    ).otherwise(mismatch_error)
    return lookup(indexed, checkpoint(splits), list(split_key), "left").select(
        *scan.columns, row_no.alias(output_col)
    )


def format_key_label(number: Column | str, prefix: str, digits: int = 4) -> Column:
    """Format a key label such as ``INC-0007``, zero-padding the number to ``digits`` without truncating it."""
    text = as_column(number).cast("string")
    return concat(lit(prefix), lpad(text, greatest(length(text), lit(digits)), "0"))


def latest_per_key(
    rows: DataFrame, key: str, version_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key according to ``version_cols``, with ``extra_aggs`` appended as columns.

    Using an aggregation rather than a window lets Spark reduce keys with many versions on the
    map side. A null version is treated as the oldest.
    """
    value_cols = [name for name in rows.columns if name != key]
    latest = rows.groupBy(key).agg(
        max_by(struct(*value_cols), struct(*version_cols)).alias("_latest"), *extra_aggs
    )
    return latest.select(key, "_latest.*", *latest.columns[2:])
