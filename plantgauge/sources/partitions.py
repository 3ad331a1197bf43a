"""Partition-level reads and overwrites for Parquet tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from plantgauge.sources import files

PartitionValue = date | int

# Each task writes one file per partition value. Up to this many partitions, files stay large enough without a shuffle.
REBALANCE_THRESHOLD = 16


def rebalance_for_write(
    df: DataFrame, partition_col: str, values: Collection[PartitionValue] | None = None
) -> DataFrame:
    """Rebalance by the partition column before writing, unless the partition count is known to be small.

    Rebalancing avoids skew because it splits partitions that are too large for one task.
    """
    return (
        df
        if values is not None and len(values) <= REBALANCE_THRESHOLD
        else df.hint("rebalance", partition_col)
    )


def collect_partition_values(df: DataFrame, partition_col: str) -> list[PartitionValue]:
    """Collect the distinct partition values to the driver: one per day or month, not per row."""
    return [value for (value,) in df.select(partition_col).distinct().collect()]


def list_stored_partitions(
    spark: SparkSession, path: str, partition_col: str
) -> set[str]:
    """Return partition values parsed from directory names, or an empty set if the table does not exist."""
    prefix = f"{partition_col}="
    return {
        name.removeprefix(prefix)
        for name in files.list_names(spark, path)
        if name.startswith(prefix)
    }


def read_partitions(
    spark: SparkSession, path: str, partition_dirs: Collection[str], schema: StructType
) -> DataFrame:
    """Read the given partition directories of the table at ``path`` without listing files in the others."""
    if not partition_dirs:
        # The optimiser treats this as an empty relation and prunes it from joins and unions.
        return (
            spark.range(1)
            .filter(lit(False))
            .select(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])
        )
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*partition_dirs)
        .select(*schema.names)
    )


def overwrite_partitions(
    df: DataFrame, path: str, *partition_cols: str, keep_others: bool
) -> None:
    """Overwrite a partitioned table. Partitions absent from ``df`` are kept only if ``keep_others`` is set."""
    mode = "dynamic" if keep_others else "static"
    df.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(
        *partition_cols
    ).parquet(path)
