"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from plantgauge.operators.totals import is_aggregated
from plantgauge.sources.workspace import checkpoint

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

MAX_BROADCAST_BYTES = 32 << 20

# Any key outside the 1,000 most frequent accounts for at most 0.1% of the rows.
MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 250_000
MAX_SALTS = 10_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Join rows to a materialized lookup table with few rows per key, avoiding skew from hot keys.

    The table is broadcast if its estimated size is small enough. Otherwise hot keys are salted, and
    the matching lookup rows are replicated once per salt. Adaptive query execution (AQE) is not
    sufficient here: it detects skew by compressed size, so it misses hot keys whose rows are
    similar and compress well.

    For repeated joins to a static table, check its size once and pass ``small=fits_broadcast(table)``.
    """
    keys = list(keys)
    if fits_broadcast(table) if small is None else small:
        return rows.join(broadcast(table), keys, how)

    hot_keys = (
        rows.groupBy(*keys)
        .count()
        .filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    required_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS))
    salts = broadcast(
        checkpoint(hot_keys.select(*keys, required_salts.alias("_salts")))
    )
    n_salts = coalesce("_salts", lit(1))

    # Salt by input partition ID so that exact duplicates are also distributed across tasks.
    salted = rows.join(salts, keys, "left").withColumn(
        "_salt", spark_partition_id() % n_salts
    )
    replicated = table.join(salts, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def lookup_machine(rows: DataFrame, machines: DataFrame, how: JoinType) -> DataFrame:
    """Join records or totals to the machine dimension. Totals are no longer skewed, so they use a regular join."""
    if is_aggregated(rows):
        return rows.join(machines, "machine_id", how)
    return lookup(rows, machines, ["machine_id"], how)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated in-memory size is at most ``MAX_BROADCAST_BYTES``. Triggers a scan."""
    return (
        table.agg(F.sum(_estimate_size_bytes(struct("*"), table.schema))).first()[0]
        or 0
    ) <= MAX_BROADCAST_BYTES


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            lit(8).cast("bigint"),
        )
    if isinstance(kind, (ArrayType, MapType)):
        return 8 * _estimate_size_bytes(value.cast("string"), StringType())
    if isinstance(kind, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)).cast("bigint") + 16
    return lit(8)
