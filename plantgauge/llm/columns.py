"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    transform,
    xxhash64,
)


def sanitized_text(text_col: str = "text") -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(text_col), lit("")))


def row_key(id_col: str = "doc_id") -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different text.

    Keys sort by id, nulls last. The id is available as the struct field ``id``.
    """
    row_id = col(id_col).cast("bigint")
    return struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        xxhash64("text").alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column."""
    return df.withColumn(count_col, explode(sequence(lit(1), col(count_col)))).drop(
        count_col
    )
