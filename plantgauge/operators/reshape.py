"""Unpivot sensor and metric columns from wide to long format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from plantgauge.functions.arithmetic import named, nan_to_null


def explode_column_fields(fields: Mapping[str, Sequence[Column]]) -> Column:
    """Explode a wide row into one row per column, containing ``column_name`` and that column's fields."""
    return inline(
        array(
            *[
                struct(lit(name).alias("column_name"), *exprs)
                for name, exprs in fields.items()
            ]
        )
    )


def unpivot_non_missing(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, keeping ``id_columns`` and dropping nulls and NaNs."""
    unpivot_expr = explode_column_fields(
        {name: [nan_to_null(named(name)).alias("value")] for name in columns}
    )
    return df.select(*id_columns, unpivot_expr).filter(col("value").isNotNull())
