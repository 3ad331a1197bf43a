"""A keyed merge-on-read table whose write cost depends only on the size of the batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when
from pyspark.sql.types import StructType

from plantgauge import schemas
from plantgauge.operators.joins import lookup
from plantgauge.sources.merge_table import MergeTable
from plantgauge.sources.workspace import materialize


@dataclass(frozen=True)
class LayeredTable:
    """A table that stores each batch as a separate layer and resolves the latest version of each key on read.

    Appending a layer never reads or rewrites existing data, regardless of key distribution. Read
    cost grows with the delta layers until ``compact`` merges them into the base layer.

    Attributes:
        version: Ordering columns that determine the latest row per key. Ties go to the earliest layer.
        carried: Aggregate functions for columns computed over all rows of a key, not taken from the latest row.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    version: Sequence[str]
    carried: Mapping[str, Callable[[str], Column]]

    def add(self, batch_df: DataFrame) -> None:
        """Append a batch with one row per key. Replaying a batch does not change read results."""
        layer = max(self._layers(), default=-1) + 1
        self._store(batch_df, layer, replacing=[layer])

    def read(self) -> DataFrame:
        """Return one row per key. Only keys and versions of changed rows are compared; the rest is scanned once."""
        df = self._table.read()
        delta_layers = self._layers()[1:]
        if not delta_layers:
            return df.drop("layer")

        candidates_df = lookup(
            df, self._table.read(delta_layers).select(self.key), [self.key], "left_semi"
        )
        latest_layer = max_by("layer", struct(*self.version, -col("layer"))).alias(
            "layer"
        )
        resolution = struct(
            latest_layer,
            *[agg_fn(name).alias(name) for name, agg_fn in self.carried.items()],
        )
        resolved_df = candidates_df.groupBy(self.key).agg(
            when(count("*") > 1, resolution).alias("winner")
        )
        return (
            lookup(
                df, materialize(resolved_df.dropna(subset="winner")), [self.key], "left"
            )
            .filter(col("layer") == coalesce("winner.layer", "layer"))
            .withColumns(
                {name: coalesce(f"winner.{name}", name) for name in self.carried}
            )
            .select(*self.schema.names)
        )

    def compact(self) -> None:
        """Rewrite the table as a single layer."""
        if len(layers := self._layers()) > 1:
            self._store(self.read(), layers[0], replacing=layers)

    def _store(self, df: DataFrame, layer: int, replacing: Sequence[int]) -> None:
        self._table.merge(
            df.withColumn("layer", lit(layer)),
            lambda _, new_df: new_df,
            None,
            replacing,
            gather=False,
        )

    def _layers(self) -> list[int]:
        return sorted(map(int, self._table.partitions()))

    @property
    def _table(self) -> MergeTable:
        layered_schema = StructType(
            [*self.schema, *schemas.build_schema(layer=schemas.INT)]
        )
        return MergeTable(self.spark, self.path, layered_schema, "layer")
