"""Streaming job that tracks the current status of each machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from plantgauge import schemas
from plantgauge.functions.failures import is_failure
from plantgauge.operators.filters import SHIFT_ORDER_COLUMNS, filter_valid_shifts
from plantgauge.operators.ordering import latest_per_key
from plantgauge.sources.merge_table import MergeTable
from plantgauge.streaming.job import StreamJob

# Nearly every micro-batch updates nearly every machine, so more partitions would not reduce rewrites.
_ONLY_PARTITION = 0
_BOARD = schemas.build_schema(
    machine_id=schemas.STRING,
    last_production_id=schemas.LONG,
    last_date=schemas.DATE,
    last_shift=schemas.STRING,
    tool_wear_min=schemas.LONG,
    record_count=schemas.LONG,
    failure_count=schemas.LONG,
    last_failure_date=schemas.DATE,
    part=schemas.INT,
)


class MachineStatus(StreamJob):
    """Maintains each machine's latest shift, tool wear and last failure in the ``board`` table.

    State is bounded at one row per machine, so the job uses a streaming aggregation and upserts the
    changed rows. A late-arriving older shift never overwrites a newer one.
    """

    def start(self, records: DataFrame) -> list[StreamingQuery]:
        """Start processing a stream of production records."""
        status_df = (
            filter_valid_shifts(records)
            .groupBy("machine_id")
            .agg(
                F.max(struct(*SHIFT_ORDER_COLUMNS, "shift", "tool_wear_min")).alias(
                    "latest"
                ),
                count("*").alias("record_count"),
                count_if(is_failure()).alias("failure_count"),
                F.max(when(is_failure(), col("shift_date"))).alias("last_failure_date"),
            )
            .select(
                "machine_id",
                col("latest.production_id").alias("last_production_id"),
                col("latest.shift_date").alias("last_date"),
                col("latest.shift").alias("last_shift"),
                "latest.tool_wear_min",
                "record_count",
                "failure_count",
                "last_failure_date",
                lit(_ONLY_PARTITION).alias("part"),
            )
        )
        return self._each_batch(status_df, self._store, mode="update")

    def result(self) -> DataFrame:
        """Return one status row per machine."""
        return self._table.read().drop("part")

    @property
    def _table(self) -> MergeTable:
        return MergeTable(self.spark, f"{self.folder}/board", _BOARD, "part")

    def _store(self, changed: DataFrame, _batch_id: int) -> None:
        # Omit the batch ID: a replayed batch must be recomputed, or Spark would not commit its state.
        self._table.merge(changed, _keep_latest, partitions=[_ONLY_PARTITION])


def _keep_latest(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Return the latest row per machine, which is the one with the highest ``record_count``."""
    return latest_per_key(stored.unionByName(changed), "machine_id", ["record_count"])
