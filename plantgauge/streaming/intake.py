"""Streaming ingestion of production records and sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plantgauge import schemas
from plantgauge.functions.dates import month_start
from plantgauge.operators.cleaning import without_nan
from plantgauge.operators.enrichment import label_failures
from plantgauge.operators.filters import build_id_range_filter
from plantgauge.operators.joins import lookup
from plantgauge.operators.validation import fact_load_checks
from plantgauge.sources.merge_table import MergeTable
from plantgauge.sources.workspace import cached
from plantgauge.streaming.job import StreamJob

RUNS_PER_LEVEL = 16

_RECORDS = schemas.INPUT_TABLES["production_records"]
_LOADED = StructType([*_RECORDS, *schemas.build_schema(shift_month=schemas.DATE)])
_QUARANTINED = StructType([*_RECORDS, *schemas.build_schema(reason=schemas.STRING)])

_READING = schemas.build_schema(
    udi=schemas.LONG,
    product_id=schemas.STRING,
    product_type=schemas.STRING,
    **schemas.SENSOR_TYPES,
    machine_failure=schemas.INT,
    failure_type=schemas.STRING,
)
_STORED_READING = StructType([*_READING, *schemas.build_schema(run=schemas.INT)])


class FactLoader(StreamJob):
    """Appends valid records to ``fact`` and invalid records to ``quarantine`` with a rejection reason.

    Each output is a separate file sink, whose metadata log guarantees exactly-once appends.
    """

    def start(self, records: DataFrame) -> list[StreamingQuery]:
        """Start loading a stream of production records."""
        reason = coalesce(
            *[when(is_invalid, name) for name, is_invalid in fact_load_checks().items()]
        )
        valid_df = records.filter(reason.isNull()).withColumn(
            "shift_month", month_start()
        )
        invalid_df = records.filter(reason.isNotNull()).withColumn("reason", reason)
        return [
            self._writer(valid_df, "fact")
            .partitionBy("shift_month")
            .start(f"{self.folder}/fact", "parquet"),
            self._writer(invalid_df, "quarantine").start(
                f"{self.folder}/quarantine", "parquet"
            ),
        ]

    def facts(self) -> DataFrame:
        """Return the loaded records with all columns."""
        return self.spark.read.schema(_LOADED).parquet(f"{self.folder}/fact")

    def quarantine(self) -> DataFrame:
        """Return the quarantined records with their ``reason``."""
        return self.spark.read.schema(_QUARANTINED).parquet(f"{self.folder}/quarantine")

    def result(self) -> DataFrame:
        """Return each record's load outcome and its arrival delay in days since the shift date."""
        all_records = self.facts().unionByName(
            self.quarantine(), allowMissingColumns=True
        )
        return all_records.select(
            "production_id",
            "machine_id",
            "shift_date",
            "downtime_min",
            datediff(col("received_at").cast("date"), "shift_date").alias("delay_days"),
            coalesce("reason", lit("loaded")).alias("outcome"),
        )


class ReadingIngestion(StreamJob):
    """Appends sensor readings to ``readings``, dropping duplicates no matter how late they arrive.

    Each micro-batch reads only the stored IDs in the ranges covering its own IDs, so Parquet
    statistics can skip the other files. Storage uses tiered compaction: each batch is written as its
    own run, and every sixteenth run on a level is merged with the previous fifteen and
    range-partitioned by ID. This keeps the run count low and rewrites a reading once per 16x growth.
    """

    def start(self, readings: DataFrame) -> list[StreamingQuery]:
        """Start ingesting a stream of sensor readings."""
        labelled_df = label_failures(without_nan(readings)).select(*_READING.names)
        return self._each_batch(labelled_df, self._append_new)

    def result(self) -> DataFrame:
        """Return one row per reading, with its failure label."""
        return self._table.read().drop("run")

    @property
    def _table(self) -> MergeTable:
        return MergeTable(self.spark, f"{self.folder}/readings", _STORED_READING, "run")

    def _append_new(self, batch_df: DataFrame, batch_id: int) -> None:
        # Run IDs follow a base-RUNS_PER_LEVEL counter: a carry compacts the lower levels and frees their IDs.
        level, counter = 0, batch_id + 1
        while counter % RUNS_PER_LEVEL == 0:
            level = level + 1
            counter = counter // RUNS_PER_LEVEL
        runs_to_compact = range(level * RUNS_PER_LEVEL)
        run_id = len(runs_to_compact) + counter % RUNS_PER_LEVEL

        def merge_new_readings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            new_df = incoming.distinct()
            if self._table.partitions():
                stored_ids = (
                    self._table.read()
                    .filter(build_id_range_filter(incoming, "udi"))
                    .select("udi")
                )
                new_df = new_df.join(
                    lookup(stored_ids, incoming.select("udi"), ["udi"], "left_semi"),
                    "udi",
                    "left_anti",
                )
            merged_df = (
                stored.drop("run").unionByName(new_df).withColumn("run", lit(run_id))
            )
            return merged_df.repartitionByRange("udi") if runs_to_compact else merged_df

        with cached(batch_df):
            self._table.merge(
                batch_df,
                merge_new_readings,
                batch_id,
                [*runs_to_compact, run_id],
                gather=False,
            )
