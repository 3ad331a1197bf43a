"""Incrementally refresh stored tables without a full recompute."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce
from operator import xor
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from plantgauge import schemas
from plantgauge.functions.arithmetic import null_to_zero
from plantgauge.functions.dates import month_start, plant_timestamp_lit
from plantgauge.functions.measures import REPORT_MEASURES, Measures
from plantgauge.operators.filters import not_null
from plantgauge.operators.totals import add_totals, sum_exprs, totals
from plantgauge.sources import files
from plantgauge.sources.merge_table import MergeTable
from plantgauge.sources.outputs import replace_table
from plantgauge.sources.partitions import (
    rebalance_for_write,
    collect_partition_values,
    overwrite_partitions,
)
from plantgauge.sources.workspace import checkpoint

_MONTHLY_TOTALS_SCHEMA = schemas.build_schema(
    machine_id=schemas.STRING,
    month_start=schemas.DATE,
    load=schemas.DATE,
    **schemas.TOTALS_TYPES,
)
_PROCESSED_IDS_SCHEMA = schemas.build_schema(
    load=schemas.DATE, production_id=schemas.LONG
)


class MonthlyTotals:
    """Incrementally maintained totals per machine and month.

    A load is the set of records received in one calendar month, identified by that month's first day.
    Late-arriving records are added to the month of their shift, and only the affected partitions are
    rewritten. Each refresh tracks the ids it has processed, so a load may be delivered in parts,
    out of order, or again with additional records.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = MergeTable(spark, path, _MONTHLY_TOTALS_SCHEMA, "month_start")

    def applied_loads(self) -> dict[date, datetime]:
        """Return the latest arrival timestamp for each applied load, oldest load first."""
        arrivals = sorted(
            datetime.fromisoformat(part["arrival"]) for _, part in self._applied_parts()
        )
        return {arrival.date().replace(day=1): arrival for arrival in arrivals}

    def refresh(self, records: DataFrame) -> None:
        """Merge unprocessed records into the totals in one commit. ``records`` need not include earlier records."""
        load_month = month_start(col("received_at").cast("date"))
        new_records = self._uncounted(
            not_null(records, "machine_id", "shift_date").withColumn("load", load_month)
        )

        # The ids and metadata written here take effect only once the merge commits the batch id.
        batch_id = uuid4().hex
        processed_ids = replace_table(
            new_records.select(*_PROCESSED_IDS_SCHEMA.names, "received_at"),
            f"{self._notes(batch_id)}/ids",
        )
        if load_metadata := _collect_load_metadata(processed_ids):
            files.write_note(
                self.spark,
                f"{self._notes(batch_id)}/loads.json",
                {"parts": load_metadata},
            )
            self.table.merge(
                totals(new_records, "machine_id", month_start(), "load"),
                add_totals,
                batch_id,
            )

    def report(self, measures: Measures = REPORT_MEASURES) -> DataFrame:
        """Return counts, totals and OEE per machine and month."""
        load_aggs = [count("*").alias("n_loads"), F.max("load").alias("last_load")]
        monthly_totals = (
            self.table.read()
            .groupBy("machine_id", "month_start")
            .agg(*load_aggs, *sum_exprs())
        )
        metrics = measures.columns("total_units", "total_downtime_min", "oee")
        return monthly_totals.select(
            "machine_id",
            "month_start",
            "record_count",
            "n_loads",
            "last_load",
            *metrics,
        )

    def _uncounted(self, records: DataFrame) -> DataFrame:
        """Return unprocessed records: skip loads with an unchanged row count and checksum, and anti-join the rest by id."""
        applied_parts = self._applied_parts()
        unchanged_loads = []
        changed_loads = []
        batch_ids = set()
        for incoming in _collect_load_metadata(records) if applied_parts else []:
            parts = {
                batch_id: part
                for batch_id, part in applied_parts
                if part["load"] == incoming["load"]
            }
            row_count = sum(part["size"] for part in parts.values())
            checksum = reduce(xor, (part["checksum"] for part in parts.values()), 0)
            if (row_count, checksum) == (incoming["size"], incoming["checksum"]):
                unchanged_loads.append(date.fromisoformat(incoming["load"]))
            else:
                changed_loads.append(date.fromisoformat(incoming["load"]))
                batch_ids.update(parts)
        candidates = records.filter(~col("load").isin(unchanged_loads))
        if not batch_ids:
            return candidates
        processed_ids = self.spark.read.schema(_PROCESSED_IDS_SCHEMA).parquet(
            *[f"{self._notes(batch_id)}/ids" for batch_id in batch_ids]
        )
        return candidates.join(
            processed_ids.filter(col("load").isin(changed_loads)),
            _PROCESSED_IDS_SCHEMA.names,
            "left_anti",
        )

    def _applied_parts(self) -> list[tuple[str, dict]]:
        metadata_paths = {
            batch_id: f"{self._notes(batch_id)}/loads.json"
            for batch_id in self.table.applied_batches()
        }
        return [
            (batch_id, part)
            for batch_id, path in metadata_paths.items()
            for part in files.read_metadata(self.spark, path)["parts"]
        ]

    def _notes(self, batch_id: str) -> str:
        return f"{self.table.path}/counted/{batch_id}"


class DailyFact:
    """Production records partitioned by ``shift_date``, with null dates in a separate partition."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.data_path = f"{path}/data"

    def records(self) -> DataFrame:
        """Return the stored records."""
        return self.spark.read.schema(
            schemas.INPUT_TABLES["production_records"]
        ).parquet(self.data_path)

    def load(self, records: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(records, keep_others=False)

    def reload_changed_days(self, records: DataFrame, since: datetime) -> DataFrame:
        """Fully reload each daily partition that has a record received at or after ``since``.

        Partitions are rebuilt from ``records`` alone, so an interrupted reload is safe to rerun.

        Returns:
            One row per stored day: row counts before and after, whether it was reloaded, and units produced.
        """
        counts_before = checkpoint(
            self.records().groupBy("shift_date").agg(count("*").alias("rows_before"))
        )
        changed_days = collect_partition_values(
            records.filter(col("received_at") >= plant_timestamp_lit(since)),
            "shift_date",
        )
        is_changed = _null_safe_isin(col("shift_date"), changed_days)
        self._write(records.filter(is_changed), keep_others=True)
        return (
            totals(self.records(), "shift_date")
            .unionByName(counts_before, allowMissingColumns=True)
            .groupBy("shift_date")
            .agg(null_to_zero(F.sum("rows_before")).alias("rows_before"), *sum_exprs())
            .select(
                "shift_date",
                "rows_before",
                col("record_count").alias("rows_after"),
                is_changed.alias("reloaded"),
                null_to_zero("units_produced").alias("total_units"),
            )
        )

    def _write(self, records: DataFrame, keep_others: bool) -> None:
        rebalanced = rebalance_for_write(records, "shift_date")
        overwrite_partitions(
            rebalanced, self.data_path, "shift_date", keep_others=keep_others
        )


def _null_safe_isin(column: Column, values: list[date | None]) -> Column:
    """Null-safe ``isin``: null matches null, and the result is never null."""
    non_null_match = column.isNotNull() & column.isin(
        [value for value in values if value is not None]
    )
    return non_null_match | column.isNull() if None in values else non_null_match


def _collect_load_metadata(records: DataFrame) -> list[dict]:
    """Return each load's row count, id checksum and latest arrival timestamp as JSON-serialisable values."""
    load_stats = records.groupBy("load").agg(
        count("*").alias("size"),
        bit_xor(xxhash64("production_id")).alias("checksum"),
        F.max("received_at").cast("string").alias("arrival"),
    )
    return [
        row.asDict()
        for row in load_stats.withColumn("load", col("load").cast("string")).collect()
    ]
