"""A partitioned Parquet table with exactly-once batch upserts."""

from __future__ import annotations

import time
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error, when
from pyspark.sql.types import StructType

from plantgauge.sources import files
from plantgauge.sources.partitions import (
    PartitionValue,
    rebalance_for_write,
    collect_partition_values,
    read_partitions,
    overwrite_partitions,
    list_stored_partitions,
)
from plantgauge.sources.workspace import cached

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

RETENTION = timedelta(hours=6)


@dataclass(frozen=True)
class _Commit:
    """Commit metadata: the live slot of each partition, slot retirement times and applied batches."""

    number: int = 0
    live: dict[str, int] = field(default_factory=dict)
    batches: list[str] = field(default_factory=list)
    last_serial: int = -1
    retired: dict[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class MergeTable:
    """A plain Parquet table whose upserts rewrite only the affected partitions.

    Parquet has no transactions, and overwriting a partition in place destroys the rows needed for
    a retry. Each partition therefore has numbered subdirectories (slots). A batch is written to free
    slots, then a commit file marks them live and records the batch. This keeps each batch atomic
    even if a run fails. Only one writer may run at a time, and readers must use ``read``
    because inactive slots are stored under the same directory.

    Attributes:
        partition: The partition column. Must be a non-null date or integer column of ``schema``
            with bounded cardinality, such as a month.
        retention: How long a replaced slot is protected from reuse, which limits how long a read may take.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str
    retention: timedelta = RETENTION

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to the given partitions."""
        live_slots = self._last_commit().live
        selected_partitions = (
            live_slots.keys()
            if partitions is None
            else live_slots.keys() & map(str, partitions)
        )
        slot_dirs = [
            self._folder(value, live_slots[value])
            for value in sorted(selected_partitions)
        ]
        return read_partitions(self.spark, self._data_path, slot_dirs, self.schema)

    def partitions(self) -> list[str]:
        """Return the values of non-empty partitions as strings, without triggering a Spark job."""
        return list(self._last_commit().live)

    def applied_batches(self) -> list[str]:
        """Return the labels of the applied batches in commit order."""
        return self._last_commit().batches

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        batch_id: str | int | None = None,
        partitions: Collection[PartitionValue] | None = None,
        gather: bool = True,
    ) -> None:
        """Apply a batch of changes.

        Args:
            merge_fn: Takes the existing rows of the affected partitions and the changes, and returns
                the complete new contents of those partitions.
            batch_id: A label that ensures the batch is applied at most once, or a streaming sequence
                number, for which only the high-water mark is stored. May be omitted if the
                merge is idempotent.
            partitions: The affected partitions. Defaults to those present in ``changes_df``.
            gather: Whether to rebalance rows when writing many partitions, to avoid small files.
        """
        last_commit = self._last_commit()
        if batch_id in last_commit.batches or (
            isinstance(batch_id, int) and batch_id <= last_commit.last_serial
        ):
            return

        def apply_changes(
            affected_partitions: Collection[PartitionValue] | None,
        ) -> DataFrame:
            merged_df = merge_fn(self.read(affected_partitions), changes_df)
            return (
                rebalance_for_write(merged_df, self.partition, affected_partitions)
                if gather
                else merged_df
            )

        cutoff = time.time() - self.retention.total_seconds()
        retired_slots = {
            slot: retired_at
            for slot, retired_at in last_commit.retired.items()
            if retired_at > cutoff
        }
        if not last_commit.live and not retired_slots:
            live_slots = self._fill(apply_changes(partitions))
        elif partitions is None:
            with cached(changes_df):
                partitions = collect_partition_values(changes_df, self.partition)
                live_slots = self._rewrite(
                    last_commit.live,
                    retired_slots,
                    apply_changes(partitions),
                    partitions,
                )
        else:
            live_slots = self._rewrite(
                last_commit.live, retired_slots, apply_changes(partitions), partitions
            )

        retired_slots |= {
            f"{value}/{slot}": time.time()
            for value, slot in last_commit.live.items() - live_slots.items()
        }
        batches = (
            [*last_commit.batches, batch_id]
            if isinstance(batch_id, str)
            else last_commit.batches
        )
        commit = _Commit(
            last_commit.number + 1,
            live_slots,
            batches,
            batch_id if isinstance(batch_id, int) else last_commit.last_serial,
            retired_slots,
        )
        files.write_note(self.spark, self._note_path(commit.number), asdict(commit))

    def _fill(self, df: DataFrame) -> dict[str, int]:
        """Run the initial load of an empty table, which needs no scan to find the affected partitions."""
        self._write(df, lit(0), keep_others=False)
        return dict.fromkeys(
            list_stored_partitions(self.spark, self._data_path, self.partition), 0
        )

    def _rewrite(
        self,
        live_slots: dict[str, int],
        retired_slots: Collection[str],
        merged_df: DataFrame,
        partitions: Collection[PartitionValue],
    ) -> dict[str, int]:
        used_slots = {
            *retired_slots,
            *(f"{value}/{slot}" for value, slot in live_slots.items()),
        }
        free_slots = {
            value: next(slot for slot in count() if f"{value}/{slot}" not in used_slots)
            for value in partitions
        }

        def sample_file_names() -> dict[PartitionValue, str | None]:
            return {
                value: files.find_any_name(self.spark, self._folder(value, slot))
                for value, slot in free_slots.items()
            }

        def is_assigned_to(slot: int) -> Column:
            return col(self.partition).isin(
                [value for value in free_slots if free_slots[value] == slot]
            )

        partition_error = raise_error(
            "a merge returned rows outside of the partitions that it touches"
        )
        target_slot = coalesce(
            *[when(is_assigned_to(slot), slot) for slot in set(free_slots.values())],
            partition_error.cast("int"),
        )
        files_before = sample_file_names()
        self._write(merged_df, target_slot, keep_others=True)
        files_after = sample_file_names()

        # Each write generates new file names, so an unchanged name means the partition is now empty.
        written_slots = {
            str(value): slot
            for value, slot in free_slots.items()
            if files_after[value] != files_before[value]
        }
        affected_partitions = set(map(str, partitions))
        return {
            value: slot
            for value, slot in live_slots.items()
            if value not in affected_partitions
        } | written_slots

    def _write(self, df: DataFrame, slot: Column, keep_others: bool) -> None:
        conformed_df = df.select(
            *[col(column.name).cast(column.dataType) for column in self.schema]
        )
        overwrite_partitions(
            conformed_df.withColumn("slot", slot),
            self._data_path,
            self.partition,
            "slot",
            keep_others=keep_others,
        )

    def _last_commit(self) -> _Commit:
        """Return the latest commit. Commits alternate between two files, so the previous one survives a failed write."""
        payloads = [
            files.read_metadata(self.spark, self._note_path(number))
            for number in (0, 1)
        ]
        return max(
            (_Commit(**payload) for payload in payloads if payload),
            key=lambda commit: commit.number,
            default=_Commit(),
        )

    def _note_path(self, commit_number: int) -> str:
        return f"{self.path}/commit-{commit_number % 2}.json"

    def _folder(self, value: PartitionValue | str, slot: int) -> str:
        return f"{self._data_path}/{self.partition}={value}/slot={slot}"

    @property
    def _data_path(self) -> str:
        return f"{self.path}/data"
