"""Maintain the current state of incidents by upserting form submissions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from plantgauge import schemas
from plantgauge.operators.ordering import latest_per_key
from plantgauge.sources.layered_table import LayeredTable

_STORAGE_SCHEMA = schemas.build_schema(
    **schemas.INCIDENT_TYPES,
    first_submitted_at=schemas.TIMESTAMP_NTZ,
    last_submitted_at=schemas.TIMESTAMP_NTZ,
)


class IncidentLog:
    """A table holding each incident's latest submission, with its first and last submission timestamps.

    Submissions may arrive out of order or more than once. Batches are appended without rewriting
    existing rows; call ``table.compact()`` periodically to keep reads fast.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        aggregations = {"first_submitted_at": F.min}
        self.table = LayeredTable(
            spark,
            path,
            _STORAGE_SCHEMA,
            "incident_id",
            ["last_submitted_at"],
            aggregations,
        )

    def apply(self, submissions: DataFrame) -> None:
        """Upsert a batch: insert new incidents and update existing ones that have a newer submission."""
        first_submitted_at = F.min("submitted_at").alias("first_submitted_at")
        latest = latest_per_key(
            submissions, "incident_id", ["submitted_at"], first_submitted_at
        )
        self.table.add(latest.withColumnRenamed("submitted_at", "last_submitted_at"))

    def backfill(self, submissions: DataFrame, num_batches: int = 3) -> None:
        """Apply the full submission history, oldest first, in batches that span an equal number of days."""
        epoch_day = unix_date(col("submitted_at").cast("date"))
        first_day, last_day = submissions.agg(
            F.min(epoch_day), F.max(epoch_day)
        ).first()
        if first_day is None:
            return
        days_per_batch = math.ceil((last_day - first_day + 1) / num_batches)
        for start_day in range(first_day, last_day + 1, days_per_batch):
            self.apply(
                submissions.filter(
                    epoch_day.between(start_day, start_day + days_per_batch - 1)
                )
            )

    def incidents(self) -> DataFrame:
        """Return the current state of each incident."""
        return self.table.read()
