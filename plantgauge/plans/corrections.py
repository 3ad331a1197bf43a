"""A fact table that supports late-arriving updates, inserts and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from plantgauge import schemas
from plantgauge.operators.ordering import latest_per_key
from plantgauge.sources.layered_table import LayeredTable

_VERSION_COLUMNS = ("issued_at", "correction_id")
_STORAGE_SCHEMA = schemas.build_schema(
    production_id=schemas.LONG,
    **schemas.RECORD_TYPES,
    booked=schemas.BOOLEAN,
    deleted=schemas.BOOLEAN,
    issued_at=schemas.TIMESTAMP_NTZ,
    correction_id=schemas.LONG,
)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return each record's latest upsert or delete by ``issued_at``, then ``correction_id``, with a ``deleted`` flag."""
    valid_corrections = corrections.filter(col("change_kind").isin("upsert", "delete"))
    is_deleted = (col("change_kind") == "delete").alias("deleted")
    changes = valid_corrections.select(
        "production_id", *schemas.RECORD_FIELDS, *_VERSION_COLUMNS, is_deleted
    )
    return latest_per_key(changes, "production_id", _VERSION_COLUMNS)


class CorrectedFact:
    """Production records with corrections applied, regardless of arrival order.

    Each row stores the version of its latest change, and deleted records remain as tombstones, so
    a stale or redelivered change never overwrites a newer one. Corrections are appended without
    rewriting existing records; call ``table.compact()`` periodically to keep reads fast.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = LayeredTable(
            spark,
            path,
            _STORAGE_SCHEMA,
            "production_id",
            _VERSION_COLUMNS,
            {"booked": bool_or},
        )

    def store(self, records: DataFrame) -> None:
        """Add source records, leaving existing records and their corrections unchanged."""
        metadata_columns = {"booked": lit(True), "deleted": lit(False)} | dict.fromkeys(
            _VERSION_COLUMNS, lit(None)
        )
        self.table.add(records.withColumns(metadata_columns))

    def merge(self, corrections: DataFrame) -> None:
        """Apply the latest correction per record from a batch; see ``get_latest_corrections``."""
        self.table.add(
            get_latest_corrections(corrections).withColumn("booked", lit(False))
        )

    def records(self) -> DataFrame:
        """Return the non-deleted records, each with its ``origin``: ``original``, ``updated`` or ``inserted``."""
        return self.records_and_counts()[0]

    def change_counts(self) -> DataFrame:
        """Return a single row counting the records updated, inserted and deleted by corrections so far."""
        return self.records_and_counts()[1]

    def records_and_counts(self) -> tuple[DataFrame, DataFrame]:
        """Return ``records`` and ``change_counts`` from a single read of the table."""
        df = self.table.read()
        is_booked = col("booked")
        is_deleted = col("deleted")
        is_unchanged = col("correction_id").isNull()
        origin = (
            when(is_unchanged, "original")
            .when(is_booked, "updated")
            .otherwise("inserted")
        )
        counts = df.filter(~is_unchanged).agg(
            count_if(is_booked & ~is_deleted).alias("updated"),
            count_if(~is_booked & ~is_deleted).alias("inserted"),
            count_if(is_booked & is_deleted).alias("deleted"),
        )
        return (
            df.filter(~is_deleted).select(
                "production_id", *schemas.RECORD_FIELDS, origin.alias("origin")
            ),
            counts,
        )
