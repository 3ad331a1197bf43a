"""Streaming jobs that match failures to incident reports and detect failure bursts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, lower, month, trim, year
from pyspark.sql.streaming import StreamingQuery

from plantgauge import schemas
from plantgauge.functions.arithmetic import null_to_zero
from plantgauge.operators.filters import failures, not_null
from plantgauge.operators.reliability import BURST_GAP_DAYS, failure_spans, merge_spans
from plantgauge.sources.merge_table import MergeTable
from plantgauge.sources.partitions import collect_partition_values
from plantgauge.sources.workspace import cached
from plantgauge.streaming.job import StreamJob

SERIOUS_SEVERITIES = ("high", "critical")
MIN_BURST_FAILURES = 2

_SHIFT_KEY = list(schemas.MACHINE_SHIFT_KEY)
_REPORT = ["incident_id", "submitted_at", *_SHIFT_KEY, "month"]
_FAILURE_COUNT_TYPES = {
    "failure_count": schemas.LONG,
    "first_production_id": schemas.LONG,
    "month": schemas.INT,
}
_SHIFT_FAILURES = schemas.build_schema(
    **schemas.MACHINE_SHIFT_TYPES, **_FAILURE_COUNT_TYPES
)
_MATCHES = schemas.build_schema(
    incident_id=schemas.STRING,
    submitted_at=schemas.TIMESTAMP_NTZ,
    **schemas.MACHINE_SHIFT_TYPES,
    **_FAILURE_COUNT_TYPES,
)
_SPANS = schemas.build_schema(
    machine_id=schemas.STRING,
    first_date=schemas.DATE,
    last_date=schemas.DATE,
    failure_count=schemas.LONG,
    total_downtime_min=schemas.DOUBLE,
    month=schemas.INT,
)


class IncidentFailureMatch(StreamJob):
    """Maintains the ``matches`` table of serious incident reports joined to the failures in their shift.

    Either side can arrive arbitrarily late, and reports without failures must still appear. A
    stream-stream outer join would require a watermark, so failures are instead counted per shift in
    ``shift_failures``, and reports are rejoined for every month that a micro-batch affects.
    """

    def start(self, submissions: DataFrame, records: DataFrame) -> list[StreamingQuery]:
        """Start processing the incident submission and production record streams."""
        serious_df = submissions.filter(
            lower(trim("severity")).isin(*SERIOUS_SEVERITIES)
        )
        failures_df = not_null(failures(records), *_SHIFT_KEY).select(
            "production_id", *_SHIFT_KEY
        )
        events_df = serious_df.select(
            "incident_id", "submitted_at", *_SHIFT_KEY
        ).unionByName(failures_df, allowMissingColumns=True)
        return self._each_batch(
            events_df.withColumn("month", _month_key("shift_date")), self._store
        )

    def result(self) -> DataFrame:
        """Return one row per serious submission, with its failure count and lowest failed production ID."""
        return self._matches.read().drop("month")

    @property
    def _matches(self) -> MergeTable:
        return MergeTable(self.spark, f"{self.folder}/matches", _MATCHES, "month")

    @property
    def _tallies(self) -> MergeTable:
        return MergeTable(
            self.spark, f"{self.folder}/shift_failures", _SHIFT_FAILURES, "month"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        def join_failure_counts(stored: DataFrame, reports: DataFrame) -> DataFrame:
            all_reports = (
                stored.select(*_REPORT).unionByName(reports.select(*_REPORT)).distinct()
            )
            joined_df = all_reports.join(
                self._tallies.read(months), [*_SHIFT_KEY, "month"], "left"
            )
            return joined_df.withColumn("failure_count", null_to_zero("failure_count"))

        with cached(batch_df):
            months = collect_partition_values(batch_df, "month")
            self._tallies.merge(
                not_null(batch_df, "production_id"),
                _aggregate_shift_failures,
                batch_id,
                months,
            )
            self._matches.merge(
                not_null(batch_df, "incident_id"), join_failure_counts, batch_id, months
            )


class FailureBursts(StreamJob):
    """Sessionizes each machine's failures into spans, stored in the ``bursts`` table.

    Single failures are stored too, since a late failure may extend a span or merge two. The table is
    partitioned by span end month: a new failure cannot affect a span that ended more than
    ``BURST_GAP_DAYS`` before it, so earlier partitions are not rewritten.
    """

    def start(self, records: DataFrame) -> list[StreamingQuery]:
        """Start processing a stream of production records."""
        return self._each_batch(failures(records), self._store)

    def result(self) -> DataFrame:
        """Return the spans with at least ``MIN_BURST_FAILURES`` failures."""
        return (
            self._table.read()
            .filter(col("failure_count") >= MIN_BURST_FAILURES)
            .drop("month")
        )

    @property
    def _table(self) -> MergeTable:
        return MergeTable(self.spark, f"{self.folder}/bursts", _SPANS, "month")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            failure_spans(batch_df).withColumn("month", _month_key("last_date"))
        ) as spans:
            min_month = spans.agg(
                _month_key(date_sub(F.min("first_date"), BURST_GAP_DAYS))
            ).first()[0]
            candidate_spans = self._table.read().filter(col("month") >= min_month)
            months = (
                collect_partition_values(candidate_spans.unionByName(spans), "month")
                if min_month
                else []
            )
            self._table.merge(spans, _merge_failure_spans, batch_id, months)


def _month_key(date_col: Column | str) -> Column:
    """Return the month as a yyyyMM integer such as 202303, or 0 for a null date."""
    return null_to_zero(year(date_col) * 100 + month(date_col))


def _aggregate_shift_failures(stored: DataFrame, failed: DataFrame) -> DataFrame:
    increments_df = failed.withColumns(
        {"failure_count": lit(1), "first_production_id": col("production_id")}
    )
    return (
        stored.unionByName(increments_df.select(*stored.columns))
        .groupBy(*_SHIFT_KEY, "month")
        .agg(
            F.sum("failure_count").alias("failure_count"),
            F.min("first_production_id").alias("first_production_id"),
        )
    )


def _merge_failure_spans(stored: DataFrame, spans: DataFrame) -> DataFrame:
    return merge_spans(stored.unionByName(spans)).withColumn(
        "month", _month_key("last_date")
    )
