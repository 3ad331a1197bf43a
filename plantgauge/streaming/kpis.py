"""KPIs updated incrementally as records arrive.

Each micro-batch is aggregated and added to the stored totals. Merges are idempotent per batch ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add
from pyspark.sql.streaming import StreamingQuery

from plantgauge import schemas
from plantgauge.functions.arithmetic import exceeds
from plantgauge.functions.dates import month_start, week_start
from plantgauge.functions.measures import REPORT_MEASURES, Measures
from plantgauge.operators import joins
from plantgauge.operators.filters import not_null
from plantgauge.operators.totals import add_totals, totals
from plantgauge.sources.merge_table import MergeTable
from plantgauge.standards import DOWNTIME_ALERT_THRESHOLD
from plantgauge.streaming.job import StreamJob

# A week accepts records for this many days from its Monday, i.e. one week of allowed lateness.
WEEK_OPEN_DAYS = 14

_SECTION_DAYS = schemas.build_schema(
    plant_section=schemas.STRING,
    shift_date=schemas.DATE,
    **schemas.TOTALS_TYPES,
    month_start=schemas.DATE,
)
_MACHINE_WEEKS = schemas.build_schema(
    machine_id=schemas.STRING,
    week_start=schemas.DATE,
    **schemas.TOTALS_TYPES,
    alert=schemas.BOOLEAN,
    month_start=schemas.DATE,
)


class DailySectionOee(StreamJob):
    """Maintains daily totals per section in ``section_days``. Late records update past days."""

    def start(self, records: DataFrame, machines: DataFrame) -> list[StreamingQuery]:
        """Start processing records. Those with no match in the static ``machines`` table get a null section."""
        can_broadcast = joins.fits_broadcast(machines)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            enriched_df = joins.lookup(
                batch_df, machines, ["machine_id"], "left", can_broadcast
            )
            self._table.merge(
                totals(enriched_df, "plant_section", "shift_date", month_start()),
                add_totals,
                batch_id,
            )

        return self._each_batch(
            _figures(not_null(records, "shift_date")), process_batch
        )

    def result(self, measures: Measures = REPORT_MEASURES) -> DataFrame:
        """Return the record count, OEE and OEE components per section and day."""
        daily_df = self._table.read()
        return daily_df.select(
            "plant_section",
            "shift_date",
            "record_count",
            *measures.columns(*schemas.OEE_RATIOS),
        )

    @property
    def _table(self) -> MergeTable:
        return MergeTable(
            self.spark, f"{self.folder}/section_days", _SECTION_DAYS, "month_start"
        )


class DowntimeAlerts(StreamJob):
    """Maintains weekly totals per machine in ``machine_weeks``, setting ``alert`` on excessive downtime.

    Lateness is determined by each record's ``received_at`` rather than a watermark, which would
    depend on earlier records. An alert can also be cleared while its week still accepts records.
    """

    def start(self, records: DataFrame) -> list[StreamingQuery]:
        """Start processing a stream of production records."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            weekly_df = totals(
                batch_df, "machine_id", week_start(), month_start(week_start())
            )
            self._table.merge(weekly_df, _add_and_flag, batch_id)

        is_on_time = col("received_at").cast("date") < date_add(
            week_start(), WEEK_OPEN_DAYS
        )
        return self._each_batch(
            _figures(not_null(records, "machine_id", "shift_date").filter(is_on_time)),
            process_batch,
        )

    def result(self) -> DataFrame:
        """Return the machine weeks with an active alert."""
        alerts = self._table.read().filter("alert")
        return alerts.select(
            "machine_id",
            "week_start",
            "record_count",
            *REPORT_MEASURES.columns("total_downtime_min", "downtime_ratio"),
        )

    @property
    def _table(self) -> MergeTable:
        return MergeTable(
            self.spark, f"{self.folder}/machine_weeks", _MACHINE_WEEKS, "month_start"
        )


def _figures(records: DataFrame) -> DataFrame:
    """Drop unused columns up front, since column pruning does not propagate from ``foreachBatch`` to the source."""
    return records.drop(
        "production_id", "shift", *schemas.SENSOR_COLUMNS, "received_at"
    )


def _add_and_flag(stored: DataFrame, weeks: DataFrame) -> DataFrame:
    return add_totals(stored.drop("alert"), weeks).withColumn(
        "alert", exceeds(REPORT_MEASURES.downtime_ratio(), DOWNTIME_ALERT_THRESHOLD)
    )
