"""Shift incident log analysis and reconciliation with production records.

The log may contain multiple submissions per incident. Functions that take submissions deduplicate
them, keeping the latest for each incident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    last,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from plantgauge.functions.arithmetic import null_to_zero, round_half_away
from plantgauge.functions.measures import REPORT_MEASURES, Measures
from plantgauge.operators.filters import failures, not_null
from plantgauge.operators.joins import lookup
from plantgauge.operators.ordering import format_key_label, latest_per_key, number_rows
from plantgauge.operators.totals import (
    as_totals,
    aggregate_by_machine_day,
    sum_exprs_for,
    totals,
)
from plantgauge.schemas import MACHINE_SHIFT_KEY
from plantgauge.sources.workspace import materialize

_MACHINE_DAY_KEY = ["machine_id", "shift_date"]


def current_incidents(submissions: DataFrame, *columns: str) -> DataFrame:
    """Return ``incident_id`` and the given columns from each incident's latest submission.

    Column pruning keeps the long free-text notes out of the scan and the shuffle.
    """
    projected = submissions.select("incident_id", "submitted_at", *columns)
    return latest_per_key(projected, "incident_id", ["submitted_at"]).drop(
        "submitted_at"
    )


def number_incidents(submissions: DataFrame) -> DataFrame:
    """Assign each incident a consecutive ``incident_no`` and a label, ordered by shift date and then ID."""
    order_by = [asc_nulls_last("shift_date"), "incident_id"]
    numbered = number_rows(
        current_incidents(submissions, "shift_date"), order_by, "incident_no"
    )
    return numbered.withColumn(
        "incident_label", format_key_label("incident_no", "INC-")
    )


def severity_counts(incidents: DataFrame) -> DataFrame:
    """Count rows per severity, most frequent first, with overall counts of rows and distinct incident types."""
    counts = materialize(incidents.groupBy("severity", "incident_type").count())
    overall_aggs = {
        "n_incidents": F.sum("count"),
        "n_types": count_distinct("incident_type"),
    }
    by_severity = (
        not_null(counts, "severity")
        .groupBy("severity")
        .agg(F.sum("count").alias("incident_count"))
    )
    return number_rows(
        by_severity, [desc("incident_count"), "severity"], "rank_no"
    ).select(
        "severity",
        "incident_count",
        *[counts.agg(expr).scalar().alias(name) for name, expr in overall_aggs.items()],
        col("rank_no").cast("int"),
    )


def summarise_incidents(submissions: DataFrame) -> DataFrame:
    """Compute ``severity_counts`` after deduplicating submissions to one row per incident."""
    return severity_counts(current_incidents(submissions, "severity", "incident_type"))


def type_pareto(submissions: DataFrame, machines: DataFrame) -> DataFrame:
    """Rank incident types by minutes lost within each section. Negative durations count as zero."""
    per_machine = (
        current_incidents(submissions, "machine_id", "incident_type", "duration_min")
        .groupBy("machine_id", "incident_type")
        .agg(
            count("*").alias("incidents"),
            F.sum(greatest("duration_min", lit(0))).alias("minutes"),
        )
    )
    window = Window.partitionBy("plant_section")
    rank_window = window.orderBy(desc("lost_min"), asc_nulls_last("incident_type"))
    return (
        per_machine.join(machines, "machine_id", "left")
        .groupBy("plant_section", "incident_type")
        .agg(
            F.sum("incidents").alias("incident_count"),
            F.sum("minutes").alias("lost_min"),
        )
        .withColumns(
            {
                "rank_no": row_number().over(rank_window),
                "cumulative_share": try_divide(
                    F.sum("lost_min").over(rank_window), F.sum("lost_min").over(window)
                ),
            }
        )
    )


def reconcile_downtime(rows: DataFrame, submissions: DataFrame) -> DataFrame:
    """Reconcile booked and reported downtime for each machine shift with a failure or an incident."""
    reported = materialize(
        not_null(
            current_incidents(submissions, *MACHINE_SHIFT_KEY, "duration_min"),
            *MACHINE_SHIFT_KEY,
        )
        .groupBy(*MACHINE_SHIFT_KEY)
        .agg(
            count("*").alias("incident_count"),
            F.sum("duration_min").alias("reported_min"),
        )
    )
    status = (
        when(col("record_count") == 0, "no_production")
        .when(col("incident_count") == 0, "unreported")
        .when(col("failure_count") == 0, "no_failure")
        .otherwise("matched")
    )
    # Few shifts have a failure or an incident, so semi-join on their keys before aggregating.
    booked = as_totals(not_null(rows, *MACHINE_SHIFT_KEY))
    failure_keys = booked.filter(col("failure_count") > 0).select(*MACHINE_SHIFT_KEY)
    affected_keys = materialize(
        failure_keys.union(reported.select(*MACHINE_SHIFT_KEY)).distinct()
    )
    return (
        totals(
            lookup(booked, affected_keys, MACHINE_SHIFT_KEY, "left_semi"),
            *MACHINE_SHIFT_KEY,
        )
        .join(reported, list(MACHINE_SHIFT_KEY), "full")
        .select(
            *MACHINE_SHIFT_KEY,
            *[
                null_to_zero(name).alias(name)
                for name in ("record_count", "failure_count", "incident_count")
            ],
            round_half_away(null_to_zero("downtime_min"), 1).alias("booked_min"),
            null_to_zero("reported_min").alias("reported_min"),
            round_half_away(
                null_to_zero("downtime_min") - null_to_zero("reported_min"), 1
            ).alias("unexplained_min"),
        )
        .withColumn("status", status)
    )


def failures_after_incidents(records: DataFrame, submissions: DataFrame) -> DataFrame:
    """Join each failure to its machine's latest incident from an earlier day, with no lookback limit.

    The as-of lookup runs over each machine's distinct failure and incident dates, so the date range
    bounds the window partition size. The failure records are then equi-joined to the result.
    """
    failed = not_null(failures(records), *_MACHINE_DAY_KEY).select(
        "production_id", *_MACHINE_DAY_KEY, "failure_type"
    )
    incident_struct = struct("incident_id", "incident_type", "shift_date").alias(
        "incident"
    )
    incidents = not_null(
        current_incidents(submissions, *_MACHINE_DAY_KEY, "incident_type"),
        *_MACHINE_DAY_KEY,
    )
    incident_days = incidents.groupBy(*_MACHINE_DAY_KEY).agg(
        F.max(incident_struct).alias("incident")
    )

    # Failures sort before incidents on the same date, which excludes same-day matches.
    is_incident = col("incident").isNotNull()
    as_of_window = Window.partitionBy("machine_id").orderBy("shift_date", is_incident)
    prior_incidents = (
        incident_days.unionByName(
            failed.select(*_MACHINE_DAY_KEY).distinct(), allowMissingColumns=True
        )
        .withColumn("last", last("incident", ignorenulls=True).over(as_of_window))
        .filter(~is_incident & col("last").isNotNull())
        .select(
            *_MACHINE_DAY_KEY,
            "last.incident_id",
            "last.incident_type",
            datediff("shift_date", "last.shift_date").alias("days_since"),
        )
    )
    joined = lookup(failed, materialize(prior_incidents), _MACHINE_DAY_KEY, "left")
    return joined.select(*failed.columns, "incident_id", "incident_type", "days_since")


def oee_around_incidents(
    rows: DataFrame,
    submissions: DataFrame,
    window_days: int = 7,
    measures: Measures = REPORT_MEASURES,
) -> DataFrame:
    """Compute machine OEE for the ``window_days`` before and after each incident, excluding the incident date.

    Metrics are computed once per machine and incident date. Each date is exploded into the dates in
    its window, which turns the range join into an equi-join with the daily totals.
    """
    incidents = not_null(
        current_incidents(submissions, *_MACHINE_DAY_KEY, "severity"), *_MACHINE_DAY_KEY
    )
    daily_totals = aggregate_by_machine_day(measures.rated(rows)).withColumnRenamed(
        "shift_date", "day"
    )
    offset = col("offset")
    windowed_oee = (
        incidents.select(*_MACHINE_DAY_KEY)
        .distinct()
        .withColumn(
            "offset",
            explode(
                lit([delta for delta in range(-window_days, window_days + 1) if delta])
            ),
        )
        .withColumn("day", date_add("shift_date", offset))
        .join(daily_totals, ["machine_id", "day"], "left")
        .groupBy(*_MACHINE_DAY_KEY)
        .agg(
            *sum_exprs_for(daily_totals, "before_", offset < 0),
            *sum_exprs_for(daily_totals, "after_", offset > 0),
        )
        .select(
            *_MACHINE_DAY_KEY,
            col("before_record_count").alias("records_before"),
            col("after_record_count").alias("records_after"),
            measures.of("before_").oee().alias("oee_before"),
            measures.of("after_").oee().alias("oee_after"),
        )
    )
    joined = lookup(incidents, materialize(windowed_oee), _MACHINE_DAY_KEY)
    return joined.select(
        *incidents.columns, "records_before", "records_after", "oee_before", "oee_after"
    )
