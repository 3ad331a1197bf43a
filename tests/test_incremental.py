"""Tests that incremental loads produce the same tables regardless of ordering, batching or replays."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, raise_error, when

from plantgauge.plans.corrections import CorrectedFact
from plantgauge.plans.incident_log import IncidentLog
from plantgauge.plans.refresh import DailyFact, MonthlyTotals
from plantgauge.queries import incremental, sql_definition
from plantgauge.sources import files
from plantgauge.sources.tables import read_records, read_submissions, read_table
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    day,
    list_parquet_files,
    physical_plan,
    records,
    settings,
    stop,
    table,
    collect_tuples,
)


def make_out_of_order_batches(df, *columns):
    """Split rows by hash into three out-of-order batches, replaying the first batch at the end."""
    return [
        df.filter(pmod(F.hash(*columns), lit(3)) == bucket) for bucket in (2, 0, 1, 2)
    ]


def test_corrections_handle_out_of_order_and_replayed_batches(
    spark, rough_data, tmp_path
):
    fact = CorrectedFact(spark, str(tmp_path))
    fact.store(read_records(spark, rough_data))
    for batch_df in make_out_of_order_batches(
        read_table(spark, rough_data, "production_corrections"), "correction_id"
    ):
        fact.table.compact()
        fact.merge(batch_df)
    assert_matches_sql(
        fact.records(),
        sql_definition(incremental.merge_production_corrections),
        rough_data,
    )


def test_stale_upsert_does_not_restore_deleted_record(spark, tmp_path):
    deleted_at = datetime(2023, 6, 1)
    deletes = [
        {"production_id": record_id, "change_kind": "delete", "issued_at": deleted_at}
        for record_id in (1, 2, 8)
    ]
    upserts = [
        {"production_id": 1},
        {"production_id": 2, "issued_at": deleted_at, "correction_id": 99},
        {"production_id": 8},
        {"production_id": 9},
    ]
    fact = CorrectedFact(spark, str(tmp_path))
    fact.store(records(spark, {}, {}, {}))
    fact.merge(table(spark, "production_corrections", *deletes))
    fact.merge(table(spark, "production_corrections", *upserts))
    fact.store(records(spark, {}, {}, {}))

    assert dict(collect_tuples(fact.records(), "production_id", "origin")) == {
        2: "updated",
        3: "original",
        9: "inserted",
    }
    assert fact.change_counts().first().asDict() == {
        "updated": 1,
        "inserted": 1,
        "deleted": 1,
    }


def test_sparse_corrections_do_not_rewrite_base_files(spark, tmp_path):
    record_ids = [(i - 200) * 10**15 for i in range(400)]
    CorrectedFact(spark, str(tmp_path)).store(
        records(
            spark, *[{"production_id": record_id} for record_id in record_ids]
        ).repartition(7)
    )
    base_files = list_parquet_files(tmp_path / "data" / "layer=0")
    assert len(base_files) == 7

    reopened_fact = CorrectedFact(spark, str(tmp_path))
    deletes = [
        {"production_id": record_id, "change_kind": "delete"}
        for record_id in record_ids[::20]
    ]
    reopened_fact.merge(table(spark, "production_corrections", *deletes))
    assert list_parquet_files(tmp_path / "data" / "layer=0") == base_files
    assert spark.read.parquet(str(tmp_path / "data" / "layer=1")).count() == 20
    corrected_df = reopened_fact.records()
    assert len(
        corrected_df.collect()
    ) == 380 and "hashpartitioning" not in physical_plan(corrected_df)

    reopened_fact.table.compact()
    assert reopened_fact.records().count() == 380 and "Join" not in physical_plan(
        reopened_fact.records()
    )


def test_correction_arriving_before_its_record_is_applied(spark, tmp_path):
    fact = CorrectedFact(spark, str(tmp_path))
    fact.merge(
        table(spark, "production_corrections", {"production_id": 1, "defects": 7})
    )
    fact.store(records(spark, {}, {}))
    assert dict(collect_tuples(fact.records(), "origin", "defects")) == {
        "updated": 7,
        "original": 0,
    }


def test_incident_log_handles_out_of_order_and_replayed_batches(
    spark, rough_data, tmp_path
):
    incident_log = IncidentLog(spark, str(tmp_path))
    for batch_df in make_out_of_order_batches(
        read_submissions(spark, rough_data), "submitted_at"
    ):
        incident_log.apply(batch_df)
    assert_matches_sql(
        incident_log.incidents(),
        sql_definition(incremental.upsert_incident_log),
        rough_data,
    )


def test_monthly_totals_merge_late_records_exactly_once(spark, tmp_path, monkeypatch):
    march_load = [{}, {"shift_date": day(2)}]
    april_load = [{"production_id": 3, "received_at": datetime(2023, 4, 1)}]
    monthly_totals = MonthlyTotals(spark, str(tmp_path))
    monthly_totals.refresh(records(spark, *march_load))
    february_files = list_parquet_files(tmp_path / "data" / "month_start=2023-02-01")

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "write_note", stop)
        monthly_totals.refresh(records(spark, *april_load))
    monthly_totals.refresh(records(spark, *april_load))
    monthly_totals.refresh(records(spark, *march_load, *april_load))

    assert list(monthly_totals.applied_loads()) == [day(3), day(4)]
    expected = [
        ("M001", day(2), 1, 1, day(3), 180, 80.0, 0.75),
        ("M001", day(3), 2, 2, day(4), 360, 160.0, 0.75),
    ]
    assert_same_rows(collect_tuples(monthly_totals.report()), expected)
    assert (
        list_parquet_files(tmp_path / "data" / "month_start=2023-02-01")
        == february_files
    )


def test_monthly_totals_support_partial_month_loads(spark, tmp_path):
    arrivals = [
        {"received_at": datetime(2023, month, day_of_month)}
        for month, day_of_month in ((3, 31), (4, 1), (4, 20))
    ]
    monthly_totals = MonthlyTotals(spark, str(tmp_path))
    with settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        monthly_totals.refresh(records(spark, *arrivals[:2]))
        monthly_totals.refresh(records(spark, *arrivals))
    assert collect_tuples(
        monthly_totals.report(), "record_count", "n_loads", "last_load"
    ) == [(3, 2, day(4))]
    assert monthly_totals.applied_loads() == {
        day(3): datetime(2023, 3, 31),
        day(4): datetime(2023, 4, 20),
    }


def test_reloads_only_changed_partitions_regardless_of_time_zone(spark, tmp_path):
    watermark = datetime(2023, 12, 1)
    initial_rows = [
        {"received_at": datetime(2023, 11, 30, 23, 59)},
        {"shift_date": day(3, 2)},
        {"shift_date": None},
    ]
    new_rows = [
        {"shift_date": date, "received_at": watermark}
        for date in (day(3, 2), day(12, 1), None)
    ]
    fact = DailyFact(spark, str(tmp_path))
    fact.load(records(spark, *initial_rows))
    unchanged_files = list_parquet_files(tmp_path / "data" / "shift_date=2023-03-01")

    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        report = collect_tuples(
            fact.reload_changed_days(
                records(spark, *initial_rows, *new_rows), watermark
            ).drop("total_units")
        )
    assert_same_rows(
        report,
        [
            (day(3, 1), 1, 1, False),
            (day(3, 2), 1, 2, True),
            (day(12, 1), 0, 1, True),
            (None, 1, 2, True),
        ],
    )
    assert (
        list_parquet_files(tmp_path / "data" / "shift_date=2023-03-01")
        == unchanged_files
    )

    source_df = records(spark, *initial_rows, *new_rows)
    fact.reload_changed_days(source_df, watermark)
    assert_same_rows(
        collect_tuples(fact.records(), *source_df.columns), collect_tuples(source_df)
    )


def test_refresh_counts_new_records_with_equal_or_older_timestamps(spark, tmp_path):
    timestamps = [
        datetime(2023, 3, 9),
        datetime(2023, 3, 9),
        datetime(2023, 3, 2),
        datetime(2023, 2, 1),
    ]
    arrivals = [{"received_at": timestamp} for timestamp in timestamps]
    monthly_totals = MonthlyTotals(spark, str(tmp_path))
    monthly_totals.refresh(records(spark, arrivals[0]))
    monthly_totals.refresh(records(spark, *arrivals))
    assert collect_tuples(
        monthly_totals.report(), "record_count", "n_loads", "total_units"
    ) == [(4, 2, 720)]

    monthly_totals.refresh(records(spark, {"production_id": 5, **arrivals[2]}))
    monthly_totals.refresh(records(spark, *arrivals))
    assert collect_tuples(
        monthly_totals.report(), "record_count", "n_loads", "total_units"
    ) == [(5, 2, 900)]


def test_write_failure_during_reload_preserves_existing_data(spark, tmp_path):
    watermark = datetime(2023, 12, 1)
    source_df = records(
        spark, {}, {"shift_date": day(4)}, *[{"received_at": watermark}] * 2
    )
    fact = DailyFact(spark, str(tmp_path))
    fact.load(source_df.filter("production_id <= 2"))

    failing_expr = when(col("production_id") == 4, raise_error("stopped")).otherwise(
        col("defects")
    )
    with pytest.raises(Exception, match="stopped"):
        fact.reload_changed_days(
            source_df.repartition(2).withColumn("defects", failing_expr), watermark
        )
    assert sorted(collect_tuples(fact.records(), "production_id")) == [(1,), (2,)]
    fact.reload_changed_days(source_df, watermark)
    assert_same_rows(
        collect_tuples(fact.records(), *source_df.columns), collect_tuples(source_df)
    )
