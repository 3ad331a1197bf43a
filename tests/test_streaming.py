"""Tests that each streaming job matches its SQL definition regardless of batching or restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plantgauge.queries import sql_definition, streams
from plantgauge.sources.tables import stream_table
from plantgauge.streaming import intake
from plantgauge.streaming.failures import FailureBursts
from plantgauge.streaming.job import StreamJob
from plantgauge.streaming.kpis import DowntimeAlerts
from tests.support import (
    Stopped,
    add_file,
    arrow_table,
    assert_matches_sql,
    day,
    collect_tuples,
)

FOREACH_BATCH_STREAMS = [
    streams.stream_reading_intake,
    streams.stream_daily_section_oee,
    streams.stream_downtime_alerts,
    streams.stream_machine_status,
    streams.stream_incident_failure_match,
    streams.stream_failure_bursts,
]


@pytest.fixture
def deliver(rough_data, tmp_path):
    """Return a function that writes one third of each source table. Rows are unordered, so most arrive late."""
    input_dir = tmp_path / "inbox"
    add_file(
        input_dir, "machines", pq.read_table(Path(rough_data) / "machines.parquet")
    )

    def write_input_batch(batch_index):
        for name in ("production_records", "sensor_readings", "incidents"):
            rows = pq.read_table(Path(rough_data) / f"{name}.parquet")
            add_file(input_dir, name, rows.take(list(range(batch_index, len(rows), 3))))
        return str(input_dir)

    return write_input_batch


def fail_before_checkpoint_commit(patch):
    """Inject a failure after the batch is written but before Spark commits it, so it is replayed on restart."""
    original_each_batch = StreamJob._each_batch

    def failing_each_batch(job, stream, store, **options):
        def store_and_fail(batch_df, batch_id):
            store(batch_df, batch_id)
            raise Stopped

        return original_each_batch(job, stream, store_and_fail, **options)

    patch.setattr(StreamJob, "_each_batch", failing_each_batch)


@pytest.mark.parametrize(
    "query", FOREACH_BATCH_STREAMS, ids=lambda query: query.__name__
)
def test_stream_matches_sql_after_batch_replay(
    spark, deliver, tmp_path, monkeypatch, query
):
    output_dir = str(tmp_path / "out")
    query(spark, deliver(0), output_dir)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        fail_before_checkpoint_commit(patch)
        query(spark, deliver(1), output_dir)
    input_dir = deliver(2)
    assert_matches_sql(
        query(spark, input_dir, output_dir), sql_definition(query), input_dir
    )


def test_fact_load_processes_each_file_exactly_once(spark, deliver, tmp_path):
    output_dir = str(tmp_path / "out")
    for batch_index in range(3):
        input_dir = deliver(batch_index)
        streams.stream_fact_load(spark, input_dir, output_dir)
    assert_matches_sql(
        streams.stream_fact_load(spark, input_dir, output_dir),
        sql_definition(streams.stream_fact_load),
        input_dir,
    )


def test_fact_load_replays_uncommitted_batch_without_duplicates(
    spark, deliver, tmp_path
):
    output_dir = tmp_path / "out"
    streams.stream_fact_load(spark, deliver(0), str(output_dir))
    input_dir = deliver(1)
    streams.stream_fact_load(spark, input_dir, str(output_dir))
    # Simulate a crash: the second batch's files exist, but it is missing from both the sink log and the commit log.
    for log_dir in ("fact/_spark_metadata", "checkpoints/fact/commits"):
        for name in ("1", ".1.crc"):
            (output_dir / "fact_load" / log_dir / name).unlink()
    resumed = streams.stream_fact_load(spark, input_dir, str(output_dir))
    assert_matches_sql(resumed, sql_definition(streams.stream_fact_load), input_dir)


def test_reading_ingestion_deduplicates_across_compacted_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(intake, "RUNS_PER_LEVEL", 2)
    for ids in ([1, 10**12], [2, 3, 3], [1, 4], [5, 10**12], [2, 6]):
        add_file(
            tmp_path,
            "sensor_readings",
            arrow_table("sensor_readings", [{"udi": udi} for udi in ids]),
        )
    stream_df = stream_table(spark, str(tmp_path), "sensor_readings", files_per_batch=1)
    stored = intake.ReadingIngestion(spark, str(tmp_path / "out")).run(stream_df)
    assert sorted(row.udi for row in stored.collect()) == [1, 2, 3, 4, 5, 6, 10**12]
    assert len({file.rpartition("/")[0] for file in stored.inputFiles()}) == 2


def test_late_failure_merges_bursts_across_month_boundary(spark, tmp_path):
    for dates in ([day(1, 29), day(1, 30), day(2, 3), day(2, 6)], [day(2, 1)], []):
        failures = [{"shift_date": date, "failure_type": "HDF"} for date in dates]
        add_file(
            tmp_path,
            "production_records",
            arrow_table("production_records", [*failures, {}]),
        )
    stream_df = stream_table(
        spark, str(tmp_path), "production_records", files_per_batch=1
    )
    assert collect_tuples(
        FailureBursts(spark, str(tmp_path / "out")).run(stream_df)
    ) == [("M001", day(1, 29), day(2, 3), 4, 320.0)]


def test_running_job_raises_and_retracts_alert(spark, tmp_path):
    add_file(
        tmp_path,
        "production_records",
        arrow_table("production_records", [{"downtime_min": 100.0}]),
    )
    job = DowntimeAlerts(spark, str(tmp_path / "out"), interval="100 milliseconds")
    (query,) = job.start(stream_table(spark, str(tmp_path), "production_records"))
    try:
        query.processAllAvailable()
        assert collect_tuples(job.result(), "machine_id", "week_start") == [
            ("M001", day(2, 27))
        ]
        add_file(
            tmp_path,
            "production_records",
            arrow_table("production_records", [{"downtime_min": 44.0}]),
        )
        query.processAllAvailable()
        assert collect_tuples(job.result()) == []
    finally:
        query.stop()
