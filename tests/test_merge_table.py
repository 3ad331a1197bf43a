"""Tests for exactly-once merges and the shared checkpoint directory."""

from dataclasses import replace
from datetime import timedelta
from unittest.mock import Mock

import pytest

from plantgauge import schemas
from plantgauge.sources import files
from plantgauge.sources.merge_table import MergeTable
from plantgauge.sources.workspace import get_or_create_checkpoint_dir
from tests.support import Stopped, list_parquet_files, stop, collect_tuples

SCHEMA = schemas.build_schema(part=schemas.INT, amount=schemas.LONG)


def add_up(stored, changes):
    return (
        stored.unionByName(changes)
        .groupBy("part")
        .sum("amount")
        .toDF(*SCHEMA.names)
        .filter("amount != 0")
    )


@pytest.fixture
def table(spark, tmp_path):
    return MergeTable(spark, str(tmp_path), SCHEMA, "part")


def merge(table, batch_id, amounts, **options):
    table.merge(
        table.spark.createDataFrame(list(amounts.items()), SCHEMA),
        add_up,
        batch_id,
        **options
    )
    return dict(collect_tuples(table.read()))


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(table, tmp_path):
    assert table.read().count() == 0
    merge(table, "a", {1: 10, 2: 20})
    unchanged_files = list_parquet_files(tmp_path / "data" / "part=1")

    assert merge(table, "b", {2: 1, 3: 30}) == {1: 10, 2: 21, 3: 30}
    assert merge(table, "a", {1: 10, 2: 20}) == {1: 10, 2: 21, 3: 30}
    assert merge(table, "c", {}) == {1: 10, 2: 21, 3: 30}
    assert table.applied_batches() == ["a", "b", "c"]
    assert list_parquet_files(tmp_path / "data" / "part=1") == unchanged_files


def test_emptied_partition_does_not_restore_stale_rows(table):
    merge(table, "a", {1: 10, 2: 20})
    merge(table, "b", {1: 1})
    assert merge(table, "c", {1: -11}) == {2: 20}
    assert merge(table, "d", {1: 5}) == {1: 5, 2: 20}


@pytest.mark.parametrize("earlier", [{}, {1: 10}])
def test_failure_before_commit_leaves_table_unchanged(table, monkeypatch, earlier):
    merge(table, "a", earlier)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "write_note", stop)
        merge(table, "b", {1: 1, 2: 2})
    assert dict(collect_tuples(table.read())) == earlier
    assert merge(table, "b", {1: 1, 2: 2}) == {1: earlier.get(1, 0) + 1, 2: 2}


def test_truncated_commit_file_is_ignored(table, tmp_path):
    merge(table, "a", {1: 10})
    # The JSON is deliberately truncated to simulate a partial write.
    (tmp_path / "commit-0.json").write_text('{"number": 2, "live": {"1": 1}, "bat')
    assert table.applied_batches() == ["a"]
    assert merge(table, "b", {1: 1}) == {1: 11}


def test_merge_rejects_rows_outside_specified_partitions(table):
    merge(table, "a", {1: 10, 2: 20})
    with pytest.raises(Exception, match="outside of the partitions"):
        merge(table, "b", {1: 1, 2: 2}, partitions=[1])
    assert dict(collect_tuples(table.read())) == {1: 10, 2: 20}


def test_replayed_batch_is_noop_regardless_of_age(table):
    merge(table, 0, {1: 10})
    merge(table, 10**9, {1: 1})
    assert merge(table, 0, {1: 10}) == merge(table, 10**9, {1: 1}) == {1: 11}


def test_read_snapshot_is_isolated_from_later_merges(table):
    merge(table, "a", {1: 10})
    snapshot_df = table.read()
    for batch_id in "bcd":
        merge(table, batch_id, {1: 1})
    assert collect_tuples(snapshot_df) == [(1, 10)]


def test_slots_are_reused_after_retention_expires(table, tmp_path):
    zero_retention_table = replace(table, retention=timedelta(0))
    assert [merge(zero_retention_table, batch_id, {1: 1}) for batch_id in range(3)] == [
        {1: 1},
        {1: 2},
        {1: 3},
    ]
    assert merge(zero_retention_table, 3, {1: -3}) == {}
    assert len(list((tmp_path / "data" / "part=1").iterdir())) == 2


def session_without_checkpoints(master, configured_dir):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


def test_uses_configured_checkpoint_dir():
    session = session_without_checkpoints("yarn", "hdfs:///shared")
    get_or_create_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_only_local_session_falls_back_to_temp_checkpoint_dir():
    local_session = session_without_checkpoints("local[2]", None)
    get_or_create_checkpoint_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_or_create_checkpoint_dir(session_without_checkpoints("yarn", None))
