"""Tests for applying corrections to the fact table of a loaded warehouse."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from plantgauge.operators import joins
from plantgauge.plans.restatement import correct_warehouse, restate
from plantgauge.plans.warehousing import load_star, create_catalog_view
from plantgauge.sources.warehouse import FACT_TABLE, Warehouse
from plantgauge.sources.workspace import get_or_create_checkpoint_dir
from tests.support import (
    assert_same_rows,
    day,
    list_parquet_files,
    records,
    table,
    collect_tuples,
)


def loaded(spark, folder, *facts):
    return load_star(
        Warehouse(spark, str(folder)),
        records(spark, *facts),
        table(spark, "machines", {}),
    )


def make_corrections(spark, *rows):
    return table(spark, "production_corrections", *rows)


def delete(production_id):
    return {"production_id": production_id, "change_kind": "delete"}


def test_only_corrections_are_checkpointed(spark, tmp_path):
    warehouse = loaded(spark, tmp_path, *[{}] * 50)
    checkpoint_dir = Path(urlparse(get_or_create_checkpoint_dir(spark)).path)
    before = list_parquet_files(checkpoint_dir)
    correct_warehouse(
        warehouse, make_corrections(spark, delete(1), {"production_id": 2})
    )
    assert (
        sum(
            pq.read_metadata(checkpoint_dir / file).num_rows
            for file in list_parquet_files(checkpoint_dir) - before
        )
        == 2
    )
    assert warehouse.facts().count() == 49


def test_restatement_adds_new_partitions_and_drops_empty_ones(spark, tmp_path):
    location = tmp_path / "the plant's star"
    warehouse = loaded(
        spark,
        location,
        *[{"shift_date": date} for date in (day(3), day(4), day(5), None)],
    )
    create_catalog_view(warehouse)
    corrections = make_corrections(
        spark, delete(2), {"production_id": 3, "shift_date": day(6)}, delete(4)
    )

    restated = restate(warehouse, corrections, str(tmp_path))
    assert sorted(collect_tuples(restated, "month", "change")) == [
        (4, "removed"),
        (5, "removed"),
        (6, "added"),
    ]
    partitions = ["shift_month=2023-03-01", "shift_month=2023-06-01"]
    assert (
        sorted(
            folder.name
            for folder in (location / FACT_TABLE).iterdir()
            if folder.is_dir()
        )
        == partitions
    )
    assert [
        row.partition
        for row in spark.sql(
            f"SHOW PARTITIONS {warehouse.qualified_name(FACT_TABLE)}"
        ).collect()
    ] == partitions


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_null_and_duplicate_ids_are_preserved_unless_corrected(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    null_fields = {"machine_id": None, "shift_date": None}
    warehouse = loaded(
        spark,
        tmp_path,
        *[{"production_id": record_id} for record_id in (None, 1, 1, 2, 2, 3, 3)],
    )
    assert warehouse.facts().count() == 7

    correct_warehouse(
        warehouse,
        make_corrections(
            spark, *[{"production_id": 2, **null_fields}] * 2, delete(3), delete(None)
        ),
    )
    unchanged = [(record_id, "M001", day(3)) for record_id in (None, 1, 1)]
    assert_same_rows(
        collect_tuples(warehouse.facts(), "production_id", "machine_id", "shift_date"),
        [*unchanged, (2, None, None)],
    )


def test_handles_empty_corrections_and_empty_fact_table(spark, tmp_path):
    warehouse = loaded(spark, tmp_path, {})
    for corrections, expected in [
        ([], [(1,)]),
        ([delete(1)], []),
        ([], []),
        ([{"production_id": 7}], [(7,)]),
    ]:
        correct_warehouse(warehouse, make_corrections(spark, *corrections))
        assert collect_tuples(warehouse.facts(), "production_id") == expected


def test_failed_staged_load_preserves_existing_rows(spark, tmp_path):
    warehouse = loaded(spark, tmp_path, {}, {"shift_date": day(4)})
    failing_df = warehouse.facts().withColumn(
        "defects", raise_error("broke off").cast("bigint")
    )
    with pytest.raises(Exception, match="broke off"):
        warehouse.replace(FACT_TABLE, failing_df, staged=True)
    assert sorted(collect_tuples(warehouse.facts(), "production_id")) == [(1,), (2,)]
