"""Tests for query plan properties that matter at scale: pushdown, broadcast joins and skew handling."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    lit,
    spark_partition_id,
    when,
)

from plantgauge.operators import (
    distributions,
    estimates,
    incidents,
    joins,
    reports,
    star,
    trends,
    validation,
)
from plantgauge.operators.filters import build_id_range_filter
from plantgauge.operators.profiling import value_counts
from plantgauge.queries.reports import failure_pareto, weekly_defect_trend
from plantgauge.queries.streams import stream_daily_section_oee
from tests.support import (
    MANY_PARTITIONS,
    assert_same_rows,
    day,
    physical_plan,
    records,
    settings,
    table,
    collect_tuples,
)

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Return 6,000 failure records, a third of which are duplicates of one record on one machine."""
    is_hot_key = col("id") % 3 == 0
    overrides = {
        "production_id": col("id"),
        "machine_id": format_string(
            "M%03d", when(is_hot_key, 4).otherwise(col("id") % 500)
        ),
        "tool_wear_min": when(is_hot_key, 0).otherwise(floor(10**6 / (col("id") + 1))),
    }
    template = records(spark, {"failure_type": "HDF"}).drop("received_at")
    defaults = {
        field.name: lit(value).cast(field.dataType)
        for field, value in zip(template.schema, template.first())
    }
    path = str(tmp_path_factory.mktemp("skewed") / "records")
    spark.range(6000, numPartitions=8).withColumns(defaults | overrides).drop(
        "id"
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def machines(spark):
    return table(spark, "machines", *[{}] * 400)


def simulate_large_tables(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)


def test_reports_push_down_filters_and_prune_columns(spark, small_data):
    weekly_plan = physical_plan(weekly_defect_trend(spark, small_data))
    assert "GreaterThanOrEqual(shift_date,2023-01-01)" in weekly_plan
    assert (
        "ReadSchema: struct<shift_date:date,units_produced:bigint,defects:bigint>"
        in weekly_plan
    )
    pareto_plan = physical_plan(failure_pareto(spark, small_data))
    assert (
        "IsNotNull(failure_type)" in pareto_plan
        and "ReadSchema: struct<failure_type:string>" in pareto_plan
    )


@pytest.mark.parametrize(
    "report",
    [reports.section_summary, reports.machine_month_view, reports.failure_matrix],
)
def test_reports_aggregate_facts_before_shuffle_without_forcing_broadcast(
    spark, skewed, machines, report
):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = physical_plan(report(skewed, machines))
    between_shuffle_and_scan = plan.split("FileScan")[0].rpartition("Exchange")[2]
    assert "partial_sum" in between_shuffle_and_scan
    assert "Broadcast" not in plan


def test_lookup_broadcasts_small_table(spark, skewed, machines):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = physical_plan(joins.lookup(skewed, machines, ["machine_id"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lookup_distributes_hot_key_across_partitions_above_broadcast_limit(
    spark, skewed, machines, monkeypatch
):
    simulate_large_tables(monkeypatch)
    with settings(
        spark,
        NO_AUTOMATIC_BROADCAST
        | MANY_PARTITIONS
        | {"spark.sql.shuffle.partitions": "40"},
    ):
        joined = joins.lookup(skewed, machines, ["machine_id"]).withColumn(
            "task", spark_partition_id()
        )
        assert (
            max(size for _, size in collect_tuples(joined.groupBy("task").count()))
            < 1000
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, machines, monkeypatch, how):
    simulate_large_tables(monkeypatch)
    df = skewed.select(
        "production_id",
        when(col("production_id") > 500, col("machine_id")).alias("machine_id"),
    )
    salted = joins.lookup(df, machines, ["machine_id"], how)
    assert_same_rows(
        collect_tuples(salted), collect_tuples(df.join(machines, "machine_id", how))
    )


def incident_log(facts):
    return table(
        facts.sparkSession,
        "incidents",
        *[{"machine_id": "M004", "shift_date": day(2, 27)}] * 300
    )


RECORD_JOINS = {
    "wide table": star.wide_table,
    "month to date": trends.month_to_date,
    "section quantiles": lambda facts, machines: estimates.estimate_section_quantiles(
        facts, machines
    ).drop("estimate"),
    "orphans": validation.foreign_key_orphans,
    "double bookings": lambda facts, _: validation.find_duplicate_records(facts),
    "outliers": lambda facts, _: distributions.machine_outliers(
        facts, ["tool_wear_min"]
    ),
    "failures after incidents": lambda facts, _: incidents.failures_after_incidents(
        facts, incident_log(facts)
    ),
    "oee around incidents": lambda facts, _: incidents.oee_around_incidents(
        facts, incident_log(facts)
    ),
}


@pytest.mark.parametrize("name", RECORD_JOINS)
def test_record_level_joins_are_salted_above_broadcast_limit(
    skewed, machines, monkeypatch, name
):
    broadcast_rows = collect_tuples(RECORD_JOINS[name](skewed, machines))
    simulate_large_tables(monkeypatch)
    salted = RECORD_JOINS[name](skewed, machines)
    assert broadcast_rows and "_salt" in physical_plan(salted)
    assert_same_rows(collect_tuples(salted), broadcast_rows)


def test_streaming_query_uses_size_aware_lookup(spark, small_data, monkeypatch):
    monkeypatch.setattr(joins, "lookup", Mock(wraps=joins.lookup))
    stream_daily_section_oee(spark, small_data)
    joins.lookup.assert_called_once()


def test_outlier_ids_do_not_widen_scanned_ranges(spark, skewed):
    targets = records(
        spark,
        *[{"production_id": record_id} for record_id in (-(10**12), 10, 12, 10**12)]
    )
    filtered = skewed.filter(build_id_range_filter(targets, "production_id"))
    assert (
        filtered.count() == 3
        and "GreaterThanOrEqual(production_id,10)" in physical_plan(filtered)
    )


def test_categories_are_ranked_without_global_window(skewed):
    assert "Window" not in physical_plan(value_counts(skewed, "machine_id"))
    assert "Window" not in physical_plan(
        incidents.severity_counts(incident_log(skewed))
    )
