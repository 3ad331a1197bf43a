"""Tests for star schema loading, catalog access, report publishing and the end-to-end pipeline."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import raise_error
from pyspark.sql.pandas.types import from_arrow_schema

from plantgauge import schemas
from plantgauge.functions.dates import DateRange
from plantgauge.operators.enrichment import DEFAULT_PLANT_ASSUMPTIONS
from plantgauge.operators.reports import MACHINE_MONTH_VIEW, machine_month_view
from plantgauge.plans import end_to_end
from plantgauge.plans.cleansing import cleanse_records
from plantgauge.plans.publishing import publish_reports
from plantgauge.plans.warehousing import build_warehouse, load_star, create_catalog_view
from plantgauge.queries import all_queries, sql_definition
from plantgauge.queries.warehouse import publish_kpi_reports, star_schema_create
from plantgauge.sources.csv_files import read_export, write_csv
from plantgauge.sources.tables import read_machines, read_records
from plantgauge.sources.warehouse import FACT_TABLE, Warehouse
from tests.support import (
    MANY_PARTITIONS,
    Stopped,
    arrow_rows,
    assert_same_rows,
    read_csv_rows,
    day,
    records,
    run_sql,
    settings,
    stop,
    table,
    collect_tuples,
)


def test_csv_without_ids_or_defects_loads_and_is_queryable(spark, tmp_path):
    facts = records(
        spark,
        {"shift_date": day(5)},
        {"machine_id": None, "downtime_min": -1.0},
        {"shift_date": None},
    )
    production_path = str(tmp_path / "production")
    machines_path = str(tmp_path / "machines")
    write_csv(facts.drop("production_id", "defects"), production_path)
    write_csv(table(spark, "machines", {}), machines_path)

    report = build_warehouse(
        spark, production_path, machines_path, str(tmp_path / "star")
    )
    row_counts = {"dim_machine": 1, "dim_date": 365, "fact_production": 3}
    assert dict(collect_tuples(report)) == {
        **row_counts,
        "null_machine_id": 1,
        "negative_downtime": 1,
    }
    stored = spark.sql(
        "SELECT production_id, shift_date, defects, rotational_speed FROM fact_production ORDER BY 1"
    )
    assert collect_tuples(stored) == [
        (1, day(5), 0, 1500),
        (2, day(3), 0, 1500),
        (3, None, 0, 1500),
    ]
    assert collect_tuples(
        spark.sql("SELECT month_name, oee FROM vw_oee_by_machine_month")
    ) == [("May", 0.75)]
    assert (
        read_csv_rows(tmp_path / "star" / "load_reports" / "oee_scorecard")[0][
            "oee_pct"
        ]
        == "75.0"
    )


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_reload_overwrites_all_partitions(spark, tmp_path, session_mode):
    machines = table(spark, "machines", {})
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}):
        load_star(
            Warehouse(spark, str(tmp_path)),
            records(spark, {}, {"shift_date": None}),
            machines,
        )
        warehouse = load_star(
            Warehouse(spark, str(tmp_path)),
            records(spark, {"shift_date": day(7)}),
            machines,
        )
    assert collect_tuples(warehouse.facts(), "shift_date") == [(day(7),)]
    assert [
        folder.name for folder in (tmp_path / FACT_TABLE).glob("shift_month=*")
    ] == ["shift_month=2023-07-01"]


def test_failed_load_blocks_publishing_and_can_be_retried(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    machines = table(spark, "machines", {})
    load_star(warehouse, records(spark, {}), machines)
    failing_df = (
        records(spark, {})
        .repartition(2)
        .withColumn("defects", raise_error("broke off"))
    )
    with pytest.raises(Exception, match="broke off"):
        load_star(warehouse, failing_df, machines)

    with pytest.raises(ValueError, match="not completely loaded"):
        publish_reports(warehouse, str(tmp_path / "reports"))
    assert load_star(warehouse, records(spark, {}, {}), machines).facts().count() == 2


def test_existing_warehouse_can_be_registered_in_new_database(spark, tmp_path):
    location = str(tmp_path / "the plant's star")
    load_star(
        Warehouse(spark, location),
        records(spark, {}, {"shift_date": None}),
        table(spark, "machines", {}),
    )
    assert (
        Warehouse(spark, location, database="found_again")
        .create()
        .create()
        .facts()
        .count()
        == 2
    )


def test_date_filter_prunes_month_partitions(spark, tmp_path):
    facts = records(
        spark, *[{"shift_date": date} for date in (day(3, 9), day(3, 10), day(4, 1))]
    )
    warehouse = load_star(
        Warehouse(spark, str(tmp_path)), facts, table(spark, "machines")
    )
    # Deliberately corrupt the April partition so that any read of it fails.
    for file in (tmp_path / FACT_TABLE / "shift_month=2023-04-01").glob("*.parquet"):
        file.write_bytes(b"not parquet")
    assert collect_tuples(
        warehouse.facts(DateRange(day(3, 10), day(3, 31))), "production_id"
    ) == [(2,)]


def test_tables_match_declared_schemas(spark, small_data, tmp_path):
    actual = set(
        collect_tuples(
            star_schema_create(spark, small_data, str(tmp_path)),
            "table_name",
            "column_name",
            "data_type",
        )
    )
    declared = {
        "dim_machine": schemas.DIM_MACHINE,
        "dim_date": schemas.DIM_DATE,
        FACT_TABLE: schemas.FACT_PRODUCTION,
    }
    expected = {
        (name, field.name, field.dataType.simpleString())
        for name, schema in declared.items()
        for field in schema
    }
    assert actual == expected | {(FACT_TABLE, "shift_month", "date")}


def test_published_reports_are_sorted(spark, small_data, tmp_path):
    warehouse = load_star(
        Warehouse(spark, str(tmp_path / "star")),
        read_records(spark, small_data),
        read_machines(spark, small_data),
    )
    with settings(spark, MANY_PARTITIONS):
        publish_reports(warehouse, str(tmp_path))
    sort_columns = {
        "manifest": "report_no",
        "top_downtime_machines": "rank_no",
        "weekly_defect_trend": "week_number",
        "failure_pareto": "rank_no",
        "oee_machine_month_report": "row_no",
        "monthly_oee_mom": "month",
        "section_summary": "rank_no",
    }
    for report, column in sort_columns.items():
        values = [int(row[column]) for row in read_csv_rows(tmp_path / report)]
        assert len(values) > 1 and values == sorted(values), report
    machine_ids = [
        row["machine_id"] for row in read_csv_rows(tmp_path / "failure_matrix")
    ]
    assert machine_ids == sorted(machine_ids)


def test_published_reports_match_sql_definitions(spark, rough_data, tmp_path):
    for (name,) in collect_tuples(
        publish_kpi_reports(spark, rough_data, str(tmp_path)), "report_name"
    ):
        expected = run_sql(sql_definition(all_queries()[name]), rough_data)
        published = read_export(
            spark, str(tmp_path / "reports" / name), from_arrow_schema(expected.schema)
        )
        assert_same_rows(collect_tuples(published), arrow_rows(expected))


def test_calendar_can_start_and_end_mid_month(spark, tmp_path):
    facts = records(
        spark,
        *[
            {"shift_date": date}
            for date in (day(3, 9), day(3, 10), day(4, 5), day(4, 6))
        ]
    )
    calendar = DateRange(day(3, 10), day(4, 5))
    warehouse = load_star(
        Warehouse(spark, str(tmp_path)), facts, table(spark, "machines", {}), calendar
    )
    publish_reports(warehouse, str(tmp_path))
    monthly_rows = read_csv_rows(tmp_path / "oee_machine_month_report")
    assert [(row["month_name"], row["total_units"]) for row in monthly_rows] == [
        ("March", "180"),
        ("April", "180"),
    ]


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    readings_path = str(tmp_path / "readings")
    write_csv(
        table(spark, "sensor_readings", *[{}] * 38, {"rnf": 1}, {"machine_failure": 1}),
        readings_path,
    )

    def run_pipeline(plant=DEFAULT_PLANT_ASSUMPTIONS):
        machines = table(spark, "machines", {})
        return end_to_end.run_scorecard_pipeline(
            spark, readings_path, machines, str(tmp_path / "out"), plant
        ).first()

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Warehouse, "calendar", stop)
        run_pipeline()

    monkeypatch.setattr(end_to_end, "prepare_production", stop)
    resumed = run_pipeline()
    assert (resumed.n_facts, resumed.n_days, resumed.failure_count) == (40, 40, 1)

    monkeypatch.setattr(end_to_end, "build_warehouse", stop)
    assert run_pipeline() == resumed
    with pytest.raises(Stopped):
        run_pipeline(replace(DEFAULT_PLANT_ASSUMPTIONS, seed=1))


def test_failed_run_with_different_inputs_invalidates_completed_stages(spark, tmp_path):
    progress_path = str(tmp_path / "progress.json")
    calls = []
    stages = {"only": lambda: calls.append("ran")}
    end_to_end.run_stages(spark, stages, progress_path, "first inputs")
    with pytest.raises(Stopped):
        end_to_end.run_stages(spark, {"only": stop}, progress_path, "other inputs")
    end_to_end.run_stages(spark, stages, progress_path, "first inputs")
    assert calls == ["ran", "ran"]


def test_catalog_view_is_readable_from_new_session(spark, rough_data, tmp_path):
    facts = read_records(spark, rough_data)
    machines = read_machines(spark, rough_data)
    warehouse = load_star(Warehouse(spark, str(tmp_path)), facts, machines)
    create_catalog_view(warehouse)
    view_df = spark.newSession().table(warehouse.qualified_name(MACHINE_MONTH_VIEW))
    assert view_df.dtypes == machine_month_view(facts, machines).dtypes
    assert_same_rows(
        collect_tuples(view_df), collect_tuples(machine_month_view(facts, machines))
    )


def test_cleansing_quarantines_original_rows_and_is_idempotent(spark, tmp_path):
    machines = table(spark, "machines", {})
    raw_df = records(
        spark,
        {"machine_id": "m001 "},
        {"shift": "DAY"},
        {"downtime_min": -1.0},
        {"defects": 1},
    )
    outcomes = sorted(
        collect_tuples(
            cleanse_records(raw_df, machines, str(tmp_path)),
            "production_id",
            "repaired",
            "outcome",
        )
    )
    assert outcomes[:3] == [
        (1, True, "loaded"),
        (2, True, "double_booked"),
        (3, False, "negative_downtime"),
    ]
    assert sorted(
        collect_tuples(spark.read.parquet(str(tmp_path / "quarantine")), "shift")
    ) == [("DAY",), ("Day",)]

    rerun_df = cleanse_records(
        spark.read.parquet(str(tmp_path / "fact")), machines, str(tmp_path / "again")
    )
    assert collect_tuples(rerun_df, "repaired", "outcome") == [(False, "loaded")] * 2
