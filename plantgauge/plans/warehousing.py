"""Load the star schema and validate the load."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from plantgauge import schemas
from plantgauge.functions.arithmetic import TOLERANCE
from plantgauge.functions.dates import REPORTING_YEAR, DateRange
from plantgauge.functions.measures import REPORT_MEASURES, Measures
from plantgauge.operators import reports, validation
from plantgauge.operators.cleaning import conform_fact
from plantgauge.operators.dimensions import date_dimension, machine_dimension
from plantgauge.operators.ordering import number_file_rows
from plantgauge.sources.csv_files import read_with_schema
from plantgauge.sources.outputs import overwrite_outputs, replace_report
from plantgauge.sources.warehouse import (
    DATE_TABLE,
    FACT_TABLE,
    MACHINE_TABLE,
    Warehouse,
)

_PRODUCTION_FILE_SCHEMA = schemas.build_schema(
    production_id=schemas.LONG, **schemas.RECORD_TYPES
)

# Catalog views must be defined in SQL, so this duplicates the logic of ``reports.machine_month_view``.
_CREATE_VIEW_SQL = """
CREATE OR REPLACE VIEW {view} AS
WITH months AS (
    SELECT machine_id, year, month, month_name, count(*) AS shift_count, sum(downtime_min) AS total_downtime_min,
        sum(units_produced) AS total_units, sum(defects) AS total_defects,
        try_divide(sum(run_time_min), sum(planned_time_min)) AS availability,
        try_divide(sum(units_produced), sum(run_time_min) * {ideal_rate!r}D) AS performance,
        try_divide(sum(units_produced) - sum(defects), sum(units_produced)) AS quality
    FROM {fact} JOIN {dates} ON shift_date = date_key
    GROUP BY machine_id, year, month, month_name
)
SELECT machine_id, machine_type, plant_section, year, month, month_name, {ratios},
    total_downtime_min, total_units, total_defects, shift_count
FROM (SELECT *, availability * performance * quality AS oee FROM months) JOIN {machines} USING (machine_id)
"""


def build_warehouse(
    spark: SparkSession,
    production_path: str,
    machines_path: str,
    location: str,
    calendar: DateRange = REPORTING_YEAR,
    measures: Measures = REPORT_MEASURES,
    multiline: bool = False,
) -> DataFrame:
    """Run a full warehouse load from the production and machine CSVs, and return its ``load_report``.

    Two production columns are optional: ``defects`` defaults to 0, and ``production_id`` defaults to
    the row number in file order. The load report and four sample reports are written to
    ``<location>/load_reports``.
    """
    records = read_with_schema(
        spark,
        production_path,
        _PRODUCTION_FILE_SCHEMA,
        optional=("production_id", "defects"),
        multiline=multiline,
    )
    if "production_id" not in records.columns:
        records = number_file_rows(records, "production_id")
    machines = read_with_schema(
        spark, machines_path, schemas.DIM_MACHINE, multiline=multiline
    )
    warehouse = load_star(Warehouse(spark, location), records, machines, calendar)
    create_catalog_view(warehouse, measures.ideal_rate)
    register_temp_views(warehouse, measures)

    facts = warehouse.facts()
    output_reports = {
        "load_report": load_report(warehouse),
        "oee_scorecard": reports.scorecard(facts, measures),
        "top_downtime_machines": reports.top_downtime_machines(
            facts, warehouse.table(MACHINE_TABLE)
        ),
        "shift_comparison": reports.shift_comparison(facts, measures),
        "failure_pareto": reports.failure_pareto(facts),
    }
    return overwrite_outputs(
        output_reports, f"{location}/load_reports", replace_report
    )["load_report"]


def load_star(
    warehouse: Warehouse,
    records: DataFrame,
    machines: DataFrame,
    calendar: DateRange = REPORTING_YEAR,
) -> Warehouse:
    """Overwrite all three tables. Invalid and orphaned records are loaded too; validation only reports them."""
    with warehouse.create().loading(calendar):
        warehouse.replace(MACHINE_TABLE, machine_dimension(machines))
        warehouse.replace(DATE_TABLE, date_dimension(warehouse.spark, calendar))
        warehouse.replace(FACT_TABLE, conform_fact(records))
    return warehouse


def load_report(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count and the number of fact rows failing each load check, as ``item`` and ``n_rows``."""
    table_counts = validation.row_counts(warehouse.tables())
    violation_counts = validation.count_violations(
        warehouse.facts(), validation.fact_load_checks()
    )
    return table_counts.union(violation_counts).toDF("item", "n_rows")


def create_catalog_view(
    warehouse: Warehouse, ideal_rate: float = REPORT_MEASURES.ideal_rate
) -> None:
    """Create the machine-month view in the catalog alongside the tables, so any session can query it by name."""
    names = {
        "view": reports.MACHINE_MONTH_VIEW,
        "fact": FACT_TABLE,
        "dates": DATE_TABLE,
        "machines": MACHINE_TABLE,
    }
    ratios = ", ".join(
        f"round({name} + sign({name}) * {TOLERANCE}D, 4) AS {name}"
        for name in schemas.OEE_RATIOS
    )
    qualified_names = {
        placeholder: warehouse.qualified_name(name)
        for placeholder, name in names.items()
    }
    warehouse.spark.sql(
        _CREATE_VIEW_SQL.format(
            ideal_rate=float(ideal_rate), ratios=ratios, **qualified_names
        )
    )


def register_temp_views(
    warehouse: Warehouse, measures: Measures = REPORT_MEASURES
) -> None:
    """Register the three tables and the machine-month view as temp views under their unqualified names."""
    for name, table in warehouse.tables().items():
        table.createOrReplaceTempView(name)
    view = reports.machine_month_view(
        warehouse.facts(),
        warehouse.table(MACHINE_TABLE),
        warehouse.calendar(),
        measures,
    )
    view.createOrReplaceTempView(reports.MACHINE_MONTH_VIEW)


def summarise_lookups(lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per named fact lookup with its row count, total downtime, units produced and id range."""
    summaries = [
        facts.agg(
            lit(name).alias("lookup"),
            count("*").alias("record_count"),
            F.sum("downtime_min").alias("total_downtime_min"),
            F.sum("units_produced").alias("total_units"),
            F.min("production_id").alias("first_id"),
            F.max("production_id").alias("last_id"),
        )
        for name, facts in lookups.items()
    ]
    return reduce(DataFrame.unionByName, summaries)
