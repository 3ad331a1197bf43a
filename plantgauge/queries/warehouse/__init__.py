"""Star schema queries: dimensions, the fact table, their joins, and warehouse loads."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from plantgauge.functions.dates import REPORTING_YEAR, DateRange
from plantgauge.functions.failures import is_failure
from plantgauge.operators import cleaning, dimensions, profiling, star
from plantgauge.plans import publishing, warehousing
from plantgauge.sources.outputs import replace_table
from plantgauge.sources.tables import read_machines, read_records
from plantgauge.sources.warehouse import FACT_TABLE, Warehouse
from plantgauge.sources.workspace import resolve_output_dir
from plantgauge.standards import CALENDAR_YEAR

_MARCH = DateRange(date(CALENDAR_YEAR, 3, 1), date(CALENDAR_YEAR, 3, 31))
_FACT_KEYS = ("production_id", "machine_id", "shift_date")


def machine_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per machine with its type, line and section."""
    return dimensions.machine_dimension(read_machines(spark, data_dir))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension with ISO weeks that covers every dated record."""
    return dimensions.date_dimension(
        spark, dimensions.years_covered(read_records(spark, data_dir))
    )


def date_dimension_locale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension with weeks starting on Sunday that covers every dated record."""
    return dimensions.locale_date_dimension(
        spark, "Sunday", dimensions.years_covered(read_records(spark, data_dir))
    )


def fact_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the production records to the fact table schema."""
    return cleaning.conform_fact(read_records(spark, data_dir))


def number_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record a gap-free surrogate key in load order and a display label."""
    return cleaning.add_surrogate_key(
        read_records(spark, data_dir).select(
            "production_id", "shift_date", "machine_id"
        )
    )


def join_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join records to the machine dimension, dropping records of unknown machines."""
    return star.join_machine(
        read_records(spark, data_dir).select(*_FACT_KEYS),
        read_machines(spark, data_dir),
    )


def join_date(
    spark: SparkSession, data_dir: str, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """Return the records within ``calendar`` with their date dimension attributes."""
    return star.join_date(read_records(spark, data_dir).select(*_FACT_KEYS), calendar)


def join_star(
    spark: SparkSession, data_dir: str, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """Join records to both dimensions, keeping only records that match both."""
    return star.join_star(
        read_records(spark, data_dir).select(*_FACT_KEYS),
        read_machines(spark, data_dir),
        calendar,
    )


def relationship_lookup(
    spark: SparkSession, data_dir: str, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """Left join records to both dimensions, leaving attributes null where there is no match."""
    fact_df = read_records(spark, data_dir).select(*_FACT_KEYS)
    return star.join_star(
        fact_df, read_machines(spark, data_dir), keep_unmatched=True, calendar=calendar
    )


def star_wide_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Denormalize the star schema into one wide table, write it, and return the stored table."""
    wide_df = star.wide_table(
        read_records(spark, data_dir), read_machines(spark, data_dir)
    )
    return replace_table(
        wide_df, f"{resolve_output_dir(spark, output_dir)}/production_wide"
    )


def star_schema_create(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create and load the warehouse, and return each column's data type and count of populated values."""
    profile_dfs = [
        profiling.shape(table).select(
            lit(name).alias("table_name"), "column_name", "data_type", "n_values"
        )
        for name, table in _load_warehouse(
            spark, data_dir, resolve_output_dir(spark, output_dir)
        )
        .tables()
        .items()
    ]
    return reduce(DataFrame.unionByName, profile_dfs)


def table_replace_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full warehouse refresh directly from the input tables and return the load report."""
    return warehousing.load_report(
        _load_warehouse(spark, data_dir, resolve_output_dir(spark, output_dir))
    )


def table_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse and read the fact table from the catalog, including its month partition column."""
    return _load_warehouse(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    ).table(FACT_TABLE)


def publish_kpi_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse, publish the nine standard reports from it, and return their manifest."""
    base_dir = resolve_output_dir(spark, output_dir)
    return publishing.publish_reports(
        _load_warehouse(spark, data_dir, base_dir), f"{base_dir}/reports"
    )


def stored_fact_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: DateRange = _MARCH,
    machine_id: str = "M004",
    shift: str = "Night",
) -> DataFrame:
    """Write the clustered fact table and summarise lookups by date, machine, shift, failure and all four."""
    warehouse = Warehouse(
        spark, f"{resolve_output_dir(spark, output_dir)}/warehouse"
    ).create()
    warehouse.replace(FACT_TABLE, cleaning.conform_fact(read_records(spark, data_dir)))
    machine_filter = col("machine_id") == machine_id
    shift_filter = col("shift") == shift
    return warehousing.summarise_lookups(
        {
            "date": warehouse.facts(dates),
            "machine": warehouse.facts().filter(machine_filter),
            "shift": warehouse.facts().filter(shift_filter),
            "failure": warehouse.facts().filter(is_failure()),
            "all_four": warehouse.facts(dates).filter(
                machine_filter & shift_filter & is_failure()
            ),
        }
    )


def _load_warehouse(spark: SparkSession, data_dir: str, output_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, f"{output_dir}/warehouse")
    return warehousing.load_star(
        warehouse, read_records(spark, data_dir), read_machines(spark, data_dir)
    )
