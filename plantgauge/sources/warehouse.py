"""Star schema storage: one fact table and two dimensions, registered as Parquet tables in the catalog."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring
from pyspark.sql.types import StructField, StructType

from plantgauge import schemas
from plantgauge.functions.dates import DateRange, month_start
from plantgauge.sources import files
from plantgauge.sources.partitions import overwrite_partitions, list_stored_partitions

FACT_TABLE = "fact_production"
MACHINE_TABLE = "dim_machine"
DATE_TABLE = "dim_date"

_PARTITION_COLUMN = "shift_month"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TABLE_SCHEMAS = {
    MACHINE_TABLE: schemas.DIM_MACHINE,
    DATE_TABLE: schemas.DIM_DATE,
    FACT_TABLE: StructType(
        [*schemas.FACT_PRODUCTION, StructField(_PARTITION_COLUMN, schemas.DATE)]
    ),
}

# Parquet stores min/max statistics per page, so sorting lets lookups skip most of a file.
# The lowest-cardinality columns come first, which produces long runs in every clustering column.
_CLUSTERING_COLUMNS = ("failure_type", "shift", "machine_id", "shift_date")
_RANGE_PREFIX_LENGTH = 2


class Warehouse:
    """A star schema at one location, registered in the session's catalog.

    The fact table is partitioned by month, split into files by machine ID range and sorted within each
    file, so data skipping replaces indexes on date, machine, shift and failure type.

    Args:
        database: The catalog database for the tables. Defaults to a name derived from the
            location, so that two warehouses never share a database.
    """

    def __init__(
        self, spark: SparkSession, location: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.database = (
            database
            or f"plant_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )

    def create(self) -> Warehouse:
        """Create any tables missing from the catalog, preserving existing data at the location."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [self.database, self.location],
        )
        for name, schema in _TABLE_SCHEMAS.items():
            table = self.qualified_name(name)
            path = f"{self.location}/{name}"
            if self.spark.catalog.tableExists(table):
                continue
            files.make_folder(self.spark, path)
            partition_clause = (
                f"PARTITIONED BY ({_PARTITION_COLUMN})" if name == FACT_TABLE else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({schema.toDDL()}) USING parquet"
                f" OPTIONS (partitionOverwriteMode 'static') {partition_clause} LOCATION ?",
                [table, path],
            )
            if list_stored_partitions(self.spark, path, _PARTITION_COLUMN):
                self.spark.catalog.recoverPartitions(table)
        return self

    def qualified_name(self, name: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{name}"

    def replace(self, name: str, df: DataFrame, staged: bool = False) -> None:
        """Overwrite an entire table, including month partitions that are absent from ``df``.

        Args:
            staged: Fact table only. Keep existing files until the write completes, so ``df`` may read from the table.
        """
        if name == FACT_TABLE:
            # ID prefixes define ranges without sampling. Rebalancing splits a skewed range across tasks.
            rebalance_cols = {
                _PARTITION_COLUMN: month_start(),
                "machine_range": substring("machine_id", 1, _RANGE_PREFIX_LENGTH),
            }
            df = (
                df.withColumns(rebalance_cols)
                .hint("rebalance", *rebalance_cols)
                .sortWithinPartitions(_PARTITION_COLUMN, *_CLUSTERING_COLUMNS)
            )
        df = df.select(*_TABLE_SCHEMAS[name].names)
        if name == FACT_TABLE and staged:
            self._swap_months(df)
        else:
            df.write.insertInto(self.qualified_name(name), overwrite=True)

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.table(self.qualified_name(name))

    def tables(self) -> dict[str, DataFrame]:
        """Return all three tables, keyed by name."""
        return {name: self.table(name) for name in _TABLE_SCHEMAS}

    def facts(self, dates: DateRange | None = None) -> DataFrame:
        """Read the fact table, optionally filtered to a date range with partition pruning by month."""
        fact_df = self.table(FACT_TABLE)
        if dates is not None:
            months = DateRange(dates.start.replace(day=1), dates.end)
            fact_df = fact_df.filter(
                months.contains(_PARTITION_COLUMN) & dates.contains("shift_date")
            )
        return fact_df.drop(_PARTITION_COLUMN)

    @contextmanager
    def loading(self, calendar: DateRange) -> Iterator[None]:
        """Mark the warehouse as incomplete until the ``with`` block that loads its tables succeeds."""
        files.write_note(self.spark, self._load_note, {})
        yield
        files.write_note(
            self.spark,
            self._load_note,
            {"start": str(calendar.start), "end": str(calendar.end)},
        )

    def calendar(self) -> DateRange:
        """Return the date range covered by the stored date dimension.

        Raises:
            ValueError: If the last load did not complete, so the tables may be inconsistent.
        """
        metadata = files.read_metadata(self.spark, self._load_note)
        if not metadata:
            raise ValueError(
                f"the warehouse at {self.location} is not completely loaded"
            )
        return DateRange(
            date.fromisoformat(metadata["start"]), date.fromisoformat(metadata["end"])
        )

    def _swap_months(self, df: DataFrame) -> None:
        """Overwrite the month partitions present in ``df``, drop the others, and refresh the catalog."""
        table = self.qualified_name(FACT_TABLE)
        path = f"{self.location}/{FACT_TABLE}"

        def sample_file_names() -> dict[str, str | None]:
            months = list_stored_partitions(self.spark, path, _PARTITION_COLUMN)
            return {
                month: files.find_any_name(
                    self.spark, f"{path}/{_PARTITION_COLUMN}={month}"
                )
                for month in months
            }

        files_before = sample_file_names()
        overwrite_partitions(df, path, _PARTITION_COLUMN, keep_others=True)
        files_after = sample_file_names()

        # Each write generates new file names, so an unchanged name means the month received no rows.
        for month, _ in files_before.items() & files_after.items():
            self._drop_month(None if month == _NULL_PARTITION else month)
        if files_after.keys() - files_before.keys():
            self.spark.catalog.recoverPartitions(table)
        self.spark.catalog.refreshTable(table)

    def _drop_month(self, month: str | None) -> None:
        """Drop a month partition, truncating it first so the external table's files are not rediscovered."""
        partition_clause = f"PARTITION ({_PARTITION_COLUMN} = ?)"
        sql_args = [self.qualified_name(FACT_TABLE), month]
        nulls = ", ".join("NULL" for _ in schemas.FACT_PRODUCTION)
        self.spark.sql(
            f"INSERT OVERWRITE IDENTIFIER(?) {partition_clause} SELECT {nulls} WHERE false",
            sql_args,
        )
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(?) DROP IF EXISTS {partition_clause}", sql_args
        )

    @property
    def _load_note(self) -> str:
        return f"{self.location}/load.json"
