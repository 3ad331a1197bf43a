"""Profile the raw sensor file and transform it into the cleaned production file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantgauge.operators import profiling
from plantgauge.operators.enrichment import (
    DEFAULT_PLANT_ASSUMPTIONS,
    PlantAssumptions,
    cleaned_columns,
    enrich_readings,
)
from plantgauge.operators.ordering import sort_chronologically
from plantgauge.plans.exports import CLEANED_FILE
from plantgauge.sources.csv_files import (
    read_with_inferred_schema,
    read_sensor_file,
    write_csv,
)
from plantgauge.sources.outputs import overwrite_outputs, replace_report
from plantgauge.sources.workspace import materialize


def profile_file(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Profile a CSV file or directory with headers, inferring its schema; see ``profiling.profile``."""
    # Profiling takes several passes, which are much cheaper over columnar data than over CSV.
    return profiling.profile(
        materialize(read_with_inferred_schema(spark, path, multiline))
    )


def prepare_production(
    spark: SparkSession,
    readings_path: str,
    output_dir: str,
    plant: PlantAssumptions = DEFAULT_PLANT_ASSUMPTIONS,
    multiline: bool = False,
) -> DataFrame:
    """Derive production records from a sensor CSV and return them with the reading's ``udi`` as the first column.

    Overwrites three CSV directories in ``output_dir``: ``cleaned_production``, sorted by date and
    machine, and the ``coverage`` and ``shift_counts`` reports.
    """
    cleaned = materialize(
        enrich_readings(read_sensor_file(spark, readings_path, multiline), plant)
    )
    write_csv(
        sort_chronologically(cleaned_columns(cleaned), "machine_id"),
        f"{output_dir}/{CLEANED_FILE}",
    )
    reports = {
        "coverage": profiling.coverage(cleaned),
        "shift_counts": profiling.value_counts(cleaned, "shift"),
    }
    overwrite_outputs(reports, output_dir, replace_report)
    return cleaned
