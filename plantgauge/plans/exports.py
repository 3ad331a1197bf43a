"""The three CSV exports that feed the warehouse and the dashboard.

Each export overwrites its own subdirectory of ``output_dir`` and returns the rows read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from plantgauge.operators.dimensions import machine_dimension
from plantgauge.operators.enrichment import cleaned_columns
from plantgauge.operators.incidents import severity_counts
from plantgauge.operators.ordering import sort_chronologically
from plantgauge.operators.row_oee import with_row_oee
from plantgauge.schemas import INCIDENT_FIELDS
from plantgauge.sources.outputs import replace_report
from plantgauge.standards import IDEAL_UNITS_PER_MINUTE

CLEANED_FILE = "cleaned_production"
MACHINE_FILE = "machines"
INCIDENT_FILE = "incident_log"


def export_cleaned_production(
    records: DataFrame, output_dir: str, ideal_rate: float = IDEAL_UNITS_PER_MINUTE
) -> DataFrame:
    """Export measured production records with their row-level OEE, sorted by date and machine."""
    # Add the ratio columns after the sort to avoid shuffling them.
    cleaned = with_row_oee(sort_chronologically(records, "machine_id"), ideal_rate)
    return replace_report(
        cleaned_columns(cleaned, "production_id"), f"{output_dir}/{CLEANED_FILE}"
    )


def export_machines(machines: DataFrame, output_dir: str) -> DataFrame:
    """Export the machine dimension."""
    return replace_report(machine_dimension(machines), f"{output_dir}/{MACHINE_FILE}")


def export_incident_log(submissions: DataFrame, output_dir: str) -> DataFrame:
    """Export all submissions in date order, along with the ``incident_counts`` report."""
    incident_log = submissions.select(*INCIDENT_FIELDS)
    exported = replace_report(
        sort_chronologically(incident_log), f"{output_dir}/{INCIDENT_FILE}"
    )
    replace_report(severity_counts(incident_log), f"{output_dir}/incident_counts")
    return exported
