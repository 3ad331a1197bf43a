"""Resumable end-to-end pipeline from the raw sensor file to the scorecard."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, struct, to_json, xxhash64

from plantgauge.functions.measures import Measures
from plantgauge.operators.enrichment import DEFAULT_PLANT_ASSUMPTIONS, PlantAssumptions
from plantgauge.operators.reports import scorecard_columns
from plantgauge.operators.totals import sum_exprs, totals
from plantgauge.plans.exports import CLEANED_FILE, MACHINE_FILE, export_machines
from plantgauge.plans.preparation import prepare_production
from plantgauge.plans.warehousing import build_warehouse
from plantgauge.sources import files
from plantgauge.sources.outputs import replace_table
from plantgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_scorecard_pipeline(
    spark: SparkSession,
    readings_path: str,
    machines: DataFrame,
    output_dir: str,
    plant: PlantAssumptions = DEFAULT_PLANT_ASSUMPTIONS,
    multiline: bool = False,
) -> DataFrame:
    """Run the prepare, load and report stages, and return the scorecard with the fact table's row count.

    Stages already completed in ``output_dir`` for the same input files, machines and assumptions
    are skipped. Completion is recorded in a progress file after the stage's output is written,
    and is never inferred from the presence of output files.
    """
    measures = Measures(ideal_rate=plant.ideal_rate)
    prepared_dir, warehouse_dir, scorecard_path = (
        f"{output_dir}/{name}" for name in ("prepared", "warehouse", "scorecard")
    )

    def prepare() -> None:
        prepare_production(spark, readings_path, prepared_dir, plant, multiline)
        export_machines(machines, prepared_dir)

    def load() -> None:
        cleaned_file = f"{prepared_dir}/{CLEANED_FILE}"
        machine_file = f"{prepared_dir}/{MACHINE_FILE}"
        build_warehouse(
            spark,
            cleaned_file,
            machine_file,
            warehouse_dir,
            plant.dates,
            measures,
            multiline=True,
        )

    def report() -> None:
        replace_table(
            _scorecard_with_counts(
                Warehouse(spark, warehouse_dir).create().facts(), measures
            ),
            scorecard_path,
        )

    file_listing = (
        spark.read.format("binaryFile")
        .load(readings_path)
        .select("path", "length", "modificationTime")
    )
    inputs = (
        f"{plant} {multiline} {_fingerprint(file_listing)} {_fingerprint(machines)}"
    )
    run_stages(
        spark,
        {"prepare": prepare, "load": load, "report": report},
        f"{output_dir}/progress.json",
        inputs,
    )
    return spark.read.parquet(scorecard_path)


def run_stages(
    spark: SparkSession,
    stages: Mapping[str, Callable[[], None]],
    progress_path: str,
    inputs: str,
) -> None:
    """Run the stages in order, skipping those already completed for the same ``inputs`` fingerprint."""
    progress = files.read_metadata(spark, progress_path)
    if progress is None or progress["inputs"] != inputs:
        progress = {"inputs": inputs, "finished": []}
        files.write_note(spark, progress_path, progress)
    for name, run_stage in stages.items():
        if name in progress["finished"]:
            log.info("stage %s is finished already", name)
            continue
        log.info("running stage %s", name)
        run_stage()
        progress["finished"].append(name)
        files.write_note(spark, progress_path, progress)


def _fingerprint(df: DataFrame) -> str:
    count, digest = df.agg(
        F.count("*"), bit_xor(xxhash64(to_json(struct("*"))))
    ).first()
    return f"{count}:{digest}"


def _scorecard_with_counts(facts: DataFrame, measures: Measures) -> DataFrame:
    return (
        totals(facts, "shift_date")
        .agg(F.count("shift_date").alias("n_days"), *sum_exprs())
        .select(
            col("record_count").alias("n_facts"),
            "n_days",
            "failure_count",
            *scorecard_columns(measures),
        )
    )
