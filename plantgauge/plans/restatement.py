"""Apply corrections to a loaded warehouse and report which published metrics change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from plantgauge.operators.cleaning import conform_fact
from plantgauge.operators.joins import lookup
from plantgauge.operators.reports import MACHINE_MONTH_VIEW
from plantgauge.plans.corrections import get_latest_corrections
from plantgauge.sources.outputs import replace_table
from plantgauge.sources.warehouse import FACT_TABLE, Warehouse
from plantgauge.sources.workspace import materialize

_MACHINE_MONTH_KEY = ["machine_id", "year", "month"]
_METRIC_COLUMNS = ("shift_count", "total_units", "total_defects", "oee")


def restate(warehouse: Warehouse, corrections: DataFrame, output_dir: str) -> DataFrame:
    """Apply corrections to the fact table, and return the machine-months whose metrics changed.

    Metrics are read by name from the catalog view in a separate session, as a downstream consumer would
    read them. Overwrites ``old_figures``, ``new_figures`` and ``restatements`` in ``output_dir``.
    """

    def snapshot_metrics(version: str) -> DataFrame:
        view = warehouse.spark.newSession().table(
            warehouse.qualified_name(MACHINE_MONTH_VIEW)
        )
        path = f"{output_dir}/{version}_figures"
        snapshot = warehouse.spark.read.schema(
            replace_table(
                view.select(*_MACHINE_MONTH_KEY, *_METRIC_COLUMNS), path
            ).schema
        ).parquet(path)
        return snapshot.select(
            *_MACHINE_MONTH_KEY, struct(*_METRIC_COLUMNS).alias(version)
        )

    old_snapshot = snapshot_metrics("old")
    correct_warehouse(warehouse, corrections)
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("restated")
    )
    metrics = [
        col(version)[name].alias(f"{version}_{name}")
        for name in _METRIC_COLUMNS
        for version in ("old", "new")
    ]
    changed = old_snapshot.join(
        snapshot_metrics("new"), _MACHINE_MONTH_KEY, "full"
    ).filter(~old.eqNullSafe(new))
    return replace_table(
        changed.select(*_MACHINE_MONTH_KEY, change_type.alias("change"), *metrics),
        f"{output_dir}/restatements",
    )


def correct_warehouse(warehouse: Warehouse, corrections: DataFrame) -> None:
    """Reload the fact table with the latest correction per record applied; see ``get_latest_corrections``.

    The warehouse is unversioned, so pass the full correction history. For incremental corrections, use ``CorrectedFact``.
    """
    changes = materialize(get_latest_corrections(corrections))
    unchanged = lookup(
        warehouse.facts(),
        changes.select("production_id"),
        ["production_id"],
        "left_anti",
    )
    corrected = unchanged.unionByName(conform_fact(changes.filter(~col("deleted"))))
    with warehouse.loading(warehouse.calendar()):
        warehouse.replace(FACT_TABLE, corrected, staged=True)
