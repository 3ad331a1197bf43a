"""Intermediate results that survive executor loss.

All data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from plantgauge.sources import files

log = logging.getLogger(__name__)


def get_or_create_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, setting one if the session has none.

    Raises:
        RuntimeError: If no directory is configured on a cluster, where nodes share no temp directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="plantgauge-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    if output_dir:
        return output_dir
    default_dir = f"{get_or_create_checkpoint_dir(spark)}/output-{uuid4().hex}"
    log.info("no output folder given, writing to %s", default_dir)
    return default_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage and preserving partitioning and order."""
    get_or_create_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics,
    so joins broadcast it exactly when it is small enough.
    """
    spark = rows.sparkSession
    path = f"{files.make_temp_folder(spark, get_or_create_checkpoint_dir(spark))}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for jobs run within a ``with`` block, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
