"""Write job outputs, overwriting those of the previous run."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from plantgauge.sources.csv_files import read_export, write_csv

_MAX_CONCURRENT_WRITES = 8


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_report(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the report at ``path`` as CSV with a header, preserving row order, and read it back."""
    write_csv(rows, path)
    return read_export(rows.sparkSession, path, rows.schema)


def overwrite_outputs(
    results: Mapping[str, DataFrame],
    output_dir: str,
    write_fn: Callable[[DataFrame, str], DataFrame] = replace_table,
) -> dict[str, DataFrame]:
    """Write each result to ``output_dir/<name>`` and return the written DataFrames by name.

    Writes run concurrently because the final stage of each is too small to saturate a cluster.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(write_fn),
                df,
                f"{output_dir}/{name}",
            )
            for name, df in results.items()
        }
    return {name: future.result() for name, future in futures.items()}
