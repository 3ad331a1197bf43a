"""Ingest a plant's raw CSV files, quarantining malformed records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, regexp_replace, when

from plantgauge import schemas
from plantgauge.functions.arithmetic import null_to_zero
from plantgauge.operators.cleaning import error_rows, parse_lines, remove_error_rows
from plantgauge.sources.outputs import overwrite_outputs
from plantgauge.sources.text_files import join_quoted_lines, read_lines
from plantgauge.sources.workspace import materialize

_SCHEMAS = {
    "production": schemas.RECORD,
    "machines": schemas.DIM_MACHINE,
    "incidents": schemas.INCIDENT_LOG,
}


def import_files(
    spark: SparkSession,
    production_path: str,
    machines_path: str,
    incidents_path: str,
    output_dir: str,
) -> DataFrame:
    """Import valid records from three CSV files or directories with headers, and quarantine the rest.

    Fields must be in schema order. Production records are single-line, so a malformed one never
    affects the next; machine and incident records may contain quoted multiline fields. Each import
    overwrites the ``production``, ``machines``, ``incidents`` and ``quarantine`` tables. Every row has
    its source file and line number; quarantined rows also have the rejection reason and raw text.

    Returns:
        One row per production file, and one each for machines and incidents: accepted and rejected
        counts, the first and last rejected line numbers, and a ``check_total`` for reconciling with
        the source (units produced, total section name length or total notes length, respectively).
    """
    raw_inputs = {
        "production": read_lines(spark, production_path),
        "machines": join_quoted_lines(read_lines(spark, machines_path)),
        "incidents": join_quoted_lines(read_lines(spark, incidents_path)),
    }
    text_exprs = {
        "text": col("line_text"),
        "line_text": regexp_replace("line_text", r"\r\z", ""),
    }
    tables, rejected = {}, []
    for kind, records in raw_inputs.items():
        parsed = parse_lines(records.withColumns(text_exprs), _SCHEMAS[kind]).drop(
            "line_text"
        )
        parsed = materialize(
            parsed.withColumn("text", when(col("reason").isNotNull(), col("text")))
        )
        tables[kind] = remove_error_rows(parsed).drop("text")
        rejected.append(
            error_rows(parsed).select(
                lit(kind).alias("kind"), "file_name", "line_no", "reason", "text"
            )
        )
    stored_tables = overwrite_outputs(
        tables | {"quarantine": reduce(DataFrame.union, rejected)}, output_dir
    )
    return _build_import_report(
        stored_tables, raw_inputs["production"].filter(col("line_no") == 1)
    )


def _build_import_report(
    stored_tables: dict[str, DataFrame], production_headers: DataFrame
) -> DataFrame:
    check_total_exprs = {
        "production": "units_produced",
        "machines": "length(plant_section)",
        "incidents": "length(notes)",
    }
    accepted = [
        stored_tables[kind].selectExpr(
            f"'{kind}' AS kind", "file_name", "true AS accepted", f"{expr} AS checked"
        )
        for kind, expr in check_total_exprs.items()
    ]
    rejected = stored_tables["quarantine"].select(
        "kind", "file_name", col("line_no").alias("rejected_line")
    )
    # Placeholder rows ensure that files and datasets with no records still appear in the report.
    placeholders = [
        production_headers.select(lit("production").alias("kind"), "file_name"),
        production_headers.sparkSession.range(1).select(
            explode(lit(["machines", "incidents"])).alias("kind")
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [*accepted, rejected, *placeholders],
    )
    return combined.groupBy(
        "kind", when(col("kind") == "production", col("file_name")).alias("file_name")
    ).agg(
        count("accepted").alias("n_accepted"),
        count("rejected_line").alias("n_rejected"),
        F.min("rejected_line").alias("first_rejected_line"),
        F.max("rejected_line").alias("last_rejected_line"),
        null_to_zero(F.sum("checked")).alias("check_total"),
    )
