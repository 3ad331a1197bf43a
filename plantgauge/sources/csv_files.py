"""Read and write UTF-8 CSV with a header row, ISO dates, nulls as empty fields and doubled inner quotes.

``multiline`` controls whether quoted values may contain line breaks. Multiline files are not
splittable in Spark, so it defaults to off for external input, which may be one very large file. It
is enabled for this library's exports, which are written as part files of bounded size.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import bit_and, trim, when
from pyspark.sql.types import NumericType, StructField, StructType

from plantgauge import schemas
from plantgauge.functions.arithmetic import named

ROWS_PER_PART = 2_000_000

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
}

# Candidate types for schema inference, narrowest first, with the regex their values must match.
_TYPE_PATTERNS = {
    schemas.INT: r"[+-]?\d+",
    schemas.LONG: r"[+-]?\d+",
    schemas.DOUBLE: r"[+-]?((\d++\.?\d*|\.\d+)([eE][+-]?\d+)?|Inf|inf|Infinity)|NaN|nan",
    schemas.DATE: r"\d{4}-\d\d-\d\d",
    schemas.TIMESTAMP_NTZ: r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?",
    schemas.BOOLEAN: "(?i:true|false)",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a directory of CSV part files. File names sort in row order."""
    (
        df.write.mode("overwrite")
        .options(
            **_CSV_OPTIONS, lineSep="\n", emptyValue="", maxRecordsPerFile=ROWS_PER_PART
        )
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``. All values round-trip except empty strings, which become null."""
    return _csv_reader(spark, multiline=True).schema(schema).csv(path, mode="FAILFAST")


def read_with_inferred_schema(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a CSV file or directory, inferring column types from all rows.

    A column is cast only if every value strictly matches the type's format. Spark's built-in
    inference would parse codes such as ``12D`` or ``7F`` as numbers.
    """
    df = _csv_reader(spark, multiline).csv(path)
    columns = []
    for name, type_mask in zip(
        df.columns,
        df.agg(*[bit_and(_compatible_type_mask(name)) for name in df.columns]).first(),
    ):
        compatible_types = [
            data_type
            for bit, data_type in enumerate(_TYPE_PATTERNS)
            if (type_mask or 0) >> bit & 1
        ]
        columns.append(
            trim(named(name)).cast(compatible_types[0]).alias(name)
            if compatible_types
            else named(name)
        )
    return df.select(*columns)


def read_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    optional: Collection[str] = (),
    aliases: Mapping[str, str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, matching the columns of ``schema`` to the header by name.

    Columns may appear in any order, and extra columns are ignored. A value of the wrong type or a
    part file with a different header fails the job instead of producing nulls.

    Args:
        optional: Columns that may be missing from the file, in which case the result omits them.
        aliases: Mapping from header names to column names.

    Raises:
        ValueError: If a required column is missing.
    """
    headers = _csv_reader(spark, multiline).csv(path).columns
    column_names = [(aliases or {}).get(header, header.lower()) for header in headers]
    missing_columns = [
        name
        for name in schema.names
        if name not in column_names and name not in optional
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {missing_columns}")

    column_types = {field.name: field.dataType for field in schema}
    file_schema = StructType(
        [
            StructField(header, column_types.get(name, schemas.STRING))
            for header, name in zip(headers, column_names)
        ]
    )
    df = (
        _csv_reader(spark, multiline)
        .schema(file_schema)
        .csv(path, mode="FAILFAST", enforceSchema=False)
    )
    return df.toDF(*column_names).select(
        *[name for name in schema.names if name in column_names]
    )


def read_sensor_file(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a sensor CSV whose header uses either the schema's column names or the raw export labels."""
    schema = schemas.INPUT_TABLES["sensor_readings"]
    return read_with_schema(
        spark, path, schema, aliases=schemas.RAW_SENSOR_HEADERS, multiline=multiline
    )


def _compatible_type_mask(column_name: str) -> Column:
    """Return a bitmask of each value's compatible types. The first match suffices, as numbers fit all wider types."""
    value = trim(named(column_name))
    candidate_types = list(_TYPE_PATTERNS)
    numeric_mask = sum(
        1 << bit
        for bit, data_type in enumerate(candidate_types)
        if isinstance(data_type, NumericType)
    )
    type_mask = when(value.isNull(), None)
    for bit, data_type in enumerate(candidate_types):
        matches = (
            value.rlike(rf"\A({_TYPE_PATTERNS[data_type]})\z")
            & value.try_cast(data_type).isNotNull()
        )
        type_mask = type_mask.when(matches, 1 << bit | numeric_mask >> bit << bit)
    return type_mask.otherwise(0)


def _csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    # Spark always parses "NaN"; nanValue adds the lowercase form found in files written from Python.
    return spark.read.options(**_CSV_OPTIONS, multiLine=multiline, nanValue="nan")
