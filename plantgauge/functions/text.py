"""Strict CSV parsing and type casting.

Spark's built-in casts are lenient: they accept ``2023-06`` as a date and ``1e3`` or ``NaN`` as numbers,
and its CSV reader validates only the columns that a query uses. Imports that must account
for every line use these expressions to split and validate the text instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType

from plantgauge import schemas

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_PATTERNS_BY_TYPE = {
    schemas.DATE: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    schemas.DOUBLE: r"\A-?[0-9]+(\.[0-9]+)?\z",
    schemas.INT: _INTEGER_PATTERN,
    schemas.LONG: _INTEGER_PATTERN,
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long malformed lines.
_CSV_FIELD_PATTERN = r'\G((?:[^",]++|"[^"]*+")*+),'
_QUOTED_FIELD_PATTERN = r'\A"(?:[^"]++|"")*+"\z'


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quotes are unbalanced."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    has_balanced_quotes = regexp_count(line, lit('"')) % 2 == 0
    return when(~line.contains('"'), split(line, ",")).when(
        has_balanced_quotes, transform(raw_fields, _unquote)
    )


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null if it is empty or does not match the type's strict format."""
    if data_type == schemas.STRING:
        return empty_to_null(text)
    if data_type not in _PATTERNS_BY_TYPE:
        raise ValueError(f"cannot convert text to {data_type.simpleString()}")
    return when(
        trim(text).rlike(_PATTERNS_BY_TYPE[data_type]), trim(text).try_cast(data_type)
    )


def cast_failed(text: Column, cast_value: Column) -> Column:
    """Check whether a non-blank field was cast to null. An empty field is not an error."""
    return cast_value.isNull() & text.isNotNull() & (trim(text) != "")


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(_QUOTED_FIELD_PATTERN), unquoted).otherwise(field)
