"""Read CSV files as numbered, unparsed records for imports that must account for every record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    lag,
    last,
    least,
    lit,
    max_by,
    replace,
    size,
    sort_array,
    split,
    struct,
    url_decode,
    when,
)

from plantgauge.operators.joins import lookup
from plantgauge.operators.ordering import number_file_rows
from plantgauge.sources import files
from plantgauge.sources.workspace import materialize

# Matches complete fields followed by one with an unclosed quote. Quotes inside unquoted fields are literal.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory recursively, as ``file_name``, 1-based ``line_no`` and ``line_text``.

    File names are relative to the directory. Large files are split across tasks, and lines are not shuffled.
    """
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    path_parts = split(
        url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B"))), "/+"
    )
    base_depth = len(
        [part for part in files.qualify_path(spark, path).split("/") if part]
    )
    relative_parts = F.slice(
        path_parts, least(lit(base_depth + 1), size(path_parts)), size(path_parts)
    )
    lines_df = raw_df.select(
        array_join(relative_parts, "/").alias("file_name"),
        col("value").alias("line_text"),
    )
    return number_file_rows(lines_df, "line_no", per_file=True)


def join_quoted_lines(lines_df: DataFrame, lines_per_block: int = 10_000) -> DataFrame:
    """Reassemble multiline CSV records from ``read_lines`` output, numbering each by its first line.

    Files are distributed across tasks in blocks of ``lines_per_block``, which does not affect the result. Each
    block is scanned for both initial states, outside and inside quotes, and a pass over one row per block
    resolves the actual state. An unclosed quote turns the rest of its file into a single record.
    """
    line_text = col("line_text")
    block_window = Window.partitionBy("file_name", "block").orderBy("line_no")
    file_window = Window.partitionBy("file_name").orderBy("block")
    ends_in_quote = {
        "from_outside": line_text,
        "from_inside": concat(lit('"'), line_text),
    }
    ends_in_quote = {
        name: line.rlike(_UNCLOSED_QUOTE_PATTERN)
        for name, line in ends_in_quote.items()
    }
    record_starts = {
        "start_outside": when(
            ~lag("from_outside", default=False).over(block_window), col("line_no")
        ),
        "start_inside": when(
            ~lag("from_inside", default=True).over(block_window), col("line_no")
        ),
    }
    line_states_df = materialize(
        _propagate_quote_state(
            lines_df.withColumns(
                {"block": floor(col("line_no") / lines_per_block), **ends_in_quote}
            ),
            block_window,
        )
        .withColumns(record_starts)
        .withColumns({name: F.max(name).over(block_window) for name in record_starts})
    )

    last_line_aggs = [
        max_by(name, "line_no").alias(name) for name in (*ends_in_quote, *record_starts)
    ]
    start_in_block = when(col("begins_inside"), col("start_inside")).otherwise(
        col("start_outside")
    )
    block_states_df = materialize(
        _propagate_quote_state(
            line_states_df.groupBy("file_name", "block").agg(*last_line_aggs),
            file_window,
        )
        .withColumn(
            "begins_inside", lag("from_outside", default=False).over(file_window)
        )
        .withColumn(
            "start_before",
            F.max(start_in_block).over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select("file_name", "block", "begins_inside", "start_before")
    )

    sorted_lines = sort_array(collect_list(struct("line_no", line_text)))
    return (
        lookup(line_states_df, block_states_df, ["file_name", "block"])
        .groupBy("file_name", coalesce(start_in_block, "start_before").alias("start"))
        .agg(array_join(sorted_lines.line_text, "\n").alias("line_text"))
        .withColumnRenamed("start", "line_no")
    )


def _propagate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Turn the per-row open-quote flags ``from_outside`` and ``from_inside`` into cumulative states over ``window``."""
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    flip_count = col("flips")
    # Each transition resets the quote state to a fixed value, flips it, or leaves it unchanged.
    reset_offset = when(
        from_outside == from_inside, from_outside.cast("int") - flip_count
    )
    initial_states = {"from_outside": lit(0), "from_inside": lit(1)}
    return (
        transitions_df.withColumn(
            "flips", count_if(from_outside & ~from_inside).over(window)
        )
        .withColumn("settled", last(reset_offset, ignorenulls=True).over(window))
        .withColumns(
            {
                name: (coalesce("settled", state) + flip_count) % 2 == 1
                for name, state in initial_states.items()
            }
        )
        .drop("flips", "settled")
    )
