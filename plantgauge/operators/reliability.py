"""Machine reliability metrics, failure burst detection and tool life analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    lit,
    max_by,
    median,
    min_by,
    size,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from plantgauge.functions.arithmetic import null_to_zero
from plantgauge.functions.failures import is_failure
from plantgauge.operators.filters import (
    SHIFT_ORDER_COLUMNS,
    failures,
    not_null,
    filter_valid_shifts,
)
from plantgauge.operators.joins import lookup
from plantgauge.operators.totals import aggregate_by_machine_day
from plantgauge.sources.workspace import materialize
from plantgauge.standards import TOOL_WEAR_FAILURE

BURST_GAP_DAYS = 2
RECORDS_PER_BLOCK = 1_000_000


def machine_reliability(records: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute MTBF, MTTR and the median gap between failure days for every machine in ``machines``."""
    repair_min = when(is_failure(), col("downtime_min"))
    # One row per machine and failure date; non-failure records are grouped under a null date.
    failure_days = (
        not_null(records, "machine_id")
        .groupBy(
            "machine_id", when(is_failure(), col("shift_date")).alias("failure_date")
        )
        .agg(
            count_if(is_failure()).alias("failures"),
            F.sum("run_time_min").alias("run_min"),
            F.sum(repair_min).alias("repair_min"),
            count(repair_min).alias("repairs"),
        )
    )
    prev_failure_date = lag("failure_date").over(
        Window.partitionBy("machine_id").orderBy("failure_date")
    )
    metrics = (
        failure_days.withColumn("gap_days", datediff("failure_date", prev_failure_date))
        .groupBy("machine_id")
        .agg(
            F.sum("failures").alias("failure_count"),
            try_divide(F.sum("run_min"), F.sum("failures")).alias("mtbf_min"),
            try_divide(F.sum("repair_min"), F.sum("repairs")).alias("mttr_min"),
            median("gap_days").alias("median_gap_days"),
            F.max("failure_date").alias("last_failure_date"),
        )
    )
    machine_metrics = machines.select("machine_id").join(metrics, "machine_id", "left")
    return machine_metrics.withColumn("failure_count", null_to_zero("failure_count"))


def failure_spans(records: DataFrame) -> DataFrame:
    """Aggregate failures by machine and day into single-day spans for ``merge_spans``."""
    return aggregate_by_machine_day(failures(records)).select(
        "machine_id",
        col("shift_date").alias("first_date"),
        col("shift_date").alias("last_date"),
        "failure_count",
        null_to_zero("downtime_min").alias("total_downtime_min"),
    )


def merge_spans(spans: DataFrame, max_gap_days: int = BURST_GAP_DAYS) -> DataFrame:
    """Merge each machine's failure spans that overlap or are at most ``max_gap_days`` apart.

    The output can be merged incrementally with more spans; merge order does not affect the result.
    """
    machine_window = Window.partitionBy("machine_id").orderBy("first_date")
    prev_max_end = F.max("last_date").over(
        machine_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_gap", datediff("first_date", prev_max_end) > max_gap_days
        )
        .withColumn("burst", count_if("after_gap").over(machine_window))
        .groupBy("machine_id", "burst")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("failure_count").alias("failure_count"),
            F.sum("total_downtime_min").alias("total_downtime_min"),
        )
        .drop("burst")
    )


def tool_cycles(
    records: DataFrame, records_per_block: int = RECORDS_PER_BLOCK
) -> DataFrame:
    """Return one row per tool, numbered per machine. A drop in the wear counter marks a new tool.

    ``outcome`` is ``broke`` after a tool wear failure, ``in_use`` for a machine's last tool, and
    otherwise ``changed``.

    Detecting resets requires sorting each machine's records, which may be too many for one task.
    To handle this skew, large machines are split into blocks, each block is aggregated into runs
    of non-decreasing wear, and runs that cross a block boundary are then merged. The records are
    shuffled once.
    """
    valid_records = filter_valid_shifts(not_null(records, "tool_wear_min"))
    runs = materialize(
        _aggregate_wear_runs(_assign_blocks(valid_records, records_per_block))
    )
    tool_no = (col("first_tool_no") + col("resets")).alias("tool_no")
    is_last = col("tool_no") == col("last_tool_no")
    return (
        runs.join(_tool_numbers(runs), ["machine_id", "block"])
        .groupBy("machine_id", tool_no, "last_tool_no")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n_records").alias("n_records"),
            F.max("last_wear").alias("life_min"),
            null_to_zero(F.sum("units")).alias("total_units"),
            bool_or("broke").alias("broke"),
        )
        .withColumn(
            "outcome",
            when(col("broke"), "broke").when(is_last, "in_use").otherwise("changed"),
        )
        .drop("broke", "last_tool_no")
    )


def _assign_blocks(records: DataFrame, records_per_block: int) -> DataFrame:
    """Add a ``block`` partition key that sorts in production order within each machine.

    About one in ``records_per_block`` records is sampled by hash as a split point. A machine with no
    split points gets a single block. Others start a new block at every shift and every split point.
    """
    shift_keys = ["machine_id", "shift_date", "shift_no"]
    production_id = col("production_id")
    sampled = records.filter(xxhash64(production_id) % records_per_block == 0)
    split_points = materialize(
        sampled.groupBy(*shift_keys).agg(collect_list(production_id).alias("cuts"))
    )
    if split_points.isEmpty():
        return records.withColumn("block", lit(0))
    large_machines = split_points.select(
        "machine_id", lit(True).alias("large")
    ).distinct()
    block_no = greatest(
        size(F.filter("cuts", lambda split_id: split_id <= production_id)), lit(0)
    )
    joined = lookup(
        lookup(records, large_machines, ["machine_id"], "left"),
        split_points,
        shift_keys,
        "left",
    )
    block = when(
        col("large"), array(unix_date("shift_date"), "shift_no", block_no)
    ).otherwise(array())
    return joined.withColumn("block", block)


def _aggregate_wear_runs(records: DataFrame) -> DataFrame:
    """Aggregate runs of non-decreasing wear, keyed by machine, block and the block's running ``resets`` count."""
    wear = col("tool_wear_min")
    is_wear_failure = col("failure_type").eqNullSafe(TOOL_WEAR_FAILURE).alias("broke")
    block_window = Window.partitionBy("machine_id", "block").orderBy(
        *SHIFT_ORDER_COLUMNS
    )
    return (
        records.select(
            "machine_id",
            "block",
            *SHIFT_ORDER_COLUMNS,
            wear,
            "units_produced",
            is_wear_failure,
        )
        .withColumn("fell", wear < lag(wear).over(block_window))
        .withColumn(
            "resets",
            count_if("fell").over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("machine_id", "block", "resets")
        .agg(
            F.min("shift_date").alias("first_date"),
            F.max("shift_date").alias("last_date"),
            count("*").alias("n_records"),
            F.min(wear).alias("first_wear"),
            F.max(wear).alias("last_wear"),
            F.sum("units_produced").alias("units"),
            bool_or("broke").alias("broke"),
        )
    )


def _tool_numbers(runs: DataFrame) -> DataFrame:
    """Return each block's first tool number and its machine's last tool number."""
    machine_window = Window.partitionBy("machine_id")
    ordered_window = machine_window.orderBy("block")
    is_same_tool = col("first_wear") >= lag("last_wear").over(ordered_window)
    return (
        runs.groupBy("machine_id", "block")
        .agg(
            min_by("first_wear", "resets").alias("first_wear"),
            max_by("last_wear", "resets").alias("last_wear"),
            F.max("resets").alias("inner_resets"),
        )
        .withColumn(
            "new_tools", col("inner_resets") + when(is_same_tool, 0).otherwise(1)
        )
        .select(
            "machine_id",
            "block",
            (F.sum("new_tools").over(ordered_window) - col("inner_resets")).alias(
                "first_tool_no"
            ),
            F.sum("new_tools").over(machine_window).alias("last_tool_no"),
        )
    )
