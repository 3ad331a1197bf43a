"""Tests for tool cycles and control limits against pure-Python reference implementations."""

import math
import random
import statistics
from datetime import datetime
from unittest.mock import Mock

import pytest

from plantgauge.operators import reliability
from plantgauge.operators.control_limits import PROCESS_SENSORS, control_limits
from plantgauge.operators.incidents import failures_after_incidents
from plantgauge.queries.reliability import sensor_control_limits
from plantgauge.sources.workspace import materialize
from tests.support import (
    MANY_PARTITIONS,
    assert_same_rows,
    day,
    physical_plan,
    records,
    run_sql,
    settings,
    table,
    collect_tuples,
)


def reference_tool_lives(rows):
    cycles = []
    for row in rows:
        if not cycles or row["tool_wear_min"] < cycles[-1][-1]["tool_wear_min"]:
            cycles.append([])
        cycles[-1].append(row)
    for cycle_no, cycle in enumerate(cycles, start=1):
        censored_outcome = "in_use" if cycle_no == len(cycles) else "changed"
        outcome = (
            "broke"
            if any(row["failure_type"] == "TWF" for row in cycle)
            else censored_outcome
        )
        dates = (cycle[0]["shift_date"], cycle[-1]["shift_date"])
        yield cycle[0]["machine_id"], cycle_no, *dates, len(cycle), cycle[-1][
            "tool_wear_min"
        ], 180 * len(cycle), outcome


@pytest.mark.parametrize("records_per_block", [20, 10**9])
def test_tool_cycles_are_merged_across_partitions(
    spark, monkeypatch, records_per_block
):
    rng = random.Random(3)
    rows, expected = [], []
    for machine, size, reset_prob in (
        ("M001", 400, 0.02),
        ("M002", 300, 0.0),
        ("M003", 300, 0.7),
        ("M004", 1, 0.0),
    ):
        wear, history = 0, []
        for i in range(size):
            wear = (
                rng.randrange(3)
                if rng.random() < reset_prob
                else wear + rng.randrange(3)
            )
            shift_key = {
                "machine_id": machine,
                "shift_date": day(1, 1 + i // 200),
                "shift": ("Day", "Night")[i // 100 % 2],
            }
            history.append(
                {
                    **shift_key,
                    "tool_wear_min": wear,
                    "failure_type": rng.choice(["TWF", "twf", *[None] * 98]),
                }
            )
        rows += history
        expected += reference_tool_lives(history)
    invalid = [
        {"tool_wear_min": None},
        {"tool_wear_min": 0, "shift": "day"},
        {"tool_wear_min": 0, "shift_date": None},
    ]

    facts = materialize(records(spark, *rows, *invalid).repartition(3))
    monkeypatch.setattr(reliability, "materialize", Mock(wraps=materialize))
    with settings(spark, MANY_PARTITIONS):
        assert_same_rows(
            collect_tuples(reliability.tool_cycles(facts, records_per_block)), expected
        )

    (partial_cycles,) = reliability.materialize.call_args.args
    assert physical_plan(partial_cycles).split("FileScan")[0].count("Exchange") == 1
    block_sizes = partial_cycles.groupBy("machine_id", "block").sum("n_records")
    assert max(size for *_, size in block_sizes.collect()) <= 5 * records_per_block


def reference_limits(rows, columns):
    for machine in {row["machine_id"] for row in rows} - {None}:
        for name in columns:
            raw_values = [row[name] for row in rows if row["machine_id"] == machine]
            values = [
                float(value)
                for value in raw_values
                if value is not None and not math.isnan(value)
            ]
            retained, n_passes = values, 0
            while len(values) >= 2:
                center, margin = statistics.fmean(retained), 3 * statistics.stdev(
                    retained
                )
                inliers = [
                    value for value in retained if abs(value - center) <= margin + 1e-9
                ]
                if inliers == retained:
                    yield machine, name, len(values), len(
                        retained
                    ), n_passes, center, center - margin, center + margin
                    break
                retained, n_passes = inliers, n_passes + 1


def test_sensor_control_limits_match_reference_implementation(spark, rough_data):
    rows = run_sql("FROM production_records", rough_data).to_pylist()
    assert_same_rows(
        collect_tuples(sensor_control_limits(spark, rough_data)),
        list(reference_limits(rows, PROCESS_SENSORS)),
    )


@pytest.mark.parametrize("max_records", [0, 35, 1000])
def test_in_memory_and_distributed_control_limits_match_reference(spark, max_records):
    torques = {
        "peels one value per pass": [39.9, 40.1] * 20 + [50.0, 500.0, 5000.0],
        "constant but for a spike": [40.1] * 30 + [1e6],
        "two values": [1.0, 2.0],
        "one value": [1.0, None, math.nan],
        None: [1.0, 2.0],
    }
    rows = [
        {"machine_id": machine, "torque_nm": value}
        for machine, values in torques.items()
        for value in values
    ]
    limits = control_limits(records(spark, *rows), ["torque_nm"], max_records)
    assert_same_rows(
        collect_tuples(limits), list(reference_limits(rows, ["torque_nm"]))
    )


def test_failure_joins_to_latest_version_of_strictly_earlier_incident(spark):
    submissions = table(
        spark,
        "incidents",
        {"incident_id": "INC-9999", "shift_date": day(3, 1)},
        {"incident_id": "INC-10000", "shift_date": day(3, 1)},
        {"incident_id": "INC-0001", "shift_date": day(3, 5)},
        {"incident_id": "INC-0002", "shift_date": day(3, 4)},
        {
            "incident_id": "INC-0002",
            "shift_date": None,
            "submitted_at": datetime(2023, 4, 1),
        },
    )
    failures = records(
        spark,
        *[{"shift_date": day(3, day_no), "failure_type": "PWF"} for day_no in (1, 5)],
    )
    actual = collect_tuples(
        failures_after_incidents(failures, submissions),
        "production_id",
        "incident_id",
        "days_since",
    )
    assert_same_rows(actual, [(1, None, None), (2, "INC-9999", 4)])
