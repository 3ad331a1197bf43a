"""Connected components by iterative graph contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, pmod, xxhash64

from plantgauge.llm.arrays import mix
from plantgauge.operators.joins import lookup
from plantgauge.sources.workspace import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of each ``node`` in an edge list of two bigint columns.

    A component's id is the id of an arbitrary node in it.

    Edges are hash-partitioned evenly across tasks, regardless of node degree. Each task computes its
    local components, every node is assigned the lowest-ranked leader it received from any task, and
    the edges between leaders form the next, smaller graph. Ranks are rehashed on every pass, so the
    expected number of passes is logarithmic.
    """
    return _contract_graph(materialize(edges.toDF("a", "b")), links_per_task, level=0)


def _contract_graph(edges: DataFrame, links_per_task: int, level: int) -> DataFrame:
    n_tasks = max(-(-edges.count() // links_per_task), 1)
    edges_by_task = edges.withColumn(
        "task", pmod(xxhash64("a", "b"), lit(n_tasks))
    ).groupBy("task")
    local_components = edges_by_task.applyInArrow(
        lambda group: _find_local_components(group, level),
        "node bigint, component bigint, rank bigint",
    )
    if n_tasks == 1:
        return materialize(local_components.drop("rank"))

    leaders = materialize(
        local_components.groupBy("node").agg(
            min_by("component", "rank").alias("leader")
        )
    )
    for endpoint in ("a", "b"):
        edges = lookup(edges, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint])
    leader_cols = ("a_leader", "b_leader")
    leader_edges = (
        edges.select(least(*leader_cols).alias("a"), greatest(*leader_cols).alias("b"))
        .filter("a != b")
        .distinct()
    )
    leader_components = _contract_graph(
        materialize(leader_edges), links_per_task, level + 1
    ).toDF("leader", "component")
    assignments = lookup(leaders, leader_components, ["leader"], "left")
    return materialize(
        assignments.select("node", coalesce("component", "leader").alias("component"))
    )


def _find_local_components(edges: pa.Table, level: int) -> pa.Table:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ranks, first_indices, node_indices = np.unique(
        mix(mix(endpoints) + np.uint64(level)).view(np.int64), True, True
    )
    nodes, (a, b) = endpoints[first_indices], node_indices.reshape(2, -1)

    leader = np.arange(len(nodes))
    while (leader[a] != leader[b]).any():
        np.minimum.at(
            leader, np.maximum(leader[a], leader[b]), np.minimum(leader[a], leader[b])
        )
        while (leader[leader] != leader).any():
            leader = leader[leader]
    return pa.table({"node": nodes, "component": nodes[leader], "rank": ranks[leader]})
