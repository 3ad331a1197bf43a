"""Near-duplicate document clustering, with candidates from an LSH forest verified on full shingle sets.

Documents with identical shingle sets collapse into one node, so many copies cost no more than one
text. Clustering then has two phases:

1. Descent. Each node is compared with its longest-common-prefix neighbours. This connects nearly
   all of a group, however large, with a few comparisons per member.
2. Ascent. Where a region still contains several components, its nodes' signatures are compared,
   and a node that may match another component is verified against all of that component's members.
   This recovers the edges missed by comparing only nearest neighbours in the first phase.

Signature and shingle comparisons both run in tiles of bounded size, and neither emits all pairs of
a group: a tile outputs at most one row per node and component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from plantgauge.llm.arrays import sizes_to_offsets, segment_sums
from plantgauge.llm.columns import row_key, sanitized_text
from plantgauge.llm.components import connected_components
from plantgauge.llm.lsh_forest import LshForest, byte_matrix, deduplicate_segments
from plantgauge.llm.sparse_join import sparse_lookup
from plantgauge.operators.joins import lookup
from plantgauge.sources.workspace import materialize

TILE_BYTES = 1 << 19

# The descent takes a node's deepest neighbour from each of this many groups of trees.
_TREE_GROUPS = 4


def near_duplicate_groups(
    docs: DataFrame, forest: LshForest = LshForest(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    The component id is the smallest id in the connected component, and a row is kept if it has that
    id. A text without words matches nothing. Duplicate rows get identical results, and rows that
    share only their id are treated as separate texts. A row with a null id is matched like any other,
    but is kept only if it is the canonical row of a group whose ids are all null. Other columns are ignored.
    """
    doc_id = col("key.id")
    canonical_id = col("first.id")
    is_kept = coalesce(doc_id == canonical_id, col("key") == col("first"))
    grouped = _with_canonical_key(docs, forest, tile_bytes)
    return grouped.select(
        doc_id.alias("doc_id"),
        "n_shingles",
        canonical_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LshForest = LshForest(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return exactly one unchanged row per group of ``near_duplicate_groups``, even if that row has exact duplicates."""
    rows = docs.select(row_key().alias("key"), struct("*").alias("row"))
    grouped = _with_canonical_key(docs, forest, tile_bytes)
    key_counts = grouped.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    duplicate_keys = materialize(key_counts.filter(~col("stays") | (col("count") > 1)))
    unique_rows = sparse_lookup(rows, duplicate_keys.select("key"), "key", "left_anti")
    canonical_copies = sparse_lookup(
        rows, duplicate_keys.filter("stays").select("key"), "key", "left_semi"
    )
    return unique_rows.union(
        canonical_copies.groupBy("key").agg(any_value("row"))
    ).select("row.*")


def _with_canonical_key(
    docs: DataFrame, forest: LshForest, tile_bytes: int
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with the smallest key of its group as ``first``."""
    rows = docs.select(row_key().alias("key"), sanitized_text().alias("text"))
    sketches = materialize(
        rows.select("key", forest.sketch(col("text")).alias("set")).select(
            "key", "set.*"
        )
    )
    # Materialize the generated node ids so that a task retry cannot change them.
    nodes = materialize(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("key").alias("key"),
            count("*").alias("n_rows"),
            any_value("signature").alias("signature"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    duplicate_nodes = materialize(
        lookup(
            nodes, _find_components(rows, nodes, forest, tile_bytes), ["node"], "left"
        )
        .filter(col("component").isNotNull() | (col("n_rows") > 1))
        .select("digest", "key", coalesce("component", "node").alias("component"))
    )
    canonical_keys = materialize(
        duplicate_nodes.groupBy("component").agg(F.min("key").alias("first"))
    )
    canonical_by_digest = lookup(duplicate_nodes, canonical_keys, ["component"]).select(
        "digest", "first"
    )
    joined = lookup(sketches, canonical_by_digest, ["digest"], "left")
    return joined.select("key", "n_shingles", coalesce("first", "key").alias("first"))


def _find_components(
    rows: DataFrame, nodes: DataFrame, forest: LshForest, tile_bytes: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge."""
    entries = materialize(forest.neighbours(nodes))
    deepest_neighbours = [
        max_by("neighbour", when(col("tree") % _TREE_GROUPS == group, col("depth")))
        for group in range(_TREE_GROUPS)
    ]
    candidates = materialize(
        entries.groupBy("node")
        .agg(
            count("*").alias("n_regions"),
            array_compact(array(*deepest_neighbours)).alias("nearest"),
        )
        .filter(col("n_regions") >= forest.min_regions)
        .join(nodes.select("node", "key", "signature"), "node")
    )
    texts = materialize(
        sparse_lookup(rows, candidates.select("key", "node"), "key")
        .select("node", "text")
        .distinct()
    )

    def verify_candidates(probes: DataFrame, members: DataFrame) -> DataFrame:
        """Return edges from each probe node to a similar member of its block (``place``), if there is one."""
        assignments = probes.withColumn("host", lit(False)).unionByName(
            members.withColumn("host", lit(True))
        )
        return _compare_in_tiles(
            assignments,
            texts,
            tile_bytes,
            lambda tile: _find_similar_members(tile, forest),
        )

    pairs = candidates.select("node", explode("nearest").alias("other"))
    pairs = pairs.select(
        least("node", "other").alias("place"), greatest("node", "other").alias("node")
    ).distinct()
    descent_components = connected_components(
        verify_candidates(
            pairs, pairs.select("place", col("place").alias("node")).distinct()
        )
    )

    labels = lookup(candidates.select("node"), descent_components, ["node"], "left")
    labels = labels.withColumn("component", coalesce("component", "node"))
    assignments = _unresolved_regions(
        lookup(entries.select("node", "region"), labels, ["node"])
    )
    signatures = candidates.select("node", "signature")
    min_agreement = forest.min_agreement
    signature_matches = _compare_in_tiles(
        assignments,
        signatures,
        tile_bytes,
        lambda tile: _find_candidate_components(tile, min_agreement),
    )
    probes = materialize(signature_matches.toDF("node", "place").distinct())
    members = lookup(
        labels.toDF("node", "place"),
        materialize(probes.select("place").distinct()),
        ["place"],
    )
    return connected_components(
        descent_components.union(verify_candidates(probes, members))
    )


def _unresolved_regions(entries: DataFrame) -> DataFrame:
    """Return block assignments for the regions that contain several components.

    Every node is on the build side (``host``); nodes outside the largest component are also on the probe side.
    """
    largest_components = materialize(
        entries.groupBy("region", "component")
        .count()
        .groupBy("region")
        .agg(
            max_by("component", "count").alias("largest"),
            count("*").alias("n_components"),
        )
        .filter(col("n_components") > 1)
        .drop("n_components")
    )
    sides = when(col("component") == col("largest"), lit([True])).otherwise(
        lit([True, False])
    )
    assignments = lookup(entries, largest_components, ["region"]).withColumn(
        "host", explode(sides)
    )
    return assignments.withColumnRenamed("region", "place")


def _compare_in_tiles(
    assignments: DataFrame,
    payloads: DataFrame,
    tile_bytes: int,
    compare: Callable[[pa.StructArray], Iterator[tuple[int, int]]],
) -> DataFrame:
    """Compare each probe node with all build nodes in its block, and return the id pairs that ``compare`` yields.

    ``assignments`` has the blocking key ``place``, ``node`` and the flag ``host`` (true for the build
    side, false for the probe side). ``payloads`` has ``node`` and one more column, its text or
    signature. A side of a block that exceeds ``tile_bytes`` is salted into buckets (lanes), and the
    other side is replicated to each bucket.
    """
    with_sizes = materialize(
        assignments.join(
            payloads.select("node", octet_length(payloads.columns[1]).alias("size")),
            "node",
        )
    )
    salt_counts = [
        ceil(F.sum(when(col("host") == side, col("size"))) / tile_bytes)
        for side in (True, False)
    ]
    skewed_blocks = (
        with_sizes.groupBy("place")
        .agg(*salt_counts)
        .toDF("place", "host_lanes", "visitor_lanes")
    )
    skewed_blocks = materialize(
        skewed_blocks.filter(col("host_lanes") * col("visitor_lanes") > 1)
    )

    salted = lookup(with_sizes, skewed_blocks, ["place"], "left").fillna(
        1, ["host_lanes", "visitor_lanes"]
    )
    for salt_col, side in (("host_lane", True), ("visitor_lane", False)):
        n_salts = col(f"{salt_col}s")
        node_salt = array(pmod(xxhash64("node"), n_salts))
        all_salts = sequence(lit(0), n_salts - 1)
        salted = salted.withColumn(
            salt_col, explode(when(col("host") == side, node_salt).otherwise(all_salts))
        )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = np.array(
                [pair for tile in batch["tile"] for pair in compare(tile.values)],
                np.int64,
            )
            yield pa.record_batch(list(pairs.reshape(-1, 2).T), ["a", "b"])

    tile_keys = ["place", "host_lane", "visitor_lane"]
    return (
        salted.join(payloads, "node")
        .repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(
            collect_list(struct(*assignments.columns, payloads.columns[1])).alias(
                "tile"
            )
        )
        .mapInArrow(compare_tiles, "a bigint, b bigint")
    )


def _find_candidate_components(
    tile: pa.StructArray, min_agreement: int
) -> Iterator[tuple[int, int]]:
    """Pair each probe node with other components that have a signature matching in at least ``min_agreement`` positions."""
    node, component, largest, is_build = (
        np.asarray(tile.field(name))
        for name in ("node", "component", "largest", "host")
    )
    signatures = byte_matrix(
        tile.field("signature"), len(tile.field("signature")[0].as_py())
    )
    for probe in np.flatnonzero(~is_build):
        # Each pair of components only needs to be compared in one direction.
        is_target = is_build & ((component == largest) | (component < component[probe]))
        agreement = (signatures[is_target] == signatures[probe]).sum(
            axis=1, dtype=np.uint16
        )
        for candidate in set(component[is_target][agreement >= min_agreement].tolist()):
            yield node[probe], candidate


def _find_similar_members(
    tile: pa.StructArray, forest: LshForest
) -> Iterator[tuple[int, int]]:
    """Pair each probe node with the first build node whose exact Jaccard similarity meets the threshold."""
    node = np.asarray(tile.field("node"))
    is_build = np.asarray(tile.field("host"))
    windows = forest.shingles(tile.field("text"))
    shingles, offsets = deduplicate_segments(windows.ids(), windows.offsets)
    sizes = np.diff(offsets)
    build_shingles = shingles[np.repeat(is_build, sizes)]
    build_offsets = sizes_to_offsets(sizes[is_build])
    in_build_side, in_probe = np.zeros((2, shingles.max() + 1), bool)
    in_build_side[build_shingles] = True
    for probe in np.flatnonzero(~is_build):
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        if 100 * in_build_side[probe_shingles].sum() < forest.min_percent * len(
            probe_shingles
        ):
            continue
        in_probe[probe_shingles] = True
        n_shared = segment_sums(in_probe[build_shingles], build_offsets)
        in_probe[probe_shingles] = False
        for member in node[is_build][
            100 * n_shared
            >= forest.min_percent * (len(probe_shingles) + sizes[is_build] - n_shared)
        ][:1]:
            yield node[probe], member
