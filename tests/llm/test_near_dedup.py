"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa

from plantgauge.llm.components import connected_components
from plantgauge.llm.lsh_forest import LshForest
from plantgauge.llm.near_dedup import near_duplicate_groups
from tests.llm.corpus import BLANK_TEXTS, documents, replace_words, prose, split_words
from tests.support import MANY_PARTITIONS, sort_rows, settings, collect_tuples


def reference_near_dedup(rows, size):
    tokenized = [
        split_words((text or "").encode().lower().decode()) for _, text in rows
    ]
    shingle_sets = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in tokenized
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and (
            n_shared := len(shingle_sets[a] & shingle_sets[b])
        ):
            if 100 * n_shared >= 80 * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
            ):
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        min_id = min(
            (
                row[0]
                for row, other in zip(rows, labels)
                if other == label and row[0] is not None
            ),
            default=None,
        )
        yield doc_id, len(shingles), min_id, doc_id == min_id


def test_groups_match_brute_force(spark):
    base = prose("base", 150)
    prefix = prose("common", 80)
    chain = [f"w{n}" for n in range(400)]
    texts = [replace_words(base, n, 1 + n % 12) for n in range(300)]
    texts += [f"{prefix} {prose(n, 2 + n % 25)}" for n in range(150)]
    # Adjacent texts in this chain have exactly 80% Jaccard similarity; no other pair in it matches.
    texts += [" ".join(chain[start : start + 46]) for start in range(0, 300, 5)]
    texts += [prose("copy", 30)] * 100 + [
        prose("copy", 30).upper(),
        "one",
        "ONE",
        "É",
        "é",
        *BLANK_TEXTS,
        *BLANK_TEXTS,
    ]
    texts += [prose("long", 80_000), replace_words(prose("long", 80_000), 0, 50)]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (4, prose("same id", 30)),
        (None, base),
        (None, prose("unnamed", 9)),
    ]

    with settings(spark, MANY_PARTITIONS):
        docs = documents(spark, rows, extra=["key", "node", "component_id"])
        actual = collect_tuples(
            near_duplicate_groups(docs, LshForest(shingle_words=2), tile_bytes=20_000)
        )
    assert sort_rows(actual) == sort_rows(list(reference_near_dedup(rows, 2)))


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_merges_connected_components_across_tasks(spark):
    path_edges = [(n, n + 1) for n in range(299)]
    star_edges = [(1000, n) for n in range(1001, 1300)]
    edges = spark.createDataFrame(
        pa.table(
            list(zip(*path_edges, *star_edges, (5000, 5001))), names=["from", "to"]
        )
    )
    nodes_by_component = {}
    for node, component in collect_tuples(
        connected_components(edges, links_per_task=80)
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [*range(300)],
        [*range(1000, 1300)],
        [5000, 5001],
    ]
