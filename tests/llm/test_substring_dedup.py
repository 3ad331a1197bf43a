"""Tests for substring deduplication against a pure-Python reference implementation."""

from itertools import groupby

import pyarrow as pa
import pytest

from plantgauge.llm import substring_dedup
from plantgauge.llm.arrays import unpack
from plantgauge.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import BLANK_TEXTS, arrow_documents, documents, prose, split_words
from tests.support import sort_rows, physical_plan

PASSAGE = prose("passage", 60)
ROWS = [
    *[
        (100 + n, f"{prose(n, n % 30)} {PASSAGE}\n{prose(-n, n % 7)}")
        for n in range(1, 60)
    ],
    *[(5, text) for text in BLANK_TEXTS],
    *[(7, prose("twice", 40))] * 2,
    (8, prose("twice", 40).upper()),
    (9, " ".join([prose("own", 20)] * 3)),
    (None, PASSAGE),
    (None, prose("unnamed", 20)),
    (10, prose("unnamed", 20)),
    (-4, prose("short", 12)),
    (11, prose("short", 12)),
    (12, prose("long", 60_000)),
    (13, prose("long", 60_000).replace(" ", "\t") + " tail"),
]


def reference_substring_dedup(rows, window_words=13):
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window_words + 1):
            first_doc_by_window.setdefault(
                tuple(words[start : start + window_words]), doc_id
            )
    for doc_id, words in tokenized:
        removed_mask = [False] * len(words)
        for start in range(len(words) - window_words + 1):
            if (
                doc_id is not None
                and first_doc_by_window[tuple(words[start : start + window_words])]
                < doc_id
            ):
                removed_mask[start : start + window_words] = [True] * window_words
        runs = [
            list(run)
            for removed, run in groupby(range(len(words)), removed_mask.__getitem__)
            if removed
        ]
        kept_text = " ".join(
            word for word, removed in zip(words, removed_mask) if not removed
        )
        yield doc_id, len(words), sum(removed_mask), [
            (run[0], run[-1] + 1) for run in runs
        ], kept_text


@pytest.mark.parametrize(
    "sketch", [{}, {"depth": 3, "cells_per_window": 0.001, "block_bytes": 40_000}]
)
def test_matches_reference_regardless_of_sketch_config(spark, sketch):
    result = remove_repeated_passages(
        documents(spark, ROWS, extra=["block", "copies"]), **sketch
    )
    actual = [
        (*row[:3], [tuple(span) for span in row.removed_spans], row.kept_text)
        for row in result.collect()
    ]
    assert sort_rows(actual) == sort_rows(list(reference_substring_dedup(ROWS)))

    plan = physical_plan(result)
    assert plan.count("ReusedExchange") == 2 and "Broadcast" not in plan


def test_sketch_has_low_false_positive_rate():
    job = substring_dedup._DedupJob(window_words=13, depth=2, width=60_000, n_shards=1)
    block = arrow_documents([(1, prose(1, 20_000))]).append_column(
        "block", pa.array([0], pa.int32())
    )
    (payload,) = job.find_suspects(block, job.merge_sketches(job.sketch(block)))[
        "payload"
    ].to_pylist()
    assert 0 < len(unpack(payload, substring_dedup._CANDIDATE_DTYPE)) < 2000


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
