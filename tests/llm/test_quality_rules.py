"""Tests for the quality rules and filter cascade ordering."""

import numpy as np
import pyarrow as pa

from plantgauge.llm.quality_rules import (
    RULES,
    CascadeStep,
    apply_cascade,
    compute_base_metrics,
    plan_cascade,
)
from tests.llm.corpus import BLANK_TEXTS, documents, prose
from tests.support import collect_tuples

CLEAN = prose(0, 120)
LINES = [prose(seed, 8) for seed in range(20)]
# Deliberately corrupted texts, one for each rule.
VIOLATIONS = {
    "odd_word_length": prose(0, 120, "br", syllables=9),
    "many_symbols": CLEAN.replace(" ", "# ", 30),
    "duplicate_lines": CLEAN + "\nmenu" * 6,
    "few_words_with_letters": CLEAN + " " + " ".join(map(str, range(1000, 1050))),
    "shouting": CLEAN.upper(),
    "dominant_word": CLEAN.replace(" ", " buy "),
    "bullet_lines": "".join(f"\n• {line}" for line in LINES),
    "cut_off_lines": "...\n".join(LINES),
    "broken_encoding": CLEAN.replace("ka", "k\ufffd"),
    "filler_text": CLEAN + " Lorem Ipsum",
}


def test_base_metrics_match_expected_values():
    (metrics,) = (
        compute_base_metrics(pa.array(["a b c\n \na b c\n \né # <b>\xa0x"]))
        .drop_columns("text")
        .to_pylist()
    )
    assert list(metrics.values()) == [9, 13, 3, 3, 1, 6, True]


def test_each_rule_rejects_its_violation_regardless_of_order(spark):
    texts = [
        *VIOLATIONS.values(),
        *BLANK_TEXTS,
        "again and again " * 30,
        CLEAN,
        CLEAN,
        prose(1, 300_000),
    ]
    docs = documents(spark, [(None, text) for text in texts], extra=["kept", "n_lines"])
    expected = [*VIOLATIONS, *["base"] * 4, None, None, None]
    steps = plan_cascade(docs)
    assert {step.name for step in steps} == set(RULES)
    for ordered_steps in (steps, steps[::-1]):
        actual = collect_tuples(
            apply_cascade(docs, ordered_steps), "rejected_by", "kept", "n_lines"
        )
        assert actual == [(name, name is None, "n_lines") for name in expected]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def make_min_words_rule(min_words, cost):
        def rule(docs):
            sum(range(cost))
            return docs["n_words"].to_numpy() < min_words

        return rule

    rules = {
        "idle": make_min_words_rule(0, 0),
        "costly": make_min_words_rule(99, 5_000_000),
        "cheap": make_min_words_rule(75, 0),
    }
    steps = plan_cascade(
        documents(spark, [(n, prose(n, n)) for n in range(50, 100)]), rules
    )
    assert [(step.name, step.selectivity) for step in steps] == [
        ("cheap", 0.5),
        ("costly", 0.98),
        ("idle", 0),
    ]


def test_cascade_short_circuits_on_rejection(spark):
    def downstream_rule(docs):
        if docs["n_words"].to_numpy().min() < 75:
            raise RuntimeError("saw a document that was already rejected")
        return np.zeros(len(docs), bool)

    steps = [
        CascadeStep("first", lambda docs: docs["n_words"].to_numpy() < 75),
        CascadeStep("later", downstream_rule),
    ]
    docs = documents(spark, [(n, prose(n, n)) for n in range(40, 100)])
    assert apply_cascade(docs, steps).filter("kept").count() == 25


def test_empty_input(spark):
    steps = plan_cascade(documents(spark, []))
    assert [step.name for step in steps] == list(RULES)
    assert apply_cascade(documents(spark, []), steps).collect() == []
