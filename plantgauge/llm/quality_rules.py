"""Heuristic quality rules, run as a short-circuit cascade.

Every rule is first profiled on a sample to measure its CPU time and rejection rate. The rules then
run in descending order of rejections per second, each on only the documents that passed all earlier
rules. For independent rules this order minimizes the expected cost. The order affects evaluation
time and which rule a rejection is attributed to, but never whether a document is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from plantgauge.llm.arrays import (
    offsets_to_segment_ids,
    segment_sums,
    count_by_key,
    slice_by_text_bytes,
)
from plantgauge.llm.columns import sanitized_text
from plantgauge.llm.words import WORD_PATTERN, Words

# A rule takes the text and base metrics of documents that pass the base check, and returns a rejection mask.
Rule = Callable[[pa.RecordBatch], np.ndarray]

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = r"[#*$%&|<>]"

_SLICE_BYTES = 1 << 20
_RESULT_TYPES = {
    **dict.fromkeys(
        ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        "bigint",
    ),
    "base_failed": "boolean",
    "kept": "boolean",
    "rejected_by": "string",
}


def _has_abnormal_word_length(docs: pa.RecordBatch) -> np.ndarray:
    mean_length = _ratio(docs["word_chars"], docs["n_words"])
    return (mean_length < 3) | (mean_length > 10)


def _has_many_symbols(docs: pa.RecordBatch) -> np.ndarray:
    return _ratio(docs["n_symbols"], docs["n_words"]) > 0.1


def _has_many_duplicate_lines(docs: pa.RecordBatch) -> np.ndarray:
    return _ratio(docs["n_dup_lines"], docs["n_lines"]) > 0.5


def _has_few_alphabetic_words(docs: pa.RecordBatch) -> np.ndarray:
    words = Words.of(docs["text"])
    return (
        _ratio(
            words.total(pc.match_substring_regex(words.distinct, r"\pL")),
            docs["n_words"],
        )
        < 0.8
    )


def _is_mostly_uppercase(docs: pa.RecordBatch) -> np.ndarray:
    words = Words.of(docs["text"])
    return _ratio(words.total(pc.utf8_is_upper(words.distinct)), docs["n_words"]) > 0.5


def _has_dominant_word(docs: pa.RecordBatch) -> np.ndarray:
    words = Words.of(docs["text"])
    max_counts = np.zeros(len(docs), np.int64)
    doc_word_keys, counts = count_by_key(
        offsets_to_segment_ids(words.offsets) << 32 | words.ids
    )
    np.maximum.at(max_counts, doc_word_keys >> 32, counts)
    return _ratio(max_counts, docs["n_words"]) > 0.3


def _is_mostly_bullet_lines(docs: pa.RecordBatch) -> np.ndarray:
    return (
        _ratio(
            pc.count_substring_regex(docs["text"], r"\n[ \t]*[-*•‣◦] "), docs["n_lines"]
        )
        > 0.8
    )


def _has_many_ellipsis_lines(docs: pa.RecordBatch) -> np.ndarray:
    return (
        _ratio(
            pc.count_substring_regex(docs["text"], r"(?m)(\.\.\.|…)[ \t\r]*$"),
            docs["n_lines"],
        )
        > 0.3
    )


def _has_broken_encoding(docs: pa.RecordBatch) -> np.ndarray:
    return _ratio(pc.count_substring(docs["text"], "\ufffd"), docs["word_chars"]) > 0.01


def _has_placeholder_text(docs: pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.match_substring(docs["text"], "lorem ipsum", ignore_case=True))


RULES: Mapping[str, Rule] = {
    "odd_word_length": _has_abnormal_word_length,
    "many_symbols": _has_many_symbols,
    "duplicate_lines": _has_many_duplicate_lines,
    "few_words_with_letters": _has_few_alphabetic_words,
    "shouting": _is_mostly_uppercase,
    "dominant_word": _has_dominant_word,
    "bullet_lines": _is_mostly_bullet_lines,
    "cut_off_lines": _has_many_ellipsis_lines,
    "broken_encoding": _has_broken_encoding,
    "filler_text": _has_placeholder_text,
}


@dataclass(frozen=True)
class CascadeStep:
    """A cascade rule with its rejection rate on the sample and its cost in CPU seconds per document."""

    name: str
    rule: Rule
    selectivity: float = 0.0
    cost: float = 0.0

    @property
    def rejections_per_second(self) -> float:
        """Documents rejected per CPU second, used to order the cascade."""
        return self.selectivity / max(self.cost, 1e-12)


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_size: int = 5000
) -> list[CascadeStep]:
    """Profile the rules on about ``sample_size`` random documents and sort by descending rejections per second.

    Rules that rejected nothing come last, cheapest first. Empty input preserves the given order.
    """

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_text_bytes(batch["text"], _SLICE_BYTES):
                sample = compute_base_metrics(batch["text"][chunk])
                if len(sample := sample.filter(pc.invert(sample["base_failed"]))):
                    yield pa.RecordBatch.from_pylist(
                        [
                            _profile_rule(name, rule, sample)
                            for name, rule in rules.items()
                        ]
                    )

    fraction = min(sample_size / max(docs.count(), 1), 1.0)
    rule_stats = (
        docs.sample(fraction, seed=0)
        .select(sanitized_text().alias("text"))
        .mapInArrow(
            profile_rules, "name string, tried bigint, rejected bigint, seconds double"
        )
        .groupBy("name")
        .agg(F.sum("rejected") / F.sum("tried"), F.sum("seconds") / F.sum("tried"))
    )
    stats_by_rule = {name: stats for name, *stats in rule_stats.collect()}
    steps = [
        CascadeStep(name, rule, *stats_by_rule.get(name, ()))
        for name, rule in rules.items()
    ]
    return sorted(steps, key=lambda step: (-step.rejections_per_second, step.cost))


def apply_cascade(docs: DataFrame, steps: Sequence[CascadeStep]) -> DataFrame:
    """Add quality metrics and the cascade result to every row. Rows are evaluated independently, without a shuffle.

    The new columns are those of ``compute_base_metrics`` except ``n_lines``, then ``kept``, and
    ``rejected_by``: ``base``, the name of the first step that rejects the row, or null. A null or empty
    text has zero for every metric and fails the base check.
    """

    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items())
    )
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _evaluate_rules(texts[chunk], steps)
                for chunk in slice_by_text_bytes(texts, _SLICE_BYTES)
            ]
        )

    result = evaluate_batch(sanitized_text())
    return docs.withColumns({name: result[name] for name in _RESULT_TYPES})


def compute_base_metrics(texts: pa.Array) -> pa.RecordBatch:
    """Return each ``text`` with the base metrics computed for every document.

    These are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_lines``, the lines
    with a word; ``n_dup_lines``, those that duplicate an earlier line; ``n_repeat_words``, the words in
    trigrams that occur more than once; and ``base_failed``, set if the text is too short or too repetitive.
    """
    words = Words.of(texts)
    trigrams = words.windows(3)
    is_repeated = pd.Index(
        offsets_to_segment_ids(trigrams.offsets) << 32 | trigrams.ids()
    ).duplicated(keep=False)
    n_repeat_words = segment_sums(trigrams.covered_words(is_repeated), words.offsets)

    lines = pc.split_pattern(texts, "\n")
    offsets = lines.offsets.to_numpy()
    has_word = np.asarray(pc.match_substring_regex(lines.values, WORD_PATTERN))
    is_duplicate = pd.Index(
        offsets_to_segment_ids(offsets) << 32
        | lines.values.dictionary_encode().indices.to_numpy()
    ).duplicated()
    return pa.record_batch(
        {
            "text": texts,
            "n_words": words.counts,
            "word_chars": words.total(pc.utf8_length(words.distinct)),
            "n_symbols": words.total(
                pc.count_substring_regex(words.distinct, SYMBOL_PATTERN)
            ),
            "n_lines": segment_sums(has_word, offsets),
            "n_dup_lines": segment_sums(has_word & is_duplicate, offsets),
            "n_repeat_words": n_repeat_words,
            "base_failed": (words.counts < MIN_WORDS)
            | (100 * n_repeat_words > MAX_REPEAT_PERCENT * words.counts),
        }
    )


def _evaluate_rules(texts: pa.Array, steps: Sequence[CascadeStep]) -> pa.StructArray:
    docs = compute_base_metrics(texts)
    is_kept = ~np.asarray(docs["base_failed"])
    rejected_by = np.where(is_kept, None, "base")
    for step in steps:
        if is_kept.any():
            rejected_indices = np.flatnonzero(is_kept)[step.rule(docs.filter(is_kept))]
            is_kept[rejected_indices], rejected_by[rejected_indices] = False, step.name
    docs = docs.append_column("kept", pa.array(is_kept)).append_column(
        "rejected_by", pa.array(rejected_by, pa.string())
    )
    return docs.select(list(_RESULT_TYPES)).to_struct_array()


def _profile_rule(name: str, rule: Rule, sample: pa.RecordBatch) -> dict:
    start_time = time.thread_time()
    n_rejected = int(rule(sample).sum())
    return {
        "name": name,
        "tried": len(sample),
        "rejected": n_rejected,
        "seconds": time.thread_time() - start_time,
    }


def _ratio(numerator: np.ndarray | pa.Array, denominator: pa.Array) -> np.ndarray:
    return np.asarray(numerator) / np.asarray(denominator)
