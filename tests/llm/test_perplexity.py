"""Tests for the sharded Kneser-Ney model against a recursive reference implementation."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from plantgauge.llm.arrays import pack_sorted, count_by_composite_key, unpack_sorted
from plantgauge.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    ShardScorer,
    Smoothing,
    estimate_discounts,
    sum_into_pages,
    train_model,
)
from plantgauge.llm.perplexity import classify_by_perplexity, score_documents
from plantgauge.llm.queries import document_perplexities
from plantgauge.llm.tables import read_corpus_table
from tests.llm.corpus import BLANK_TEXTS, documents, split_words
from tests.support import assert_same_rows, settings, collect_tuples


def zipf_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(n_words))


TRUSTED = [(n, zipf_text(n, 1 + 7 * n), ("aa", "bb", None)[n % 3]) for n in range(60)]
TRUSTED += [(60, "", "aa"), (61, "x", "cc")]
SCORED = [
    *[(n, zipf_text(-n, n), ("aa", "bb", None)[n % 3]) for n in range(1, 40)],
    *[TRUSTED[9]] * 2,
    *[(70, text, "aa") for text in BLANK_TEXTS],
    (None, "never seen before", "aa"),
    (None, "w1", "cc"),
    (71, "w1 w2", "untrained"),
    (72, zipf_text(72, 50_000), "bb"),
]


class ReferenceModel:
    def __init__(self, texts):
        frequencies = Counter(word for text in texts for word in split_words(text))
        self.known = {word for word, count in frequencies.items() if count > 1}
        self.n_unknown = len(frequencies) - len(self.known)
        self.following = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(
            ngram
            for text in texts
            if split_words(text)
            for ngram in self.trigrams(text)
        )
        for context_length in (2, 1, 0):
            self.discounts[context_length] = estimate_discounts(
                np.bincount(list(counts.values()), minlength=5)[1:5]
            )
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text):
        words = [
            "<s>",
            "<s>",
            *(word if word in self.known else "<unk>" for word in split_words(text)),
            "</s>",
        ]
        return list(zip(words, words[1:], words[2:]))

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.known) + 2)
        )
        counts = self.following[context]
        discounts = self.discounts[len(context)]
        if not counts:
            return lower_order_prob
        backoff_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            counts[word]
            - discounts[min(counts[word], 3)]
            + backoff_mass * lower_order_prob
        ) / counts.total()

    def perplexity(self, text):
        ngrams = Counter(self.trigrams(text))
        divisors = {
            ngram: self.n_unknown + 1 if ngram[2] == "<unk>" else 1 for ngram in ngrams
        }
        log_prob = sum(
            n * math.log(self.probability(ngram[:2], ngram[2]) / divisors[ngram])
            for ngram, n in ngrams.items()
        )
        return math.exp(-log_prob / ngrams.total())


@pytest.fixture(scope="module")
def model(spark):
    return train_model(
        documents(spark, TRUSTED, extra=["word", "count"]), words_per_shard=500
    )


def test_estimate_discounts_returns_expected_values():
    assert estimate_discounts(np.array([100, 50, 20, 10])) == pytest.approx(
        [0, 0.5, 1.4, 2]
    )
    assert tuple(estimate_discounts(np.array([3, 0, 0, 0]))) == FALLBACK_DISCOUNTS


def assert_matches_reference_scores(spark, model):
    references = {
        lang: ReferenceModel([row[1] for row in TRUSTED if row[2] == lang])
        for lang in ("aa", "bb", "cc", None)
    }
    expected = [
        (
            doc_id,
            lang,
            n := len(split_words(text)),
            references[lang].perplexity(text) if n and lang in references else None,
        )
        for doc_id, text, lang in SCORED
    ]
    docs = documents(spark, SCORED, extra=["shard", "perplexity"])
    assert_same_rows(
        collect_tuples(score_documents(docs, model, trigrams_per_lane=3000)),
        expected,
        tolerance=1e-6,
    )


def test_sharded_scores_match_reference(spark, model):
    assert_matches_reference_scores(spark, model)


@pytest.mark.parametrize("head_bytes", [0, 1000])
def test_scores_match_reference_when_vocabulary_exceeds_broadcast_limit(
    spark, head_bytes
):
    model = train_model(
        documents(spark, TRUSTED), words_per_shard=500, head_bytes=head_bytes
    )
    assert model.vocabulary.tail.count() > 100
    assert_matches_reference_scores(spark, model)


def test_word_seen_twice_in_large_corpus_is_in_vocabulary(spark):
    texts = [zipf_text(n, 5000) for n in range(50)] + ["w1 seldom w2"] * 2
    model = train_model(documents(spark, [(0, text, "aa") for text in texts]))
    reference = ReferenceModel(texts)
    rows = [
        (0, "w1 seldom w2", "aa"),
        (1, "w1 unseen w2", "aa"),
        (2, zipf_text(0, 500), "aa"),
    ]
    scores = dict(
        collect_tuples(
            score_documents(documents(spark, rows), model), "doc_id", "perplexity"
        )
    )
    assert scores[0] < scores[1]
    assert scores == pytest.approx(
        {doc_id: reference.perplexity(text) for doc_id, text, _ in rows}, rel=1e-6
    )


def test_scores_match_reference_when_counts_span_multiple_pages(spark):
    model = train_model(
        documents(spark, TRUSTED), words_per_shard=500, grams_per_page=20
    )
    assert {
        order
        for order, page in collect_tuples(model.counts, "order", "page")
        if page > 3
    } == {2, 3}
    assert_matches_reference_scores(spark, model)


def test_shard_aggregation_and_load_use_under_50_bytes_per_trigram():
    rng = np.random.default_rng(0)
    n_parts = 20
    part_size = 20_000
    parts = [
        pack_sorted(*count_by_composite_key(rng.integers(0, 100_000, (3, part_size))))
        for _ in range(n_parts)
    ]
    smoothing = Smoothing(
        {3: np.array(FALLBACK_DISCOUNTS)}, np.zeros(1, np.int64), 1.0, 1
    )
    tracemalloc.start()
    try:
        ShardScorer({3: list(sum_into_pages(parts, 5000))}, smoothing, 100_000)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 50 * n_parts * part_size


def test_scoring_preserves_session_config(spark, model):
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "99m"}):
        original_conf = spark.conf.getAll
        assert score_documents(documents(spark, SCORED[:3]), model).count() == 3
        assert spark.conf.getAll == original_conf


def test_counting_and_packing_support_large_word_ids():
    ngrams = np.random.default_rng(0).choice(
        [0, 1, 1 << 20, 1 << 32, 1 << 62], (3, 2000)
    )
    distinct, counts = unpack_sorted(pack_sorted(*count_by_composite_key(ngrams)))
    assert list(zip(zip(*distinct), counts)) == sorted(Counter(zip(*ngrams)).items())


def test_quantile_threshold_is_computed_per_language(spark, model):
    rows = classify_by_perplexity(
        documents(spark, SCORED), model, keep_share=0.5
    ).collect()
    assert len(rows) == len(SCORED)
    for row in rows:
        if row.perplexity is None:
            assert row.kept == (row.lang == "untrained")
        else:
            median = np.median(
                [
                    other.perplexity
                    for other in rows
                    if other.lang == row.lang and other.perplexity
                ]
            )
            assert (row.threshold, row.kept) == (
                pytest.approx(median),
                row.perplexity <= median,
            )


def test_empty_input(spark):
    assert (
        classify_by_perplexity(
            documents(spark, []), train_model(documents(spark, []))
        ).collect()
        == []
    )


def test_classifies_held_out_documents_by_quality(spark, medium_data):
    labeled_df = document_perplexities(spark, medium_data).join(
        read_corpus_table(spark, medium_data, "labels"), "doc_id"
    )
    held_out = collect_tuples(
        labeled_df.filter("quality = 0 OR toxic = 1"), "quality", "kept"
    )
    good_keep_rate, bad_keep_rate = (
        np.mean([kept for quality, kept in held_out if quality == label])
        for label in (1, 0)
    )
    assert good_keep_rate > 0.95 and bad_keep_rate < 0.5
