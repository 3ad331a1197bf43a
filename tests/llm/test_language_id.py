"""Tests for language identification on held-out and edge-case texts."""

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from plantgauge.llm import language_id
from plantgauge.llm.arrays import HASH_MULTIPLIER, mix
from plantgauge.llm.language_id import (
    NGRAM_SIZES,
    PROBES,
    SLOT_BITS,
    LanguageFilters,
    identify_languages,
    keep_languages,
    train_filters,
)
from plantgauge.llm.queries import document_languages
from plantgauge.llm.tables import read_documents
from tests.llm.corpus import SYLLABLES, BLANK_TEXTS, arrow_documents, documents, prose
from tests.support import add_file, physical_plan, collect_tuples

TRAINING = [(n, prose(n, 300, lang), lang) for lang in SYLLABLES for n in range(5)]

# Synthetic texts with frequently repeated n-grams, mostly unique n-grams, or none at all.
EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "a",
    "a",
    "12 + 3!",
    "It's a\x00b--c\xa0D. 🔧x 𝐀𝐁 ﬁn 漢字",
]
MANY_LETTERS = "".join(map(chr, [*range(0x4E00, 0x9FA0), *range(0x20000, 0x2A6D0)]))
TEXTS = {
    "repetitive": [
        *EDGE_CASE_TEXTS,
        prose(1, 20_000, syllables=6),
        prose(2, 50, "ру").upper(),
        prose(3, 50, "br"),
    ],
    "varied": [*EDGE_CASE_TEXTS, MANY_LETTERS[:5000]],
    "vast alphabet": [MANY_LETTERS, "ab" * 40_000],
    "wordless": ["", " \t\n"],
}


@pytest.fixture(scope="module")
def filters(spark):
    return train_filters(
        documents(
            spark,
            [*TRAINING, (None, "unlabelled", None), (9, None, "xx"), (9, "12", "xx")],
        )
    )


def test_accuracy_on_held_out_documents(spark, medium_data):
    predictions = document_languages(spark, medium_data).join(
        read_documents(spark, medium_data), "doc_id"
    )
    pairs = collect_tuples(predictions.filter("held_out").select("lang", "lang_pred"))
    assert len(pairs) > 250
    assert sum(lang == lang_pred for lang, lang_pred in pairs) / len(pairs) > 0.98


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    # Only document 2 is held out: the CRC-32 of "2" has a remainder of 1, and that of "1" does not.
    add_file(
        tmp_path,
        "documents",
        arrow_documents([(1, prose(1, 50), "ka"), (2, prose(2, 50, "br"), "br")]),
    )
    actual = collect_tuples(
        document_languages(spark, str(tmp_path)), "doc_id", "held_out", "lang_pred"
    )
    assert sorted(actual) == [(1, False, "ka"), (2, True, "ka")]


def test_handles_edge_case_rows(spark, filters):
    rows = [(1, text) for text in (*BLANK_TEXTS, "12 + 3!")] + [
        (None, prose(0, 9, "br").upper(), "ka")
    ] * 2
    rows += [(2, "漢字"), (3, prose(1, 1000) + " " + prose(2, 400_000, "ру"))]
    result = identify_languages(
        documents(spark, rows, extra=["score", "gram"]), filters
    )
    languages, scores, extra_values = zip(
        *collect_tuples(result, "lang_pred", "score", "gram")
    )
    assert languages == ("und",) * 4 + ("br", "br", filters.languages[0], "ру")
    assert scores[:4] == (0, 0, 0, 0) and scores[6] == 0 and 0.9 < scores[7] <= 1
    assert set(extra_values) == {"gram"} and "Exchange" not in physical_plan(result)


def test_score_corrects_for_bloom_filter_false_positives(spark):
    small_filters = train_filters(
        documents(spark, [(1, prose(1, 3000, "br"), "br"), (2, "kaki kuta", "ka")]),
        slot_bits=11,
    )
    assert small_filters.false_positive_rates[0] > 0.15
    unseen_text = " ".join(
        chr(0x4E00 + offset) + chr(0x5E00 + offset) for offset in range(3000)
    )
    assert small_filters.predict(pa.array([unseen_text]))[0]["score"].as_py() < 0.03


def test_supports_more_than_eight_languages(spark):
    rows = [
        (n, "".join(chr(0x4E00 + 5 * n + offset) for offset in range(5)), f"l{n}")
        for n in range(20)
    ]
    model = train_filters(documents(spark, rows))
    assert model.predict(pa.array([row[1] for row in rows])).field(
        "lang_pred"
    ).to_pylist() == [row[2] for row in rows]


def test_keep_languages_returns_matching_rows_unchanged(spark, filters):
    docs = documents(
        spark,
        [(1, prose(7, 20)), (2, prose(7, 20, "br")), (3, "漢字 漢字"), (4, None)],
        ["lang_pred"],
    )
    assert keep_languages(docs, filters).collect() == docs.collect()[:2]
    assert collect_tuples(keep_languages(docs, filters, wanted=["br"]), "doc_id") == [
        (2,)
    ]


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = train_filters(documents(spark, []))
    assert identify_languages(documents(spark, []), empty_model).collect() == []
    assert collect_tuples(
        identify_languages(documents(spark, [(1, "word")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def reference_ngrams(text):
    """Compute a text's n-gram hashes one at a time, as a reference implementation."""
    normalized = "".join(
        char if char.isalpha() else "\0" for char in f" {text} ".lower()
    )
    ngrams = [
        normalized[start : start + size]
        for size in NGRAM_SIZES
        for start in range(len(normalized) - size + 1)
    ]
    hashes = [
        sum(
            ord(char) * int(HASH_MULTIPLIER) ** power
            for power, char in enumerate(reversed(ngram))
        )
        % 2**64
        for ngram in ngrams
        if ngram.strip("\0") and "\0" not in ngram[1:-1]
    ]
    return mix(np.array(hashes, np.uint64)).view(np.int64)


def count_ngrams(texts):
    batch = pa.record_batch({"lang": ["xx"] * len(texts), "text": pa.array(texts)})
    counts = Counter()
    for partial_counts in language_id._count_ngrams([batch]):
        counts.update(
            dict(
                zip(partial_counts["gram"].to_pylist(), partial_counts["n"].to_pylist())
            )
        )
    return counts


@pytest.mark.parametrize("kind", TEXTS)
def test_counts_and_scores_match_reference(kind):
    ngrams = [reference_ngrams(text) for text in TEXTS[kind]]
    assert count_ngrams(TEXTS[kind]) == Counter(np.concatenate(ngrams).tolist())

    mask = np.random.default_rng(0).integers(0, 2, 1 << SLOT_BITS, np.uint8)
    hits = [
        np.all(
            [
                mask[(hashes >> probe * SLOT_BITS) % len(mask)]
                for probe in range(PROBES)
            ],
            axis=0,
        )
        for hashes in ngrams
    ]
    scores = (
        LanguageFilters(("xx",), mask[None], np.zeros(1))
        .predict(pa.array(TEXTS[kind]))
        .field("score")
    )
    assert scores.to_pylist() == [
        doc_hits.sum() / max(len(doc_hits), 1) for doc_hits in hits
    ]


def test_training_ignores_nulls_and_counts_duplicates(spark):
    rows = [
        (1, "kata", "aa"),
        *[(2, "kata", "bb")] * 2,
        (3, None, "cc"),
        (4, "", "cc"),
        (None, "kata miro", None),
    ]
    model = train_filters(documents(spark, rows))
    assert model.languages == ("bb", "aa")
    assert np.count_nonzero(model.masks) == PROBES * len(set(reference_ngrams("kata")))


def test_shared_ngrams_are_not_rehashed_per_word(filters, monkeypatch):
    texts = [prose(1, 20_000, syllables=6)]
    mix_spy = Mock(wraps=mix)
    monkeypatch.setattr(language_id, "mix", mix_spy)
    n_distinct = len(count_ngrams(texts))
    filters.predict(pa.array(texts))
    assert sum(call.args[0].size for call in mix_spy.call_args_list) < 10 * n_distinct
