"""Tests for BPE encoding, decoding and token counting against the ``tokenizers`` library."""

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from plantgauge.llm import bpe
from plantgauge.llm.queries import document_token_counts, token_round_trip
from plantgauge.llm.tables import read_documents
from plantgauge.llm.token_counts import TokenCounter, count_tokens
from plantgauge.llm.tokenizer import DEFAULT_FILE, ByteBpe
from tests.llm.corpus import BLANK_TEXTS, documents, prose
from tests.support import collect_tuples

FRAGMENTS = [
    *"'srelvtT a1!=\n\t\0\x1c\x85\xa0é漢😀",
    "  ",
    "ll",
    "the",
    "ing",
    "000",
    "<|",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=40).map(
        "".join
    ),
    min_size=1,
)
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "same",
    "same",
    "x" + "a" * 70_001,
    "q" + "=-" * 9000,
    " " * 999 + "x",
    prose(0, 250_000, "br"),
]


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@pytest.fixture(scope="module")
def cramped_counter(tokenizer):
    """Return a counter with tiny chunk, scan and transition cache limits to exercise boundary handling."""
    return TokenCounter(
        tokenizer, chunk_length=3, chunks_per_scan=7, max_transitions=500
    )


def reference_token_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_to_ids(texts, tokenizer):
    return [
        ids
        for _, batch_ids in bpe.encode_in_batches(pa.array(texts), tokenizer)
        for ids in batch_ids.to_pylist()
    ]


@settings(deadline=None)
@given(texts=TEXTS)
def test_ids_and_counts_match_reference_for_arbitrary_text(
    tokenizer, cramped_counter, library, texts
):
    expected = [reference_token_ids(library, text) for text in texts]
    assert encode_to_ids(texts, tokenizer) == expected
    assert cramped_counter.count(pa.array(texts)).tolist() == [
        len(ids) for ids in expected
    ]


def test_ids_and_counts_match_reference_for_random_token_sequences(tokenizer, library):
    rng = random.Random(0)
    texts = [
        library.decode(rng.choices(range(len(tokenizer.tokens)), k=8)).replace(
            " ", "", 5
        )
        for _ in range(500)
    ]
    expected = [reference_token_ids(library, text) for text in texts]
    assert encode_to_ids(texts, tokenizer) == expected
    assert TokenCounter(tokenizer).count(pa.array(texts)).tolist() == [
        len(ids) for ids in expected
    ]


def test_encodes_counts_and_decodes_edge_case_rows(spark, tokenizer, library):
    docs = documents(
        spark,
        [(None, text) for text in EDGE_CASE_TEXTS],
        extra=["token_ids", "n_tokens", "other"],
    )
    result = bpe.decode(bpe.encode(count_tokens(docs, tokenizer), tokenizer), tokenizer)
    expected = [
        (ids := reference_token_ids(library, text), len(ids), text or "", "other")
        for text in EDGE_CASE_TEXTS
    ]
    assert collect_tuples(result, "token_ids", "n_tokens", "text", "other") == expected


def test_replaces_invalid_utf8_bytes(spark, tokenizer):
    docs = spark.range(1).select(unhex(lit("61ff62")).cast("string").alias("text"))
    assert collect_tuples(bpe.encode(docs, tokenizer, decoded_as="text"), "text") == [
        ("a\ufffdb",)
    ]


def test_decoding_skips_unknown_ids_and_replaces_incomplete_characters(
    spark, tokenizer, library
):
    partial_emoji_ids = reference_token_ids(library, "😀")[:1]
    df = spark.createDataFrame(
        [(None,), ([64, None, -5, 10**6, 65],), (partial_emoji_ids,)],
        "token_ids array<int>",
    )
    assert collect_tuples(bpe.decode(df, tokenizer), "text") == [
        ("",),
        ("ab",),
        (library.decode(partial_emoji_ids),),
    ]


def test_empty_input(spark, tokenizer):
    assert (
        bpe.decode(
            bpe.encode(count_tokens(documents(spark, []), tokenizer), tokenizer),
            tokenizer,
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_queries_return_hashes_and_token_counts_per_document(
    spark, small_data, library
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = [
        (row.doc_id, row.text, reference_token_ids(library, row.text))
        for row in read_documents(spark, small_data).collect()
    ]
    assert sorted(collect_tuples(token_round_trip(spark, small_data))) == sorted(
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in docs
    )
    assert sorted(collect_tuples(document_token_counts(spark, small_data))) == sorted(
        (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
        for doc_id, text, ids in docs
    )
