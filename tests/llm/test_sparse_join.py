"""Tests that the Bloom-filtered join matches a regular join and shuffles few unmatched rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, count, count_if

from plantgauge.llm import sparse_join, warc
from plantgauge.llm.decontamination import drop_contaminated
from plantgauge.llm.near_dedup import drop_near_duplicates
from plantgauge.llm.sparse_join import split_by_bloom_filter, sparse_lookup

# The non-key column names deliberately collide with the Bloom filter's internal columns.
COLUMNS = "key bigint, word string, bits int, row string"
ROWS = [
    (1, "a", 1, None),
    (1, "a", 1, None),
    (2, None, None, "b"),
    (3, "", 0, ""),
    (None, "c", 4, "d"),
]


@pytest.fixture
def too_large(monkeypatch):
    monkeypatch.setattr(sparse_join, "fits_broadcast", lambda df: False)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_matches_regular_join(spark, too_large, how):
    df = spark.createDataFrame(ROWS, COLUMNS)
    lookup_df = spark.createDataFrame(
        [(1, "x"), (1, "y"), (3, None), (9, "z"), (None, "n")],
        "key bigint, filled string",
    )
    actual = sparse_lookup(df, lookup_df, "key", how)
    expected = df.join(lookup_df, "key", how)
    assert actual.columns == expected.columns and Counter(actual.collect()) == Counter(
        expected.collect()
    )


def test_empty_input_on_either_side(spark, too_large):
    assert sparse_lookup(spark.range(5), spark.range(0), "id", "left_anti").count() == 5
    assert sparse_lookup(spark.range(0), spark.range(5), "id").count() == 0


@pytest.mark.parametrize(("words", "most_passing"), [(256, 2_500), (1, 100_000)])
def test_bloom_filter_has_no_false_negatives(spark, words, most_passing):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 100), "id", words
    )
    n_candidates, n_matches = candidates_df.agg(
        count("*"), count_if(col("id") % 100 == 0)
    ).first()
    assert (
        n_matches == 1_000
        and n_candidates <= most_passing
        and n_candidates + unmatched_df.count() == 100_000
    )


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="same type"):
        split_by_bloom_filter(
            spark.range(1), spark.range(1).select(col("id").cast("int")), "id"
        )


def test_dedup_and_decontamination_above_broadcast_limit(spark, too_large):
    text_a, text_b = (" ".join(f"{prefix}{i}" for i in range(60)) for prefix in "ab")
    rows = [(1, text_a), (1, text_a), (2, f"{text_a} end"), (3, text_b), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark_df = spark.createDataFrame(
        [(7, " ".join(text_b.split()[20:32]))], "item_id bigint, text string"
    )
    assert Counter(row.doc_id for row in drop_near_duplicates(docs).collect()) == {
        1: 1,
        3: 1,
        None: 1,
    }
    assert Counter(
        row.doc_id for row in drop_contaminated(docs, benchmark_df).collect()
    ) == {1: 2, 2: 1, None: 1}


def test_warc_round_trip_above_broadcast_limit(spark, too_large, tmp_path):
    rows = [(1, None, "<p>twice"), (2, None, "<p>once"), (3, None, "<p>twice")]
    warc.write_archives(
        spark.createDataFrame(rows, "page_id bigint, url string, html string"),
        str(tmp_path),
    )
    records = (
        warc.restore_payloads(warc.read_archives(spark, str(tmp_path)))
        .orderBy("page_id")
        .collect()
    )
    assert [record.record_type for record in records] == [
        "response",
        "response",
        "revisit",
    ]
    assert [record.payload.decode() for record in records] == [
        html for _, _, html in rows
    ]
