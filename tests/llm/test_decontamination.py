"""Tests for containment search against a brute-force comparison of all item-document pairs."""

import re

import pyarrow.parquet as pq

from plantgauge.llm.decontamination import drop_contaminated, find_contamination
from plantgauge.llm.queries import benchmark_contamination
from plantgauge.queries import sql_definition
from tests.llm.corpus import BLANK_TEXTS, documents, replace_words, prose
from tests.support import assert_matches_sql, sort_rows, physical_plan, collect_tuples

PROMPT = "answer the following question with one word"
ITEMS = [(n, prose(("item", n), 6 + 3 * n)) for n in range(40)]
ITEMS += [(100 + n, f"{PROMPT} {prose(('prompted', n), 12)}") for n in range(30)]
ITEMS += [
    ITEMS[5],
    (None, prose("unnamed", 14)),
    (200, "two words"),
    *[(201, text) for text in BLANK_TEXTS],
]


def shingles(text, size=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def extract_ngrams(text):
    return set().union(*(shingles(text, size) for size in range(1, 6)))


def make_items(spark, rows):
    return documents(spark, rows, extra=["doc", "hash"]).withColumnRenamed(
        "doc_id", "item_id"
    )


def test_contamination_matches_brute_force(spark):
    rows = [
        (n, f"{prose(n, 40)} {PROMPT} {replace_words(text, n, n % 3)}.")
        for n, (_, text) in enumerate(ITEMS[:70])
    ]
    # Boundary cases: documents that just reach 80% of an item's shingles, or fall one word short.
    for n, (_, text) in enumerate(ITEMS[:40]):
        min_words = -(-len(shingles(text)) * 4 // 5) + 4
        rows.append((300 + n, " ".join(text.split()[: min_words - n % 2])))
    rows += [
        (None, ITEMS[3][1].upper().replace(" ", ",\n")),
        rows[0],
        (400, prose("unnamed", 14)),
    ]
    rows += [
        (401, "Two words!"),
        (402, "just two words"),
        (403, f"{prose(0, 100_000)} {ITEMS[0][1]}"),
    ]
    rows += [(404, text) for text in BLANK_TEXTS]

    items = [
        (item_id, item_shingles)
        for item_id, text in set(ITEMS)
        if (item_shingles := shingles(text))
    ]
    expected = [
        (doc_id, item_id, n_shared, len(item_shingles), n_shared / len(item_shingles))
        for doc_id, doc_ngrams in (
            (doc_id, extract_ngrams(text)) for doc_id, text in set(rows)
        )
        for item_id, item_shingles in items
        if 100 * (n_shared := len(item_shingles & doc_ngrams))
        >= 80 * len(item_shingles)
    ]
    result = find_contamination(
        documents(spark, rows, extra=["item_id", "shingle"]), make_items(spark, ITEMS)
    )
    assert sort_rows(collect_tuples(result)) == sort_rows(expected)
    assert len(expected) > 50 and not re.search(
        "Python|Pandas|InArrow", physical_plan(result)
    )


def test_finds_short_items_in_long_documents(spark, tmp_path):
    items = [
        (1, "alpha"),
        (2, "beta gamma"),
        (3, "delta beta gamma"),
        (4, "one two three four"),
        (5, prose(5, 20)),
    ]
    rows = [
        (n, f"{prose(-n, 200)} {text.upper()}, {prose(-n, 9)}") for n, text in items
    ]
    rows += [
        (6, f"{prose(6, 50)} beta gamma"),
        (7, "alphabet gamma beta one two three and four"),
    ]
    docs = documents(spark, rows)
    benchmark = make_items(spark, items)
    result = find_contamination(docs, benchmark)
    assert sorted(collect_tuples(result, "doc_id", "item_id")) == [
        (1, 1),
        (2, 2),
        (3, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 2),
    ]
    assert collect_tuples(drop_contaminated(docs, benchmark), "doc_id") == [(7,)]

    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    pq.write_table(benchmark.toArrow(), tmp_path / "benchmark.parquet")
    assert_matches_sql(result, sql_definition(benchmark_contamination), str(tmp_path))


def test_empty_inputs_have_no_contamination(spark):
    docs = documents(spark, [(1, ITEMS[0][1])])
    assert drop_contaminated(docs, make_items(spark, [])).collect() == docs.collect()
    assert (
        find_contamination(documents(spark, []), make_items(spark, ITEMS[:2])).collect()
        == []
    )
