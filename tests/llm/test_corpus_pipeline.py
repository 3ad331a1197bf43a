"""Tests for the corpus pipeline, using a corpus that exercises every stage."""

import hashlib

import pyarrow as pa
from pyspark.sql.functions import length

import corpus_pipeline
from plantgauge.llm import bpe
from plantgauge.llm.secret_scan import REDACTION_MARKER
from plantgauge.llm.tokenizer import ByteBpe
from plantgauge.sources.workspace import materialize
from tests.llm.corpus import (
    BLANK_TEXTS,
    arrow_documents,
    documents,
    replace_words,
    prose,
)
from tests.support import add_file, sort_rows, collect_tuples

BENCHMARK_ITEM = prose("item", 30)
# Fake credential for testing.
TOKEN = hashlib.sha1(b"made up").hexdigest()

CLEAN = [(n, prose(n, 200, lang), lang) for n, lang in enumerate(("ka", "br") * 4)]
CLEAN += [
    (None, prose("unnamed", 50), "ka"),
    (20, prose("unlabelled", 50), None),
    (21, prose("long", 60_000), "ka"),
]
DOC_WITH_SECRET = (30, f'{prose(30, 40)} token = "{TOKEN}" {prose(31, 40)}', "ka")
FOREIGN = [(40, "漢字 " * 20, None), (41, "12 34", "ka")]
EMPTY = [(42 + n, text, "ka") for n, text in enumerate(BLANK_TEXTS)]
DUPLICATES = [
    CLEAN[0],
    (50, CLEAN[1][1], "br"),
    (51, replace_words(CLEAN[2][1], 0, 2), "ka"),
    (None, CLEAN[3][1], "br"),
]
CONTAMINATED = [(60, f"{prose(60, 300)} {BENCHMARK_ITEM}", "ka")]


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    add_file(
        tmp_path, "benchmark", pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]})
    )
    conflicting_columns = ["key", "row", "doc", "score", "count", "values", "token_ids"]

    def make_docs(rows):
        return documents(spark, rows, conflicting_columns).withColumn(
            "n_chars", length("text").cast("bigint")
        )

    redacted_doc = (
        DOC_WITH_SECRET[0],
        DOC_WITH_SECRET[1].replace(TOKEN, REDACTION_MARKER),
        DOC_WITH_SECRET[2],
    )
    expected_by_stage = [
        [*CLEAN, DOC_WITH_SECRET, *CONTAMINATED, *DUPLICATES],
        [*CLEAN, DOC_WITH_SECRET, *CONTAMINATED, *EMPTY],
        [*CLEAN, DOC_WITH_SECRET, *EMPTY * 3],
        [*CLEAN, redacted_doc, *EMPTY * 5],
    ]
    *cleaning_stages, (_, tokenize) = corpus_pipeline.STAGES
    docs = make_docs([*expected_by_stage[0], *FOREIGN])
    for (_, stage), expected in zip(cleaning_stages, expected_by_stage, strict=True):
        # The first stage drops empty texts, so add them back as duplicate rows before each stage.
        docs = materialize(
            stage(spark, docs.union(make_docs(EMPTY * 2)), str(tmp_path))
        )
        assert docs.columns == make_docs([]).columns
        assert sort_rows(collect_tuples(docs)) == sort_rows(
            collect_tuples(make_docs(expected))
        )

    decoded = bpe.decode(tokenize(spark, docs, str(tmp_path)), ByteBpe.load())
    expected = [(doc_id, text or "", True) for doc_id, text, _ in expected_by_stage[-1]]
    assert sort_rows(
        collect_tuples(decoded, "doc_id", "text", "lossless")
    ) == sort_rows(expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    add_file(
        tmp_path, "benchmark", pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]})
    )
    add_file(tmp_path, "documents", arrow_documents([]))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
