"""Corpus pipeline: language filtering, near-deduplication, decontamination, redaction and tokenization.

Each stage consumes the full output of the previous one. Its result is materialized to shared
storage, so downstream stages and retried tasks do not recompute earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, size

from plantgauge.llm import bpe
from plantgauge.llm.decontamination import drop_contaminated
from plantgauge.llm.language_id import keep_languages, train_filters
from plantgauge.llm.near_dedup import drop_near_duplicates
from plantgauge.llm.secret_scan import redact_secrets, train_baseline_forest
from plantgauge.llm.tables import read_corpus_table, read_documents
from plantgauge.llm.tokenizer import ByteBpe
from plantgauge.sources.workspace import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text matches any labelled language, regardless of their own label.

    Null texts, empty texts and texts without letters are dropped. If no document is labelled, no
    language can be detected and all documents are dropped.
    """
    return keep_languages(docs, train_filters(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the row with the smallest id.

    Null ids sort last. Texts without words are not duplicates of each other, but repeated rows are.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain 80% of a benchmark item's five-word shingles. Texts without words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return redact_secrets(docs, train_baseline_forest(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, and flag whether the round trip is lossless.

    Only ``doc_id``, ``lang`` and ``source`` are passed through. Null text is treated as empty.
    """
    digest = sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    encoded = bpe.encode(
        docs.select("doc_id", "lang", "source", digest, "text"),
        ByteBpe.load(),
        decoded_as="decoded",
    )
    is_lossless = sha2("decoded", 256) == col("text_sha256")
    return encoded.withColumns(
        {"n_tokens": size("token_ids").cast("bigint"), "lossless": is_lossless}
    ).drop("decoded")


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain the ``benchmark`` table."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
