"""Predefined corpus queries: functions of ``(spark, data_dir)`` that apply one operator to a whole table.

Corpus-sized outputs, such as texts and token ids, are returned as SHA-256 digests. Where a result can
be expressed in SQL, a DuckDB file named after the query sits alongside it as the reference for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    assert_true,
    col,
    crc32,
    format_string,
    octet_length,
    sha2,
    size,
    substring_index,
)

from plantgauge.llm import bpe, warc
from plantgauge.llm.columns import sanitized_text
from plantgauge.llm.decontamination import find_contamination
from plantgauge.llm.kneser_ney import train_model
from plantgauge.llm.language_id import identify_languages, train_filters
from plantgauge.llm.lsh_forest import LshForest
from plantgauge.llm.near_dedup import near_duplicate_groups
from plantgauge.llm.perplexity import classify_by_perplexity
from plantgauge.llm.quality_rules import apply_cascade, plan_cascade
from plantgauge.llm.secret_scan import scan_for_secrets, train_baseline_forest
from plantgauge.llm.sparse_join import sparse_lookup
from plantgauge.llm.substring_dedup import remove_repeated_passages
from plantgauge.llm.tables import read_corpus_table, read_documents
from plantgauge.llm.token_counts import count_tokens
from plantgauge.llm.tokenizer import ByteBpe
from plantgauge.sources.workspace import resolve_output_dir

CONTEXT_TOKENS = 1024


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on two thirds of them and marking the rest as held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 3
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    filters = train_filters(docs.filter(~col("held_out")))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of secrets in each document and the digest of its redacted text."""
    docs = read_documents(spark, data_dir)
    return scan_for_secrets(docs, train_baseline_forest(docs)).select(
        "doc_id",
        "n_candidates",
        size("secrets").alias("n_secrets"),
        "secrets",
        sha2("redacted", 256).alias("redacted_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each document and benchmark item that it contains."""
    return find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return bpe.encode(docs, ByteBpe.load(tokenizer_file), decoded_as="decoded").select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in 13-grams seen in an earlier document, and the digest of the remaining text."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics and whether it passes the quality rules."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    # Drop rejected_by: rule order depends on measured timings, so it is not deterministic across runs.
    return apply_cascade(docs, plan_cascade(docs)).drop("text", "rejected_by")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    return count_tokens(
        read_documents(spark, data_dir), ByteBpe.load(tokenizer_file)
    ).select(
        "doc_id",
        octet_length(sanitized_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 80% on word bigrams."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), LshForest(shingle_words=2)
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on high-quality, non-toxic documents, and flag the worst 10% per language."""
    docs = read_documents(spark, data_dir)
    training_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1 AND toxic = 0")
        .select("doc_id")
    )
    return classify_by_perplexity(
        docs, train_model(sparse_lookup(docs, training_ids, "doc_id", "left_semi"))
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, and return the records read back from them."""
    archive_dir = resolve_output_dir(spark, output_dir)
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    error_message = format_string("%s at byte %d: %s", "archive", "offset", "error")
    records = warc.read_archives(spark, archive_dir).filter(
        assert_true(col("error").isNull(), error_message).isNull()
    )
    return records.select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("refers_to_page").alias("refers_to"),
    )
