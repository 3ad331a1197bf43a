"""Tests for secret detection and redaction. All credentials are synthetic, generated from random characters."""

import random
import re
import string

import pytest
from pyspark.sql.functions import col, expr

from plantgauge.llm.secret_examples import generate_synthetic_findings
from plantgauge.llm.secret_features import feature_sql, frequent_words
from plantgauge.llm.secret_scan import (
    REDACTION_MARKER,
    redact_secrets,
    scan_for_secrets,
    train_baseline_forest,
    train_forest,
)
from plantgauge.llm.tables import read_documents
from tests.llm.corpus import BLANK_TEXTS, documents
from tests.support import physical_plan, collect_tuples


def random_string(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def random_hex(seed, length=40):
    return random_string(seed, length, "0123456789abcdef")


@pytest.fixture(scope="module")
def forest(spark, small_data):
    return train_baseline_forest(read_documents(spark, small_data))


def extract_secrets(scanned_df):
    return [
        [row.text[span.start : span.start + span.length] for span in row.secrets]
        for row in scanned_df.collect()
    ]


def test_distinguishes_secrets_from_hashes_and_ids(spark, forest):
    cases = []
    for seed in range(20):
        secrets = [
            ('so token = "{}" and on', random_hex(seed)),
            ("export SERVICE_SECRET_ACCESS_KEY={}\n", random_string(seed, 40)),
            ("Authorization: Bearer {}", random_string(seed, 48)),
            ("someone pasted {} into the chat", "ghp_" + random_string(seed, 36)),
            ("url = mysql://admin:{}@host/db", random_string(seed, 14)),
        ]
        non_secrets = [
            f"fixed in commit {random_hex(seed)} last week",
            f"sha256: {random_hex(seed, 64)}",
            f"order {random_string(seed, 22, string.digits)} was sent",
        ]
        cases += [(template.format(value), [value]) for template, value in secrets] + [
            (text, []) for text in non_secrets
        ]
    detected = extract_secrets(
        scan_for_secrets(documents(spark, [(1, text) for text, _ in cases]), forest)
    )
    assert (
        sum(actual == expected for actual, (_, expected) in zip(detected, cases))
        / len(cases)
        >= 0.95
    )


def test_placeholders_and_names_are_candidates_but_not_secrets(spark, forest):
    texts = [
        'api_key = "YOUR_API_KEY_HERE"',
        "token: ${DEPLOY_TOKEN}",
        "see src/main/resources/application",
    ]
    result = scan_for_secrets(
        documents(spark, enumerate([*texts, "donaudampfschifffahrtsgesellschaft"])),
        forest,
    )
    assert collect_tuples(result, "n_candidates", "secrets") == [(1, [])] * 4


def test_redacts_only_secret_tokens_in_sample_corpus(spark, forest, medium_data):
    for text, redacted in collect_tuples(
        scan_for_secrets(read_documents(spark, medium_data), forest), "text", "redacted"
    ):
        assert redacted == re.sub("[0-9a-fA-F]{40}", REDACTION_MARKER, text)


def test_scans_and_redacts_edge_case_rows(spark, forest):
    values = [random_hex(seed) for seed in range(3000)]
    long_text = "".join(f'😀 {"filler " * 40}token = "{value}"\n' for value in values)
    docs = documents(
        spark,
        [(None, text) for text in (*BLANK_TEXTS, long_text, long_text)],
        ["row", "values", "a.b"],
    )
    result = scan_for_secrets(docs, forest)
    assert extract_secrets(result) == [[], [], [], values, values]
    assert not re.search("Exchange|Python|Pandas|InArrow", physical_plan(result))

    redacted = redact_secrets(docs, forest)
    assert redacted.drop("text").collect() == docs.drop("text").collect()
    assert [row.text for row in redacted.collect()] == [
        *BLANK_TEXTS,
        *[re.sub("[0-9a-f]{40}", REDACTION_MARKER, long_text)] * 2,
    ]
    assert scan_for_secrets(documents(spark, []), forest).collect() == []


def test_trains_forest_on_custom_labels(spark):
    findings = generate_synthetic_findings(spark, [], size=400).withColumn(
        "is_secret", col("path") == "main"
    )
    docs = documents(
        spark,
        [(1, random_hex(0), None, "main"), (2, random_hex(0), None, "tests/main")],
    )
    assert extract_secrets(
        scan_for_secrets(docs, train_forest(findings, [], trees=9))
    ) == [[random_hex(0)], []]
    with pytest.raises(ValueError, match="both"):
        train_forest(findings.where("is_secret"), [])


def test_features_match_expected_values(spark):
    dictionary = frequent_words(
        documents(spark, [(1, "plant plant gauge Upper"), (2, "gauge plant rare")]),
        size=2,
    )
    assert dictionary == ["gauge", "plant"]
    candidate = spark.sql(
        "SELECT struct('Plant7gaugeZ' AS value, 'key = ' AS before, '' AS after, 'docs' AS path) c"
    )
    features = candidate.select(
        *[expr(sql).alias(name) for name, sql in feature_sql(dictionary).items()]
    ).first()
    assert (
        features.length,
        features.class_transitions,
        features.dictionary_coverage,
    ) == (12, 5 / 12, 10 / 12)
    assert (
        features.secret_word_next,
        features.assigned,
        features.sample_path,
        features.words_follow,
    ) == (1, 1, 1, 0)
