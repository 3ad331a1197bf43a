"""Candidate secret patterns, and the features a forest classifier uses to separate secrets from false positives.

Features are Spark SQL expressions over a struct ``c`` with the candidate's ``value``, the text
``before`` and ``after`` it, and the ``path`` of its document.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, desc, explode, lit, regexp_extract_all

from plantgauge.llm.columns import sanitized_text

# Keywords that indicate a credential, a non-secret identifier, and a placeholder, respectively.
SECRET_WORDS = (
    "auth",
    "bearer",
    "credential",
    "key",
    "passwd",
    "password",
    "pwd",
    "secret",
    "token",
)
NON_SECRET_WORDS = (
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "id",
    "integrity",
    "md5",
    "revision",
    "sha",
    "uuid",
)
PLACEHOLDER_WORDS = (
    "changeme",
    "dummy",
    "example",
    "here",
    "insert",
    "redacted",
    "replace",
    "sample",
    "xxxx",
    "your",
)

# Path substrings typical of configuration files, and of files with sample or generated values.
SETTINGS_PATHS = ("config", "credentials", "deploy", "env", "settings")
SAMPLE_PATHS = ("docs", "example", "fixture", "lock", "test")

CONTEXT_CHARS = 60

_PRIVATE_KEY_PATTERN = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----"
_QUOTED_VALUE_PATTERN = r"""(?<=[=:]["']|[=:] ["'])[^\s"']{8,}+(?=["'])"""
_UNQUOTED_VALUE_PATTERN = (
    r"""(?<=[=:]|[=:] )(?!//)[^\s"'`,;=@<>()][^\s"'`,;@<>()]{7,}+"""
)
_LONG_TOKEN_PATTERN = r"""[\w+/-]{20,}+(?:\.[\w-]{10,}+){0,2}(?:={1,2}+(?!["']?\w))?"""
CANDIDATE_PATTERN = rf"(?<!\w)(?:{_PRIVATE_KEY_PATTERN}|(?!\w{{2,12}}+://)(?:{_QUOTED_VALUE_PATTERN}|{_UNQUOTED_VALUE_PATTERN})|{_LONG_TOKEN_PATTERN})"

_WORD_LENGTHS = range(3, 9)


def frequent_words(docs: DataFrame, size: int = 3000) -> list[str]:
    """Build a dictionary for the corpus's languages from the short lowercase words with the highest document frequency."""
    pattern = rf"(?<!\S)[a-z]{{{_WORD_LENGTHS[0]},{_WORD_LENGTHS[-1]}}}+(?!\S)"
    matches = regexp_extract_all(sanitized_text(), lit(pattern), 0)
    words = docs.select(explode(array_distinct(matches)).alias("word"))
    return [
        row.word
        for row in words.groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
        .take(size)
    ]


def feature_sql(dictionary: Collection[str]) -> dict[str, str]:
    """Return each feature's SQL expression, keyed by name. Only ASCII alphabetic dictionary words are used."""
    known_words = {*dictionary, *SECRET_WORDS, *NON_SECRET_WORDS, *PLACEHOLDER_WORDS}
    word_literals = ", ".join(
        f"'{word.lower()}'"
        for word in sorted(known_words)
        if word.isascii() and word.isalpha()
    )
    lengths = f"sequence({_WORD_LENGTHS[0]}, {_WORD_LENGTHS[-1]})"
    longest_match = f"array_max(filter({lengths}, n -> n <= length(ahead) AND left(ahead, n) IN ({word_literals})))"
    # Count the characters covered by dictionary words, tracking how far earlier matches extend at each position.
    covered_chars = f"""aggregate(
        transform(regexp_extract_all(lower(c.value), '(?=([a-z]{{0,{_WORD_LENGTHS[-1]}}}))'), ahead -> {longest_match}),
        named_struct('reach', 0, 'covered', 0),
        (walk, word) -> named_struct(
            'reach', greatest(walk.reach - 1, word, 0),
            'covered', walk.covered + int(greatest(walk.reach - 1, word, 0) > 0)),
        walk -> walk.covered)"""

    def match_ratio(pattern: str) -> str:
        return f"regexp_count(c.value, '{pattern}') / greatest(length(c.value), 1)"

    def has_match(column: str, pattern: str) -> str:
        return f"int(lower({column}) RLIKE '{pattern}')"

    secret_pattern = "|".join(SECRET_WORDS)
    non_secret_pattern = "|".join(NON_SECRET_WORDS)
    separator = r"[^a-z0-9\\n]+"
    word_pattern = "[a-z0-9]+"
    return {
        "length": "length(c.value)",
        "class_transitions": match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "digit_transitions": match_ratio("[0-9](?=[a-zA-Z])|[a-zA-Z](?=[0-9])"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "repeat_transitions": match_ratio(r"(.)(?=\\1)"),
        "digit_share": match_ratio("[0-9]"),
        "hex_share": match_ratio("[0-9a-fA-F-]"),
        "dictionary_coverage": f"{covered_chars} / greatest(length(c.value), 1)",
        "placeholder_in_value": has_match("c.value", "|".join(PLACEHOLDER_WORDS)),
        "settings_path": has_match("c.path", "|".join(SETTINGS_PATHS)),
        "sample_path": has_match("c.path", "|".join(SAMPLE_PATHS)),
        "secret_word_next": has_match(
            "c.before",
            rf"(({secret_pattern})s?({separator}id|{separator}is)?{separator}|://[^/\\s]+:)$",
        ),
        "secret_word_near": has_match(
            "c.before",
            f"({secret_pattern})s?({separator}{word_pattern}){{0,3}}{separator}$",
        ),
        "harmless_word_next": has_match(
            "c.before", f"(?<![a-z])({non_secret_pattern})[0-9]*{separator}$"
        ),
        "assigned": has_match("c.before", r"[=:] ?[\\x22\\x27]?$"),
        "words_follow": has_match("c.after", r"^[ ,.]+\\pL"),
    }
