"""Synthetic labelled findings to bootstrap training until a team has triaged enough of its own.

Every value is generated from hashes. The labels follow the usual triage rules: the same
random string is a secret after ``token =`` but not after ``commit``, a key in a provider's
format is a secret in any context, and names, paths and placeholders never are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    elt,
    format_string,
    initcap,
    lit,
    lower,
    pmod,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sha2,
    split,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
)

from plantgauge.functions.draws import KeyedRandom
from plantgauge.llm.secret_features import (
    NON_SECRET_WORDS,
    PLACEHOLDER_WORDS,
    SAMPLE_PATHS,
    SECRET_WORDS,
    SETTINGS_PATHS,
)

_RANDOM = KeyedRandom("id", seed=0)

# Key prefixes of well-known providers, and the (opening, closing) delimiters around an assigned value.
_ISSUER_PREFIXES = ("AIza", "ghp_", "glpat-", "hf_", "sk-", "sk_live_", "xoxb-")
_ASSIGNMENT_DELIMITERS = (
    (" = ", ""),
    (' = "', '"'),
    (" = '", "'"),
    ("=", ""),
    (": ", ""),
    ('": "', '",'),
    (" ", ""),
)
_NAME_PREFIXES = ("", "", "", "api_", "access_", "client_", "db_", "private ")


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], size: int = 8000
) -> DataFrame:
    """Generate rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``, using ``dictionary`` for prose and names."""
    words = [*dictionary, *SETTINGS_PATHS, *SAMPLE_PATHS]
    hex_digits = concat(
        *[sha2(concat(col("id").cast("string"), lit(salt)), 512) for salt in "ab"]
    )
    base64 = regexp_replace(F.base64(unhex(hex_digits)), r"[\s=]", "")
    random_inputs = spark.range(size, numPartitions=1).select(
        "id",
        hex_digits.alias("hex"),
        base64.alias("base64"),
        regexp_replace(base64, "[+/]", "").alias("base62"),
        transform(lit([*range(8)]), lambda index: _random_choice(index, words)).alias(
            "words"
        ),
        _RANDOM.choice(
            "context", {"secret": 4, "harmless": 2, "other": 1, "prose": 3, "url": 0.5}
        ).alias("context"),
        _RANDOM.choice("place", {"settings": 1, "sample": 1, "other": 3}).alias(
            "place"
        ),
    )
    context = col("context")
    path_type = col("place")
    is_secret_context = context.isin("secret", "url")
    families = [
        (_provider_token_values(), lit(True)),
        (
            _opaque_values(),
            is_secret_context | ((context != "harmless") & (path_type != "sample")),
        ),
        (_digest_values(), is_secret_context),
        (_password_values(), is_secret_context & (path_type != "sample")),
        (_non_secret_values(), lit(False)),
    ]
    values, labels = zip(
        *[
            (value, label)
            for family_values, label in families
            for value in family_values
        ]
    )
    value_index = _random_index("family", len(values))

    name = (
        when(
            context == "secret",
            concat(
                _random_choice("prefix", _NAME_PREFIXES),
                _random_choice("name", SECRET_WORDS),
            ),
        )
        .when(context == "harmless", _random_choice("name", NON_SECRET_WORDS))
        .otherwise(_word_at(7))
    )
    name = when(_RANDOM.chance("upper", 0.3), upper(name)).otherwise(name)
    opening, closing = (
        _random_choice("naming", delimiters)
        for delimiters in zip(*_ASSIGNMENT_DELIMITERS)
    )
    prefix = when(context == "prose", "").when(
        context == "url", format_string("postgres://%s:", _word_at(7))
    )
    suffix = (
        when(context == "prose", "")
        .when(context == "url", "@localhost")
        .otherwise(closing)
    )
    directory = when(path_type == "settings", _random_choice("path", SETTINGS_PATHS))
    directory = directory.when(
        path_type == "sample", _random_choice("path", SAMPLE_PATHS)
    )
    return random_inputs.select(
        elt(value_index + 1, *values).alias("value"),
        concat_ws(
            " ", _word_at(5), _word_at(6), prefix.otherwise(concat(name, opening))
        ).alias("before"),
        concat(
            suffix, _random_choice("break", (" ", " ", "\n", ". ", "!! ")), _word_at(4)
        ).alias("after"),
        concat_ws("/", directory, lit("main")).alias("path"),
        array(*labels)[value_index].alias("is_secret"),
    )


def _provider_token_values() -> list[Column]:
    pem_template = "-----BEGIN %1$s-----\n%2$s\n%3$s\n-----END %1$s-----"
    return [
        concat(
            _random_choice("issuer", _ISSUER_PREFIXES),
            _random_length_prefix("base62", 24, 48),
        ),
        concat(lit("AKIA"), upper(_random_length_prefix("base62", 16, 16))),
        format_string(
            "eyJ%s.eyJ%s.%s",
            _random_length_prefix("base62", 17, 33),
            reverse("base62"),
            _random_length_prefix("base64", 43, 43),
        ),
        format_string(pem_template, lit("PRIVATE KEY"), "base64", reverse("base62")),
    ]


def _opaque_values() -> list[Column]:
    return [
        _random_length_prefix("base62", 20, 64),
        _random_length_prefix("base62", 32, 40),
        _random_length_prefix("base64", 24, 88),
    ]


def _digest_values() -> list[Column]:
    hex_digest = substring(
        "hex", 1, _random_choice("digits", ("32", "40", "64")).cast("int")
    )
    uuid = regexp_replace("hex", "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5")
    return [hex_digest, hex_digest, upper(hex_digest), uuid]


def _password_values() -> list[Column]:
    return [
        translate(_random_length_prefix("base64", 10, 20), "+/aeiAE", "!#$%&*?"),
        concat(
            initcap(_word_at(0)),
            _number(2, 4),
            _word_at(1),
            _random_choice("mark", "!#$"),
        ),
    ]


def _non_secret_values() -> list[Column]:
    name_parts = F.slice("words", 1, 3 + _random_index("parts", 4))
    placeholder = concat_ws(
        "_",
        _random_choice("hint", PLACEHOLDER_WORDS),
        _random_choice("what", SECRET_WORDS),
        _word_at(0),
    )
    return [
        array_join(name_parts, ""),
        initcap(array_join(name_parts, "")),
        concat(_word_at(0), _word_at(1)),
        concat(
            _word_at(0),
            _random_length_prefix(
                lower(translate("base62", "0123456789", "aeiouaeiou")), 8, 24
            ),
        ),
        array_join(transform(name_parts, lambda word: initcap(word)), ""),
        replace(array_join(name_parts, " "), lit(" "), _random_choice("joint", "_-/.")),
        upper(array_join(name_parts, "_")),
        concat(array_join(name_parts, "/"), lit("-"), _number(1, 6)),
        when(
            _RANDOM.chance("variable", 0.5), format_string("${%s}", upper(placeholder))
        ).otherwise(placeholder),
        _random_length_prefix(repeat(_random_choice("filler", "xX*0-_"), 40), 8, 40),
        concat_ws(
            "-",
            _number(8, 18),
            when(_RANDOM.chance("groups", 0.5), reverse(_number(4, 12))),
        ),
    ]


def _random_index(salt: Column | str, size: int) -> Column:
    return pmod(F.hash("id", lit(salt)), lit(size))


def _random_choice(salt: Column | str, options: Sequence[str]) -> Column:
    # Splitting a single literal is much faster to build than one literal per option.
    return split(lit("\t".join(options)), "\t")[_random_index(salt, len(options))]


def _word_at(index: int) -> Column:
    return col("words")[index]


def _random_length_prefix(
    text: Column | str, min_length: int, max_length: int
) -> Column:
    return substring(
        text, 1, min_length + _random_index("length", max_length - min_length + 1)
    )


def _number(min_length: int, max_length: int) -> Column:
    return _random_length_prefix(translate("hex", "abcdef", ""), min_length, max_length)
