"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plantgauge.llm.words import WORD_PATTERN

SYLLABLES = {
    "ka": ("ka", "ki", "ku", "ta", "to", "na", "mi", "ro", "su", "ya"),
    "br": ("brü", "sch", "pf", "ung", "ärg", "zw", "eich", "ölf", "ert", "gr"),
    "ру": ("ра", "ло", "ви", "ст", "ен", "жу", "ко", "мы", "ць", "де"),
}
BLANK_TEXTS = (None, "", " \t\r\n\x0b\x0c")

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def prose(seed: object, n_words: int, lang: str = "ka", syllables: int = 4) -> str:
    """Generate random text in a synthetic language, deterministic for a given seed."""
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, syllables)))
        for _ in range(n_words)
    )


def replace_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    words = text.split(" ")
    for index in random.Random(repr(seed)).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text into words using the ``WORD_PATTERN`` regex."""
    return re.findall(WORD_PATTERN, text or "")


def arrow_documents(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    return pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra: Sequence[str] = ()
) -> DataFrame:
    """Build a DataFrame from ``arrow_documents``, adding each ``extra`` column with its name as the value."""
    return (
        spark.createDataFrame(arrow_documents(rows))
        .coalesce(3)
        .select("*", *[lit(c).alias(c) for c in extra])
    )
