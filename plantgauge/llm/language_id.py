"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. All filters use the same hashes and are
stored side by side, one bit per language in every slot, so ANDing the slots of an n-gram gives the
bitmask of all languages that contain it. A text's masks are summed per bit, each filter's expected
false positives are subtracted, and the language with the most remaining hits is predicted.
"""

from __future__ import annotations

import sys
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    bit_or,
    col,
    desc,
    explode,
    expr,
    lit,
    shiftright,
)

from plantgauge.llm.arrays import (
    HASH_MULTIPLIER,
    code_points,
    mix,
    sizes_to_offsets,
    segment_sums,
    group_indices_by_value,
    composite_sort_keys,
    count_by_key,
    slice_by_text_bytes,
)
from plantgauge.llm.columns import sanitized_text
from plantgauge.llm.words import Words
from plantgauge.sources.workspace import materialize

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)
PROBES = 3
# These limits cap the filters at 128 MiB; up to eight languages fit in 1 MiB.
SLOT_BITS = 20
MAX_LANGUAGES = 1024

_SLICE_BYTES = 2 << 20
_IS_LETTER = np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters. Bit ``i % 8`` of ``masks[i // 8]`` holds the filter for ``languages[i]``."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, languages: tuple[str, ...], masks: np.ndarray) -> LanguageFilters:
        """Create the filters, deriving each false-positive rate from the filter's fill ratio."""
        fill_ratios = [
            np.count_nonzero(masks[i // 8] & (1 << i % 8)) / masks.shape[1]
            for i in range(len(languages))
        ]
        return cls(languages, masks, np.array(fill_ratios) ** PROBES)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        words = Words.of(texts)
        ngrams = _extract_ngrams(words.distinct)
        n_ngrams = words.total(ngrams.count_per_word(True))
        slots = [
            (ngrams.hashes >> (probe * SLOT_BITS)) & (self.masks.shape[1] - 1)
            for probe in range(PROBES)
        ]

        best_index = np.zeros(len(texts), int)
        best_score = np.full(len(texts), -1.0)
        for index, fp_rate in enumerate(self.false_positive_rates):
            if index % 8 == 0:
                hit_masks = reduce(
                    np.bitwise_and,
                    (self.masks[index // 8].take(slot) for slot in slots),
                )
            hits = words.total(ngrams.count_per_word((hit_masks >> index % 8) & 1))
            score = np.maximum(hits / np.maximum(n_ngrams, 1) - fp_rate, 0) / max(
                1 - fp_rate, np.finfo(float).eps
            )
            is_better = (score > best_score) & (n_ngrams > 0)
            best_index[is_better], best_score[is_better] = index + 1, score[is_better]
        labels = pa.array([UNDETERMINED, *self.languages]).take(best_index)
        return pa.StructArray.from_arrays(
            [labels, best_score.clip(0, 1)], ["lang_pred", "score"]
        )


def train_filters(
    labelled_docs: DataFrame,
    min_share: float = 1e-5,
    max_ratio: float = 8.0,
    slot_bits: int = SLOT_BITS,
) -> LanguageFilters:
    """Build the filters from the ``text`` and ``lang`` columns. Rows with a null ``lang`` are ignored.

    Args:
        labelled_docs: The training documents. Duplicate rows count each time.
        min_share: Minimum relative frequency an n-gram needs in a language to be added to its
            filter. This limits each filter to ``1 / min_share`` entries.
        max_ratio: Exclude an n-gram if its relative frequency in another language is more than this
            many times higher. This keeps quotations and foreign boilerplate out of the filters.
        slot_bits: Each filter has ``2 ** slot_bits`` slots. Must not exceed ``SLOT_BITS``.

    Raises:
        ValueError: If there are more than ``MAX_LANGUAGES`` languages, or ``slot_bits`` exceeds ``SLOT_BITS``.
    """
    if slot_bits > SLOT_BITS:
        raise ValueError(f"slot_bits must be at most {SLOT_BITS}")
    texts = labelled_docs.where(col("lang").isNotNull()).select(
        "lang", sanitized_text().alias("text")
    )
    partial_counts = texts.mapInArrow(
        _count_ngrams, "lang string, gram bigint, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )

    # Sort by training data size so that prediction ties go to the language with the most text.
    totals = (
        counts.groupBy("lang")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    languages = [row.lang for row in totals]
    masks = np.zeros((-(-len(languages) // 8), 1 << slot_bits), np.uint8)
    if languages:
        index = (array_position(lit(languages), col("lang")) - 1).cast("int")
        share = col("n") / lit([float(row.n) for row in totals])[index]
        typical_ngrams = (
            counts.select("gram", index.alias("index"), share.alias("share"))
            .where(col("share") >= min_share)
            .withColumn("top_share", F.max("share").over(Window.partitionBy("gram")))
            .where(col("share") * max_ratio >= col("top_share"))
        )
        plane, slot, mask = (
            column.to_numpy()
            for column in _nonzero_slots(typical_ngrams, slot_bits).toArrow().columns
        )
        masks[plane, slot] = mask
    return LanguageFilters.of(tuple(languages), masks)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row. Reads only ``text`` and requires no shuffle.

    The score is the estimated fraction of the text's n-grams that are typical of the language. If the
    text has no letters, or the model has no languages, the result is ``und`` with score 0. Ties go to
    the language with more training text, then to the first by name.
    """
    prediction = _prediction_column(docs, filters)
    return docs.withColumns(
        {"lang_pred": prediction.lang_pred, "score": prediction.score}
    )


def keep_languages(
    docs: DataFrame,
    filters: LanguageFilters,
    wanted: Collection[str] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` and whose score is at least ``min_score``.

    ``wanted`` defaults to all trained languages. Rows are returned unchanged.
    """
    prediction = _prediction_column(docs, filters)
    languages = list(filters.languages if wanted is None else wanted)
    return docs.where(
        prediction.lang_pred.isin(languages) & (prediction.score >= min_score)
    )


def _prediction_column(docs: DataFrame, filters: LanguageFilters) -> Column:
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_filters.value.predict(texts[chunk])
                for chunk in slice_by_text_bytes(texts, _SLICE_BYTES)
            ]
        )

    return predict_language(sanitized_text())


def _nonzero_slots(typical_ngrams: DataFrame, slot_bits: int) -> DataFrame:
    """Return ``plane``, ``slot`` and ``mask`` for every nonzero byte of the filters."""
    slots = [
        shiftright("gram", probe * SLOT_BITS).bitwiseAND((1 << slot_bits) - 1)
        for probe in range(PROBES)
    ]
    return (
        typical_ngrams.select("index", explode(array(*slots)).alias("slot"))
        .groupBy(shiftright("index", 3).alias("plane"), "slot")
        .agg(bit_or(expr("shiftleft(1, index % 8)")).alias("mask"))
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for lang_index, row_indices in group_indices_by_value(
            languages.indices.to_numpy()
        ):
            texts = batch["text"].take(row_indices)
            for chunk in slice_by_text_bytes(texts, _SLICE_BYTES):
                words = Words.of(texts[chunk])
                for ngrams, counts in _extract_ngrams(words.distinct).tallies(
                    np.bincount(words.ids)
                ):
                    labels = pa.repeat(languages.dictionary[lang_index], len(ngrams))
                    yield pa.record_batch({"lang": labels, "gram": ngrams, "n": counts})


@dataclass(frozen=True)
class _Ngrams:
    """Character n-grams of a list of words, stored as prefixes of sliding windows shared between words.

    Word ``i`` has the windows ``ids[offsets[i]:offsets[i + 1]]``. If ``valid[k, j]``, window ``j``
    starts with an n-gram of ``NGRAM_SIZES[k]`` characters, whose hash is ``hashes[k, j]``.
    """

    hashes: np.ndarray
    valid: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray

    def count_per_word(self, mask: np.ndarray | bool) -> np.ndarray:
        """Count each word's n-grams whose entry in ``hashes`` is selected by ``mask``."""
        window_counts = (self.valid & mask).sum(axis=0, dtype=np.uint8)
        return segment_sums(window_counts.take(self.ids), self.offsets)

    def tallies(
        self, word_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct n-gram hashes and their counts for each n-gram size, weighted by ``word_counts``."""
        weights = np.repeat(word_counts.astype(float), np.diff(self.offsets))
        counts = np.bincount(self.ids, weights, minlength=self.valid.shape[1]).astype(
            np.int64
        )
        return (
            count_by_key(hashes[valid], counts[valid])
            for hashes, valid in zip(self.hashes, self.valid)
        )


def _extract_ngrams(words: pa.Array) -> _Ngrams:
    """Extract and hash the character n-grams of each lowercased word.

    Non-letters are treated as spaces. A valid n-gram contains a letter, and has spaces only as its first or last character.
    """
    max_size = max(NGRAM_SIZES)
    lowercased = pc.utf8_lower(words)
    (joined,) = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], lowercased),
        pa.scalar(" ", words.type),
    )
    char_codes = code_points(" " + joined.as_py() + " " * max_size)
    offsets = sizes_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)
    windows, window_ids = _deduplicate_windows(
        char_codes * _IS_LETTER.take(char_codes), max_size
    )

    shape = len(NGRAM_SIZES), windows.shape[1]
    hashes = np.empty(shape, np.uint64)
    valid = np.empty(shape, bool)
    prefix_hash = windows[0].astype(np.uint64)
    is_valid_prefix = (windows[0] > 0) | (windows[1] > 0)
    for size in range(2, max_size + 1):
        prefix_hash *= HASH_MULTIPLIER
        prefix_hash += windows[size - 1]
        if size in NGRAM_SIZES:
            hashes[NGRAM_SIZES.index(size)], valid[NGRAM_SIZES.index(size)] = (
                mix(prefix_hash),
                is_valid_prefix,
            )
        is_valid_prefix &= windows[size - 1] > 0
    return _Ngrams(hashes.view(np.int64), valid, window_ids[: offsets[-1]], offsets)


def _deduplicate_windows(
    symbols: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sliding windows of ``width`` symbols as columns, and the column index for each start position.

    Duplicate windows share a column. Deduplication is skipped when the symbols are so varied that windows
    are not expected to repeat, as in Chinese, because it would then cost more than it saves.
    """
    windows = sliding_window_view(symbols, width).T
    positions = np.arange(windows.shape[1])
    frequencies = np.bincount(symbols) / len(symbols)
    if len(positions) * np.square(frequencies).sum() ** width < 1:
        return windows, positions

    # Dense symbol ranks, unlike code points, are small enough to pack a window into one integer.
    ranks = np.cumsum(frequencies > 0, dtype=np.int32).take(symbols)
    window_ids, unique_keys = pd.factorize(
        composite_sort_keys(sliding_window_view(ranks, width).T), size_hint=1
    )
    representative_positions = np.empty(len(unique_keys), np.int64)
    representative_positions[window_ids] = positions
    return windows[:, representative_positions], window_ids
