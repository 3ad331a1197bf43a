"""Detect test items in documents using size-partitioned MinHash containment search.

A short item in a long document has a tiny Jaccard similarity, so the metric used is containment:
the fraction of the item's shingles that appear in the document.

Items are partitioned by size, in powers of two. Their signatures are bottom-k MinHashes, with k set
per partition to slightly more than the number of shingles its largest item may be missing. A
document that contains an item is therefore guaranteed to contain part of the item's signature. A
document's signature consists of its MinHash values up to the maximum hash of the partitions it is
large enough to contain, so it grows with the document. Pairs with enough signature overlap are
verified against the actual shingles. Only built-in Spark expressions are used.

An item with fewer words than the shingle width is a single shingle of its own width. Each width is
partitioned separately, and documents are shingled only at the widths that occur among the items.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    asc_nulls_first,
    ceil,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from plantgauge.llm.columns import let, row_key, sanitized_text
from plantgauge.llm.sparse_join import sparse_lookup
from plantgauge.operators.joins import lookup
from plantgauge.sources.workspace import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Matching ignores case, punctuation and whitespace.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Signatures are sized so that a contained item matches on at least this many hashes, if it has that many.
_MIN_HITS = 2
# Shingles that occur in more items than this, such as prompt boilerplate, are selected last for a signature.
_COMMON_SHINGLE_THRESHOLD = 16


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Find pairs where a document contains at least ``min_percent`` of a test item's distinct shingles.

    ``items`` must have ``item_id`` and ``text``. An item shorter than ``shingle_words`` is a single shingle and
    matches every document containing that word sequence, however common it is. Text with no words never
    matches. Duplicate rows count once, null ids are reported as null, and other columns are ignored.

    Returns:
        ``doc_id``, ``item_id``, ``n_shared``, the item's ``n_shingles``, and their ratio, ``containment``.
    """
    return _matches(docs, items, shingle_words, min_percent).select(
        col("doc.id").alias("doc_id"),
        col("item.id").alias("item_id"),
        "n_shared",
        "n_shingles",
        (col("n_shared") / col("n_shingles")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the remaining rows unchanged."""
    contaminated = materialize(
        _matches(docs, items, shingle_words, min_percent).select("doc").distinct()
    )
    keyed_docs = docs.select(row_key().alias("doc"), struct("*").alias("row"))
    return sparse_lookup(keyed_docs, contaminated, "doc", "left_anti").select("row.*")


def _matches(
    docs: DataFrame, items: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    item_shingles = materialize(
        items.select(row_key("item_id").alias("item"), "text")
        .distinct()
        .select("item", _shingle_strings([shingle_words]).alias("all"))
        .select("item", size("all").cast("bigint").alias("n_shingles"), "all")
        .select("item", "n_shingles", explode("all").alias("shingle"))
        .withColumn("hash", xxhash64(split("shingle", " ")))
        .withColumn("width", size(split("shingle", " ")))
        .withColumn("min_shared", ceil(col("n_shingles") * min_percent / 100))
    )
    texts = docs.select(row_key().alias("doc"), "text")
    signatures = materialize(_build_signatures(item_shingles, min_percent))
    bounds_by_width = _collect_partition_bounds(signatures)
    candidate_pairs = materialize(
        _find_candidate_pairs(texts, signatures, bounds_by_width)
    )

    candidate_docs = sparse_lookup(
        texts, materialize(candidate_pairs.select("doc").distinct()), "doc", "left_semi"
    )
    doc_shingles = candidate_docs.select(
        "doc", explode(_shingle_strings(bounds_by_width)).alias("shingle")
    )
    doc_shingles = sparse_lookup(
        doc_shingles, item_shingles.select("shingle"), "shingle", "left_semi"
    )
    return (
        lookup(candidate_pairs, item_shingles.drop("hash"), ["item"])
        .join(doc_shingles.distinct(), ["doc", "shingle"])
        .groupBy("doc", "item", "n_shingles", "min_shared")
        .agg(count("*").alias("n_shared"))
        .filter(col("n_shared") >= col("min_shared"))
    )


def _build_signatures(item_shingles: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per ``item`` and signature ``hash``, with its size ``partition`` and required ``min_hits``."""
    common_hashes = (
        item_shingles.groupBy("hash")
        .count()
        .filter(col("count") > _COMMON_SHINGLE_THRESHOLD)
    )
    partition = ceil(log2("n_shingles"))
    signature_length = (
        floor(F.pow(2, partition) * (100 - min_percent) / 100) + _MIN_HITS
    )
    max_missing = col("n_shingles") - col("min_shared")
    return (
        lookup(item_shingles, materialize(common_hashes), ["hash"], "left")
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("item").orderBy(asc_nulls_first("count"), "hash")
            ),
        )
        .filter(col("rank") <= signature_length)
        .select(
            "item",
            "hash",
            "width",
            "min_shared",
            partition.alias("partition"),
            (least(signature_length, "n_shingles") - max_missing).alias("min_hits"),
        )
    )


def _collect_partition_bounds(
    signatures: DataFrame,
) -> dict[int, list[tuple[int, int]]]:
    """Collect each partition's minimum document size in shingles and maximum signature hash, keyed by width."""
    partition_stats = signatures.groupBy("width", "partition").agg(
        F.min("min_shared"), F.max("hash")
    )
    bounds_by_width = {}
    for width, _, min_size, max_hash in sorted(partition_stats.collect()):
        bounds_by_width.setdefault(width, []).append((min_size, max_hash))
    return bounds_by_width


def _find_candidate_pairs(
    texts: DataFrame,
    signatures: DataFrame,
    bounds_by_width: dict[int, list[tuple[int, int]]],
) -> DataFrame:
    """Return the (``doc``, ``item``) pairs whose signatures share at least ``min_hits`` hashes."""

    def build_doc_signature(words: Column, width: int) -> Column:
        def filter_hashes(hashes: Column) -> Column:
            eligible_bounds = [
                when(size(hashes) >= min_size, lit(max_hash))
                for min_size, max_hash in bounds_by_width[width]
            ]
            upper_bound = array_max(array(*eligible_bounds).cast("array<bigint>"))
            return let(
                upper_bound,
                lambda max_hash: F.filter(hashes, lambda value: value <= max_hash),
            )

        return let(_map_shingles(words, width, xxhash64), filter_hashes)

    doc_hashes = texts.select(
        "doc",
        explode(
            _flat_map_widths(bounds_by_width, build_doc_signature, "array<bigint>")
        ).alias("hash"),
    )
    return (
        sparse_lookup(doc_hashes, signatures.select("hash", "item", "min_hits"), "hash")
        .groupBy("doc", "item", "min_hits")
        .count()
        .filter(col("count") >= col("min_hits"))
        .select("doc", "item")
    )


def _shingle_strings(widths: Collection[int]) -> Column:
    """Return the distinct shingles of ``text`` at the given widths, as space-separated strings."""

    def build_shingles(words: Column, width: int) -> Column:
        return _map_shingles(words, width, lambda shingle: array_join(shingle, " "))

    return _flat_map_widths(widths, build_shingles, "array<string>")


def _flat_map_widths(
    widths: Collection[int], func: Callable[[Column, int], Column], return_type: str
) -> Column:
    """Tokenize ``text``, apply ``func(words, width)`` for each width, and return the distinct values.

    The result is null if there are no words or no widths.
    """

    def apply_to_words(words: Column) -> Column:
        return when(
            size(words) > 0,
            array_distinct(concat(*[func(words, width) for width in widths])),
        )

    words = regexp_extract_all(lower(sanitized_text()), lit(_WORD_PATTERN), 0)
    return let(words, apply_to_words) if widths else lit(None).cast(return_type)


def _map_shingles(
    words: Column, width: int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each shingle's word array. Input shorter than ``width`` forms a single shingle."""
    starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
    return transform(starts, lambda start: func(F.slice(words, start, width)))
