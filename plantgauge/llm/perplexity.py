"""Quality classification by perplexity under a model of trusted text, with a per-language quantile threshold.

The corpus is joined to the model's counts by shard. A task sends each shard one packed request row
with that shard's trigrams, the shard returns a partial sum per document, and the partial sums are
aggregated. No text is shuffled. To handle skew, such as a phrase that fills a third of the corpus,
a hot shard is replicated into as many salt buckets (lanes) as its request volume needs.
A lane's requests are streamed against the counts, so a task holds one language of one shard at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    expr,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from plantgauge.llm.arrays import (
    offsets_to_segment_ids,
    pack,
    pack_sorted,
    group_indices_by_value,
    run_offsets,
    composite_sort_keys,
    count_by_key,
    unpack,
    unpack_sorted,
)
from plantgauge.llm.columns import repeat_rows, sanitized_text
from plantgauge.llm.kneser_ney import (
    KneserNey,
    ShardScorer,
    Smoothing,
    iter_packed_rows,
)
from plantgauge.llm.vocabulary import (
    BOUNDARY,
    UNKNOWN,
    EncodedBlock,
    LanguageVocabularies,
)
from plantgauge.operators.joins import lookup
from plantgauge.operators.quantiles import exact_quantiles
from plantgauge.sources.workspace import materialize, session_settings

# Surprisal is summed as fixed-point integers at this scale, so that identical texts get identical scores.
_UNITS_PER_NAT = 1 << 24

# Requests take about as much disk as the corpus, so it is scored in sequential parts that reuse the space.
_PARTS = 2
_PART_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Packed rows are so large that a whole lane would otherwise be one batch, held by both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

_REQUEST_DOC_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("unnamed", "?"), ("text_hash", "<i8")]
)
_RESPONSE_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        **dict.fromkeys(
            ("doc_id", "text_hash", "surprisal", "n_trigrams", "n_ends"), pa.int64()
        ),
    }
)


def score_documents(
    docs: DataFrame, model: KneserNey, trigrams_per_lane: int = 8_000_000
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words`` and ``perplexity`` for each input row.

    Perplexity covers the words and the end-of-document token. It is null for a text without words
    or in a language that the model has not seen.
    Duplicate rows get identical results, and other columns are ignored.
    """
    rows = docs.select(
        col("doc_id").cast("bigint"), "lang", xxhash64("text"), sanitized_text()
    )
    rows = rows.toDF("doc_id", "lang", "text_hash", "text")
    smoothing = docs.sparkSession.sparkContext.broadcast(model.smoothing)
    part_id = pmod(xxhash64("doc_id"), _PARTS)
    with session_settings(docs.sparkSession, _PART_SETTINGS):
        scored_parts = [
            materialize(
                _compute_scores(
                    rows.where(part_id == i), model, smoothing, trigrams_per_lane
                )
            )
            for i in range(_PARTS)
        ]
    return reduce(lambda a, b: a.union(b), scored_parts)


def classify_by_perplexity(
    docs: DataFrame, model: KneserNey, keep_share: float = 0.9
) -> DataFrame:
    """Return the output of ``score_documents`` with a per-language ``threshold`` and a ``kept`` flag.

    The threshold is the exact ``keep_share`` quantile over all documents of the language, and rows
    tied with it are kept. A text without words is not kept. A text in a language that the model has
    not seen cannot be scored, and is kept.
    """
    scores = score_documents(docs, model)
    thresholds = exact_quantiles(
        scores, ["perplexity"], {"threshold": keep_share}, ["lang"]
    )
    # Wrap the language in a struct to make the join null-safe.
    join_key = struct("lang").alias("language")
    with_threshold = lookup(
        scores.select("*", join_key),
        materialize(thresholds.select(join_key, "threshold")),
        ["language"],
        "left",
    )
    is_kept = coalesce(col("perplexity") <= col("threshold"), col("n_words") > 0)
    return with_threshold.select(*scores.columns, "threshold", is_kept.alias("kept"))


def _compute_scores(
    rows: DataFrame,
    model: KneserNey,
    smoothing: Broadcast[dict[str | None, Smoothing]],
    trigrams_per_lane: int,
) -> DataFrame:
    languages = model.vocabulary.languages
    vocab_end = model.vocabulary.end
    blocks = model.vocabulary.number(rows)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A reused Python worker still holds the memory it allocated for tokenization.
        pa.default_memory_pool().release_unused()
        for _, group_rows in groupby(
            iter_packed_rows(batches), itemgetter("shard", "lane", "lang")
        ):
            yield from _score_requests(
                group_rows, languages.value, smoothing.value, vocab_end
            )

    shard_loads = blocks.map(_count_trigrams_by_shard, "shard int, n bigint")
    salt_counts = materialize(
        shard_loads.groupBy("shard").agg(
            ceil(F.sum("n") / trigrams_per_lane).alias("lanes")
        )
    )
    requests = blocks.map(
        _build_score_requests, "shard int, lang string, askers binary, trigrams binary"
    )
    requests = lookup(requests, salt_counts, ["shard"]).withColumn(
        "lane", pmod(xxhash64("askers"), "lanes")
    )
    counts = lookup(model.counts, salt_counts, ["shard"]).withColumn(
        "lane", explode(expr("sequence(0, lanes - 1)"))
    )
    responses = (
        requests.unionByName(counts, allowMissingColumns=True)
        .drop("lanes")
        .repartition("shard", "lane")
        .sortWithinPartitions("shard", "lane", "lang", asc_nulls_last("page"))
        .mapInArrow(score_partition, from_arrow_schema(_RESPONSE_SCHEMA))
    )

    n_words = expr("sum(n_trigrams) div sum(n_ends) - 1")
    perplexity = when(
        n_words > 0, exp(F.sum("surprisal") / F.sum("n_trigrams") / _UNITS_PER_NAT)
    )
    scores = responses.groupBy("doc_id", "lang", "text_hash").agg(
        n_words.alias("n_words"),
        perplexity.alias("perplexity"),
        F.sum("n_ends").alias("copies"),
    )
    return repeat_rows(scores.drop("text_hash"), "copies")


def _count_trigrams_by_shard(block: EncodedBlock) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        list(count_by_key(block.language.shard_of(*block.trigrams()[:2]))),
        ["shard", "n"],
    )


def _build_score_requests(block: EncodedBlock) -> Iterator[pa.RecordBatch]:
    docs, trigrams = block.docs, block.trigrams()
    key_columns = [
        np.asarray(column)
        for column in (docs["doc_id"].fill_null(0), docs["doc_id"].is_null())
    ]
    key_columns.append(docs["text_hash"].to_numpy())
    doc_indices = offsets_to_segment_ids(block.offsets)
    for shard, positions in group_indices_by_value(
        block.language.shard_of(*trigrams[:2])
    ):
        doc_offsets = run_offsets(doc_indices[positions])
        shard_doc_indices = doc_indices[positions[doc_offsets[:-1]]]
        doc_keys = np.rec.fromarrays(
            [column[shard_doc_indices] for column in key_columns],
            dtype=_REQUEST_DOC_DTYPE,
        )
        # Sorted trigrams pack smaller and are faster to look up. Sorting mixes documents, so tag each with its document index.
        request = np.vstack(
            [trigrams.take(positions, axis=1), offsets_to_segment_ids(doc_offsets)]
        )
        order = np.argsort(composite_sort_keys(request[:-1]), kind="stable")
        request = request.take(order, axis=1)
        predecessors = block.predecessors[positions[order]]
        packed = {
            "askers": [pack(doc_keys)],
            "trigrams": [pack_sorted(request, predecessors)],
        }
        yield pa.record_batch(
            {"shard": pa.array([shard], pa.int32()), "lang": docs["lang"][:1], **packed}
        )


def _score_requests(
    rows: Iterator[dict],
    languages: LanguageVocabularies,
    smoothing: dict[str | None, Smoothing],
    vocab_end: int,
) -> Iterator[pa.RecordBatch]:
    """Yield per-document partial sums for one language of a lane. Count pages must precede requests in ``rows``."""
    pages, scorer = {}, None
    for row in rows:
        if row["page"] is not None:
            pages.setdefault(row["order"], []).append(row["counts"])
            continue
        lang = row["lang"]
        doc_keys, (request, predecessors) = unpack(
            row["askers"], _REQUEST_DOC_DTYPE
        ), unpack_sorted(row["trigrams"])
        trigrams = request[:-1]
        doc_indices = request[-1]
        surprisal = pa.nulls(len(doc_keys))
        if lang in smoothing:
            scorer = scorer or ShardScorer(pages, smoothing[lang], vocab_end)
            probability = scorer.probabilities(trigrams, predecessors)
            probability[trigrams[-1] == UNKNOWN] /= languages[lang].n_unknown + 1
            surprisal = np.zeros(len(doc_keys), np.int64)
            np.add.at(
                surprisal,
                doc_indices,
                np.rint(np.log(probability) * -_UNITS_PER_NAT).astype(np.int64),
            )
        columns = [
            pa.repeat(lang, len(doc_keys)),
            pa.array(doc_keys["doc_id"].copy(), mask=doc_keys["unnamed"].copy()),
            doc_keys["text_hash"].copy(),
            surprisal,
            np.bincount(doc_indices),
            np.bincount(doc_indices[trigrams[-1] == BOUNDARY], minlength=len(doc_keys)),
        ]
        yield pa.record_batch(columns, _RESPONSE_SCHEMA)
