"""Document selection by importance resampling (Xie et al., "Data Selection for Language Models", 2023).

Target and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's importance
weight is its likelihood ratio under the two models. Taking the top ``k`` log weights after adding Gumbel
noise gives a weighted sample without replacement. The texts are scanned twice and never shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log

from claimdesk.llm.batches import (
    WordBatch,
    rebatch_by_bytes,
    ngram_hashes,
    get_utf8_buffer,
)
from claimdesk.llm.expressions import deterministic_uniform, valid_text
from claimdesk.llm.tables import materialise, repartition_small_input

BUCKETS = 10_000
MAX_TARGET_DOCUMENTS = 1_000_000

_BATCH_BYTES = 4 << 20
_BINS = 4096
_BLANK, _WORD, _PUNCTUATION = range(3)


def resample_by_importance(
    docs: DataFrame,
    targets: DataFrame,
    fraction: float,
    *,
    buckets: int = BUCKETS,
    max_target_documents: int = MAX_TARGET_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Compute importance weights and mark a weighted sample of ``fraction`` of the documents as kept.

    Returns ``doc_id, n_features, log_weight, sampling_key, kept`` for every row. ``targets`` lists the
    ``doc_id`` of documents from the target distribution. The target model is fitted on a hash
    sample of at most ``max_target_documents`` of them, and the raw model on all documents. Without
    targets, all weights are equal. Null or blank text has weight 1. Rows with the same id and text tie,
    and all rows tied at the cutoff are kept.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the share to keep must lie between 0 and 1")
    texts = repartition_small_input(docs.select("doc_id", valid_text()))
    target_ids = (
        targets.select(col("doc_id").cast(docs.schema["doc_id"].dataType))
        .dropna()
        .distinct()
    )
    sampled_ids = (
        _sample_ids(target_ids, max_target_documents, seed)
        .toArrow()["doc_id"]
        .combine_chunks()
    )
    gumbel_noise = -log(-log(deterministic_uniform(lit(seed), "doc_id", "text")))
    weighted = _compute_log_weights(
        texts.withColumn("noise", gumbel_noise),
        _compute_log_ratios(texts, sampled_ids, buckets),
    )
    keyed = materialise(
        weighted.withColumn("sampling_key", col("log_weight") + col("noise")).drop(
            "noise"
        )
    )
    sample_size = round(fraction * keyed.count())
    is_kept = (
        col("sampling_key") >= kth_largest(keyed, "sampling_key", sample_size)
        if sample_size
        else lit(False)
    )
    return keyed.withColumn("kept", is_kept)


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Find the exact ``k``-th largest value by histogram refinement, avoiding a sort. Values must be finite."""
    value = col(column)
    low, high = df.agg(F.min(value), F.max(value)).first()
    while low < high:
        bins = df.filter(value.between(low, high)).groupBy(
            floor((value - low) / (high - low) * _BINS)
        )
        for _, count, low, high in sorted(
            bins.agg(F.count("*"), F.min(value), F.max(value)).collect(), reverse=True
        ):
            if k <= count:
                break
            k -= count
    return low


def _sample_ids(ids: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return up to ``sample_size`` ids, choosing those with the highest hashes."""
    hashed = materialise(
        ids.withColumn("draw", deterministic_uniform(lit(seed), "doc_id"))
    )
    return (
        hashed
        if hashed.count() <= sample_size
        else hashed.filter(col("draw") > kth_largest(hashed, "draw", sample_size + 1))
    )


def _compute_log_ratios(
    texts: DataFrame, target_ids: pa.Array, buckets: int
) -> np.ndarray:
    """Compute the log ratio of target to raw probability for each hash bucket."""
    broadcast_ids = texts.sparkSession.sparkContext.broadcast(target_ids)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, buckets), np.int64)
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            features, doc_indices = hash_features(batch["text"], buckets)
            is_target = pc.is_in(batch["doc_id"], broadcast_ids.value).to_numpy(
                zero_copy_only=False
            )
            raw_counts += np.bincount(features, minlength=buckets)
            target_counts += np.bincount(
                features[is_target[doc_indices]], minlength=buckets
            )
        bucket_ids = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "raw": raw_counts[bucket_ids],
                "target": target_counts[bucket_ids],
            }
        )

    partial_counts = texts.mapInArrow(
        count_features, "bucket long, raw long, target long"
    )
    bucket_ids, *totals = (
        partial_counts.groupBy("bucket").sum("raw", "target").toArrow().columns
    )
    raw_counts, target_counts = (
        np.bincount(bucket_ids.to_numpy(), column.to_numpy(), buckets)
        for column in totals
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    # Smooth towards the raw model so that features unseen in the targets are not upweighted.
    target_probs = (target_counts + buckets * raw_probs) / (
        target_counts.sum() + buckets
    )
    return np.log(target_probs / raw_probs)


def _compute_log_weights(texts: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            features, doc_indices = hash_features(batch["text"], len(log_ratios))
            counts = pa.array(np.bincount(doc_indices, minlength=len(batch)))
            log_weights = pa.array(
                np.bincount(doc_indices, log_ratios[features], len(batch)), pa.float64()
            )
            yield batch.drop_columns("text").append_column(
                "n_features", counts
            ).append_column("log_weight", log_weights)

    return texts.mapInArrow(
        score_batches,
        f"{texts.drop('text').schema.toDDL()}, n_features long, log_weight double",
    )


def hash_features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and document index of every unigram and bigram."""
    tokens = _split_tokens(texts)
    hashes = tokens.hashes()
    doc_indices = tokens.owners
    same_doc = doc_indices[1:] == doc_indices[:-1]
    features = np.concatenate((hashes, ngram_hashes(hashes, 2)[same_doc])) >> np.uint64(
        32
    )
    return features.astype(np.int64) * buckets >> 32, np.concatenate(
        (doc_indices, doc_indices[1:][same_doc])
    )


def _split_tokens(texts: pa.Array) -> WordBatch:
    """Tokenize into runs of ASCII punctuation and runs of other non-whitespace characters.

    Case is preserved because it is a useful signal.
    """
    class_table = np.full(256, _WORD, np.uint8)
    (
        class_table[list(string.whitespace.encode())],
        class_table[list(string.punctuation.encode())],
    ) = (_BLANK, _PUNCTUATION)
    data, offsets = get_utf8_buffer(texts)
    byte_classes = class_table[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    runs = pa.Array.from_buffers(
        pa.large_binary(),
        len(run_offsets) - 1,
        [None, pa.py_buffer(run_offsets), pa.py_buffer(data)],
    )
    is_token = byte_classes[run_offsets[:-1]] != _BLANK
    return WordBatch(
        runs.filter(is_token), np.searchsorted(run_offsets[:-1][is_token], offsets)
    )
