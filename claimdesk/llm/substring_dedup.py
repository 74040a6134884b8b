"""Substring deduplication: remove long repeated passages using one FM-index per shard.

Querying every shard with every document would take quadratic time, so the corpus is sharded by content:

1. A window's anchor is its minimizer: the word n-gram with the lowest hash. Consecutive windows with the same
   anchor form an excerpt. Identical windows always have the same anchor, so anchors that occur once are dropped.
2. Identical excerpts are deduplicated and counted, so even a passage that appears in a third of all
   documents is searched only once. A skewed anchor, with more distinct excerpts than the shard size or the
   average per task, is split by treating each of its windows as a separate excerpt and as its own anchor.
3. Excerpts are shuffled by anchor into shards of bounded size. Each shard is indexed and queried with
   its own excerpts to find matches at least one window long.
4. Matches are joined back to every occurrence and merged into spans per document.

Anchors only route windows to shards. Duplicates are detected by the index, which compares the actual words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from claimdesk.llm.batches import (
    rebatch_by_bytes,
    ngram_hashes,
    concat_ranges,
    get_utf8_buffer,
    split_words,
    find_word_spans,
)
from claimdesk.llm.expressions import let, text_or_empty
from claimdesk.llm.fm_index import FMIndex
from claimdesk.llm.tables import (
    DOCUMENT_KEY,
    pack_with_document_key,
    materialise,
    repartition_small_input,
    unpack_struct,
)
from claimdesk.operators.joins import lookup
from claimdesk.session import shuffle_partitions
from claimdesk.sinks.scratch import delete_checkpoints

WINDOW = 35
EXCERPTS_PER_SHARD = 10_000

_BATCH_BYTES = 4 << 20
_EXCERPT_SPLIT_THRESHOLD = 256
_CONTENT_KEY = ["anchor", "digest"]
_SPAN_COLUMNS = ("first_word", "end_word", "first_byte", "end_byte")


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, shard_size: int = EXCERPTS_PER_SHARD
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs at another position.

    All occurrences are removed, including those within one document and in duplicate rows. ``removed``
    lists the spans of the original text as word and UTF-8 byte offsets (zero-based, end exclusive), and
    ``n_removed`` counts their words. Everything else is preserved, including whitespace around a span
    and null texts. A shard holds about ``shard_size`` excerpts and at most twice that many; each
    excerpt is shorter than two windows.
    """
    if window < 1 or shard_size < 1:
        raise ValueError("the window and the shard size must be positive")
    keyed_docs = pack_with_document_key(docs)
    occurrences, excerpts = _find_candidate_excerpts(keyed_docs, window, shard_size)
    matches = _find_duplicate_spans(
        _with_text(excerpts, keyed_docs), window, shard_size
    )
    doc_matches = lookup(
        occurrences, matches, _CONTENT_KEY, "inner", spread_by="key", measure=False
    )
    offsets = ("word", "word", "byte", "byte")
    span = struct(
        *(
            (col(offset) + col(name)).alias(name)
            for offset, name in zip(offsets, _SPAN_COLUMNS)
        )
    )
    # Collect a set so its size is bounded by the text length, regardless of the number of duplicate rows.
    spans = doc_matches.groupBy(*DOCUMENT_KEY).agg(collect_set(span).alias("spans"))
    spans = spans.withColumn("spans", _merge_spans(col("spans")))

    removed = coalesce("spans", array())
    # If the caller selects all columns, this join reuses the document shuffle from the excerpt text lookup.
    return unpack_struct(
        keyed_docs.join(spans, DOCUMENT_KEY, "left"),
        "row",
        text=coalesce(_remove_spans(col("row.text"), col("spans")), "row.text"),
        n_removed=aggregate(
            removed,
            lit(0).cast("long"),
            lambda acc, x: acc + x["end_word"] - x["first_word"],
        ),
        removed=removed,
    )


def _find_candidate_excerpts(
    keyed_docs: DataFrame, window: int, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return all occurrences of excerpts that may contain a repeated passage, and the deduplicated excerpts."""
    texts = keyed_docs.select(*DOCUMENT_KEY, text_or_empty("row.text").alias("text"))
    full_texts = repartition_small_input(texts).withColumns(
        {"word": lit(0), "byte": lit(0)}
    )
    occurrences = _filter_shared_anchors(
        _split_into_excerpts(full_texts, window, max(window // 3, 1))
    )
    excerpts = materialise(_deduplicate_excerpts(occurrences))
    skew_threshold = min(
        shard_size,
        max(
            excerpts.count() // shuffle_partitions(keyed_docs), _EXCERPT_SPLIT_THRESHOLD
        ),
    )
    skewed_anchors = (
        excerpts.groupBy("anchor")
        .count()
        .filter(col("count") > skew_threshold)
        .select("anchor")
    )
    if skewed_anchors.isEmpty():
        return occurrences, excerpts
    skewed_anchors = materialise(skewed_anchors)

    def join_skewed(df: DataFrame, how: str) -> DataFrame:
        return lookup(df, skewed_anchors, "anchor", how, spread_by="key", measure=False)

    # Keep at most two copies of a duplicate row, which is enough to detect the repetition.
    locations = (
        join_skewed(occurrences, "semi")
        .groupBy(*DOCUMENT_KEY, "word", "byte", "bytes")
        .count()
    )
    locations = locations.withColumn(
        "count", explode(sequence(lit(1), least("count", lit(2))))
    )
    windows = _filter_shared_anchors(
        _split_into_excerpts(_with_text(locations, keyed_docs), window, window)
    )
    return join_skewed(occurrences, "anti").unionByName(windows), join_skewed(
        excerpts, "anti"
    ).unionByName(_deduplicate_excerpts(windows))


def _split_into_excerpts(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return each excerpt's anchor, digest and location, given each text's ``word`` and ``byte`` document offsets."""

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            words = split_words(batch["text"])
            windows = concat_ranges(
                words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
            )
            if not len(windows):
                continue
            hashes = ngram_hashes(words.hashes(), anchor_words)
            anchors = _find_minimizer_positions(hashes, window - anchor_words + 1)[
                windows
            ]
            run_starts = np.flatnonzero(np.diff(anchors, prepend=-1))
            first_word = windows[run_starts]
            last_word = (
                windows[np.append(run_starts[1:], len(windows)) - 1] + window - 1
            )
            row_indices = np.searchsorted(words.bounds, first_word, "right") - 1

            data, offsets = get_utf8_buffer(batch["text"])
            starts, ends = find_word_spans(data, offsets, words)
            starts, ends, view = starts[first_word], ends[last_word], memoryview(data)
            digests = [
                xxhash.xxh3_64_intdigest(view[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {
                    "anchor": hashes[anchors[run_starts]].view(np.int64),
                    "digest": np.array(digests, np.uint64).view(np.int64),
                    **{name: batch[name].take(row_indices) for name in DOCUMENT_KEY},
                    "word": (
                        first_word
                        + (batch["word"].to_numpy() - words.bounds[:-1])[row_indices]
                    ).astype(np.int32),
                    "byte": (
                        starts + (batch["byte"].to_numpy() - offsets[:-1])[row_indices]
                    ).astype(np.int32),
                    "bytes": (ends - starts).astype(np.int32),
                }
            )

    return texts.mapInArrow(
        extract_excerpts,
        "anchor long, digest long, key long, key_check int, word int, byte int, bytes int",
    )


def _find_minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes, by upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def _filter_shared_anchors(occurrences: DataFrame) -> DataFrame:
    occurrences = materialise(occurrences)
    shared_anchors = materialise(
        occurrences.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
    )
    candidates = materialise(
        lookup(
            occurrences,
            shared_anchors,
            "anchor",
            "semi",
            spread_by="key",
            measure=False,
        )
    )
    delete_checkpoints(occurrences, shared_anchors)
    return candidates


def _deduplicate_excerpts(occurrences: DataFrame) -> DataFrame:
    """Return each distinct excerpt with its occurrence count (``copies``) and the location of one occurrence."""
    location_columns = [
        min_by(name, "key").alias(name) for name in (*DOCUMENT_KEY, "byte", "bytes")
    ]
    return occurrences.groupBy(*_CONTENT_KEY).agg(
        count("*").alias("copies"), *location_columns
    )


def _with_text(excerpts: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Add each excerpt's ``text``. Excerpts are grouped before the join to avoid copying the document for each."""

    def slice_excerpts(data: Column) -> Column:
        return transform(
            "wanted",
            lambda x: x.withField(
                "text", substring(data, x["byte"] + 1, x["bytes"]).cast("string")
            ),
        )

    fields = struct(*(name for name in excerpts.columns if name not in DOCUMENT_KEY))
    excerpts_by_doc = excerpts.groupBy(*DOCUMENT_KEY).agg(
        collect_list(fields).alias("wanted")
    )
    joined = keyed_docs.join(excerpts_by_doc, DOCUMENT_KEY).dropDuplicates(DOCUMENT_KEY)
    return joined.select(
        *DOCUMENT_KEY, inline(let(col("row.text").cast("binary"), slice_excerpts))
    )


def _find_duplicate_spans(
    excerpts: DataFrame, window: int, shard_size: int
) -> DataFrame:
    """Return the `_SPAN_COLUMNS` of every match of at least ``window`` words, relative to its excerpt."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _split_into_shards(batches, shard_size):
            words = split_words(shard["text"])
            symbols, _ = words.encoded()
            # An excerpt always matches itself, which counts as a duplicate only if it has multiple copies.
            min_counts = np.where(shard["copies"].to_numpy() > 1, 1, 2)
            row_indices, first, end = FMIndex(symbols, words.bounds).long_matches(
                symbols, words.bounds, min_counts, window
            )
            data, offsets = get_utf8_buffer(shard["text"])
            starts, ends = find_word_spans(data, offsets, words)
            word_offset = words.bounds[row_indices]
            byte_offset = offsets[row_indices]
            span = (
                first - word_offset,
                end - word_offset,
                starts[first] - byte_offset,
                ends[end - 1] - byte_offset,
            )
            yield pa.record_batch(
                {name: shard[name].take(row_indices) for name in _CONTENT_KEY}
                | dict(zip(_SPAN_COLUMNS, span))
            )

    partitioned = excerpts.select(*_CONTENT_KEY, "copies", "text").repartition(
        shuffle_partitions(excerpts), "anchor"
    )
    schema = ", ".join(f"{name} long" for name in (*_CONTENT_KEY, *_SPAN_COLUMNS))
    return partitioned.sortWithinPartitions("anchor").mapInArrow(search_shards, schema)


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_size: int
) -> Iterator[pa.RecordBatch]:
    """Split rows sorted by anchor into shards of ``shard_size`` rows, extending each to the next anchor boundary."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > shard_size:
            anchors = buffer["anchor"].to_numpy()
            end = np.searchsorted(anchors, anchors[shard_size - 1], "right")
            if end == len(buffer):
                break
            yield buffer.slice(0, end)
            buffer = buffer.slice(end)
    if buffer:
        yield buffer


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently; a start greater than the previous end marks a gap.
    """

    def merge_sorted(bounds: Column) -> Column:
        starts = bounds["first_word"]
        ends = bounds["end_word"]
        indices = sequence(lit(0), size(starts) - 1)
        start_indices = F.filter(
            indices, lambda i: coalesce(starts[i] > get(ends, i - 1), lit(True))
        )
        end_indices = F.filter(
            indices, lambda i: coalesce(get(starts, i + 1) > ends[i], lit(True))
        )

        def build_span(first: Column, last: Column) -> Column:
            return struct(
                *(
                    bounds[name][i].alias(name)
                    for name, i in zip(_SPAN_COLUMNS, (first, last, first, last))
                )
            )

        return zip_with(start_indices, end_indices, build_span)

    return let(
        struct(*(sort_array(spans[name]).alias(name) for name in _SPAN_COLUMNS)),
        merge_sorted,
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_remaining(data: Column) -> Column:
        starts = array_prepend(spans["end_byte"], 0)
        ends = array_append(spans["first_byte"], length(data).cast("long"))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(segments, "")

    return let(text.cast("binary"), concat_remaining)
