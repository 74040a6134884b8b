"""Helpers for tasks that process Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class WordBatch(NamedTuple):
    """Flattened words of a batch of texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.int32), self.counts)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return ``(indices, dictionary)``."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        indices, dictionary = self.encoded()
        return xxh64(dictionary)[indices]


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    values = tokens.flatten()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(values).to_numpy() > 0
    return WordBatch(
        values.filter(pa.array(non_empty)),
        offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets),
    )


def get_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one contiguous UTF-8 buffer, with the byte offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray, words: WordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and end byte offsets in the buffer from `get_utf8_buffer`."""
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_boundary = np.concatenate(([True], is_whitespace))
    follows_boundary[offsets] = True
    starts = np.flatnonzero(follows_boundary[:-1] & ~is_whitespace)
    return starts, starts + pc.binary_length(words.values).to_numpy()


def xxh64(values: pa.Array, seed: int = 0) -> np.ndarray:
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(values)
    )


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute an order-sensitive hash for each sliding window of ``ngram_size`` hashes."""
    count = max(len(hashes) - ngram_size + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(ngram_size):
        combined += hashes[offset : offset + count]
        combined *= np.uint64(0x9E3779B97F4A7C15)
    return combined


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of the lengths, with a leading 0."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for every ``i`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into ``(start, end)`` index ranges whose total size exceeds ``limit`` by at most one item."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``limit`` bytes of text to bound per-task memory use."""
    for batch in batches:
        for start, end in chunk_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)
