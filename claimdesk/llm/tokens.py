"""Turns documents into pieces of token ids that fit a training sequence."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from claimdesk.llm.batches import (
    lengths_to_offsets,
    rebatch_by_bytes,
    chunk_by_size,
    concat_ranges,
    split_words,
)
from claimdesk.llm.expressions import valid_text
from claimdesk.llm.tables import repartition_small_input

_TOKEN_ID_DTYPE = np.dtype("<u4")
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_CHUNK_BYTES = 16 << 20
_WORDS_PER_BATCH = 1 << 18
_WORDS_PER_CALL = 4096

# The letters of Latin-1. Each is a letter in every Unicode version and never combines with its neighbour.
_LETTERS = "".join(
    letter
    for letter in map(chr, range(256))
    if letter.isalpha() and letter not in "ªµº"
)
_PLAIN_WORD = rf"\A(?P<stem>[{_LETTERS}]+)(?P<rest>[.,;:!?#$%&*]*)\z"
# Made up to hold everything that tokenizing word by word relies on.
_PROBE_TEXT = f" It's  12 Words,\tor\r\n\nso?! \x0b( \u0301E\u0301 ) camelCase.,;:!?#$%&* {_LETTERS} \x0c"


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """``doc_id, piece, start, length, ids`` for each document's ids followed by ``end_id``.

    Only a document of more than ``capacity`` ids is cut, into full pieces and a rest. ``ids`` holds
    little-endian unsigned 32-bit integers. A null or empty text is the end id alone, and a repeated
    row gives its pieces again. The tokenizer file is read where the job is submitted.
    """
    if capacity < 1:
        raise ValueError("a piece must be able to hold an id")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition.value)
        for batch in rebatch_by_bytes(batches, _CHUNK_BYTES):
            for first, ids, bounds in encoder.encode(batch["text"]):
                ids = np.insert(ids, bounds[1:], end_id)
                lengths = np.diff(bounds) + 1
                counts = -(-lengths // capacity)
                owners = np.repeat(np.arange(len(counts)), counts)
                pieces = concat_ranges(np.zeros_like(counts), counts)
                sizes = np.minimum(lengths[owners] - pieces * capacity, capacity)
                buffers = [
                    None,
                    pa.py_buffer(lengths_to_offsets(sizes) * _TOKEN_ID_DTYPE.itemsize),
                    pa.py_buffer(ids),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(first + owners),
                        "piece": pieces.astype(np.int32),
                        "start": pieces * capacity,
                        "length": sizes,
                        "ids": pa.Array.from_buffers(
                            pa.large_binary(), len(sizes), buffers
                        ).cast(pa.binary()),
                    }
                )

    schema = f"{docs.select('doc_id').schema.toDDL()}, piece int, start long, length long, ids binary"
    return repartition_small_input(docs.select("doc_id", valid_text())).mapInArrow(
        cut, schema
    )


class Encoder:
    """Gives exactly a tokenizer's ids, at a fraction of the cost if it treats every word on its own.

    Each distinct word is then tokenized once. A run of plain letters is one pre-token whose form
    follows from its letters, so it goes straight to the tokenizer's model. A probe text tells
    whether these shortcuts hold; if not, every text is tokenized whole.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._letter_forms = {ord(letter): self._form(letter) for letter in _LETTERS}
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        ((_, probed, _),) = self._word_by_word(pa.array([_PROBE_TEXT]))
        self._by_word = probed.tolist() == self._whole([_PROBE_TEXT])[0] and all(
            map(_is_word_safe_token, added)
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For runs of texts: the first one's place, all their ids, and the bounds of each within those."""
        return self._word_by_word(texts) if self._by_word else self._text_by_text(texts)

    def _text_by_text(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for place, text in enumerate(texts):
            (ids,) = self._whole([text.as_py()])
            yield place, np.array(ids, _TOKEN_ID_DTYPE), np.array([0, len(ids)])

    def _word_by_word(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        words = split_words(texts)
        places, distinct = words.encoded()
        spellings = self._spellings(distinct)
        for first, end in chunk_by_size(words.counts, _WORDS_PER_BATCH):
            bounds = words.bounds[first : end + 1]
            spelled = spellings.take(places[bounds[0] : bounds[-1]])
            yield first, spelled.flatten().to_numpy(), spelled.offsets.to_numpy()[
                bounds - bounds[0]
            ].astype(np.int64)

    def _spellings(self, words: pa.Array) -> pa.ListArray:
        """Each word's ids: those of its plain stem, if it has one, and then those of the rest."""
        stems, rests = pc.extract_regex(words, _PLAIN_WORD).flatten()
        forms = _map_distinct(stems.fill_null(""), self._forms, pa.string())
        halves = [
            _map_distinct(forms, self._modelled, _TOKEN_IDS_TYPE),
            _map_distinct(pc.coalesce(rests, words), self._whole, _TOKEN_IDS_TYPE),
        ]
        in_turn = pa.concat_arrays(halves).take(
            np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        )
        return pa.ListArray.from_arrays(in_turn.offsets.to_numpy()[::2], in_turn.values)

    def _form(self, letter: str) -> str:
        """The letter as the model gets to see it."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        form = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            form
            if splitter is None
            else "".join(part for part, _ in splitter.pre_tokenize_str(form))
        )

    def _forms(self, stems: list[str]) -> list[str]:
        return [stem.translate(self._letter_forms) for stem in stems]

    def _modelled(self, forms: list[str]) -> list[list[int]]:
        return [
            [token.id for token in tokens]
            for tokens in map(self._tokenizer.model.tokenize, forms)
        ]

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _is_word_safe_token(token: str) -> bool:
    """Whether an added token can neither lie within a plain word nor reach across two words."""
    return re.fullmatch(r"[<\[]\S*", token) is not None


def _map_distinct(
    texts: pa.Array, convert: Callable[[list[str]], list], kind: pa.DataType
) -> pa.Array:
    """Converts each distinct text once, a few at a time, so that only Arrow holds them all."""
    encoded = texts.dictionary_encode()
    firsts = range(0, len(encoded.dictionary) + 1, _WORDS_PER_CALL)
    groups = (
        encoded.dictionary.slice(first, _WORDS_PER_CALL).to_numpy(zero_copy_only=False)
        for first in firsts
    )
    return pa.concat_arrays(
        [pa.array(convert(group.tolist()), kind) for group in groups]
    ).take(encoded.indices)
