"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the top character n-grams (n = 1 to 3) in descending order of frequency. Each document
is assigned the language whose profile has the smallest out-of-place distance to its own. Training
shuffles only n-gram counts, and prediction is a single scan.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from claimdesk.llm.batches import rebatch_by_bytes
from claimdesk.llm.expressions import valid_text
from claimdesk.llm.tables import top_n_per_group, repartition_small_input, unpack_struct

UNDETERMINED = "und"
PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300

# The rank table has one cell per (n-gram, language) pair and is broadcast to every task.
MAX_RANK_CELLS = 50_000_000
MAX_PROFILE_ROWS = 2_000_000

# Three 21-bit code points fit in an int64, so each n-gram packs into a collision-free key.
_CODE_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")
_LETTER, _MARK = 1, 2
_CHARACTERS_AT_ONCE = 1 << 20
_BATCH_BYTES = 4 << 20

NgramCounts = tuple[np.ndarray, np.ndarray]


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Return ``(lang, gram, rank)`` for the ``size`` most frequent n-grams per language, counted over all texts.

    Rows with a null language or no letters are ignored. Frequency ties are broken by n-gram key.
    """

    def count_ngrams_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        class_table = _build_character_class_table(code_point_ranges)
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            counts_by_lang = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                counts_by_lang[lang].append(_count_ngrams(text, class_table))
            for lang, partial_counts in counts_by_lang.items():
                ngrams, counts = _merge_counts(partial_counts)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    code_point_ranges = _get_code_point_ranges()
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), valid_text()
    )
    counts = repartition_small_input(labelled).mapInArrow(
        count_ngrams_by_language, "lang string, gram long, count long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    top_ngrams = top_n_per_group(totals, "lang", "count", size, "gram")
    return top_ngrams.select("lang", "gram", (col("rank") - 1).alias("rank"))


def identify_languages(
    docs: DataFrame, profiles: DataFrame, size: int = DOCUMENT_PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, using only the ``size`` most frequent n-grams of each full text.

    The score is one minus the ratio of the out-of-place distance to its maximum possible value. Ties
    go to the language that sorts first. Texts that are null or have no letters get ``und`` and a score
    of 0, as do all texts if ``profiles`` is empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        _build_rank_table(profiles)
    )
    code_point_ranges = _get_code_point_ranges()

    @arrow_udf("lang string, score double")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        class_table = _build_character_class_table(code_point_ranges)
        result_type = pa.struct({"lang": pa.string(), "score": pa.float64()})
        for texts in batches:
            yield pa.array(
                [
                    _predict_language(
                        _count_ngrams(text.as_py(), class_table),
                        size,
                        *broadcast_model.value,
                    )
                    for text in texts
                ],
                result_type,
            )

    predictions = repartition_small_input(docs).select(
        struct("*").alias("row"), predict_udf(valid_text()).alias("nearest")
    )
    return unpack_struct(
        predictions, "row", lang_pred=col("nearest.lang"), score=col("nearest.score")
    )


def _build_rank_table(
    profiles: DataFrame,
) -> tuple[list[str], np.ndarray, np.ndarray, int]:
    """Return the languages, sorted n-grams, their ranks per language (-1 if absent) and the maximum profile size."""
    table = (
        profiles.select("lang", "gram", "rank").limit(MAX_PROFILE_ROWS + 1).toArrow()
    )
    languages, col_indices = np.unique(table["lang"].to_numpy(), return_inverse=True)
    ngrams, row_indices = np.unique(table["gram"].to_numpy(), return_inverse=True)
    if (
        table.num_rows > MAX_PROFILE_ROWS
        or len(ngrams) * len(languages) > MAX_RANK_CELLS
    ):
        raise ValueError(
            f"the profiles of {len(languages)} or more languages are too large; use a smaller size"
        )
    ranks = np.full((len(ngrams), len(languages)), -1, np.int32)
    ranks[row_indices, col_indices] = table["rank"].to_numpy()
    return languages.tolist(), ngrams, ranks, int(ranks.max(initial=0)) + 1


def _predict_language(
    ngram_counts: NgramCounts,
    size: int,
    languages: Sequence[str],
    vocabulary: np.ndarray,
    ranks: np.ndarray,
    max_profile_size: int,
) -> tuple[str, float]:
    ngrams, counts = ngram_counts
    if not len(ngrams) or not languages:
        return UNDETERMINED, 0.0
    profile = ngrams[np.argsort(-counts, kind="stable")[:size]]
    row_indices = np.minimum(np.searchsorted(vocabulary, profile), len(vocabulary) - 1)
    language_ranks = ranks[row_indices]
    penalty = max(max_profile_size, size)
    has_rank = (language_ranks >= 0) & (vocabulary[row_indices] == profile)[:, None]
    distances = np.where(
        has_rank, np.abs(language_ranks - np.arange(len(profile))[:, None]), penalty
    ).sum(axis=0)
    best_index = distances.argmin()
    return languages[best_index], 1 - distances[best_index] / (penalty * len(profile))


def _count_ngrams(text: str, class_table: np.ndarray) -> NgramCounts:
    """Return the sorted n-grams of the lowercased, space-padded words, and their counts."""
    code_points = np.frombuffer(f" {text.lower()}  ".encode("utf-32-le"), np.uint32)
    char_classes = class_table[code_points]
    if _LETTER not in char_classes:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    partial_counts = []
    for start in range(0, len(code_points) - 2, _CHARACTERS_AT_ONCE):
        chunk = slice(start, start + _CHARACTERS_AT_ONCE + 2)
        in_word = char_classes[chunk] > 0
        unigrams = np.where(in_word, code_points[chunk], _SPACE_CODE_POINT).astype(
            np.int64
        )
        bigrams = unigrams[:-2] << _CODE_POINT_BITS | unigrams[1:-1]
        trigrams = bigrams << _CODE_POINT_BITS | unigrams[2:]
        first_in_word = in_word[:-2]
        second_in_word = in_word[1:-1]
        ngrams = np.concatenate(
            (
                unigrams[:-2][first_in_word],
                bigrams[first_in_word | second_in_word],
                trigrams[second_in_word],
            )
        )
        partial_counts.append(np.unique(ngrams, return_counts=True))
    return _merge_counts(partial_counts)


def _merge_counts(partial_counts: Sequence[NgramCounts]) -> NgramCounts:
    if len(partial_counts) == 1:
        return partial_counts[0]
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts, len(unique_ngrams)).astype(
        np.int64
    )


def _get_code_point_ranges() -> list[tuple[int, int, int]]:
    """Return ``(start, end, char_class)`` for each code point range of letters or combining marks."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    patterns = {_LETTER: r"\p{L}+", _MARK: r"\p{M}+"}
    return [
        (*run.span(), char_class)
        for char_class, pattern in patterns.items()
        for run in regex.finditer(pattern, all_chars)
    ]


def _build_character_class_table(
    code_point_ranges: Sequence[tuple[int, int, int]],
) -> np.ndarray:
    class_table = np.zeros(sys.maxunicode + 1, np.uint8)
    for start, end, char_class in code_point_ranges:
        class_table[start:end] = char_class
    return class_table
