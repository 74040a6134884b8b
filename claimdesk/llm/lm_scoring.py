"""Score documents by their marginal probability under a unigram subword model (Kudo, 2018).

A text is tokenized into ASCII-lowercased words plus one end-of-text token. Subword pieces never span
word boundaries, so the text's lattice is a chain of word lattices and its probability is the product
of the word probabilities. The forward algorithm therefore runs once per distinct word in the corpus.
A size-bounded set of the most frequent words is then broadcast, which removes all hot keys from the
join that scores the remaining words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
)

from claimdesk.llm.batches import lengths_to_offsets, rebatch_by_bytes, split_words
from claimdesk.llm.expressions import valid_text
from claimdesk.llm.lattice import Lattice, PieceTrie, read_vocabulary
from claimdesk.llm.tables import (
    materialise,
    materialise_with_row_ids,
    repartition_small_input,
)
from claimdesk.session import shuffle_partitions
from claimdesk.sinks.scratch import delete_checkpoints

BROADCAST_BYTES = 8 << 20

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""
_ENTRY_BYTES = 20
_COUNTING_BYTES = 16 << 20
_SCORING_BYTES = 8 << 20
_LATTICE_BYTES = 128 << 10
_SUM_COLUMNS = ("n_known", "log_counts", "score")


def score_documents(
    docs: DataFrame,
    vocabulary_path: str,
    held_out: Column | None = None,
    *,
    adaptation_steps: int = 1,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    ``score`` is the log10 probability of the text, marginalized over all segmentations under the
    SentencePiece model at ``vocabulary_path``. The vocabulary is fixed, but piece scores are adapted
    to the training rows (``held_out`` false or null) by ``adaptation_steps`` EM iterations, using the
    model's original scores as the prior. With 0 steps, the original scores are used unchanged.

    ``base_score`` is the baseline: log10 probability under add-one smoothed training word counts.
    ``n_known`` counts the text's tokens that appear in training, and ``train_tokens`` is the total
    number of training tokens. A null or empty text consists of only the end-of-text token.
    Duplicate rows are each counted and scored.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = repartition_small_input(
        docs.select("doc_id", is_held_out.alias("held_out"), valid_text())
    )
    word_counts = materialise(_count_words(texts))
    train_tokens, train_vocab_size, min_frequent_band = _summarize_counts(
        word_counts, broadcast_bytes
    )

    pieces, log_prior = read_vocabulary(vocabulary_path)
    trie, log_probs = PieceTrie(pieces), log_prior
    for _ in range(adaptation_steps):
        piece_counts = _compute_expected_counts(word_counts, trie, log_probs) + len(
            pieces
        ) * np.exp(log_prior)
        log_probs = np.log(piece_counts / piece_counts.sum())
    lexicon = materialise(_with_word_scores(word_counts, trie, log_probs))
    delete_checkpoints(word_counts)

    is_frequent = (col("band") >= min_frequent_band) | (col("word") == _END_TOKEN)
    partial_scores = materialise_with_row_ids(
        _score_frequent_words(
            texts, lexicon.filter(is_frequent).drop("band").toArrow()
        ),
        "row",
    )
    rare_scores = (
        partial_scores.select("row", explode("rare").alias("word"))
        .join(lexicon.filter(~is_frequent), "word")
        .groupBy("row")
        .agg(count_if(col("seen") > 0), F.sum(log10(col("seen") + 1)), F.sum("score"))
        .toDF("row", *(f"rare_{name}" for name in _SUM_COLUMNS))
    )
    totals = {
        name: col(name) + coalesce(f"rare_{name}", lit(0)) for name in _SUM_COLUMNS
    }
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        totals["n_known"].alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            totals["log_counts"]
            - col("n_tokens") * math.log10(train_tokens + train_vocab_size + 1)
        ).alias("base_score"),
        totals["score"].alias("score"),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct token with its training count (``seen``) and corpus log-frequency bucket (``band``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _COUNTING_BYTES):
            is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)
            words = split_words(pc.ascii_lower(batch["text"]))
            word_ids, distinct_words = words.encoded()
            train_counts = np.bincount(
                word_ids[np.repeat(is_training, words.counts)],
                minlength=len(distinct_words),
            )
            yield pa.record_batch(
                {
                    "word": distinct_words,
                    "seen": train_counts,
                    "uses": np.bincount(word_ids),
                }
            )
            end_token = pa.array([_END_TOKEN], distinct_words.type)
            yield pa.record_batch(
                {"word": end_token, "seen": [is_training.sum()], "uses": [len(batch)]}
            )

    counts = texts.drop("doc_id").mapInArrow(
        count_partition, "word string, seen long, uses long"
    )
    return counts.groupBy("word").agg(
        F.sum("seen").alias("seen"), floor(8 * log2(F.sum("uses"))).alias("band")
    )


def _summarize_counts(
    word_counts: DataFrame, budget_bytes: int
) -> tuple[int, int, int]:
    """Return the total and distinct training token counts, and the lowest band threshold that fits the budget."""
    size_bytes = F.sum(octet_length("word") + _ENTRY_BYTES)
    band_stats = (
        word_counts.groupBy("band")
        .agg(size_bytes, F.sum("seen"), count_if(col("seen") > 0))
        .collect()
    )
    min_frequent_band = 0
    for band, size_bytes, _, _ in sorted(band_stats, reverse=True):
        budget_bytes -= size_bytes
        if budget_bytes < 0:
            min_frequent_band = band + 1
            break
    return (
        sum(row[2] for row in band_stats),
        sum(row[3] for row in band_stats),
        min_frequent_band,
    )


def _compute_expected_counts(
    word_counts: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each subword piece in the training texts (the E-step)."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probs))
        for batch in rebatch_by_bytes(batches, _LATTICE_BYTES, "word"):
            piece_counts += Lattice(batch["word"], trie).expected_uses(
                log_probs, batch["seen"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    partials = _repartition_words(word_counts.filter(col("seen") > 0)).mapInArrow(
        run_e_step, "piece long, uses double"
    )
    totals = partials.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(log_probs)
    )


def _with_word_scores(
    word_counts: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _LATTICE_BYTES, "word"):
            scores = Lattice(batch["word"], trie).log_likelihoods(log_probs) / math.log(
                10
            )
            yield batch.append_column("score", pa.array(scores))

    return _repartition_words(word_counts).mapInArrow(
        score_partition, f"{word_counts.schema.toDDL()}, score double"
    )


def _repartition_words(word_counts: DataFrame) -> DataFrame:
    """Repartition by word. Rows are small but CPU-intensive, so scan partitioning gives too little parallelism."""
    return word_counts.repartition(shuffle_partitions(word_counts), "word")


def _score_frequent_words(texts: DataFrame, frequent_words: pa.Table) -> DataFrame:
    """Compute `_SUM_COLUMNS` over each text's frequent words and end token, and list its other words in ``rare``."""
    broadcast_words = texts.sparkSession.sparkContext.broadcast(
        frequent_words.combine_chunks()
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = broadcast_words.value
        train_counts = lexicon["seen"].to_numpy()
        end_index = pc.index(lexicon["word"], _END_TOKEN).as_py()
        terms = (
            (train_counts > 0).astype(np.int64),
            np.log10(train_counts + 1),
            lexicon["score"].to_numpy(),
        )
        for batch in rebatch_by_bytes(batches, _SCORING_BYTES):
            words = split_words(pc.ascii_lower(batch["text"]))
            word_ids = (
                pc.index_in(words.values, lexicon["word"]).fill_null(-1).to_numpy()
            )
            row_indices, is_rare = words.owners, word_ids < 0
            result = batch.drop_columns("text").append_column(
                "n_tokens", pa.array(words.counts + 1)
            )
            for name, term in zip(_SUM_COLUMNS, terms):
                sums = (
                    np.bincount(row_indices, np.append(term, 0)[word_ids], len(batch))
                    + term[end_index]
                )
                result = result.append_column(name, pa.array(sums.astype(term.dtype)))
            offsets = lengths_to_offsets(
                np.bincount(row_indices[is_rare], minlength=len(batch))
            )
            yield result.append_column(
                "rare", pa.ListArray.from_arrays(offsets, words.values.filter(is_rare))
            )

    score_ddl = "n_tokens long, n_known long, log_counts double, score double, rare array<string>"
    return texts.mapInArrow(
        score_partition, f"{texts.drop('text').schema.toDDL()}, {score_ddl}"
    )
