"""Jobs that run each corpus operator with production settings on a full table from an input directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
)

from claimdesk.llm.chat_template import format_branches
from claimdesk.llm.embedding_dedup import cluster_embeddings
from claimdesk.llm.expressions import text_or_empty, split_on_whitespace
from claimdesk.llm.importance import resample_by_importance
from claimdesk.llm.language_id import identify_languages, learn_profiles
from claimdesk.llm.lm_scoring import score_documents
from claimdesk.llm.mixing import mix_sources
from claimdesk.llm.packing import pack_pieces
from claimdesk.llm.quality_rules import (
    COUNT_COLUMNS,
    calibrate_and_apply_cutoffs,
    add_quality_signals,
)
from claimdesk.llm.reply_trees import build_reply_chains, select_best_branches
from claimdesk.llm.simhash import cluster_by_simhash
from claimdesk.llm.substring_dedup import remove_repeated_passages
from claimdesk.llm.tables import read_corpus
from claimdesk.llm.tokens import tokenize_into_chunks

SEQUENCE_TOKENS = 4096
END_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's quality counts and ``kept`` flag, using per-source cutoffs calibrated on the labels."""
    docs = read_corpus(spark, input_dir, "documents").select("doc_id", "source", "text")
    evaluated = calibrate_and_apply_cutoffs(
        add_quality_signals(docs).drop("text"), read_corpus(spark, input_dir, "labels")
    )
    failed_rules = concat_ws(",", "failed_rules").alias("failed_rules")
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", failed_rules
    )


def language_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus and marking the rest ``held_out``."""
    docs = read_corpus(spark, input_dir, "documents").select(
        "doc_id", _in_fold(1, of=3), "text", "lang"
    )
    return identify_languages(
        docs.drop("lang"), learn_profiles(docs.filter(~col("held_out")))
    ).drop("text")


def lm_scoring(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability, training on six sevenths and marking the rest ``held_out``."""
    vocabulary_path = _get_tokenizer_path(SCORING_VOCABULARY, tokenizer_dir)
    return score_documents(
        read_corpus(spark, input_dir, "documents"), vocabulary_path, _in_fold(2, of=7)
    )


def source_mixing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build one shuffled epoch, sampling each source in proportion to the square root of its size."""
    return mix_sources(read_corpus(spark, input_dir, "documents"))


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's total and removed word counts and a hash of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_corpus(spark, input_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("kept", split_on_whitespace(text_or_empty())).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def chat_formatting(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the chat template to each logged conversation and compute its loss mask."""
    return format_branches(
        select_best_branches(
            build_reply_chains(read_corpus(spark, input_dir, "conversations"))
        )
    )


def importance_resampling(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample towards high-quality, non-toxic documents, keeping the same fraction as is labelled high quality."""
    labels = read_corpus(spark, input_dir, "labels")
    is_high_quality = col("quality") == 1
    fraction = labels.agg(coalesce(avg(is_high_quality.cast("int")), lit(1.0))).first()[
        0
    ]
    targets = labels.filter(is_high_quality & ~col("toxic").eqNullSafe(1))
    return resample_by_importance(
        read_corpus(spark, input_dir, "documents"), targets, fraction
    )


def sequence_packing(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum instead of token ids."""
    chunks = tokenize_and_chunk(
        read_corpus(spark, input_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(chunks.drop("ids"), SEQUENCE_TOKENS)


def tokenize_and_chunk(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks that fit a training sequence, each with its token ids and their checksum."""
    chunks = tokenize_into_chunks(
        docs,
        _get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def simhash_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_corpus(spark, input_dir, "documents").select("doc_id", "text")
    )
    return clusters.drop("group_fingerprint")


def embedding_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the minimum id in its cluster."""
    return cluster_embeddings(read_corpus(spark, input_dir, "embeddings"))


def _in_fold(fold: int, of: int) -> Column:
    """Flag documents whose id hashes to ``fold``, where ``of`` is the number of folds. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")


def _get_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
