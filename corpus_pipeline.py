"""Build training sequences from raw documents: filter, deduplicate documents and passages, mix and pack.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory.
All stages except the last preserve their input columns. Null IDs, null text and duplicate rows are
valid input, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, length, struct, when

from claimdesk.functions.text import quoted
from claimdesk.llm.expressions import WORD_CHARACTER
from claimdesk.llm.jobs import SEQUENCE_TOKENS, tokenize_and_chunk
from claimdesk.llm.mixing import mix_sources
from claimdesk.llm.packing import pack_pieces
from claimdesk.llm.quality_rules import calibrate_and_apply_cutoffs, add_quality_signals
from claimdesk.llm.simhash import cluster_by_simhash
from claimdesk.llm.substring_dedup import remove_repeated_passages
from claimdesk.llm.tables import (
    DOCUMENT_KEY,
    document_key,
    pack_with_document_key,
    materialise,
    read_corpus,
    unpack_struct,
)
from claimdesk.operators.joins import lookup
from claimdesk.sinks.scratch import delete_checkpoints


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using cutoffs calibrated on the input documents' labels."""
    join_keys = [*DOCUMENT_KEY, "source"]
    signals = add_quality_signals(
        docs.select(*document_key(), "doc_id", "source", "text")
    ).drop("text")
    rejected = calibrate_and_apply_cutoffs(
        signals, read_corpus(spark, sf_dir, "labels")
    ).filter(~col("kept"))
    keyed_docs = pack_with_document_key(docs).withColumn("source", col("row.source"))
    return unpack_struct(
        lookup(
            keyed_docs,
            rejected.select(join_keys).distinct(),
            join_keys,
            "anti",
            spread_by="key",
            null_safe=True,
        ),
        "row",
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster: one with the lowest ID, or an arbitrary row if all IDs are null."""
    clusters = cluster_by_simhash(docs.select(*document_key(), "doc_id", "text"))
    canonical_doc = F.min(struct(isnull("doc_id"), "doc_id", *DOCUMENT_KEY)).alias(
        "first"
    )
    canonical_keys = (
        clusters.groupBy("group_fingerprint")
        .agg(canonical_doc)
        .select(*(f"first.{name}" for name in DOCUMENT_KEY))
    )
    # Deduplication reuses this join's partitioning, so the text is shuffled only once.
    matched_docs = pack_with_document_key(docs).join(
        canonical_keys.hint("merge"), DOCUMENT_KEY, "semi"
    )
    return unpack_struct(matched_docs.dropDuplicates(DOCUMENT_KEY), "row")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, recompute ``n_chars`` and drop documents that lose all their words."""
    cleaned = remove_repeated_passages(
        _pack_other_columns(docs, "doc_id", "text", "n_chars")
    )
    is_unchanged = col("n_removed") == 0
    filtered = cleaned.filter(is_unchanged | col("text").rlike(WORD_CHARACTER))
    return _restore_columns(
        filtered.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        ),
        docs,
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, upweighting small sources. Oversampled copies keep their document ID."""
    return _restore_columns(
        mix_sources(_pack_other_columns(docs, "doc_id", "text", "source")), docs
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document copy and assign each chunk, with its token ``ids``, a position in a training sequence."""
    return pack_pieces(tokenize_and_chunk(docs), SEQUENCE_TOKENS)


def _pack_other_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns and nest the rest in a struct so that operators cannot overwrite them."""
    return docs.select(
        *columns, struct(*map(quoted, docs.drop(*columns).columns)).alias("others")
    )


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Reverse `_pack_other_columns`, returning exactly the columns of ``docs``."""
    nested_cols = df.schema["others"].dataType.names
    return df.select(
        *(
            col("others")[name].alias(name) if name in nested_cols else name
            for name in docs.columns
        )
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, with each stage reading the previous stage's Parquet output."""
    docs = read_corpus(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialise(stage(spark, docs, sf_dir))
        if stage_index:
            delete_checkpoints(previous_docs)
    return docs
