"""Typo-tolerant record linkage of insured persons across the claim tables.

Each distinct (document, name) variant yields blocking keys that only similar variants can share.
The keys generate candidate pairs, `_is_same_person` evaluates each pair, and the matches are
clustered into persons using connected components. Two variants match if

- the documents are equal and the names differ only in spacing, in word order, by one
  omitted word, or by a substituted, inserted or transposed letter;
- the names are equal and the documents differ by one digit substitution, insertion or adjacent transposition; or
- they belong to the same claim and have the same document or name.

A document or name alone is never enough to match, so namesakes with dissimilar documents are not merged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    nullif,
    overlay,
    regexp_replace,
    replace,
    reverse,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from claimdesk.functions.text import keep_digits, normalize_whitespace
from claimdesk.operators.combine import union_by_name, union_with_labels
from claimdesk.operators.components import component_roots, shared_key_edges
from claimdesk.operators.conditions import same
from claimdesk.operators.joins import lookup
from claimdesk.sinks.scratch import checkpoint_to_scratch
from claimdesk.sources.tables import read_tables

CLAIM_TABLES = ("claim_intake", "claim_payments", "claim_objections")

# A transposition counts as two edits in Levenshtein distance.
MAX_NAME_EDIT_DISTANCE = 2


def normalize_document(cell: str) -> Column:
    """Strip the check digit, non-digits and leading zeros from a document number. Return null if empty."""
    without_check_digit = regexp_replace(
        normalize_whitespace(cell), r" ?- ?[0-9]\z", ""
    )
    return nullif(
        regexp_replace(keep_digits(without_check_digit), r"\A0+", ""), lit("")
    )


def normalize_name(cell: str) -> Column:
    """Uppercase a name and strip accents, punctuation and parenthesized notes. Return null if empty."""
    unaccented = translate(upper(cell), "ÁÉÍÓÚÜ", "AEIOUU")
    return nullif(
        normalize_whitespace(regexp_replace(unaccented, r"\([^()]*\)|\P{L}", " ")),
        lit(""),
    )


def _blocking_keys(document: Column, name: Column) -> Column:
    """Build ``(key, shortened)`` structs for a variant and for each deletion of one digit, letter or word.

    A name is hashed as the sum of its letter hashes, which is order-independent and allows deletion by subtraction.
    """

    def hash_letters(text: Column) -> Column:
        letters = array_remove(split(text, ""), " ")
        return aggregate(
            letters, lit(0).cast("bigint"), lambda acc, letter: acc + F.hash(letter)
        )

    def build_key(*parts: Column, shortened: bool = False) -> Column:
        return struct(xxhash64(*parts).alias("key"), lit(shortened).alias("shortened"))

    def build_name_keys(name_hash: Column) -> Column:
        letters = array_distinct(split(concat(name, lit(" ")), ""))
        return concat(
            transform(
                letters,
                lambda letter: build_key(document, name_hash - hash_letters(letter)),
            ),
            transform(
                split(name, " "),
                lambda word: build_key(
                    document, name_hash - hash_letters(word), shortened=True
                ),
            ),
        )

    # The position after the last digit deletes nothing, giving the key for the unmodified document.
    positions = sequence(lit(1), length(document) + 1)
    document_keys = transform(
        positions, lambda pos: build_key(name, overlay(document, lit(""), pos, lit(1)))
    )
    return array_distinct(
        concat(
            flatten(transform(array(hash_letters(name)), build_name_keys)),
            document_keys,
        )
    )


def _is_same_person(left: Column, right: Column) -> Column:
    def within_edit_distance(
        max_edits: int, get_text: Callable[[Column], Column]
    ) -> Column:
        return levenshtein(get_text(left), get_text(right), max_edits) >= 0

    def sorted_tokens(variant: Column) -> Column:
        return sort_array(split(variant["name"], " "))

    def is_transposed_at(pos: Column) -> Column:
        reversed_pair = reverse(substring(left["document"], pos, 2))
        return overlay(left["document"], reversed_pair, pos) == right["document"]

    similar_names = (
        within_edit_distance(
            MAX_NAME_EDIT_DISTANCE, lambda variant: replace(variant["name"], lit(" "))
        )
        | within_edit_distance(
            MAX_NAME_EDIT_DISTANCE,
            lambda variant: array_join(sorted_tokens(variant), " "),
        )
        | (size(array_except(sorted_tokens(left), sorted_tokens(right))) == 0)
        | (size(array_except(sorted_tokens(right), sorted_tokens(left))) == 0)
    )
    is_transposed = exists(sequence(lit(1), length(left["document"])), is_transposed_at)
    similar_documents = (
        within_edit_distance(1, lambda variant: variant["document"]) | is_transposed
    )
    return when(left["document"] == right["document"], similar_names).otherwise(
        (left["name"] == right["name"]) & similar_documents
    )


def _build_fuzzy_match_edges(df: DataFrame) -> DataFrame:
    """Return ``(node, parent)`` edges between the lowest nodes of fully populated variants that differ by a typo."""
    variants_df = checkpoint_to_scratch(
        df.groupBy("document", "name").agg(F.min("node").alias("node")).dropna()
    )
    keys_df = checkpoint_to_scratch(
        variants_df.select("node", inline(_blocking_keys(col("document"), col("name"))))
    )
    # Join shortened names only to full names, to avoid pairing everyone with the same placeholder document and surname.
    full_name_keys_df = keys_df.filter(~col("shortened")).select(
        "key", col("node").alias("other")
    )
    candidates_df = keys_df.join(full_name_keys_df, "key").filter(
        col("node") != col("other")
    )
    pairs_df = candidates_df.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("parent")
    ).distinct()
    lookup_df = variants_df.select("node", struct("document", "name"))
    pairs_df = pairs_df.join(lookup_df.toDF("node", "one"), "node").join(
        lookup_df.toDF("parent", "other"), "parent"
    )
    return pairs_df.filter(_is_same_person(col("one"), col("other"))).select(
        "node", "parent"
    )


def link_persons(df: DataFrame) -> DataFrame:
    """Add ``person_id`` to a DataFrame with ``node``, ``claim_no``, ``document`` and ``name`` columns.

    ``node`` is a unique numeric row ID, and ``person_id`` is the lowest ``node`` among a person's rows.
    """
    claim_no = nullif(col("claim_no"), lit(""))
    exact_keys = array(
        concat(lit("spelling "), "document", lit(" "), "name"),
        concat(lit("claim and document "), "document", lit(":"), claim_no),
        concat(lit("claim and name "), "name", lit(":"), claim_no),
    )
    edges_df = union_by_name(
        shared_key_edges(df.select("node", explode(exact_keys).alias("key")).dropna()),
        _build_fuzzy_match_edges(df),
    )
    linked_df = lookup(
        df, component_roots(edges_df), "node", spread_by="node", measure=False
    )
    return linked_df.withColumn("person_id", coalesce("root", "node")).drop("root")


def _summarize_persons(df: DataFrame) -> DataFrame:
    """Return each person's row count and most frequent variant, preferring fully populated variants."""
    variants_df = df.groupBy("person_id", "document", "name").agg(
        count("*").alias("rows")
    )
    canonical = F.min(
        struct(isnull("document"), isnull("name"), -col("rows"), "document", "name")
    )
    return variants_df.groupBy("person_id").agg(
        canonical["document"].alias("person_document"),
        canonical["name"].alias("person_name"),
        F.sum("rows").alias("person_rows"),
    )


def insured_identity_linkage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign a person ID and a canonical document and name to every row of the three claim tables.

    ``differs`` flags rows that deviate from the canonical values, which exact duplicate checks would miss.
    """
    sheets = read_tables(spark, input_dir, *CLAIM_TABLES)
    # The two lowest bits of a node ID encode the source table; the remaining bits encode the row number.
    row_bits = shiftleft("row_no", 2)
    source_dfs = {
        base: sheet.select(
            "row_no",
            "claim_no",
            "insured_doc",
            "insured_name",
            (row_bits + index).alias("node"),
        )
        for index, (base, sheet) in enumerate(zip(CLAIM_TABLES, sheets))
    }
    normalized_cols = {
        "document": normalize_document("insured_doc"),
        "name": normalize_name("insured_name"),
    }
    linked_df = checkpoint_to_scratch(
        link_persons(
            checkpoint_to_scratch(
                union_with_labels("base", **source_dfs).withColumns(normalized_cols)
            )
        )
    )
    persons_df = _summarize_persons(linked_df)
    is_canonical = same("insured_doc", "person_document") & same(
        "insured_name", "person_name"
    )
    return lookup(linked_df, persons_df, "person_id", spread_by="node").select(
        "base",
        "row_no",
        "insured_doc",
        "insured_name",
        "person_id",
        "person_document",
        "person_name",
        "person_rows",
        (~is_canonical).alias("differs"),
    )
