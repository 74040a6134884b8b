"""Record linkage for rows that refer to the same loss or the same policy holder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    nullif,
    struct,
)

from claimdesk.functions.dates import day
from claimdesk.functions.text import normalize_whitespace, upper_spanish
from claimdesk.operators.combine import count_by_source
from claimdesk.operators.components import component_roots, shared_key_edges
from claimdesk.operators.joins import lookup, materialise_if_large
from claimdesk.operators.similarity import fuzzy_join
from claimdesk.sinks.scratch import checkpoint_to_scratch
from claimdesk.sources.tables import read_table, read_tables


def duplicate_claim_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clusters intake rows that share a claim number, a case number, or an insured person and loss date.

    Clusters are connected components, so a loss filed repeatedly under different numbers
    still ends up in one cluster. The cluster ID is its lowest row number.
    """

    def null_if_empty(name: str) -> Column:
        return nullif(col(name), lit(""))

    intake = read_table(spark, input_dir, "claim_intake")
    match_keys = array(
        concat(lit("claim "), null_if_empty("claim_no")),
        concat(lit("case "), null_if_empty("case_no")),
        concat(
            lit("loss "), day("loss_date").cast("string"), null_if_empty("insured_doc")
        ),
    )
    node_keys = intake.select(
        col("row_no").alias("node"), explode(match_keys).alias("key")
    ).dropna()
    roots = component_roots(shared_key_edges(node_keys)).withColumnRenamed(
        "node", "row_no"
    )
    rows = lookup(
        intake.select("row_no", null_if_empty("claim_no").alias("claim_no")),
        roots,
        "row_no",
        measure=False,
    )
    members = materialise_if_large(
        rows.select(
            "row_no", "claim_no", coalesce("root", "row_no").alias("cluster_id")
        )
    )
    clusters = (
        members.groupBy("cluster_id", "claim_no")
        .count()
        .groupBy("cluster_id")
        .agg(
            F.sum("count").alias("cluster_rows"),
            count("claim_no").alias("cluster_claims"),
        )
    )
    return lookup(members.drop("claim_no"), clusters, "cluster_id")


def holder_spelling_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggests the closest canonical name, within edit distance 2, for each holder not in the policy master.

    Case and whitespace are normalized before names are compared.
    """
    intake, master = read_tables(spark, input_dir, "claim_intake", "policy_master")
    counts = count_by_source(["holder"], row_count=intake, policies=master).dropna()
    holders = checkpoint_to_scratch(
        counts.withColumn("form", upper_spanish(normalize_whitespace("holder")))
    )
    unmatched = holders.filter(col("policies") == 0)
    canonical = (
        holders.filter(col("policies") > 0)
        .groupBy("form")
        .agg(F.min("holder").alias("suggestion"))
    )
    best_matches = (
        fuzzy_join(
            unmatched.select(col("form").alias("probe")).distinct(),
            canonical.withColumnRenamed("form", "known"),
        )
        .groupBy(col("probe").alias("form"))
        .agg(F.min(struct("distance", "suggestion")).alias("nearest"))
    )
    suggestions = lookup(
        unmatched,
        checkpoint_to_scratch(best_matches),
        "form",
        spread_by="holder",
        measure=False,
    )
    return suggestions.select(
        "holder", "row_count", "nearest.suggestion", "nearest.distance"
    )
