"""Data quality checks for the manually maintained reference tables that other checks rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, when

from claimdesk.functions.numbers import ratio
from claimdesk.functions.text import has_extra_whitespace
from claimdesk.sources.tables import read_table

POLICY_TERM_COLUMNS = ("holder", "holder_doc", "own_share", "coinsurer", "issue_type")


def policy_master_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lists duplicate policies in the policy master, with the terms on which their rows conflict.

    Each extra master row duplicates the policy's findings, and conflicting rows make all its claims fail.
    Shares are compared numerically where they can be parsed.
    """
    master = read_table(spark, input_dir, "policy_master").filter(
        col("policy_no").isNotNull()
    )
    normalized = master.withColumn(
        "own_share", coalesce(ratio("own_share").cast("string"), "own_share")
    )
    conflicts = (
        when(
            (F.min(term) != F.max(term)) | count(term).between(1, count("*") - 1), term
        )
        for term in POLICY_TERM_COLUMNS
    )
    policies = normalized.groupBy("policy_no").agg(
        count("*").alias("master_rows"),
        concat_ws(",", *conflicts).alias("conflicting_terms"),
    )
    return policies.filter(col("master_rows") > 1)


def rule_list_hygiene(spark: SparkSession, input_dir: str) -> DataFrame:
    """Counts each rule list's nulls, duplicates and entries with extra whitespace.

    Lists are matched exactly, so an entry with extra whitespace may not match the intended value.
    """
    entries = (
        read_table(spark, input_dir, "rule_lists").groupBy("list_name", "entry").count()
    )
    is_null = col("entry").isNull()
    return entries.groupBy("list_name").agg(
        count("entry").alias("distinct_entries"),
        F.sum(when(is_null, col("count")).otherwise(0)).alias("null_rows"),
        F.sum(when(is_null, 0).otherwise(col("count") - 1)).alias("repeated_rows"),
        count_if(has_extra_whitespace("entry")).alias("untidy_entries"),
    )
