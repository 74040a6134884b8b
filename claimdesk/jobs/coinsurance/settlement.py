"""Calculates what co-insurers owe and reconciles booked amounts against the agreed shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    exists,
    inline,
    size,
    split,
    trim,
    when,
)

from claimdesk.functions.dates import day, year_month
from claimdesk.functions.numbers import (
    RATIO_TYPE,
    TOTAL_TYPE,
    percent_to_ratio,
    money,
    ratio,
    read_as,
    round_to_cents,
    total,
)
from claimdesk.functions.text import remove_substrings
from claimdesk.jobs.run import Run
from claimdesk.operators.joins import lookup
from claimdesk.sources.tables import read_tables

_STATEMENT_COLUMNS = (
    "row_no",
    "claim_no",
    "policy_no",
    "finance_date",
    "amount",
    "coinsurer",
    "coinsurer_share",
)


def _parse_share(raw_share: Column) -> Column:
    """Parses one company's share, such as ``35%`` or ``0.35``, into a ratio. Returns null if invalid."""
    text = trim(raw_share)
    percent = remove_substrings(read_as(text, "[0-9]{1,3}%", "string"), "%")
    return coalesce(
        percent_to_ratio(percent), read_as(text, r"[01](\.[0-9]{1,4})?", RATIO_TYPE)
    )


def _rejection_reason(companies: Column, shares: Column) -> Column:
    """Returns the reason a payment cannot be split among its companies, or null if it can."""
    return (
        when(companies.isNull(), "no company")
        .when(shares.isNull(), "no share")
        .when(size(companies) != size(shares), "companies and shares differ in number")
        .when(exists(companies, lambda name: trim(name) == ""), "empty company name")
        .when(
            exists(shares, lambda share: _parse_share(share).isNull()),
            "unreadable share",
        )
    )


def coinsurer_statement(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Splits co-insured payments among the named companies and totals what each owes per month.

    Payments with invalid or mismatched companies and shares go to a rejects table with the reason.
    """
    run = Run(spark, input_dir, output_dir)
    is_eligible = (
        (col("issue_type") == "COASEGURO")
        & day("finance_date").isNotNull()
        & money("amount").isNotNull()
    )
    companies = split("coinsurer", ";")
    shares = split("coinsurer_share", ";")
    payments = run.read("claim_payments").filter(is_eligible)
    validated = payments.select(
        *_STATEMENT_COLUMNS, _rejection_reason(companies, shares).alias("reason")
    )
    allocations = validated.filter(col("reason").isNull()).select(
        year_month(day("finance_date")).alias("finance_month"),
        money("amount").alias("amount"),
        inline(arrays_zip(companies, shares)).alias("company", "share"),
    )
    statement = allocations.groupBy(
        trim("company").alias("company"), "finance_month"
    ).agg(
        count("*").alias("pieces"),
        total(round_to_cents(col("amount") * _parse_share(col("share")))).alias("owed"),
    )
    rejected = validated.filter(col("reason").isNotNull())
    return run.save_all(
        coinsurer_statement=statement, coinsurer_statement_rejected=rejected
    )[0]


def policy_share_reconcile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconciles the insurer's booked amount per policy against the amount implied by the agreed share.

    A policy's terms are ``known`` only if the policy master has exactly one distinct parseable share for it.
    """
    payments, master = read_tables(spark, input_dir, "claim_payments", "policy_master")
    min_share = F.min("share")
    max_share = F.max("share")
    agreed_shares = (
        master.select("policy_no", ratio("own_share").alias("share"))
        .dropna()
        .groupBy("policy_no")
        .agg(
            when(min_share == max_share, "known")
            .otherwise("conflicting")
            .alias("terms"),
            when(min_share == max_share, min_share).alias("agreed_ratio"),
        )
    )
    payment_amounts = payments.filter(col("policy_no").isNotNull()).select(
        "row_no",
        "policy_no",
        money("amount").alias("amount"),
        money("own_value").alias("own_value"),
    )
    has_valid_amounts = col("amount").isNotNull() & col("own_value").isNotNull()
    implied_total = total(
        when(has_valid_amounts, round_to_cents(col("amount") * col("agreed_ratio")))
    )
    policies = (
        lookup(payment_amounts, agreed_shares, "policy_no")
        .fillna({"terms": "missing"})
        .groupBy("policy_no", "terms", "agreed_ratio")
        .agg(
            count_if(has_valid_amounts).alias("payment_rows"),
            total(when(has_valid_amounts, col("own_value"))).alias("booked"),
            when(col("agreed_ratio").isNotNull(), implied_total).alias("implied"),
        )
    )
    return policies.withColumn(
        "difference", (col("booked") - col("implied")).cast(TOTAL_TYPE)
    )
