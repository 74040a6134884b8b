"""Data quality metrics and summary statistics for the payments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from claimdesk.functions.dates import day, year_month
from claimdesk.functions.numbers import MONEY_TYPE, money, total
from claimdesk.functions.text import is_true
from claimdesk.layout import BASE_COLUMNS
from claimdesk.operators import conditions as cell
from claimdesk.operators.joins import lookup
from claimdesk.operators.profile import profile_columns
from claimdesk.sources.lists import get_list_entries
from claimdesk.sources.tables import read_table, read_tables

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def payments_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every base column of the payments table for empty, numeric and badly formatted values."""
    return profile_columns(read_table(spark, input_dir, "claim_payments"), BASE_COLUMNS)


def payments_quality_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score case number, concept and amount validity by line and month, with subtotals and the amount at risk."""
    payments, lists = read_tables(spark, input_dir, "claim_payments", "rule_lists")
    allowed_concepts = get_list_entries(lists, "concepts", column="concept").withColumn(
        "allowed", lit(True)
    )
    selected = payments.select(
        "row_no", "line_name", "finance_date", "case_no", "concept", "amount"
    )
    flagged = lookup(selected, allowed_concepts, "concept").select(
        coalesce("line_name", lit("(none)")).alias("line_name"),
        coalesce(year_month(day("finance_date")), lit("(none)")).alias("finance_month"),
        (~is_true(cell.case_number("case_no"))).alias("bad_case"),
        col("allowed").isNull().alias("bad_concept"),
        money("amount").alias("amount"),
    )
    is_invalid = col("bad_case") | col("bad_concept") | col("amount").isNull()
    count_exprs = {
        "row_count": count("*"),
        "bad_case": count_if("bad_case"),
        "bad_concept": count_if("bad_concept"),
        "bad_amount": count_if(col("amount").isNull()),
        "bad_rows": count_if(is_invalid),
    }
    aggregated = flagged.groupBy("line_name", "finance_month").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        total(when(is_invalid, F.abs("amount"))).alias("amount_at_risk"),
    )
    # Pre-aggregate before the cube, which expands each input row into four.
    cubed = aggregated.cube("line_name", "finance_month").agg(
        lit(["line_month", "line", "month", "all"])[grouping_id().cast("int")].alias(
            "level"
        ),
        *(F.sum(name).alias(name) for name in count_exprs),
        total("amount_at_risk").alias("amount_at_risk"),
    )
    pass_rate = 1 - col("bad_rows") / col("row_count")
    return cubed.select("level", *aggregated.columns, pass_rate.alias("pass_rate"))


def approx_distinct_by_line(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct counts of paid claims and persons by line and month, with line totals under ``ALL``.

    Line totals merge the monthly HyperLogLog sketches, so the payments are scanned only once.
    """
    payments = read_table(spark, input_dir, "claim_payments")
    distinct_columns = {"claims": "claim_no", "persons": "insured_doc"}
    monthly_sketches = (
        payments.withColumn("finance_month", year_month(day("finance_date")))
        .dropna(subset=["line_name", "finance_month"])
        .groupBy("line_name", "finance_month")
        .agg(
            count("*").alias("row_count"),
            # Hash the values first: sketches ignore empty strings, which must be counted here.
            *(
                hll_sketch_agg(
                    when(col(column).isNotNull(), xxhash64(column)), SKETCH_BITS
                ).alias(name)
                for name, column in distinct_columns.items()
            ),
        )
    )
    return (
        monthly_sketches.withColumn(
            "finance_month", explode(array("finance_month", lit("ALL")))
        )
        .groupBy("line_name", "finance_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_columns
            ),
        )
    )


def approx_amount_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of the amount per cover, as thresholds for range rules."""
    payments = read_table(spark, input_dir, "claim_payments")
    # percentile_approx stores doubles internally, which represent integer cents exactly.
    amounts = payments.select(
        "cover", (money("amount") * 100).cast("bigint").alias("cents")
    ).dropna()
    summary = amounts.groupBy("cover").agg(
        count("*").alias("n"),
        percentile_approx("cents", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "cents"
        ),
    )
    quantile_columns = (
        (col("cents")[index].cast("decimal(17,0)") / 100).cast(MONEY_TYPE).alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return summary.select("cover", "n", *quantile_columns)
