"""Control totals and summary tables for the payments desk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, month

from claimdesk.functions.dates import day
from claimdesk.functions.numbers import TOTAL_TYPE, money, total, truncate_to_pesos
from claimdesk.jobs.run import Run
from claimdesk.jobs.summaries import save_pivots
from claimdesk.operators.combine import union_by_name
from claimdesk.operators.pivots import (
    CURRENT_TOTAL,
    with_total_rows,
    aggregate_by_month,
)
from claimdesk.session import literal_rows

# Maps each amount column to the name of its total column.
TOTALS = {
    "amount": "total_amount",
    "own_value": "total_own",
    "coinsurer_value": "total_coinsurer",
}


def select_payment_amounts(payments: DataFrame) -> DataFrame:
    """Select the line, finance month, parsed amounts and ``records`` (1 if ``amount`` is not null, else 0)."""
    return payments.select(
        "line_name",
        month(day("finance_date")).alias("finance_month"),
        *(money(column).alias(column) for column in TOTALS),
        col("amount").isNotNull().cast("bigint").alias("records"),
    )


def sum_by_line_and_month(rows: DataFrame) -> DataFrame:
    """Pre-aggregate `select_payment_amounts` output by line and month, so all totals can share one scan."""
    return rows.groupBy("line_name", "finance_month").agg(
        *(total(name).alias(name) for name in (*TOTALS, "records"))
    )


def prove_control_totals(run: Run, table: str, rows: DataFrame) -> DataFrame:
    """Save one row of control totals from `select_payment_amounts` output, reporting it if it does not reconcile."""
    totals = rows.agg(*(total(column).alias(name) for column, name in TOTALS.items()))
    share_sum = (col("total_own") + col("total_coinsurer")).cast(TOTAL_TYPE)
    reconciliation = totals.withColumns(
        {"total_computed": share_sum, "is_valid": share_sum == col("total_amount")}
    )
    saved = run.save(table, reconciliation)
    run.append(
        "payments_control_totals",
        saved.filter(~col("is_valid")).withColumn("rule", lit("TotalesControl")),
    )
    return saved


def save_month_pivots(run: Run, rows: DataFrame) -> DataFrame:
    measures = {
        "VALOR MOVIMIENTO": truncate_to_pesos(total("amount")),
        "CANTIDAD REGISTROS": total("records"),
        "VALOR PROPIO": total("own_value"),
        "VALOR COASEGURADORA": total("coinsurer_value"),
    }
    pivot_cells = aggregate_by_month(rows, col("finance_month"), measures)
    return save_pivots(run, "payment_pivots", pivot_cells, list(measures))


def save_share_totals(run: Run, rows: DataFrame) -> DataFrame:
    line_totals = (
        rows.filter(col("line_name").isNotNull())
        .groupBy("line_name")
        .agg(
            total("own_value").alias("own"), total("coinsurer_value").alias("coinsurer")
        )
    )
    placeholder_total = literal_rows(
        run.spark, [(CURRENT_TOTAL, True)], "line_name string, is_total boolean"
    )
    share_totals = (
        union_by_name(with_total_rows(line_totals), placeholder_total)
        .groupBy("line_name", "is_total")
        .agg(
            total("own").alias("own_total"), total("coinsurer").alias("coinsurer_total")
        )
    )
    return run.save("payment_share_totals", share_totals)


def payments_control_totals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile total payments with the sum of the insurer and co-insurer shares, to the cent."""
    run = Run(spark, input_dir, output_dir)
    return prove_control_totals(
        run,
        "payment_control_totals",
        select_payment_amounts(run.read("claim_payments")),
    )


def payments_month_pivots(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save pivots of amounts, counts, and insurer and co-insurer shares by line of business and finance month."""
    run = Run(spark, input_dir, output_dir)
    return save_month_pivots(run, select_payment_amounts(run.read("claim_payments")))


def payments_share_totals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save insurer and co-insurer totals by line of business, with a grand total row."""
    run = Run(spark, input_dir, output_dir)
    return save_share_totals(run, select_payment_amounts(run.read("claim_payments")))
