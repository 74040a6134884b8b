"""Pivot tables by line of business and calendar month, and reconciliation of their monthly totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    when,
)

from claimdesk.functions.dates import MONTH_NAMES
from claimdesk.operators.combine import union_by_name
from claimdesk.session import literal_rows

MONTH_COLUMNS = tuple(name.lower() for name in MONTH_NAMES)

# Footer row labels: the current totals, the previous snapshot's totals, and whether they match.
CURRENT_TOTAL = "TOTAL_ACTUAL"
PREVIOUS_TOTAL = "TOTAL_ANTERIOR"
AGREEMENT = "VALIDACION"


def aggregate_by_month(
    df: DataFrame, month: Column, measures: Mapping[str, Column]
) -> DataFrame:
    """Compute ``(report, line_name, month, value)`` for each named aggregate in a single scan.

    ``month`` ranges from 1 to 12. Rows with a null line of business or month are excluded.
    """
    aggregated_df = (
        df.filter(col("line_name").isNotNull())
        .groupBy("line_name", month.alias("month"))
        .agg(
            map_from_arrays(lit(list(measures)), array(*measures.values())).alias(
                "measures"
            )
        )
    )
    valid_df = aggregated_df.filter(col("month").isNotNull())
    return valid_df.select(
        "line_name", "month", explode("measures").alias("report", "value")
    )


def pivot_by_month(monthly_df: DataFrame, reports: Sequence[str]) -> DataFrame:
    """Pivot `aggregate_by_month` output to one column per month, with a total row for each report.

    Months without data are null.
    """
    empty_totals_df = literal_rows(
        monthly_df.sparkSession,
        [(report, CURRENT_TOTAL, True) for report in reports],
        "report string, line_name string, is_total boolean",
    )
    combined_df = union_by_name(with_total_rows(monthly_df), empty_totals_df)
    return combined_df.groupBy("report", "line_name", "is_total").agg(
        *_month_aggregates(F.sum, "value")
    )


def with_total_rows(df: DataFrame) -> DataFrame:
    """Emit each row twice: once with its own ``line_name``, and once with the total label and ``is_total`` set."""
    exploded_df = df.withColumn("is_total", explode(lit([False, True])))
    return exploded_df.withColumn(
        "line_name", when(col("is_total"), CURRENT_TOTAL).otherwise(col("line_name"))
    )


def format_pivot(pivot_df: DataFrame) -> DataFrame:
    """Format the pivot for display by dropping months without data and filling nulls with 0."""
    non_null_counts = pivot_df.agg(*(F.count(month) for month in MONTH_COLUMNS)).first()
    return pivot_df.drop(
        *(month for month, count in zip(MONTH_COLUMNS, non_null_counts) if count == 0)
    ).fillna(0)


def compare_totals(monthly_df: DataFrame) -> DataFrame:
    """Return ``(report, month, current, previous, equal)`` from `aggregate_by_month` output labelled by ``side``.

    If a month is missing from one side, that side's total is null and ``equal`` is false.
    """
    side_sums = (
        F.sum(when(col("side") == side, col("value"))).alias(side)
        for side in ("current", "previous")
    )
    totals_df = monthly_df.groupBy("report", "month").agg(*side_sums)
    return totals_df.withColumn("equal", col("current").eqNullSafe(col("previous")))


def build_comparison_pivot(monthly_df: DataFrame) -> DataFrame:
    """Build the current snapshot's pivot as strings, with footer rows for both totals and whether they match."""
    cols_by_label = {
        CURRENT_TOTAL: "current",
        PREVIOUS_TOTAL: "previous",
        AGREEMENT: "equal",
    }
    footer_values = map_from_arrays(
        lit(list(cols_by_label)),
        array(*(col(name).cast("string") for name in cols_by_label.values())),
    )
    footer_df = (
        compare_totals(monthly_df)
        .select("report", "month", explode(footer_values).alias("line_name", "value"))
        .groupBy("report", "line_name", lit(True).alias("is_total"))
        .agg(*_month_aggregates(F.max, "value"))
    )
    detail_df = (
        monthly_df.filter(col("side") == "current")
        .groupBy("report", "line_name", lit(False).alias("is_total"))
        .agg(
            *_month_aggregates(
                lambda value: coalesce(F.sum(value), lit(0)).cast("string"), "value"
            )
        )
    )
    return union_by_name(detail_df, footer_df)


def _month_aggregates(agg_func, value_col: str) -> list[Column]:
    return [
        agg_func(when(col("month") == month_no, col(value_col))).alias(name)
        for month_no, name in enumerate(MONTH_COLUMNS, start=1)
    ]
