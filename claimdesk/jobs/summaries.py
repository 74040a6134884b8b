"""Monthly pivot table output, with a reconciliation gate that blocks publishing if closed months changed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, map_from_arrays, when

from claimdesk.functions.dates import month_name
from claimdesk.jobs.run import Run
from claimdesk.operators.combine import union_with_labels
from claimdesk.operators.pivots import (
    compare_totals,
    build_comparison_pivot,
    pivot_by_month,
    format_pivot,
)
from claimdesk.sinks.scratch import checkpoint_to_scratch


def save_pivots(
    run: Run, table_name: str, cells: DataFrame, reports: Sequence[str]
) -> DataFrame:
    """Overwrite all report pivots in one write, partitioned by report and limited to the months present.

    Returns the pivots with all twelve months.
    """
    pivot = checkpoint_to_scratch(pivot_by_month(cells, reports))
    run.save(table_name, format_pivot(pivot), partition_by=["report"])
    return pivot.fillna(0)


def gate(
    run: Run,
    step: str,
    current: DataFrame,
    previous: DataFrame,
    sections: Mapping[str, str],
    publish: Callable[[], object],
) -> DataFrame:
    """Reconcile the monthly totals of two sets of pivot cells and publish only if they match.

    ``sections`` maps each compared report to the inconsistency report section where its pivot is
    written on a mismatch. Only the first report determines whether ``publish`` is called. Returns one
    row per report and month, with ``current``, ``previous``, ``equal`` and ``published``.
    """
    cells = checkpoint_to_scratch(
        union_with_labels("side", current=current, previous=previous)
    )
    totals = compare_totals(cells)
    mismatched = totals.agg(collect_set(when(~col("equal"), col("report")))).first()[0]
    if mismatched:
        section = map_from_arrays(lit(list(sections)), lit(list(sections.values())))[
            col("report")
        ]
        run.append(
            step,
            build_comparison_pivot(
                cells.filter(col("report").isin(mismatched))
            ).withColumn("rule", section),
        )
    should_publish = next(iter(sections)) not in mismatched
    if should_publish:
        publish()
    return totals.withColumns(
        {"month_name": month_name("month"), "published": lit(should_publish)}
    )
