"""Tracks the completed steps of a run and the number of rows saved by each."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from claimdesk.files import FileSystem
from claimdesk.jobs.run import Run
from claimdesk.operators.combine import union_by_name
from claimdesk.operators.findings import attach_source
from claimdesk.operators.rules import Rule, check
from claimdesk.session import literal_rows, run_concurrently
from claimdesk.sinks.scratch import checkpoint_to_scratch, tidying_up

Action = Callable[[], None]


class StepTracker:
    """Records each completed step as an empty marker file, ``<step>=<rows>``, in the run's directory."""

    def __init__(self, run: Run) -> None:
        self.run = run
        self.folder = f"{run.output_dir}/runs/{run.run_id}"
        self.files = FileSystem(run.spark, self.folder)
        markers = (name.split("=") for name in self.files.names(self.folder))
        self.row_counts = {step: int(row_count) for step, row_count in markers}

    def saving(self, step: str, save: Callable[[], DataFrame]) -> Action:
        """Define a step that saves its own result and returns it as read back from storage."""
        return partial(self._once, [step], lambda: {step: save().count()})

    def sharing(
        self, shared_input: DataFrame, **steps: Callable[[DataFrame], DataFrame]
    ) -> Action:
        """Define steps like `saving` that share one small input, which is materialized only once."""

        def save_all() -> dict[str, int]:
            checkpointed = checkpoint_to_scratch(shared_input)
            actions = (
                partial(lambda save: save(checkpointed).count(), save)
                for save in steps.values()
            )
            return dict(zip(steps, run_concurrently(self.run.spark, actions)))

        return partial(self._once, list(steps), save_all)

    def reporting(self, step: str, get_findings: Callable[[], DataFrame]) -> Action:
        """Define a step that appends its findings to the inconsistency report."""
        return self.saving(step, lambda: self.run.append(step, get_findings()))

    def checking(
        self, sheet: DataFrame, lists: DataFrame, **steps: Sequence[Rule]
    ) -> Action:
        """Define row-level validation steps that share one scan of the sheet and one append to the report."""

        def run_checks() -> DataFrame:
            rules = [
                replace(rule, details={"step": lit(step), **rule.details})
                for step in steps
                for rule in steps[step]
            ]
            return check(sheet, rules, lists)

        return self._reporting_together("row_rules", list(steps), run_checks)

    def comparing(self, sheet: DataFrame, **steps: Callable[[], DataFrame]) -> Action:
        """Define steps that compare the sheet's rows with other rows or tables.

        Dropping ``source`` lets each step read and shuffle only the few columns that it compares.
        A single join then reattaches the source rows for all steps.
        """

        def run_comparison(step: str) -> DataFrame:
            return checkpoint_to_scratch(
                steps[step]().drop("source").withColumn("step", lit(step))
            )

        def run_all_comparisons() -> DataFrame:
            return attach_source(
                union_by_name(
                    *run_concurrently(
                        self.run.spark,
                        (partial(run_comparison, step) for step in steps),
                    )
                ),
                sheet,
            )

        return self._reporting_together("comparisons", list(steps), run_all_comparisons)

    def do(self, *actions: Action) -> None:
        """Run independent steps concurrently."""
        run_concurrently(self.run.spark, actions)

    def summary(self) -> DataFrame:
        """Return the row count of each completed step."""
        return literal_rows(
            self.run.spark,
            sorted(self.row_counts.items()),
            "step string, row_count bigint",
        )

    def _reporting_together(
        self, label: str, steps: Sequence[str], get_findings: Callable[[], DataFrame]
    ) -> Action:
        """Define steps whose findings are appended in a single write and identified by the ``step`` column."""

        def append_findings() -> dict[str, int]:
            return dict(
                self.run.append(label, get_findings()).groupBy("step").count().collect()
            )

        return partial(self._once, steps, append_findings)

    def _once(
        self, steps: Sequence[str], execute: Callable[[], Mapping[str, int]]
    ) -> None:
        pending_steps = [step for step in steps if step not in self.row_counts]
        with tidying_up(self.run.spark):
            row_counts = execute() if pending_steps else {}
        for step in pending_steps:
            self.row_counts[step] = row_counts.get(step, 0)
            self.files.touch(f"{self.folder}/{step}={self.row_counts[step]}")
