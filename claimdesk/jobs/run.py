"""Input and output handling for a single job run."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimdesk.files import FileSystem
from claimdesk.layout import DESK_TABLES
from claimdesk.operators.rules import Rule, as_condition, check
from claimdesk.session import run_concurrently
from claimdesk.sinks.report import Report
from claimdesk.sinks.saved import SavedTable, validate_label
from claimdesk.sinks.scratch import new_scratch_path
from claimdesk.sources.tables import InputError, read_table, read_tables, table_path

log = logging.getLogger(__name__)


class Run:
    """Context for a job run that reads from ``input_dir`` and writes under ``output_dir``.

    All output is labelled with ``run_id``. Reruns with the same id are idempotent and write only the
    missing output; if no id is given, a new one is generated. Findings are also tagged with ``base``,
    the table that identifies their desk, which defaults to the first desk table the run reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        run_id: str | None = None,
        base: str | None = None,
    ) -> None:
        if not input_dir or output_dir == "":
            raise ValueError("the input and output folders must not be empty")
        self.spark = spark
        self.input_dir = str(input_dir)
        self.output_dir = str(output_dir or new_scratch_path(spark, "output")).rstrip(
            "/"
        )
        self.run_id = validate_label(run_id or uuid.uuid4().hex[:16])
        self.base = base
        self.report = Report(spark, f"{self.output_dir}/report")
        log.info("run %s writes to %s", self.run_id, self.output_dir)

    def read(self, name: str) -> DataFrame:
        """Read an input table and validate it against its declared schema."""
        self._note_desk([name])
        return read_table(self.spark, self.input_dir, name)

    def read_all(self, *names: str) -> list[DataFrame]:
        self._note_desk(names)
        return read_tables(self.spark, self.input_dir, *names)

    def read_pinned(self, *names: str) -> list[DataFrame]:
        """Read tables like `read_all` for a resumable run, failing if the input files changed since it started."""
        tables = self.read_all(*names)
        paths = [table_path(self.spark, self.input_dir, name) for name in names]
        listing = repr([FileSystem(self.spark, path).listing(path) for path in paths])
        digest = hashlib.sha256(listing.encode()).hexdigest()
        marker_dir = f"{self.output_dir}/run_inputs/{self.run_id}"
        fs = FileSystem(self.spark, marker_dir)
        if not (pinned_digests := fs.names(marker_dir)):
            fs.touch(f"{marker_dir}/{digest}")
        elif digest not in pinned_digests:
            raise InputError(
                f"the input files changed since run {self.run_id} began; give a new run id to run anew"
            )
        return tables

    def table(self, name: str) -> SavedTable:
        """Return a handle to the named output table."""
        return SavedTable(self.spark, f"{self.output_dir}/{name}")

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite an output table and return it, read back from storage."""
        return self.table(name).write(df, self.run_id, partition_by)

    def save_all(self, **dfs: DataFrame) -> list[DataFrame]:
        """Overwrite several output tables concurrently."""
        return run_concurrently(
            self.spark, (partial(self.save, name, df) for name, df in dfs.items())
        )

    def append(self, step: str, findings: DataFrame) -> DataFrame:
        """Append a step's findings to the inconsistency report and return them, read back from storage."""
        desk_table = (
            col("base") if "base" in findings.columns else lit(self.base).cast("string")
        )
        labelled = findings.withColumns(
            {"base": desk_table, "run_id": lit(self.run_id)}
        )
        return self.report.append(labelled, f"{self.run_id}-{step}")

    def check(self, step: str, table: str, rules: Sequence[Rule]) -> DataFrame:
        """Validate an input table against row-level rules and append the findings to the report."""
        needs_lists = any(as_condition(rule.passes).needs for rule in rules)
        df, lists = (
            self.read_all(table, "rule_lists")
            if needs_lists
            else (self.read(table), None)
        )
        return self.append(step, check(df, rules, lists))

    def _note_desk(self, names: Sequence[str]) -> None:
        self.base = self.base or next(
            (name for name in names if name in DESK_TABLES), None
        )
