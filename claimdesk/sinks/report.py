"""The inconsistency report: an append-only table of findings with one section per rule."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, substring

from claimdesk.functions.text import quoted
from claimdesk.operators.joins import input_bytes
from claimdesk.sinks.saved import SavedTable

# Rule names may come from the data, so they are sanitized and truncated for use as partition directory names.
_UNSAFE_NAME_PATTERN = "[^A-Za-z0-9]+|^$"
_MAX_FOLDER_NAME_LENGTH = 100

_LABELS_SCHEMA = "base string, run_id string, rule string"

# Above this input size, rebalancing the findings is cheaper than writing a small file per task and section.
REBALANCE_ABOVE_BYTES = 16 * 2**30


class Report:
    """A table of findings. The ``rule`` column is required; the rest of the schema may vary between appends."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = SavedTable(spark, path)

    def append(self, findings: DataFrame, label: str) -> DataFrame:
        """Atomically append the findings to their rules' sections and return the saved rows.

        Empty input leaves the report unchanged. Appends are idempotent: reusing an existing label
        writes nothing and returns the rows previously saved under it.
        """
        batch = self.table.find(label)
        if batch is None:
            partition_value = substring(
                regexp_replace("rule", _UNSAFE_NAME_PATTERN, "_"),
                1,
                _MAX_FOLDER_NAME_LENGTH,
            )
            df = findings.withColumn("section", partition_value)
            if input_bytes(findings) > REBALANCE_ABOVE_BYTES:
                df = df.hint("rebalance", "section")
            with self.table.staged(df, "section") as (staging_dir, sections):
                batch = self.table.adopt(staging_dir, label) if sections else None
        return self.table.read([batch] if batch else [], findings.schema).drop(
            "section"
        )

    def overview(self) -> DataFrame:
        """Count findings by desk, run and rule."""
        return (
            self.table.read(schema=_LABELS_SCHEMA)
            .groupBy("base", "run_id", "rule")
            .agg(F.count("*").alias("findings"))
        )

    def findings(
        self, columns_ddl: str, base: str | None = None, run_id: str | None = None
    ) -> DataFrame:
        """Read each finding's desk, run, rule and ``columns_ddl`` columns, optionally filtered by desk or run."""
        return _filter_by_labels(
            self.table.read(schema=f"{_LABELS_SCHEMA}, {columns_ddl}").drop("section"),
            base=base,
            run_id=run_id,
        )

    def section(
        self, rule: str, base: str | None = None, run_id: str | None = None
    ) -> DataFrame:
        """Read a rule's findings, optionally for one desk or run. Schemas merge by name; missing columns are null."""
        partition_value = re.sub(_UNSAFE_NAME_PATTERN, "_", rule)[
            :_MAX_FOLDER_NAME_LENGTH
        ]
        paths = [
            f"{batch.path}/section={partition_value}" for batch in self.table.batches()
        ]
        paths = [path for path in paths if self.table.files.exists(path)]
        reader = (
            self.spark.read.option("mergeSchema", True)
            if paths
            else self.spark.read.schema(_LABELS_SCHEMA)
        )
        return _filter_by_labels(
            reader.parquet(*paths), rule=rule, base=base, run_id=run_id
        )


def _filter_by_labels(findings: DataFrame, **labels: str | None) -> DataFrame:
    """Filter by the given labels. Each file holds one desk and run, so file statistics enable data skipping."""
    for name, value in labels.items():
        findings = findings if value is None else findings.filter(col(name) == value)
    return findings


def drop_null_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop the columns that are null in every row, except those in ``keep``."""
    non_null_counts = df.agg(*(F.count(quoted(name)) for name in df.columns)).first()
    return df.drop(
        *(
            name
            for name, count in zip(df.columns, non_null_counts)
            if count == 0 and name not in keep
        )
    )
