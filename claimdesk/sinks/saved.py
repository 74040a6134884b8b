"""Output tables with atomic, idempotent writes.

Each write goes to a new numbered directory, ``batch=00000007-<label>``, and is committed only once it
contains Spark's ``_SUCCESS`` marker. An *overwrite* table is read from its latest batch; an *append*
table is read from all batches. Each label is committed at most once, so a retry is a no-op.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimdesk.files import FileSystem

SUCCESS_MARKER = "_SUCCESS"
WRITE_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Batch(NamedTuple):
    number: int
    label: str
    path: str


def validate_label(label: str) -> str:
    """Return the label, or raise ``ValueError`` if it is unsafe to use in a directory name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", label):
        raise ValueError(
            f"a label may hold only ASCII letters, digits, '_', '.' and '-', not {label!r}"
        )
    return label


class SavedTable:
    """A table stored as a directory of batches. Assumes one writer at a time per label."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = FileSystem(spark, path)

    def batches(self) -> list[Batch]:
        """Return the committed batches, oldest first."""
        return [batch for batch in self._started() if self._is_complete(batch)]

    def find(self, label: str) -> Batch | None:
        """Return the committed batch with this label, or ``None``."""
        return next(
            (
                batch
                for batch in self._started()
                if batch.label == label and self._is_complete(batch)
            ),
            None,
        )

    def newest_first(self) -> Iterator[Batch]:
        """Iterate over the committed batches, newest first, checking success markers lazily."""
        return filter(self._is_complete, reversed(self._started()))

    def newest(self) -> Batch:
        """Return the latest committed batch."""
        for batch in self.newest_first():
            return batch
        raise FileNotFoundError(f"nothing has been saved in {self.path}")

    def commit(self, label: str, write_fn: Callable[[str], None]) -> Batch:
        """Write and commit a new batch using ``write_fn``, unless the label is already committed."""
        batch = self.find(validate_label(label))
        if batch is None:
            number = (
                max((existing.number for existing in self._started()), default=0) + 1
            )
            batch = Batch(number, label, f"{self.path}/batch={number:08d}-{label}")
            write_fn(batch.path)
            if not self._is_complete(batch):
                self.files.touch(f"{batch.path}/{SUCCESS_MARKER}")
        return batch

    def write(
        self, df: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Commit the DataFrame as a batch and read that batch back."""
        batch = self.commit(
            label, lambda path: df.write.parquet(path, partitionBy=list(partition_by))
        )
        return self.spark.read.schema(df.schema).parquet(batch.path)

    @contextmanager
    def staged(
        self, df: DataFrame, partition_by: str
    ) -> Iterator[tuple[str, list[str]]]:
        """Stage the DataFrame next to the table and yield the staging path and its partition names.

        Any data not committed with `adopt` inside the block is deleted on exit.
        """
        parent, _, name = self.path.rpartition("/")
        staging_dir = f"{parent or '.'}/_staging/{name}-{uuid.uuid4().hex}"
        df.write.option(WRITE_MARKER_OPTION, False).parquet(
            staging_dir, partitionBy=partition_by
        )
        try:
            yield staging_dir, self.files.names(staging_dir, f"{partition_by}=")
        finally:
            self.files.remove(staging_dir)

    def adopt(self, staging_dir: str, label: str) -> Batch:
        """Commit a directory written by `staged` as a batch by moving it into the table."""
        return self.commit(label, lambda path: self.files.move(staging_dir, path))

    def read(
        self,
        batches: Sequence[Batch] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [
            batch.path for batch in (self.batches() if batches is None else batches)
        ]
        reader = (
            self.spark.read.schema(schema)
            if schema
            else self.spark.read.option("mergeSchema", True)
        )
        return (
            (reader.option("basePath", self.path) if paths else reader)
            .parquet(*paths)
            .drop("batch")
        )

    def latest(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest batch, which is the current snapshot of an overwrite table."""
        return self.read([self.newest()], schema)

    def _started(self) -> list[Batch]:
        matches = (
            re.fullmatch(r"batch=([0-9]+)-(.+)", name)
            for name in self.files.names(self.path)
        )
        return [
            Batch(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
            if match
        ]

    def _is_complete(self, batch: Batch) -> bool:
        return self.files.exists(f"{batch.path}/{SUCCESS_MARKER}")
