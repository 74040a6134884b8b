"""A merge-on-read table that supports upserts and deletes by key without a full rewrite on each update."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from claimdesk.sinks.saved import Batch, SavedTable

# Compact the changes into a full snapshot after this many batches to bound the cost of a read.
COMPACTION_THRESHOLD = 16

_FULL, _CHANGES = "full", "changes"


class KeyedTable:
    """Stores only the changed rows of each update; reads return the latest row for each key."""

    def __init__(
        self,
        table: SavedTable,
        key: Sequence[str],
        fold_after: int = COMPACTION_THRESHOLD,
    ) -> None:
        self.table = table
        self.key = list(key)
        self.fold_after = fold_after

    def upsert(self, changes: DataFrame, update_no: int) -> None:
        """Upsert one row per changed key; a row whose ``removed`` column is true deletes its key.

        Update numbers must increase. An already applied update is evaluated but not written again,
        because a stream that replays a batch only rebuilds its state as the rows are consumed.
        """
        if any(self.table.find(f"{kind}-{update_no}") for kind in (_FULL, _CHANGES)):
            changes.write.format("noop").mode("append").save()
            return
        changes = changes.withColumn("update_no", lit(update_no).cast("bigint"))
        live_batches = self._live_batches()
        if 0 < len(live_batches) < self.fold_after:
            self.table.write(changes, f"{_CHANGES}-{update_no}")
            return
        if live_batches:
            changes = self._latest(
                self.table.read(live_batches, changes.schema).unionByName(changes)
            )
        self.table.write(changes.filter(~col("removed")), f"{_FULL}-{update_no}")

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Return the current rows. Given the ``schema`` of the changes, a table with no updates reads as empty."""
        live_batches = self._live_batches()
        df = self.table.read(
            live_batches,
            schema and StructType(schema.fields[:]).add("update_no", "long"),
        )
        latest = self._latest(df) if len(live_batches) > 1 else df
        return latest.filter(~col("removed")).drop("removed", "update_no")

    def _live_batches(self) -> list[Batch]:
        """Return the latest full snapshot and all subsequent change batches."""
        batches = []
        for batch in self.table.newest_first():
            batches.insert(0, batch)
            if batch.label.startswith(_FULL):
                break
        return batches

    def _latest(self, df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in self.key))
        return (
            df.groupBy(*self.key)
            .agg(max_by(values, "update_no").alias("row"))
            .select(*self.key, "row.*")
        )
