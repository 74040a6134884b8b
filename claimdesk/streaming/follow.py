"""Write streams to saved tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimdesk.jobs.run import Run
from claimdesk.sinks.keyed import KeyedTable
from claimdesk.sinks.scratch import tidying_up

# Limit the micro-batch size so that a backlog is processed and checkpointed incrementally.
FILES_PER_BATCH = 10_000

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    run: Run,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None,
) -> None:
    """Pass each micro-batch of new or updated rows to ``write_batch``, which must be idempotent per batch ID.

    On restart, Spark replays the last unfinished batch with the same ID and the same files.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with tidying_up(run.spark):
            write_batch(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{run.output_dir}/streams/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with _state_store_defaults(run.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    run: Run,
    name: str,
    changes: DataFrame,
    key_cols: Sequence[str],
    interval: str | None,
) -> DataFrame:
    """Upsert a stream of changed rows into a saved table and return the table."""
    table = KeyedTable(run.table(name), key_cols)
    run_stream(run, name, changes, table.upsert, interval)
    return table.read(changes.schema)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them when it starts."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
