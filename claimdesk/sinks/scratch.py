"""Intermediate tables kept on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from claimdesk.files import FileSystem

_pending_cleanup: ContextVar[list[str]] = ContextVar("intermediate_tables")
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a session on one machine may do without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{_process_temp_dir().name}"


@cache
def _process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a process-wide temporary directory that is deleted at exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="claimdesk-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/claimdesk/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_scratch(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, truncating its lineage and providing size statistics."""
    path = new_scratch_path(df.sparkSession, "scratch")
    df.write.parquet(path, compression=compression)
    _pending_cleanup.get([]).append(path)
    checkpointed = df.sparkSession.read.schema(df.schema).parquet(path)
    _paths[checkpointed] = path
    return checkpointed


def delete_checkpoints(*dfs: DataFrame) -> None:
    """Delete the files backing `checkpoint_to_scratch` results, which must not be read afterwards."""
    for df in dfs:
        path = _paths.pop(df)
        FileSystem(df.sparkSession, path).remove(path)


@contextmanager
def tidying_up(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables created by `checkpoint_to_scratch` inside the block.

    A job's result may still depend on these tables, so consume or save it within the block.
    """
    scratch_paths: list[str] = []
    token = _pending_cleanup.set(scratch_paths)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for path in scratch_paths:
            FileSystem(spark, path).remove(path)
