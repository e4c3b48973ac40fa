"""Helpers for persisting intermediate results to shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from codeloom.session import is_local_mode
from codeloom.sources.folders import ScratchFolder

_scratch_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="codeloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder in the checkpoint directory, deleted when the `scratch_scope`, or else the application, exits."""
    folder = ScratchFolder(spark, get_checkpoint_dir(spark), purpose)
    if (scope := _scratch_scope.get()) is not None:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so that long-running jobs don't accumulate them."""
    created_folders: list[ScratchFolder] = []
    token = _scratch_scope.set(created_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in created_folders:
            folder.discard()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate the lineage. Best for narrow rows and iterative algorithms."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back. Best for wide rows where readers need a subset.

    Also use this for iterative self-joins: a checkpoint inherits its plan's size estimate, which is squared
    on every iteration until query planning stalls, whereas a Parquet table reports its actual size.
    """
    path = f"{scratch_folder(rows.sparkSession, purpose)}/rows"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks in one don't leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
