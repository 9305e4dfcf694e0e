"""Intermediate results in the cluster's shared folder, ``spark.checkpoint.dir``.

A result that several steps read is written there once. That cuts its lineage, survives the loss of
executors, and tells the planner its true size before it decides whether to broadcast it.
"""

import atexit
import shutil
import tempfile
import uuid
from contextlib import suppress
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import is_local
from shoptrail.sources.filesystem import (
    COMPACT_PARQUET_OPTIONS,
    NO_SUCCESS_MARKER_OPTIONS,
    CheckpointFolder,
    ManagedFolder,
)

_open_scratches: set["Scratch"] = set()
_checkpoints: list[CheckpointFolder] = []


@cache
def _get_local_root() -> str:
    root = tempfile.mkdtemp(prefix="shoptrail-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return f"file://{root}"


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured shared directory, falling back to a temporary one in local mode."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_root()


class Scratch:
    """A private directory under the shared root, removed on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ManagedFolder(spark, get_shared_root(spark))
        _open_scratches.add(self)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()

    def close(self) -> None:
        self._folder.remove()
        _open_scratches.discard(self)

    def new_path(self, label: str) -> str:
        return f"{self._folder.path}/{label}-{uuid.uuid4().hex[:12]}"

    def stage(self, df: DataFrame, label: str, dense: bool = False) -> DataFrame:
        """Materialize the DataFrame to shared storage and read it back.

        ``dense`` enables stronger compression, which suits large datasets with repeated IDs.
        """
        path = self.new_path(label)
        df.write.options(
            **NO_SUCCESS_MARKER_OPTIONS, **(COMPACT_PARQUET_OPTIONS if dense else {})
        ).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path whose contents are retained until ``release_scratch``."""
    return Scratch(spark).new_path(label)


def stage(df: DataFrame, label: str, dense: bool = False) -> DataFrame:
    """Stage a DataFrame that a lazy result depends on, retaining it until ``release_scratch``."""
    return Scratch(df.sparkSession).stage(df, label, dense)


def release_scratch() -> None:
    """Delete this process's staged data, invalidating dependent DataFrames. Also runs at exit."""
    for scratch in list(_open_scratches):
        scratch.close()
    while _checkpoints:
        _checkpoints.pop().remove()


@atexit.register
def _release_at_exit() -> None:
    # Cleanup goes through the JVM, which may already have shut down.
    with suppress(Py4JError, OSError):
        release_scratch()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame like ``stage``, but preserve its partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_root(df.sparkSession))
    checkpointed_df = df.checkpoint()
    _checkpoints.append(CheckpointFolder(checkpointed_df))
    return checkpointed_df
