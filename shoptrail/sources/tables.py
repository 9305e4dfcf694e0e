"""Partitioned Parquet tables with a commit log that tracks the active directories.

An in-place overwrite can't support a merge that reads its own target, can't clear a partition, and
leaves a partial table if the job fails. Every write therefore goes to a new directory, which a
small commit file then makes visible::

    user_browsing/write-3f9c.../part=2025-03-03/part-....parquet
    user_browsing/_commits/2.json

A write with a run ID is idempotent: repeating it with the same ID is a no-op, which makes restarted
loads and replayed micro-batches safe. A table supports one writer at a time. Files are never
deleted, so a DataFrame remains a snapshot of the table at the time it was read.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.clock import period_start
from shoptrail.functions.columns import ColumnOrName, as_column, columns_or_nulls
from shoptrail.schemas import SESSION_KEY, TableSpec
from shoptrail.sources.filesystem import (
    COMPACT_PARQUET_OPTIONS,
    NO_SUCCESS_MARKER_OPTIONS,
    Folder,
)

_PARTITION_COLUMN = "part"
# Spark's directory name for null partition values. It is never included in a commit.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Rows with a null timestamp, or one outside this century, share a single partition. This stops bad
# timestamps from causing a partition explosion and caps the count at 36,527. Both dates are Mondays.
PARTITION_DATE_RANGE = (date(2000, 1, 3), date(2100, 1, 4))
UNDATED_PARTITION = "1970-01-01"
# Run ID prefix for streaming micro-batches. Spark replays only a stream's last batch, so an earlier
# batch needs no commit log entry once its rows have been replaced.
BATCH_PREFIX = "batch:"


@dataclass(frozen=True)
class WriteRecord:
    """Metadata for one write: its directory, row count and still-active partitions."""

    folder: str
    run_id: str | None
    rows: int
    parts: list[str]

    @property
    def is_batch(self) -> bool:
        return (self.run_id or "").startswith(BATCH_PREFIX)


class Table:
    """A table stored under ``root``. Methods that commit data return the number of rows written.

    A partition is identified by its period's start date, such as ``2025-03-03``, or bucket number.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{root.rstrip('/')}/{spec.name}"
        self._commits = Folder(spark, f"{self.path}/_commits")
        self._is_divided = bool(spec.time_column or spec.session_buckets)

    def part_of(self, time_col: ColumnOrName | None = None) -> Column:
        """Return each row's partition, optionally from another timestamp or epoch-seconds column."""
        if self.spec.session_buckets:
            return F.pmod(F.xxhash64(*SESSION_KEY), F.lit(self.spec.session_buckets))
        undated = F.lit(date.fromisoformat(UNDATED_PARTITION))
        if not self.spec.time_column:
            return undated
        seconds = as_column(
            self.spec.time_column if time_col is None else time_col
        ).cast("long")
        start = F.date_from_unix_date(period_start(seconds, self.spec.period_days))
        return F.when(
            (start >= PARTITION_DATE_RANGE[0]) & (start < PARTITION_DATE_RANGE[1]),
            start,
        ).otherwise(undated)

    def parts(self) -> set[str]:
        return {
            partition
            for write in self._writes(self.version())
            for partition in write.parts
        }

    def parts_of(self, df: DataFrame, time_col: ColumnOrName) -> set[str]:
        """Return the rows' partitions, stored or not, valid for any identically partitioned table."""
        return {
            str(partition)
            for (partition,) in df.select(self.part_of(time_col)).distinct().collect()
        }

    def parts_in(self, df: DataFrame, time_col: ColumnOrName | None = None) -> set[str]:
        """Return the existing partitions that the rows of ``df`` map to."""
        if not (existing := self.parts()):
            return existing
        affected = df.select(self.part_of(time_col)).distinct().collect()
        return existing.intersection(str(partition) for (partition,) in affected)

    def parts_changed_since(self, version: int) -> set[str]:
        previous, current = (
            {
                (write.folder, partition)
                for write in self._writes(v)
                for partition in write.parts
            }
            for v in (version, self.version())
        )
        return {partition for _, partition in previous ^ current}

    def scattered_parts(self) -> set[str]:
        """Return the partitions that are fragmented across multiple directories."""
        partitions = sorted(
            partition
            for write in self._writes(self.version())
            for partition in write.parts
        )
        return {
            partition
            for partition, following in zip(partitions, partitions[1:])
            if partition == following
        }

    def version(self) -> int:
        """Return the commit count by binary search, since streams create too many files to list."""

        def is_missing(version: int) -> bool:
            return not self._commits.has(f"{version}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def runs(self) -> set[str]:
        """Return the IDs of committed runs that could still be replayed."""
        return {write.run_id for write in self._writes(self.version()) if write.run_id}

    def folders(
        self, partitions: Collection[str] | None = None, run_id: str | None = None
    ) -> list[str]:
        """Return the active data directories, which any Parquet reader can load."""
        return [
            f"{self.path}/{write.folder}"
            + (f"/{_PARTITION_COLUMN}={partition}" if self._is_divided else "")
            for write in self._writes(self.version())
            if run_id in (None, write.run_id)
            for partition in write.parts
            if partitions is None or partition in partitions
        ]

    def read(
        self, partitions: Collection[str] | None = None, run_id: str | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered by partition or run ID.

        Once a partition is replaced, its rows belong to the replacing run, not the original ones.
        """
        if paths := self.folders(partitions, run_id):
            return self.spark.read.schema(self.spec.schema).parquet(*paths)
        empty_df = self.spark.sql("SELECT 1 WHERE false")
        return empty_df.select(columns_or_nulls(empty_df, self.spec.types))

    def read_for(
        self, df: DataFrame, time_col: ColumnOrName | None = None
    ) -> DataFrame:
        """Read the existing partitions that the rows of ``df`` map to."""
        return self.read(self.parts_in(df, time_col))

    def read_apart(
        self, draft: WriteRecord, partitions: Collection[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Read the given partitions, split into rows written by ``draft`` and all other rows."""

        def read_subset(from_draft: bool) -> DataFrame:
            selected_paths = [
                path for path in paths if (draft.folder in path) == from_draft
            ]
            reader = self.spark.read.schema(self.spec.schema)
            return reader.parquet(*selected_paths) if selected_paths else self.read(())

        paths = self.folders(partitions)
        return read_subset(from_draft=True), read_subset(from_draft=False)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.version():
            self._commits.publish_text("1.json", "[]")

    def append(self, df: DataFrame, run_id: str | None = None) -> int:
        return self.append_in_order(self._gathered(df), run_id)

    def append_in_order(self, df: DataFrame, run_id: str | None = None) -> int:
        """Append without a shuffle. Use when each task writes to only a few table partitions."""
        return self._write(df, run_id, superseded=lambda partition: False)

    def overwrite(self, df: DataFrame, run_id: str | None = None) -> int:
        return self._write(
            self._gathered(df), run_id, superseded=lambda partition: True
        )

    def replace_parts(
        self,
        partitions: Collection[str],
        df: DataFrame,
        run_id: str | None = None,
        drafts: Collection[WriteRecord] = (),
    ) -> int:
        """Atomically drop the given partitions and append ``df``, which may span any partitions.

        ``drafts`` are uncommitted writes to include in the same commit.
        """
        return self._write(
            self._gathered(df),
            run_id,
            lambda partition: partition in partitions,
            drafts,
        )

    def draft(self, df: DataFrame) -> WriteRecord:
        """Write ``df`` to a new directory for ``replace_parts`` to commit later."""
        return self._write_files(self._gathered(df), None)

    def carry_over(
        self, df: DataFrame, is_excluded: Column
    ) -> tuple[WriteRecord, DataFrame]:
        """Copy rows from existing partitions to an uncommitted draft in one scan, with no shuffle.

        Returns the draft and the excluded rows, which the same scan writes to a sibling directory.
        """
        folder = f"write-{uuid.uuid4().hex}"
        path = f"{self.path}/{folder}"
        observation = Observation()
        df = df.select(
            *self.spec.columns,
            F.when(~is_excluded, self.part_of()).alias(_PARTITION_COLUMN),
        )
        writer = df.observe(observation, F.count(_PARTITION_COLUMN).alias("rows")).write
        writer.options(**NO_SUCCESS_MARKER_OPTIONS, **COMPACT_PARQUET_OPTIONS).parquet(
            path, partitionBy=_PARTITION_COLUMN
        )
        names = (name.partition("=") for name in Folder(self.spark, path).names())
        partitions = [
            value for column, _, value in names if column == _PARTITION_COLUMN
        ]
        excluded_df = self.read(())
        if _DEFAULT_PARTITION in partitions:
            partitions.remove(_DEFAULT_PARTITION)
            excluded_df = self.spark.read.schema(self.spec.schema).parquet(
                f"{path}/{_PARTITION_COLUMN}={_DEFAULT_PARTITION}"
            )
        if not self._is_divided:
            folder = f"{folder}/{_PARTITION_COLUMN}={UNDATED_PARTITION}"
        return (
            WriteRecord(folder, None, observation.get["rows"], partitions),
            excluded_df,
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and large ones are split across tasks."""
        df = df.select(*self.spec.columns)
        if not self._is_divided:
            return df
        return (
            df.withColumn(_PARTITION_COLUMN, self.part_of())
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )

    def _writes(self, version: int) -> list[WriteRecord]:
        manifest = (
            json.loads(self._commits.read_text(f"{version}.json")) if version else []
        )
        return [WriteRecord(**write) for write in manifest]

    def _write(
        self,
        df: DataFrame,
        run_id: str | None,
        superseded: Callable[[str], bool],
        drafts: Collection[WriteRecord] = (),
    ) -> int:
        version = self.version()
        previous_writes = self._writes(version)
        for write in previous_writes:
            if run_id and write.run_id == run_id:
                return write.rows
        new_write = self._write_files(df.select(*self.spec.columns), run_id)
        writes = (
            replace(
                write,
                parts=[
                    partition for partition in write.parts if not superseded(partition)
                ],
            )
            for write in previous_writes
        )
        retained_writes = [
            w
            for w in writes
            if w.parts or w.run_id and not (w.is_batch and new_write.is_batch)
        ]
        draft_writes = [
            replace(draft, run_id=run_id) for draft in drafts if draft.parts
        ]
        manifest = [
            asdict(write) for write in (*retained_writes, new_write, *draft_writes)
        ]
        self._commits.publish_text(f"{version + 1}.json", json.dumps(manifest))
        return new_write.rows

    def _write_files(self, df: DataFrame, run_id: str | None) -> WriteRecord:
        folder = f"write-{uuid.uuid4().hex}"
        path = f"{self.path}/{folder}"
        observation = Observation()
        if self._is_divided:
            df = df.withColumn(_PARTITION_COLUMN, self.part_of())
        df = df.observe(observation, F.count("*").alias("rows"))
        if self.spec.session_buckets:
            df = df.sortWithinPartitions(_PARTITION_COLUMN, *SESSION_KEY)
        writer = df.write.options(
            **NO_SUCCESS_MARKER_OPTIONS, **COMPACT_PARQUET_OPTIONS
        )
        writer.parquet(
            path, partitionBy=_PARTITION_COLUMN if self._is_divided else None
        )
        names = (name.partition("=") for name in Folder(self.spark, path).names())
        partitions = [
            value for column, _, value in names if column == _PARTITION_COLUMN
        ]
        return WriteRecord(
            folder,
            run_id,
            observation.get["rows"],
            partitions if self._is_divided else [UNDATED_PARTITION],
        )


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under one root directory."""

    spark: SparkSession
    root: str

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.root, spec)

    def read(
        self, spec: TableSpec, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table's current snapshot, raising ``FileNotFoundError`` if it has no commits."""
        table = self.table(spec)
        if not table.version():
            raise FileNotFoundError(f"There is no table at {table.path}.")
        return table.read(partitions)
