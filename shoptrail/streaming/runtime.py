"""Shared sources, sinks, checkpointing and deduplication for the streaming jobs."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from shoptrail.functions.clock import DAY, add_seconds, to_timestamp
from shoptrail.functions.columns import or_zero
from shoptrail.functions.rules import arrived_on_time
from shoptrail.operators.cleaning import filter_valid_rows
from shoptrail.schemas import FEEDS, Feed, TableSpec
from shoptrail.session import is_local, small_splits
from shoptrail.sources.filesystem import Folder, ManagedFolder
from shoptrail.sources.scratch import Scratch
from shoptrail.sources.tables import BATCH_PREFIX, Table, Warehouse

# Defaults that the session can override. RocksDB keeps state off-heap and checkpoints only each
# batch's changes. Merging sessions before the shuffle prevents task skew from crawler traffic.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Each task holds its share of a batch's keys in memory, so state partitions scale with backlog
# size. Each partition also keeps buffers open on its executor, so the count is capped per core.
_BACKLOG_BYTES_PER_PARTITION = 6 * 2**20
_MAX_PARTITIONS_PER_CORE = 16
# Jobs that only react to new rows can defer state eviction to the next non-empty batch.
_NO_EMPTY_BATCH_OPTIONS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
# Spark's watermark starts at 1970 and would drop earlier rows, so event time is shifted forward.
_EVENT_TIME_SHIFT_S = 2000 * 365 * DAY

_query_start_lock = threading.Lock()


@contextmanager
def _query_options(
    spark: SparkSession, defaults: Mapping[str, str], min_partitions: int
) -> Iterator[None]:
    """Temporarily set session options. A query copies them at startup, so they can be restored."""
    with _query_start_lock:
        original = {
            name: spark.conf.get(name, None)
            for name in (*defaults, _SHUFFLE_PARTITIONS_KEY)
        }
        options = {
            name: value for name, value in defaults.items() if original[name] is None
        }
        if min_partitions > int(
            options.get(_SHUFFLE_PARTITIONS_KEY)
            or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        ):
            options[_SHUFFLE_PARTITIONS_KEY] = str(min_partitions)
        for name, value in options.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name in options:
                if original[name] is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original[name])


@dataclass(frozen=True)
class StreamContext:
    """Source, sink and trigger settings for streaming jobs.

    The collector adds Parquet files under ``<inbox>/<feed>/`` in arrival order. With an
    ``interval`` such as ``"1 minute"``, a job runs until stopped; without one, it processes the
    available data and exits. In both modes it resumes from its checkpoint in the warehouse.
    ``files_per_batch`` limits the batch size so that a backlog is processed incrementally.
    """

    inbox: str
    warehouse: Warehouse
    interval: str | None = None
    files_per_batch: int | None = None

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def folder(self, name: str) -> str:
        """Return the path of an inbox subdirectory, creating it if needed."""
        path = f"{self.inbox.rstrip('/')}/{name}"
        Folder(self.spark, path).create()
        return path

    def reader(self) -> DataStreamReader:
        limits = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return self.spark.readStream.options(recursiveFileLookup=True, **limits)

    def read(self, feed: Feed) -> DataFrame:
        return (
            self.reader().schema(feed.collected_schema).parquet(self.folder(feed.name))
        )

    def read_on_time(self, feed: Feed) -> DataFrame:
        """Read the feed's valid rows that arrived within a day, including duplicates."""
        df = (
            filter_valid_rows(self.read(feed), feed)
            .filter(arrived_on_time())
            .select(*feed.columns)
        )
        # A non-nullable time column keeps the state schema stable across empty batches.
        return df.withColumn("epoch_s", or_zero("epoch_s"))

    def append_to(
        self, spec: TableSpec, df: DataFrame, options: dict[str, str] | None = None
    ) -> StreamingQuery:
        """Append rows to a plain Parquet directory using Spark's exactly-once file sink."""
        writer = df.select(*spec.columns).writeStream.format("parquet")
        return self._start(
            spec.name, writer.option("path", self._path(spec.name)), options or {}
        )

    def appended(self, spec: TableSpec) -> DataFrame:
        """Read the rows that ``append_to`` has written so far."""
        return self.spark.read.schema(spec.schema).parquet(self._path(spec.name))

    def maintain(
        self, table: Table, df: DataFrame, write_fn: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Update a table by calling ``write_fn`` with each batch and a replay-stable run ID.

        Reading a batch of a stateful query updates its state. Such a batch must be read exactly
        once, even on replay, so ``write_fn`` should stage it first.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with small_splits(self.spark):
                write_fn(batch_df, f"{BATCH_PREFIX}{batch_id}")

        table.create()
        writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
        return self._start(table.spec.name, writer, _NO_EMPTY_BATCH_OPTIONS)

    def relay(
        self,
        name: str,
        df: DataFrame,
        transform_fn: Callable[[DataFrame, str, Scratch], DataFrame],
        schema: str,
    ) -> tuple[StreamingQuery, DataFrame]:
        """Apply ``transform_fn`` to each stateless batch; return the query and its output stream.

        Each result is moved as a unit into a directory that a downstream query can read. Without
        an ``interval``, this blocks until all available data has been published.
        """
        output_path = self._path(f"_streams/{name}_batches")
        output_dir = Folder(self.spark, output_path)
        output_dir.create()

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            if output_dir.has(str(batch_id)):
                return
            staging_dir = ManagedFolder(self.spark, self._path("_streams"))
            try:
                with Scratch(self.spark) as scratch, small_splits(self.spark):
                    result_df = transform_fn(
                        batch_df, f"{BATCH_PREFIX}{batch_id}", scratch
                    )
                    result_df.write.parquet(f"{staging_dir.path}/rows")
                staging_dir.hand_over("rows", output_path, str(batch_id))
            finally:
                staging_dir.remove()

        query = self._start(
            name, df.writeStream.foreachBatch(publish_batch), _NO_EMPTY_BATCH_OPTIONS
        )
        if not self.interval:
            await_all_queries([query])
        reader = self.spark.readStream.schema(schema)
        return query, reader.parquet(output_path, recursiveFileLookup=True)

    def _path(self, name: str) -> str:
        return f"{self.warehouse.root.rstrip('/')}/{name}"

    def _partitions_for_backlog(self, name: str) -> int:
        """Return the minimum partitions for a query's first batch. The count is then fixed."""
        has_state = Folder(self.spark, self._path(f"_streams/{name}")).has("state")
        if has_state or self.files_per_batch:
            return 0
        backlog_bytes = sum(
            Folder(self.spark, self.inbox).size(feed.name) for feed in FEEDS
        )
        max_partitions = (
            _MAX_PARTITIONS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return min(backlog_bytes // _BACKLOG_BYTES_PER_PARTITION, max_partitions)

    def _start(
        self, name: str, writer: DataStreamWriter, options: dict[str, str]
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        options = _STATE_OPTIONS | options
        if is_local(self.spark):
            # Each state partition writes files in every batch, and partitions are never coalesced.
            options[_SHUFFLE_PARTITIONS_KEY] = str(
                self.spark.sparkContext.defaultParallelism
            )
        min_partitions = self._partitions_for_backlog(name)
        with _query_options(self.spark, options, min_partitions), small_splits(
            self.spark
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=self._path(f"_streams/{name}")
            )


# A job starts its queries and returns them.
Job = Callable[[StreamContext], Sequence[StreamingQuery]]


def with_event_time(df: DataFrame, held_s: int = 0) -> DataFrame:
    """Add a watermarked ``event_time`` to on-time rows, for use in windows and state only.

    An on-time row's timestamp is never after its arrival or more than a day before it. As long as
    files land in arrival order, the watermark drops no rows and a faulty clock cannot advance it.
    ``held_s`` is the additional delay, in seconds, that an upstream step may introduce.
    """
    # The fallback is never used, but keeps nullability consistent in empty batches.
    fallback = F.timestamp_seconds(F.lit(0))
    shifted_time = F.coalesce(
        to_timestamp(add_seconds("epoch_s", _EVENT_TIME_SHIFT_S)), fallback
    )
    delay = f"{DAY + 1 + held_s} seconds"
    return df.withColumn("event_time", shifted_time).withWatermark("event_time", delay)


def count_key_occurrences(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key in a batch with its running count (``copies``) and an ``is_new`` flag.

    Streaming ``dropDuplicates`` sends every duplicate of a key to one task. An aggregation combines
    them before the shuffle; a key is new if it has only been seen at the current batch timestamp.
    """
    return (
        df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("copies"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )


def await_all_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
