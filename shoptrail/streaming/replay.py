"""Backfill a streaming job from the archive.

The archive is split into batches, which are delivered to the inbox in arrival order. The job starts
and stops once per batch, so every run after the first resumes from the job's checkpoint.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import or_zero, union_all
from shoptrail.plans.concurrency import map_concurrently
from shoptrail.schemas import Feed
from shoptrail.session import small_splits
from shoptrail.sources.csv_files import land_csv_files
from shoptrail.sources.filesystem import ManagedFolder
from shoptrail.streaming.runtime import Job, StreamContext, await_all_queries

# Small row groups let all tasks read a batch in parallel even if only a few tasks wrote it.
_ROW_GROUP_BYTES = 2 * 2**20


def replay_feeds(
    context: StreamContext,
    raw_feeds: dict[Feed, DataFrame],
    job: Job,
    num_batches: int = 3,
    at_end: Callable[[StreamContext, int], None] | None = None,
) -> None:
    """Replay the feeds in batches that cover equal ranges of ``received_s``.

    ``at_end`` is called with the max ``received_s`` once all rows have landed, before the final run.
    """
    arrival_times = union_all(df.select("received_s") for df in raw_feeds.values())
    first_s, last_s = arrival_times.agg(
        *(or_zero(agg_fn("received_s")) for agg_fn in (F.min, F.max))
    ).first()
    batch_span_s = (last_s - first_s) // num_batches + 1
    batch_index_col = or_zero(F.expr(f"(received_s - {first_s}) div {batch_span_s}"))
    staging_dir = ManagedFolder(context.spark, context.inbox)

    def stage_batches(feed: Feed) -> None:
        writer = (
            raw_feeds[feed]
            .withColumn("delivery", batch_index_col)
            .write.partitionBy("delivery")
        )
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            f"{staging_dir.path}/{feed.name}"
        )

    try:
        with small_splits(context.spark):
            map_concurrently(context.spark, raw_feeds, stage_batches)
        for batch_index in range(num_batches):
            for feed in raw_feeds:
                staging_dir.hand_over(
                    f"{feed.name}/delivery={batch_index}", context.folder(feed.name)
                )
            if at_end and batch_index == num_batches - 1:
                at_end(context, last_s)
            _run_single_batch(job, context)
    finally:
        staging_dir.remove()


def replay_csv_files(
    context: StreamContext,
    lines: DataFrame,
    folder: str,
    job: Job,
    num_batches: int = 3,
) -> None:
    """Replay archived CSV files into an inbox directory without splitting files across batches."""
    batch_index_col = F.pmod(F.xxhash64("file_name"), F.lit(num_batches))
    for batch_index in range(num_batches):
        land_csv_files(
            lines.filter(batch_index_col == batch_index), context.folder(folder)
        )
        _run_single_batch(job, context)


def _run_single_batch(job: Job, context: StreamContext) -> None:
    """Process all pending files as one micro-batch, since files delivered together are unordered."""
    await_all_queries(job(replace(context, interval=None, files_per_batch=None)))
