"""Submit independent Spark jobs concurrently so that straggler tasks don't idle the cluster."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Result], at_most: int | None = None
) -> list[Result]:
    """Run the jobs on up to ``at_most`` threads. A failure is raised only after all jobs finish."""
    with ThreadPoolExecutor(at_most) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    items: Iterable[Item],
    job: Callable[[Item], Result],
    at_most: int | None = None,
) -> dict[Item, Result]:
    """Apply ``job`` to each item using ``run_concurrently`` and return the results by item."""
    items = list(items)
    jobs = (partial(job, item) for item in items)
    return dict(zip(items, run_concurrently(spark, *jobs, at_most=at_most)))
