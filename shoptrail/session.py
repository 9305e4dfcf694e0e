"""SparkSession setup for the command-line jobs."""

import os
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from shoptrail.settings import ObjectStoreSettings

# These settings don't affect results, so the library also works with an externally created session.
_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SPLIT_OPTION = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT = "16m"

_split_lock = threading.Lock()
_split_sessions: list[SparkSession] = []


def build_session(
    app_name: str = "shoptrail", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project's default configuration.

    Master, memory and parallelism come from ``spark-submit`` or ``options``. The object store is
    configured before the SparkContext starts so that it can host the checkpoint directory.
    """
    store_settings = ObjectStoreSettings.from_environment()
    hadoop_conf = store_settings.hadoop_options() if store_settings else {}
    defaults = _SPARK_CONFIG | {
        f"spark.hadoop.{key}": value for key, value in hadoop_conf.items()
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(options or {})}
    )
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the input split size so that each task can sort in memory.

    Events are 10 to 30 times larger in memory than on disk. A split size that is explicitly
    configured on the session is left unchanged.
    """
    with _split_lock:
        if (
            is_managed := spark in _split_sessions
            or spark.conf.get(_SPLIT_OPTION, None) is None
        ):
            _split_sessions.append(spark)
            spark.conf.set(_SPLIT_OPTION, _SMALL_SPLIT)
    try:
        yield
    finally:
        with _split_lock:
            if is_managed:
                _split_sessions.remove(spark)
                if spark not in _split_sessions:
                    spark.conf.unset(_SPLIT_OPTION)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package's parent directory to the ``PYTHONPATH`` of local Python workers.

    Remote workers need the package installed or distributed with ``--py-files``.
    """
    worker_env = spark.sparkContext.environment
    import_root = str(Path(__file__).parents[1])
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, import_root])
