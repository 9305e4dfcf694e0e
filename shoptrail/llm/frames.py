"""DataFrame utilities shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.sources.scratch import Scratch

PASSTHROUGH_COLUMN = "carried"
# Names of the two columns returned by ``document_key_columns``.
DOCUMENT_KEY = ["doc", "variant"]
# Data whose measured size exceeds this threshold uses a shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = 64 * 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pack_passthrough(documents: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns and pack the rest into a struct to avoid name collisions."""
    passthrough_cols = [
        _quoted_column(name)
        for name in documents.columns
        if name.lower() not in required_cols
    ]
    return documents.select(
        *required_cols, F.struct(*passthrough_cols).alias(PASSTHROUGH_COLUMN)
    )


def unpack_passthrough(
    rows: DataFrame, documents: DataFrame, **results: Column
) -> DataFrame:
    """Undo ``pack_passthrough``: restore the original columns, then replace or append ``results``."""
    passthrough_names = rows.schema[PASSTHROUGH_COLUMN].dataType.names
    columns = {
        name.lower(): (
            F.col(PASSTHROUGH_COLUMN)[name]
            if name in passthrough_names
            else _quoted_column(name)
        ).alias(name)
        for name in documents.columns
    }
    columns |= {name: result.alias(name) for name, result in results.items()}
    return rows.select(*columns.values())


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def ordering_id() -> Column:
    """Return ``doc``, a non-null numeric sort key that orders rows with a null ``doc_id`` last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc")


def document_key_columns() -> list[Column]:
    """Return the ``doc`` and ``variant`` key, which distinguishes different texts sharing an id."""
    return [ordering_id(), F.xxhash64("text").alias("variant")]


def fits_broadcast(
    rows: DataFrame, row_bytes: Column | int, max_bytes: int | None = None
) -> bool:
    """Check whether the estimated hash table size of ``rows`` is within the broadcast threshold."""
    total_bytes = rows.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return total_bytes <= (MAX_BROADCAST_BYTES if max_bytes is None else max_bytes)


class StagingArea(Scratch):
    """Scratch space for jobs with several large shuffles, keeping only one on disk at a time.

    A staged result no longer needs its shuffle files, so Spark is set to delete them immediately.
    """

    def stage(self, rows: DataFrame, label: str) -> DataFrame:
        conf = rows.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().stage(rows, label)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def keep(rows: DataFrame, label: str) -> DataFrame:
    """Stage a result so it outlives the ``StagingArea`` it came from, until ``release_scratch``."""
    return StagingArea(rows.sparkSession).stage(rows, label)
