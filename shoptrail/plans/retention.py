"""Archive expired sessions, moving each in full so that the target tables stay consistent."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import union_all
from shoptrail.operators.joins import salted_join
from shoptrail.operators.sieve import sift
from shoptrail.plans.concurrency import map_concurrently
from shoptrail.plans.load import read_targets, require_no_deliveries
from shoptrail.schemas import SESSION_KEY, TARGET_TABLES, TableSpec
from shoptrail.session import small_splits
from shoptrail.sources.scratch import Scratch
from shoptrail.sources.tables import UNDATED_PARTITION, Table, Warehouse


def archive_sessions(
    live: Warehouse, archive: Warehouse, cutoff: datetime
) -> dict[TableSpec, int]:
    """Archive sessions whose events all precede ``cutoff``. Return the moved row count per table.

    Only partitions that lose rows are rewritten. Archive appends are idempotent per live table
    version, so rerunning an interrupted call completes the move without creating duplicates.
    """
    require_no_deliveries(live)
    with Scratch(live.spark) as scratch, small_splits(live.spark):
        expired = scratch.stage(_find_expired_sessions(live, cutoff), "expired")

        def move_expired_rows(spec: TableSpec) -> int:
            live_table = live.table(spec)
            archive_table = archive.table(spec)
            candidates = _read_candidate_partitions(live_table, cutoff)
            flagged = salted_join(
                candidates, expired, SESSION_KEY, "left", left_rows="rows"
            )
            flagged = scratch.stage(flagged, spec.name, dense=True)
            is_expired = F.col("rows").isNotNull()
            archive_table.create()
            if not (partitions := live_table.parts_in(flagged.filter(is_expired))):
                return 0
            run_id = (
                f"{live_table.path}@{live_table.version()} before {cutoff.timestamp()}"
            )
            moved_count = archive_table.append(flagged.filter(is_expired), run_id)
            retained_df = flagged.filter(
                ~is_expired & live_table.part_of().cast("string").isin(partitions)
            )
            live_table.replace_parts(partitions, retained_df)
            return moved_count

        return map_concurrently(live.spark, TARGET_TABLES, move_expired_rows)


def _read_candidate_partitions(table: Table, cutoff: datetime) -> DataFrame:
    """Read only the partitions that can contain rows of an expired session."""
    cutoff_date = str(cutoff.astimezone(timezone.utc).date())
    return table.read(
        {part for part in table.parts() if part <= cutoff_date} | {UNDATED_PARTITION}
    )


def _find_expired_sessions(live: Warehouse, cutoff: datetime) -> DataFrame:
    """Find sessions whose latest event precedes ``cutoff``.

    All six tables are checked, because an interrupted run may have left a session in any of them.
    """
    latest_time = F.greatest("browse_timestamp", "transaction_timestamp")
    candidate_keys = union_all(
        _read_candidate_partitions(live.table(spec), cutoff).select(*SESSION_KEY)
        for spec in TARGET_TABLES
    )
    sessions = sift(read_targets(live), candidate_keys, SESSION_KEY).groupBy(
        *SESSION_KEY
    )
    sessions = sessions.agg(
        F.max(latest_time).alias("last"), F.count("*").alias("rows")
    )
    return sessions.filter(F.col("last") < cutoff).drop("last")
