"""Store on-time events in a day-partitioned table when per-event streaming state is too expensive.

These events are at most one day late, so a batch reads only a few partitions regardless of how long
the stream has been running.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import DAY, add_seconds
from shoptrail.schemas import TableSpec
from shoptrail.sources.tables import PARTITION_DATE_RANGE, UNDATED_PARTITION, Table


def build_state_table_spec(name: str, schema: str) -> TableSpec:
    return TableSpec(name, f"{schema}, run_id string", time_column="epoch_s")


def store_batch_and_read_history(
    table: Table, batch_df: DataFrame, run_id: str, days_around: int = 0
) -> DataFrame:
    """Append a stateless batch idempotently and return all events within ``days_around`` of its days.

    Events from the batch itself are flagged ``is_new``, including on replay.
    """
    version = table.version()
    day_offsets = range(-days_around, days_around + 1)
    table.append_in_order(batch_df.withColumn("run_id", F.lit(run_id)), run_id)
    changed_partitions = table.parts_changed_since(version)
    if changed_partitions and UNDATED_PARTITION not in changed_partitions:
        dates = {
            date.fromisoformat(partition) + timedelta(offset)
            for partition in changed_partitions
            for offset in day_offsets
        }
        events = table.read(
            {
                (
                    str(d)
                    if PARTITION_DATE_RANGE[0] <= d < PARTITION_DATE_RANGE[1]
                    else UNDATED_PARTITION
                )
                for d in dates
            }
        )
    else:
        # A replay writes nothing and the undated partition has no real date, so scan the batch.
        times = (add_seconds("epoch_s", offset * DAY) for offset in day_offsets)
        events = table.read_for(
            batch_df.select(F.explode(F.array(*times)).alias("epoch_s"))
        )
    return events.withColumn("is_new", F.col("run_id") == run_id).drop("run_id")
