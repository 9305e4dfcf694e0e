"""Maintenance jobs for a browsing table that contains duplicates and nulls from earlier loads.

All jobs are idempotent: rerunning one with the same views leaves the table's contents unchanged.
The views are read twice, so they should be staged.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import utc_date
from shoptrail.functions.columns import none_null, union_all
from shoptrail.operators.changes import compare_rows
from shoptrail.operators.cleaning import group_by_session_hour
from shoptrail.operators.constraints import enforce
from shoptrail.operators.sieve import sift
from shoptrail.operators.targets import to_browsing_rows
from shoptrail.plans.concurrency import run_concurrently
from shoptrail.plans.merging import apply_changes, join_stored
from shoptrail.schemas import SESSION_KEY, USER_BROWSING, TableSpec
from shoptrail.session import small_splits
from shoptrail.sources.scratch import Scratch, stage
from shoptrail.sources.tables import UNDATED_PARTITION, Table, Warehouse

REPAIRED_BROWSING = replace(
    USER_BROWSING,
    name="repaired_browsing",
    schema=f"{USER_BROWSING.schema}, copies bigint",
)
BROWSING_QUARANTINE = TableSpec(
    "browsing_quarantine", f"{USER_BROWSING.schema}, reason string"
)


def _match_stored_keys(stored: DataFrame, views: DataFrame) -> DataFrame:
    """Match incoming views against stored rows, returning one row per key without nulls.

    ``is_offered`` means the key is in ``views`` with that ``page``, ``is_held`` that it is already
    stored, and ``is_settled`` that the view is known to be its only stored row. ``rows`` is an
    upper bound on its stored row count. Grouping both sides by session and hour halves the shuffle.
    """
    time_col = USER_BROWSING.time_column
    sides = {
        False: stored.filter(none_null(USER_BROWSING.key)),
        True: to_browsing_rows(views),
    }
    combined = union_all(
        df.withColumn("is_offered", F.lit(flag)) for flag, df in sides.items()
    )

    def classify_event(event: Column, index: Column) -> Column:
        def has_same_key(offset: int) -> Column:
            return F.get("events", index + offset)[time_col].eqNullSafe(event[time_col])

        # Within a key, stored rows sort before the incoming view.
        previous = F.get("events", index - 1)
        is_incoming = event["is_offered"]
        is_unique = ~has_same_key(-2) & (F.col("rows") == F.size("events"))
        is_duplicate = F.when(is_incoming, has_same_key(-1) & previous["is_offered"])
        return F.struct(
            event.alias("event"),
            (~is_incoming | has_same_key(-1)).alias("is_held"),
            (has_same_key(-1) & is_unique & previous.page.eqNullSafe(event.page)).alias(
                "is_settled"
            ),
            is_duplicate.otherwise(has_same_key(1)).alias("is_spare"),
        )

    return (
        group_by_session_hour(combined, time_col, "is_offered", "page")
        .select(*SESSION_KEY, "rows", F.inline(F.transform("events", classify_event)))
        .filter(~F.col("is_spare"))
        .select(*SESSION_KEY, "event.*", "is_held", "is_settled", "rows")
    )


def append_new(table: Table, views: DataFrame, run_id: str | None = None) -> None:
    """Append views whose key is not in the table. Only the days present in ``views`` are read."""
    stored_keys = table.read_for(views, "epoch_s").select(*table.spec.key)
    with small_splits(table.spark):
        table.append(
            _match_stored_keys(stored_keys, views).filter(~F.col("is_held")), run_id
        )


def upsert(table: Table, views: DataFrame) -> DataFrame:
    """Upsert each view as the only row for its key. Return the table with each row's ``outcome``.

    Only the days present in ``views`` are read, and only those with a changed row are rewritten.
    Inserted rows are written to a separate directory, which identifies them without a join.
    """
    key = table.spec.key
    partitions = table.parts_in(views, "epoch_s")
    stored = table.read(partitions)
    untouched_partitions = table.parts() - partitions
    with Scratch(table.spark) as scratch, small_splits(table.spark):
        matched = _match_stored_keys(stored, views).filter(
            "NOT (is_offered AND is_settled)"
        )
        matched = scratch.stage(matched, "matched_views", dense=True)
        stored_keys = stage(matched.filter("is_held"), "held_keys", dense=True)
        inserts = table.draft(matched.filter(~F.col("is_held")))
        candidates = stored_keys.filter("is_offered").select(stored.columns)
        diff = compare_rows(
            sift(table.read_for(candidates), candidates, key), candidates, key
        )
        apply_changes(
            table, diff.filter(F.col("action") == "updated"), key, drafts=[inserts]
        )

    inserted, existing = table.read_apart(inserts, table.parts() - untouched_partitions)
    inserted = inserted.withColumn("outcome", F.when(none_null(key), "inserted"))
    retained_keys = stored_keys.filter(~F.col("is_offered")).select(
        *key, F.lit("kept").alias("outcome"), F.col("rows").alias("stored_copies")
    )
    outcomes = join_stored(existing.filter(none_null(key)), retained_keys, key, "left")
    outcomes = outcomes.fillna({"outcome": "replaced"})
    outcomes = union_all(
        [
            outcomes,
            inserted,
            existing.filter(~none_null(key)),
            table.read(untouched_partitions),
        ]
    )
    return outcomes.select(*table.spec.columns, "outcome").fillna({"outcome": "kept"})


def reload_days(table: Table, views: DataFrame) -> DataFrame:
    """Overwrite each day present in ``views`` and return those days as ``view_date``.

    Other days are neither read nor written, except implausible dates sharing the undated partition.
    """
    days = views.groupBy(utc_date("epoch_s").alias("view_date")).agg(
        F.min("epoch_s").alias("time")
    )
    days = stage(days, "reloaded_days")
    partitions = table.parts_in(days, "time")
    retained_df = table.read(partitions & {UNDATED_PARTITION}).join(
        days, utc_date("browse_timestamp") == F.col("view_date"), "left_anti"
    )
    table.replace_parts(partitions, retained_df.unionByName(to_browsing_rows(views)))
    return days.select("view_date")


def repair_browsing_table(browsing: DataFrame, warehouse: Warehouse) -> None:
    """Write a copy that meets the table's constraints, and quarantine all other rows."""
    with Scratch(warehouse.spark) as scratch:
        valid_df, quarantined_df = enforce(browsing, USER_BROWSING, scratch)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(REPAIRED_BROWSING).overwrite(valid_df),
            lambda: warehouse.table(BROWSING_QUARANTINE).overwrite(quarantined_df),
        )
