"""Jobs that load cleaned views into a copy of the archived browsing table, or repair it.

The append, upsert and reload jobs each run twice to simulate a retry after an interrupted run
whose outcome is unknown.
"""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.clock import utc_date
from shoptrail.functions.columns import union_all
from shoptrail.operators.cleaning import clean_by_session
from shoptrail.operators.targets import to_browsing_rows
from shoptrail.plans import browsing
from shoptrail.plans.concurrency import run_concurrently
from shoptrail.queries.shop import ShopContext
from shoptrail.schemas import USER_BROWSING, VIEWS
from shoptrail.session import small_splits
from shoptrail.sources.scratch import stage
from shoptrail.sources.tables import Table


def _prepare_table_and_views(
    spark: SparkSession, data_dir: str
) -> tuple[Table, DataFrame]:
    shop = ShopContext(spark, data_dir)
    table = shop.warehouse.table(USER_BROWSING)
    existing_df = shop.stored_browsing()
    views = clean_by_session(shop.raw(VIEWS), VIEWS)
    with small_splits(spark):
        _, staged_views = run_concurrently(
            spark,
            lambda: table.append(existing_df),
            lambda: stage(views, "views", dense=True),
        )
    return table, staged_views


def _group_by_date(**dfs_by_kind: DataFrame) -> GroupedData:
    """Union the DataFrames, label each with its keyword as ``kind``, and group by ``view_date``."""
    labeled_df = union_all(
        df.withColumn("kind", F.lit(kind)) for kind, df in dfs_by_kind.items()
    )
    return labeled_df.groupBy(utc_date("browse_timestamp").alias("view_date"))


def _count_by_kind(*kinds: str) -> list[Column]:
    return [F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds]


def append_new_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append views whose keys are not yet in the table and return daily load counts."""
    table, views = _prepare_table_and_views(spark, data_dir)
    before_df = table.read()
    browsing.append_new(table, views, "first")
    appended_df = table.read(run_id="first")
    browsing.append_new(table, views, "second")
    dfs_by_kind = {
        "rows_before": before_df,
        "offered": to_browsing_rows(views),
        "appended": appended_df,
        "rows_after": table.read(),
    }
    skipped = (F.col("offered") - F.col("appended")).alias("skipped")
    daily_counts = _group_by_date(**dfs_by_kind).agg(*_count_by_kind(*dfs_by_kind))
    return daily_counts.select(
        "view_date", "rows_before", "appended", skipped, "rows_after"
    )


def upsert_user_browsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the views by key, and return the table with each row's outcome."""
    table, views = _prepare_table_and_views(spark, data_dir)
    outcomes = browsing.upsert(table, views)
    browsing.upsert(table, views)
    return outcomes


def reload_browsing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each day that has cleaned views and return daily counts before and after."""
    table, views = _prepare_table_and_views(spark, data_dir)
    before_df = table.read()
    reloaded_days = browsing.reload_days(table, views).withColumn(
        "replaced", F.lit(True)
    )
    browsing.reload_days(table, views)
    users_after = F.count_distinct(
        F.when(F.col("kind") == "rows_after", F.col("user_id"))
    )
    return (
        _group_by_date(rows_before=before_df, rows_after=table.read())
        .agg(
            *_count_by_kind("rows_before", "rows_after"),
            users_after.alias("users_after")
        )
        .join(reloaded_days, "view_date", "left")
        .fillna(False)
        .select("view_date", "replaced", "rows_before", "rows_after", "users_after")
    )


def repair_stored_browsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the table, quarantining rows with nulls, oversized strings or duplicate keys."""
    shop = ShopContext(spark, data_dir)
    browsing.repair_browsing_table(shop.stored_browsing(), shop.warehouse)
    return shop.warehouse.read(browsing.REPAIRED_BROWSING)
