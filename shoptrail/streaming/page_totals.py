"""Maintain exact running counts of rows, distinct users and distinct session IDs per page.

The state has one small entry per page and ID, so a hot page is distributed across all tasks and
batch cost depends only on the number of IDs in the batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.cleaning import filter_valid_rows
from shoptrail.plans.merging import accumulate
from shoptrail.schemas import SESSION_KEY, VIEWS, TableSpec
from shoptrail.sources.scratch import Scratch
from shoptrail.streaming.runtime import StreamContext, count_key_occurrences

PAGE_TOTALS = TableSpec(
    "live_page_metrics",
    "page_num string, visited bigint, popularity bigint, row_count bigint",
    key=("page_num",),
)


def start(context: StreamContext) -> list[StreamingQuery]:
    table = context.warehouse.table(PAGE_TOTALS)

    def upsert_totals(batch_df: DataFrame, run_id: str) -> None:
        id_type = F.col("kind")
        page_counts = batch_df.groupBy(F.col("page").alias("page_num")).agg(
            F.count_if(id_type == "user_id").alias("visited"),
            F.count_if(id_type == "session_id").alias("popularity"),
            F.max(F.when(id_type == "anyone", F.col("copies"))).alias("row_count"),
        )
        sum_exprs = {name: F.sum(name) for name in ("visited", "popularity")}
        with Scratch(context.spark) as scratch:
            page_counts = scratch.stage(page_counts, "pages")
            accumulate(
                table, page_counts, run_id, **sum_exprs, row_count=F.max("row_count")
            )

    # "anyone" is a constant key on every row, so its running count is the page's total row count.
    views = filter_valid_rows(context.read(VIEWS), VIEWS).withColumn(
        "anyone", F.lit("")
    )
    ids = views.unpivot("page", [*SESSION_KEY, "anyone"], "kind", "id")
    updates = count_key_occurrences(ids, ids.columns).filter(
        F.col("is_new") | (F.col("kind") == "anyone")
    )
    return [context.maintain(table, updates.drop("id"), upsert_totals)]
