"""Refresh the dashboard's data from the stored target tables."""

import logging

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.analytics import charts
from shoptrail.plans.concurrency import map_concurrently
from shoptrail.schemas import TableSpec
from shoptrail.sources.database import Database
from shoptrail.sources.tables import Warehouse

_log = logging.getLogger(__name__)

PAGE_VISITED = TableSpec("page_visited", "page_num string, visited bigint")
PAGE_POPULARITY = TableSpec("page_popularity", "page_num string, popularity bigint")
PAGE_TRANSACTIONS = TableSpec(
    "page_transactions", "page_num string, transactions bigint"
)
PAGE_METRICS = TableSpec(
    "page_metrics",
    "page_num string, visited bigint, popularity bigint, transactions bigint",
)
AVG_TIME_TO_PURCHASE = TableSpec("avg_time_to_purchase", "time_spend_minutes double")
JOURNEY_TABLE = TableSpec(
    "journey_table",
    "user_id string, sess string, start_time timestamp, end_time timestamp, "
    "start_page string, end_page string, diff_time_min double, steps bigint",
    key=("user_id", "sess"),
)
START_END_SUMMARY = TableSpec(
    "start_end_summary",
    "start_page string, end_page string, journeys bigint, avg_minutes double, avg_steps double",
)


def refresh_dashboard(
    source: Warehouse | Database, output: Warehouse
) -> dict[str, int]:
    """Rebuild every chart table from the source tables and return the row counts by table name."""

    def write_tables(results: dict[TableSpec, DataFrame]) -> dict[TableSpec, int]:
        def write_table(spec: TableSpec) -> int:
            return output.table(spec).overwrite(results[spec])

        return map_concurrently(output.spark, results, write_table)

    browsing = source.read(schemas.USER_BROWSING)
    end_transactions = source.read(schemas.END_TRANSACTIONS)
    journey_summaries = charts.summarize_stored_journeys(
        source.read(schemas.USER_JOURNEY_TO_BUY_VISITED),
        end_transactions,
        source.read(schemas.USER_TOTAL_JOURNEY),
    )
    time_spent = source.read(schemas.TIME_SPEND_PER_SES)
    row_counts = write_tables(
        {
            PAGE_METRICS: charts.page_metrics(browsing, end_transactions),
            AVG_TIME_TO_PURCHASE: charts.avg_time_to_purchase(time_spent),
            JOURNEY_TABLE: charts.filter_completed_journeys(journey_summaries),
        }
    )
    metrics = output.read(PAGE_METRICS)
    row_counts |= write_tables(
        {
            PAGE_VISITED: metrics.filter(F.col("visited") > 0),
            PAGE_POPULARITY: metrics.filter(F.col("popularity") > 0),
            PAGE_TRANSACTIONS: metrics.filter(F.col("transactions") > 0),
            START_END_SUMMARY: charts.start_end_summary(output.read(JOURNEY_TABLE)),
        }
    )
    for spec, row_count in row_counts.items():
        _log.info("%s: %d rows", spec.name, row_count)
    return {spec.name: row_count for spec, row_count in row_counts.items()}


def read_chart(output: Warehouse, spec: TableSpec) -> DataFrame:
    """Read a chart table and sort it into display order, since stored rows are unordered."""
    df = output.read(spec)
    if spec == JOURNEY_TABLE:
        return charts.journey_table(df)
    return charts.sort_by_page(df) if "page_num" in spec.columns else df


def build_overview(output: Warehouse) -> DataFrame:
    """Combine the refreshed per-page metrics and journey totals with the mean time to purchase."""
    journeys = (
        output.read(JOURNEY_TABLE)
        .groupBy(F.col("end_page").alias("page_num"))
        .agg(F.count("*").alias("journeys"), F.sum("steps").alias("journey_steps"))
    )
    pages = output.read(PAGE_METRICS).join(journeys, "page_num", "left").fillna(0)
    mean_time = output.read(AVG_TIME_TO_PURCHASE).scalar()
    return charts.sort_by_page(pages.withColumn("time_spend_minutes", mean_time))


def collect_for_plotting(chart_df: DataFrame, max_rows: int = 100_000) -> pd.DataFrame:
    """Collect chart data to pandas, raising instead of truncating if it exceeds ``max_rows``."""
    pandas_df = chart_df.limit(max_rows + 1).toPandas()
    if len(pandas_df) > max_rows:
        raise ValueError(
            f"The chart has more than {max_rows} rows; filter or aggregate it first."
        )
    return pandas_df
