"""Ingest page-view CSV files exactly once as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.columns import none_null
from shoptrail.schemas import VIEWS, TableSpec
from shoptrail.sources.csv_files import stream_feed_csv
from shoptrail.streaming.runtime import StreamContext

CSV_FOLDER = "page_view_csv"
INGESTED_VIEWS = TableSpec("ingested_views", f"{VIEWS.schema}, file_name string")


def start(context: StreamContext) -> list[StreamingQuery]:
    """Append all raw records from new files in the inbox's ``page_view_csv`` directory."""
    records = stream_feed_csv(context.reader(), context.folder(CSV_FOLDER), VIEWS)
    return [context.append_to(INGESTED_VIEWS, records)]


def summarize_files(ingested_df: DataFrame) -> DataFrame:
    """Return the record counts and event-time range for each ingested file."""
    return ingested_df.groupBy("file_name").agg(
        F.count("*").alias("records"),
        F.count_if(none_null(VIEWS.columns)).alias("complete_records"),
        F.min("epoch_s").alias("first_epoch_s"),
        F.max("epoch_s").alias("last_epoch_s"),
    )
