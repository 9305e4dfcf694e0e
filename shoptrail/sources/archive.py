"""Readers for the shop's archive, a directory of Parquet tables named ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoptrail.schemas import PURCHASES, USER_BROWSING, VIEWS, Feed

_CSV_LINE_TABLES = {VIEWS: "view_csv_lines", PURCHASES: "purchase_csv_lines"}
_CSV_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"


@dataclass(frozen=True)
class Archive:
    spark: SparkSession
    folder: str

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw events as received by the collector."""
        return self._read(feed.name, feed.collected_schema)

    def csv_lines(self, feed: Feed) -> DataFrame:
        """Read a feed's CSV exports, with one row per physical line."""
        return self._read(_CSV_LINE_TABLES[feed], _CSV_LINE_SCHEMA)

    def stored_browsing(self) -> DataFrame:
        """Read the browsing table written by previous loads, with no constraints enforced."""
        return self._read("stored_browsing", USER_BROWSING.schema)

    def reviewed_views(self) -> DataFrame:
        """Read the raw views for the storefront whose sessions have been reviewed."""
        return self._read("reviewed_views", VIEWS.collected_schema)

    def session_reviews(self) -> DataFrame:
        """Read the human/bot session labels for the reviewed storefront."""
        return self._read(
            "session_reviews", "user_id string, session_id string, verdict string"
        )

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
