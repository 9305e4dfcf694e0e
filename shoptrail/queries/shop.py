"""Shared query inputs."""

from functools import cached_property

from pyspark.sql import DataFrame

from shoptrail.operators.cleaning import clean, filter_valid_rows
from shoptrail.operators.sessions import aggregate_sessions
from shoptrail.schemas import FEEDS, PURCHASES, VIEWS, Feed, TableSpec
from shoptrail.sources.archive import Archive
from shoptrail.sources.csv_files import land_csv_files
from shoptrail.sources.scratch import new_scratch_path
from shoptrail.sources.tables import Warehouse


class ShopContext(Archive):
    """An archive with its cleaned events and an initially empty scratch warehouse for output."""

    @cached_property
    def raw_feeds(self) -> dict[Feed, DataFrame]:
        return {feed: self.raw(feed) for feed in FEEDS}

    @cached_property
    def valid_views(self) -> DataFrame:
        return filter_valid_rows(self.raw(VIEWS), VIEWS)

    @cached_property
    def views(self) -> DataFrame:
        return clean(self.raw(VIEWS), VIEWS)

    @cached_property
    def purchases(self) -> DataFrame:
        return clean(self.raw(PURCHASES), PURCHASES)

    @cached_property
    def sessions(self) -> DataFrame:
        """Aggregates for sessions that have both a view and a purchase."""
        return aggregate_sessions(self.views, self.purchases)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return the table's contents."""
        table = self.warehouse.table(spec)
        table.append(df)
        return table.read()

    def land_csv(self, feed: Feed) -> str:
        """Write a feed's archived CSV files to a new landing directory and return its path."""
        landing_dir = new_scratch_path(self.spark, f"{feed.name}_csv")
        land_csv_files(self.csv_lines(feed), landing_dir)
        return landing_dir
