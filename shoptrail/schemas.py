"""Schemas for the two input feeds and the six target tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from shoptrail.functions.rules import valid_page, valid_txn_type


def move_time_first(key_columns: Sequence[str]) -> list[str]:
    """Move a key's trailing time column to the front.

    Rows arrive and are stored in roughly time order, so this makes sorting for aggregations and
    joins cheap.
    """
    return [key_columns[-1], *key_columns[:-1]]


# Multiple users can share a session ID, so sessions need a composite key.
SESSION_KEY = ("user_id", "session_id")
# After cleaning, a session has at most one event per feed per second.
EVENT_KEY = move_time_first([*SESSION_KEY, "epoch_s"])

# Maximum length, in code points, of every string column in the target tables.
MAX_TEXT_LENGTH = 50


@dataclass(frozen=True)
class Feed:
    """A tracker event type with a user ID, session ID, event time and one payload column."""

    name: str
    payload: str
    accepts: Callable[[str], Column]

    @property
    def columns(self) -> tuple[str, ...]:
        return (*SESSION_KEY, "epoch_s", self.payload)

    @property
    def text_columns(self) -> tuple[str, ...]:
        return (*SESSION_KEY, self.payload)

    @property
    def schema(self) -> str:
        return (
            f"user_id string, session_id string, epoch_s bigint, {self.payload} string"
        )

    @property
    def collected_schema(self) -> str:
        """The schema written by the collector, which includes the arrival time."""
        return f"{self.schema}, received_s bigint"


VIEWS = Feed("page_views", "page", valid_page)
PURCHASES = Feed("purchases", "txn_type", valid_txn_type)
FEEDS = (VIEWS, PURCHASES)


@dataclass(frozen=True)
class TableSpec:
    """The definition of a stored table with a flat schema.

    ``key`` is the declared primary key, and ``tie_breakers`` distinguish rows that share it.
    If ``time_column`` is set, the table is partitioned into periods of ``period_days`` UTC days.
    If ``session_buckets`` is set, rows are hashed by session into that many buckets.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    tie_breakers: tuple[str, ...] = ()
    time_column: str | None = None
    period_days: int = 1
    session_buckets: int = 0

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)

    @property
    def text_columns(self) -> tuple[str, ...]:
        return tuple(
            name for name, data_type in self.types.items() if data_type == "string"
        )

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row."""
        return (*self.key, *self.tie_breakers)


_SESSION_FIELDS = "user_id string, session_id string"
_VIEW_FIELDS = "browse_timestamp timestamp, page string"
_PURCHASE_FIELDS = "transaction_timestamp timestamp, transaction string"
_PAIR_FIELDS = f"{_SESSION_FIELDS}, {_VIEW_FIELDS}, {_PURCHASE_FIELDS}"
_VIEW_KEY = (*SESSION_KEY, "browse_timestamp")

# Tables with one row per view are partitioned by day. The much smaller tables with one row per
# converting session or purchase are partitioned by week.
USER_BROWSING = TableSpec(
    "user_browsing",
    f"{_SESSION_FIELDS}, {_VIEW_FIELDS}",
    key=_VIEW_KEY,
    time_column="browse_timestamp",
)
USER_TOTAL_JOURNEY = TableSpec(
    "user_total_journey",
    _PAIR_FIELDS,
    key=_VIEW_KEY,
    tie_breakers=("transaction_timestamp",),
    time_column="browse_timestamp",
)
USER_JOURNEY_TO_BUY_VISITED = TableSpec(
    "user_journey_to_buy_visited",
    _PAIR_FIELDS,
    key=_VIEW_KEY,
    time_column="browse_timestamp",
    period_days=7,
)
TIME_SPEND_PER_SES = TableSpec(
    "time_spend_per_ses",
    f"{_PAIR_FIELDS}, date_diff_min double",
    key=_VIEW_KEY,
    time_column="browse_timestamp",
    period_days=7,
)
USER_TRANSACTIONS = TableSpec(
    "user_transactions",
    f"{_SESSION_FIELDS}, {_PURCHASE_FIELDS}",
    key=(*SESSION_KEY, "transaction_timestamp"),
    time_column="transaction_timestamp",
    period_days=7,
)
END_TRANSACTIONS = TableSpec(
    "end_transactions",
    f"{_PAIR_FIELDS}, date_diff_last_page double",
    key=_VIEW_KEY,
    time_column="browse_timestamp",
    period_days=7,
)

TARGET_TABLES = (
    USER_BROWSING,
    USER_TOTAL_JOURNEY,
    USER_JOURNEY_TO_BUY_VISITED,
    TIME_SPEND_PER_SES,
    USER_TRANSACTIONS,
    END_TRANSACTIONS,
)
PER_SESSION_TARGET_TABLES = (
    USER_JOURNEY_TO_BUY_VISITED,
    TIME_SPEND_PER_SES,
    END_TRANSACTIONS,
)

# A common schema for rows from any target table, extended with a reason for constraint violations.
TARGET_ROWS = TableSpec(
    "target_rows", f"table_name string, {_PAIR_FIELDS}, minutes double"
)
QUARANTINE = TableSpec("quarantine", f"{TARGET_ROWS.schema}, reason string")
