"""Pure-Python reference implementation of the cleaning rules, for checks SQL can't express."""

import re
from collections import defaultdict

import pyarrow.parquet as pq

from tests.helpers import collect_tuples

PAGE = r"PAGE0*([1-9]|10)(\.[0-9]*)?[\x00-\x20]*(PAGE.*)?"
TXN_TYPE_PATTERN = "A|B"


def raw_rows(archive: str, table: str) -> list[tuple]:
    return collect_tuples(pq.read_table(f"{archive}/{table}.parquet"))


def _normalize_complete_rows(events: list[tuple]) -> list[tuple]:
    rows = (row[:4] for row in events if None not in row[:4])
    return [
        (user.upper(), sess.upper(), time, value.upper())
        for user, sess, time, value in rows
    ]


def filter_valid_events(events: list[tuple], payload_pattern: str) -> list[tuple]:
    rows = (
        row
        for row in _normalize_complete_rows(events)
        if re.fullmatch(payload_pattern, row[3])
    )
    return [
        row for row in rows if re.match("U[0-9]", row[0]) and re.match("S[0-9]", row[1])
    ]


def clean_events(events: list[tuple], payload_pattern: str) -> list[tuple]:
    min_row_by_key = {}
    for row in sorted(_normalize_complete_rows(events)):
        min_row_by_key.setdefault(row[:3], row)
    return filter_valid_events(list(min_row_by_key.values()), payload_pattern)


def group_by_session(events: list[tuple]) -> dict[tuple, list[tuple]]:
    """Return the sorted (time, payload) pairs for each session."""
    sessions = defaultdict(list)
    for user, session, time, payload in sorted(events):
        sessions[user, session].append((time, payload))
    return dict(sessions)


def clean_sessions(archive: str) -> tuple[dict, dict]:
    """Return an archive's cleaned views and purchases, each grouped by session."""
    return (
        group_by_session(clean_events(raw_rows(archive, "page_views"), PAGE)),
        group_by_session(
            clean_events(raw_rows(archive, "purchases"), TXN_TYPE_PATTERN)
        ),
    )
