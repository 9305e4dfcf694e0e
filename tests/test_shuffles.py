"""Test the shuffle row counts of load jobs and the helpers that reduce them."""

from collections import Counter

import pytest

from shoptrail.functions.clock import DAY
from shoptrail.operators.cleaning import (
    filter_valid_ids,
    deduplicate_events,
    deduplicate_by_session,
)
from shoptrail.plans import browsing
from shoptrail.plans.retention import archive_sessions
from shoptrail.schemas import USER_BROWSING, VIEWS
from shoptrail.session import small_splits
from tests.helpers import (
    collect_multiset,
    make_df,
    measure_largest_shuffles,
    collect_tuples,
)
from tests.samples import T0, generate_random_events

LONG_SESSIONS = [
    (f"U{user}", "S1", T0 + time, "PAGE2") for user in range(4) for time in range(100)
]
SHORT_SESSIONS = [(f"U{user}", "S2", T0, "PAGE2") for user in range(400)]


def test_small_splits_resets_on_outermost_exit_and_respects_explicit_config(spark):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    with small_splits(session):
        with small_splits(session):
            pass
        assert session.conf.get(conf_key) == "16m"
    assert session.conf.get(conf_key, None) is None
    session.conf.set(conf_key, "1g")
    with small_splits(session):
        assert session.conf.get(conf_key) == "1g"
    assert session.conf.get(conf_key) == "1g"


def test_deduplicate_by_session_matches_deduplicate_events(spark):
    df = filter_valid_ids(
        make_df(spark, generate_random_events(seed=17, sessions=80)[0], VIEWS.schema),
        VIEWS,
    )
    assert collect_multiset(deduplicate_by_session(df, VIEWS)) == collect_multiset(
        deduplicate_events(df, VIEWS).drop("copies")
    )


def test_repeated_upsert_shuffles_sessions_and_rewrites_no_partitions(spark, warehouse):
    table = warehouse.table(USER_BROWSING)
    views_df = make_df(spark, LONG_SESSIONS, VIEWS.schema)
    unchanged = [("U0", "S1", T0 + 500, None)] * 2 + [("U0", "S1", T0 - DAY, "PAGE1")]
    replaced = [LONG_SESSIONS[i] for i in (0, 100, 200, 300)]
    existing = [
        *unchanged,
        replaced[0],
        *replaced[:3],
        ("U1", "S1", T0, "PAGE1"),
        ("U3", "S1", T0, None),
    ]
    table.append(make_df(spark, existing, USER_BROWSING.schema))
    expected = [
        (*row, "replaced" if row in replaced else "inserted") for row in LONG_SESSIONS
    ]
    assert collect_multiset(browsing.upsert(table, views_df)) == Counter(
        expected + [(*r, "kept") for r in unchanged]
    )
    partition_dirs = table.folders()
    assert (
        0
        < max(
            measure_largest_shuffles(lambda: browsing.upsert(table, views_df)).values()
        )
        <= 210
    )
    assert table.folders() == partition_dirs


def test_appending_existing_views_shuffles_sessions_instead_of_views(spark, warehouse):
    table = warehouse.table(USER_BROWSING)
    views_df = make_df(spark, LONG_SESSIONS, VIEWS.schema)
    table.append(make_df(spark, LONG_SESSIONS[1:], USER_BROWSING.schema))
    assert (
        0
        < measure_largest_shuffles(lambda: browsing.append_new(table, views_df))[
            "user_browsing"
        ]
        < 100
    )
    assert sorted(collect_tuples(table.read())) == LONG_SESSIONS
