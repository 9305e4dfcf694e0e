"""Tests for timestamps sent as microseconds or arbitrary 64-bit values instead of epoch seconds."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptrail.queries import discover_queries, dashboard, quality, streams, tables
from tests.helpers import collect_tuples, write_archive
from tests.samples import T0

T0_MICROSECONDS = T0 * 10**6
EXTREME_EPOCHS = [T0_MICROSECONDS, 10**15, -(10**15), 2**62 + 1, 2**63 - 121, -(2**63)]
# Each session has two views a second apart (the first duplicated) and a purchase after two minutes.
STEPS = [(0, "page1"), (0, "page1"), (1, "page2")]
VIEWS = [
    (f"u{n}", "s1", epoch_s + offset_s, page, T0)
    for n, epoch_s in enumerate(EXTREME_EPOCHS)
    for offset_s, page in STEPS
]
PURCHASES = [
    (f"u{n}", "s1", epoch_s + 120, "a", T0) for n, epoch_s in enumerate(EXTREME_EPOCHS)
]


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    archive_dir = tmp_path_factory.mktemp("clocks") / "archive"
    return write_archive(archive_dir, page_views=VIEWS, purchases=PURCHASES)


def test_distinct_timestamps_are_preserved_and_row_counts_reconcile(spark, archive):
    assert collect_tuples(dashboard.page_visited(spark, archive)) == [
        ("PAGE1", 6),
        ("PAGE2", 6),
    ]
    rejected_df = quality.rejected_rows(spark, archive).select("epoch_s", "reason")
    assert Counter(collect_tuples(rejected_df)) == Counter(
        (epoch_s, "duplicate") for epoch_s in EXTREME_EPOCHS
    )
    assert tables.user_browsing(spark, archive).count() + len(EXTREME_EPOCHS) == len(
        VIEWS
    )


@pytest.mark.parametrize(
    "query", [dashboard.journey_table, streams.stream_journey_table]
)
def test_order_and_durations_are_exact(spark, archive, query):
    journeys = query(spark, archive).select(
        "start_page", "end_page", "diff_time_min", "steps"
    )
    assert collect_tuples(journeys) == [("PAGE1", "PAGE2", 2.0, 2)] * len(
        EXTREME_EPOCHS
    )


def test_delays_are_exact(spark, tmp_path):
    views = [
        ("u1", "s1", epoch_s, "page1", T0 + day * 86_400)
        for day, epoch_s in enumerate(EXTREME_EPOCHS)
    ]
    report = quality.late_arrival_report(
        spark, write_archive(tmp_path / "a", page_views=views)
    )
    delays = [
        min(received_s - epoch_s, 2**63 - 1) for _, _, epoch_s, _, received_s in views
    ]
    assert delays[0] == -1_746_401_453_596_800
    result = report.orderBy("received_date").select("p95_delay_s", "max_delay_s")
    assert collect_tuples(result) == list(zip(delays, delays))


def test_no_query_overflows_on_session_spanning_int64_range(spark, tmp_path):
    epochs = [-(2**63), -(10**15), T0, T0_MICROSECONDS, 2**63 - 1]
    views = [
        ("u9", "s9", epoch_s, f"page{n % 3 + 1}", T0)
        for n, epoch_s in enumerate(epochs)
    ]
    purchases = [("u9", "s9", epoch_s, "a", T0) for epoch_s in epochs[3:]]
    purchases += [("u9", "s8", epoch_s, "b", T0) for epoch_s in epochs]
    archive = write_archive(
        tmp_path / "archive", page_views=VIEWS + views, purchases=PURCHASES + purchases
    )

    def run_query(query) -> None:
        query(spark, archive).write.format("noop").save(mode="overwrite")

    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            name: pool.submit(run_query, query)
            for name, query in discover_queries().items()
        }
    assert {
        name: str(future.exception())[:400]
        for name, future in futures.items()
        if future.exception()
    } == {}
