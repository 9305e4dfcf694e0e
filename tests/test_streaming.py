"""Tests for the streaming jobs: intermediate results per micro-batch and failure recovery."""

from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from shoptrail.functions.clock import DAY, HOUR
from shoptrail.queries import discover_queries, get_expected_sql
from shoptrail.schemas import PURCHASES, VIEWS
from shoptrail.sources.tables import BATCH_PREFIX, PARTITION_DATE_RANGE
from shoptrail.streaming import (
    abandoned_visits,
    browsing,
    csv_ingest,
    hourly_views,
    journeys,
    page_totals,
    purchase_links,
)
from shoptrail.streaming.memory import (
    build_state_table_spec,
    store_batch_and_read_history,
)
from shoptrail.streaming.runtime import StreamContext, await_all_queries
from tests.helpers import (
    collect_multiset,
    capture_executed_plans,
    make_df,
    count_scans,
    collect_tuples,
)
from tests.samples import T0, at

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name.startswith("stream_")
}


@pytest.fixture
def streams(warehouse, tmp_path) -> StreamContext:
    return StreamContext(str(tmp_path / "inbox"), warehouse)


def append_to_feed(streams: StreamContext, rows: list[tuple], feed=VIEWS) -> None:
    batch_df = make_df(streams.spark, rows, feed.collected_schema).coalesce(1)
    batch_df.write.parquet(streams.folder(feed.name), mode="append")


def test_late_rows_update_and_delete_stored_views_while_query_runs(streams):
    (query,) = browsing.start(replace(streams, interval="0 seconds"))
    try:
        for page, expected in [
            ("page5", [("U1", "S1", T0, "PAGE5", 1)]),
            ("page4", [("U1", "S1", T0, "PAGE4", 2)]),
            ("basket", []),
            ("page1", []),
        ]:
            append_to_feed(streams, at(("u1", "s1", 0, page, 40 * DAY)))
            query.processAllAvailable()
            assert collect_tuples(browsing.read(streams.warehouse)) == expected
    finally:
        query.stop()


def test_late_view_does_not_rewrite_date_partitions_until_compaction(streams):
    table = streams.warehouse.table(browsing.LIVE_BROWSING)
    append_to_feed(
        streams, at(*(("u1", "s1", offset_s, "page5") for offset_s in (0, 1, DAY)))
    )
    await_all_queries(browsing.start(streams))
    initial_folders = set(table.folders())
    append_to_feed(streams, at(("u1", "s1", 0, "page4", 40 * DAY)))
    await_all_queries(browsing.start(streams))
    assert initial_folders < set(table.folders())
    assert table.read(run_id=f"{BATCH_PREFIX}1").count() == 1

    expected = [(T0, "PAGE4", 2), (T0 + 1, "PAGE5", 1), (T0 + DAY, "PAGE5", 1)]
    for expected_row_count in (4, 3):
        assert table.read().count() == expected_row_count
        assert (
            sorted(row[2:] for row in collect_tuples(browsing.read(streams.warehouse)))
            == expected
        )
        browsing.compact(streams.warehouse)


def test_journey_insert_update_and_delete_use_only_its_own_state(streams):
    def process_batch(feed, *rows) -> list[tuple]:
        append_to_feed(streams, at(*rows), feed)
        queries = journeys.start(streams)
        await_all_queries(queries)
        updated_row_counts = [
            query.lastProgress.stateOperators[0].numRowsUpdated for query in queries
        ]
        assert max(updated_row_counts) <= len(rows)
        return [row[4:] for row in collect_tuples(journeys.read(streams.warehouse))]

    unrelated_views = [(f"u{i}", "s2", 0, "page1") for i in range(50)]
    assert (
        process_batch(
            VIEWS,
            ("u1", "s1", -60, "page1"),
            ("u1", "s1", 0, "page3"),
            *unrelated_views,
        )
        == []
    )
    assert process_batch(PURCHASES, ("u1", "s1", 60, "b")) == [
        ("PAGE1", "PAGE3", 2.0, 2)
    ]
    assert process_batch(VIEWS, ("u1", "s1", 0, "basket", 40 * DAY)) == [
        ("PAGE1", "PAGE1", 2.0, 1)
    ]
    journeys.compact(streams.warehouse)
    assert streams.warehouse.read(journeys.LIVE_JOURNEYS).count() == 1
    assert process_batch(PURCHASES, ("u1", "s1", 60, "ab", 41 * DAY)) == []


def test_journey_spanning_days_and_batches_uses_native_state_operator(streams):
    for feed, rows in [
        (VIEWS, at(("u1", "s1", 0, "page1"), ("u1", "s1", DAY, "page2"))),
        (PURCHASES, at(("u1", "s1", 3 * DAY + 60, "a"))),
        (
            VIEWS,
            at(
                ("u1", "s1", 0, "basket", 9 * DAY),
                ("u1", "s1", 3 * DAY, "page3", 6 * DAY),
            ),
        ),
    ]:
        journeys.compact(streams.warehouse)
        append_to_feed(streams, rows, feed)
        queries = journeys.start(streams)
        await_all_queries(queries)
        state_operators = [
            op for query in queries for op in query.lastProgress.stateOperators
        ]
        assert [op.operatorName for op in state_operators] == ["stateStoreSave"]
    assert collect_tuples(journeys.read(streams.warehouse)) == [
        ("U1", "S1", T0 + DAY, T0 + 3 * DAY + 60, "PAGE2", "PAGE3", 2881.0, 2)
    ]


def test_purchase_links_deduplicate_distribute_skewed_key_and_evict_state(streams):
    def run_and_get_state_operators():
        queries = purchase_links.start(streams)
        await_all_queries(queries)
        return [progress.stateOperators[0] for progress in queries[-1].recentProgress]

    crawler_views = at(
        *(("u0", "s0", offset_s, "page1") for offset_s in range(0, DAY, 600))
    )
    append_to_feed(streams, crawler_views)
    append_to_feed(streams, at(("u0", "s0", DAY, "a")), PURCHASES)
    run_and_get_state_operators()
    links_df = streams.appended(purchase_links.PURCHASE_LINKS)
    rows_per_task = [
        count
        for _, count in collect_tuples(links_df.groupBy("_metadata.file_name").count())
    ]
    assert (
        sum(rows_per_task) == len(crawler_views) - 1
        and max(rows_per_task) < len(crawler_views) * 0.7
    )

    append_to_feed(streams, [*crawler_views, *at(("u1", "s1", 5 * DAY, "page1"))])
    append_to_feed(
        streams, at(("u0", "s0", DAY, "a", 9), ("u2", "s2", 5 * DAY, "a")), PURCHASES
    )
    state_operators = run_and_get_state_operators()
    assert {op.operatorName for op in state_operators} == {"symmetricHashJoin"}
    assert sum(op.numRowsRemoved for op in state_operators) > len(crawler_views)
    assert collect_multiset(
        streams.appended(purchase_links.PURCHASE_LINKS)
    ) == collect_multiset(links_df)


def test_views_enter_join_state_only_when_a_purchase_matches(streams):
    def run_and_count_state_updates() -> int:
        queries = purchase_links.start(streams)
        await_all_queries(queries)
        progress_reports = (
            progress for query in queries for progress in query.recentProgress
        )
        return sum(
            op.numRowsUpdated
            for progress in progress_reports
            for op in progress.stateOperators
        )

    unmatched_views = [(f"u{i}", "s2", 2 * DAY + 500, "page1") for i in range(100)]
    append_to_feed(
        streams,
        at(("u1", "s1", 598, "page1"), ("u1", "s1", 599, "page2"), *unmatched_views),
    )
    append_to_feed(streams, at(("u3", "s3", 2 * DAY + 500, "b")), PURCHASES)
    assert run_and_count_state_updates() <= 2
    append_to_feed(streams, at(("u1", "s1", DAY + 598, "a", DAY)), PURCHASES)
    append_to_feed(streams, at(("u3", "s3", DAY + 598, "page3", DAY)))
    assert run_and_count_state_updates() <= 6
    assert sorted(collect_tuples(streams.appended(purchase_links.PURCHASE_LINKS))) == [
        ("U1", "S1", T0 + 599, "PAGE2", T0 + DAY + 598, "A"),
        ("U3", "S3", T0 + DAY + 598, "PAGE3", T0 + 2 * DAY + 500, "B"),
    ]


def test_purchase_links_scan_buffered_views_once_and_skip_duplicates_and_nulls(
    spark, streams
):
    # Synthetic data: duplicates and rows with a null ID or payload.
    views = [("u1", "s1", 0, "page1"), (None, "s1", 0, "page2"), ("u1", "s1", 1, None)]
    append_to_feed(streams, at(*views, *views))
    append_to_feed(
        streams, at(*[("u1", "s1", 60, "a"), ("u1", None, 60, "b")] * 2), PURCHASES
    )
    scan_counts = count_scans(
        spark, lambda: await_all_queries(purchase_links.start(streams))
    )
    links_df = streams.appended(purchase_links.PURCHASE_LINKS)
    assert collect_tuples(links_df) == [("U1", "S1", T0, "PAGE1", T0 + 60, "A")]
    # One scan for the views and two for the purchases.
    assert scan_counts[purchase_links.BUFFERED_EVENTS.name] == 3


@pytest.mark.parametrize(
    ("edge", "inward"), [(PARTITION_DATE_RANGE[0], 1), (PARTITION_DATE_RANGE[1], -1)]
)
def test_history_uses_one_scan_and_includes_adjacent_out_of_range_events(
    spark, warehouse, edge, inward
):
    table = warehouse.table(build_state_table_spec("memory", VIEWS.schema))
    edge_s = (edge - date(1970, 1, 1)).days * DAY
    out_of_range_s, in_range_s, distant_s = (
        edge_s + inward * offset_s for offset_s in (-HOUR, HOUR, 9 * DAY)
    )

    def store_and_read(run_id: str, *timestamps: int) -> tuple[dict, int]:
        batch_df = make_df(
            spark, [("U1", "S1", t, "PAGE1") for t in timestamps], VIEWS.schema
        )
        results = []
        plans = capture_executed_plans(
            spark,
            lambda: results.append(
                store_batch_and_read_history(table, batch_df, run_id, 1)
            ),
        )
        is_new_by_timestamp = dict(
            collect_tuples(results[0].select("epoch_s", "is_new"))
        )
        return is_new_by_timestamp, sum("Scan" in plan for plan in plans)

    assert store_and_read("empty")[0] == {}
    assert store_and_read("first", out_of_range_s, distant_s)[0] == {
        out_of_range_s: True,
        distant_s: True,
    }
    for _ in ("first try", "replay"):
        assert store_and_read("second", in_range_s) == (
            {out_of_range_s: False, in_range_s: True},
            1,
        )
    assert store_and_read("third", out_of_range_s + 1)[0] == {
        out_of_range_s: False,
        in_range_s: False,
        out_of_range_s + 1: True,
    }


def test_page_totals_count_distinct_ids_across_backlog_batches(streams):
    for session_id in ("s1", "s2", "s1"):
        append_to_feed(
            streams, at(("u1", session_id, 0, "page1"), ("U1", session_id, 0, "page1"))
        )
    await_all_queries(page_totals.start(replace(streams, files_per_batch=1)))
    table = streams.warehouse.table(page_totals.PAGE_TOTALS)
    assert table.runs() == {f"{BATCH_PREFIX}2"}
    assert collect_tuples(table.read()) == [("PAGE1", 1, 2, 6)]


def test_large_backlog_increases_state_partition_count(spark, streams, monkeypatch):
    append_to_feed(streams, at(*((f"u{i}", "s1", 0, "page1") for i in range(100))))
    backlog_bytes = sum(
        path.stat().st_size for path in Path(streams.inbox).rglob("*.parquet")
    )
    monkeypatch.setattr(
        "shoptrail.streaming.runtime._BACKLOG_BYTES_PER_PARTITION", backlog_bytes // 12
    )
    (query,) = page_totals.start(streams)
    await_all_queries([query])
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 12
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert collect_tuples(streams.warehouse.read(page_totals.PAGE_TOTALS)) == [
        ("PAGE1", 100, 1, 100)
    ]


def test_out_of_window_views_are_quarantined_without_dropping_valid_rows(streams):
    out_of_window_views = [
        ("U1", "S1", T0 + 9000 * DAY, "PAGE1", T0),
        ("U1", "S1", T0 - 1, "PAGE1", T0 + DAY),
    ]
    pre_epoch_view = ("u1", "s1", -HOUR, "page1", -HOUR)
    for batch_rows in (
        [
            pre_epoch_view,
            *out_of_window_views,
            *at(("u1", "s1", 0, "page1"), ("u1", "s1", DAY, "page1")),
        ],
        at(("u1", "s1", 0, "page1", DAY)),
        at(("u1", "s1", 0, "page1", DAY), ("u2", "s2", 0, "page1", DAY)),
    ):
        append_to_feed(streams, batch_rows)
        await_all_queries(hourly_views.start(streams))
    hourly_counts = sorted(
        collect_tuples(streams.warehouse.read(hourly_views.HOURLY_VIEWS))
    )
    assert hourly_counts == [
        (-HOUR, "PAGE1", 1),
        (T0, "PAGE1", 2),
        (T0 + DAY, "PAGE1", 1),
    ]
    assert collect_multiset(
        streams.appended(hourly_views.OUT_OF_WINDOW_VIEWS)
    ) == Counter(out_of_window_views)


def test_hourly_counts_deduplicate_without_per_view_state(streams):
    for offsets in (range(50), range(25, 75), range(100)):
        hourly_views.compact(streams.warehouse)
        append_to_feed(
            streams, at(*(("u1", "s1", offset_s, "page1") for offset_s in offsets))
        )
        queries = hourly_views.start(streams)
        await_all_queries(queries)
        assert not any(query.lastProgress.stateOperators for query in queries)
    assert collect_tuples(streams.warehouse.read(hourly_views.HOURLY_VIEWS)) == [
        (T0, "PAGE1", 100)
    ]


def test_abandoned_visit_is_emitted_only_when_final_in_both_feeds(streams):
    def run_and_collect_visits() -> list[tuple]:
        await_all_queries(abandoned_visits.start(streams))
        return sorted(
            collect_tuples(streams.appended(abandoned_visits.ABANDONED_VISITS))
        )

    append_to_feed(streams, at(("u1", "s1", 0, "page1"), ("u2", "s2", 0, "page1")))
    append_to_feed(
        streams, at(("u1", "s1", 1800, "page2"), ("u3", "s3", 5 * DAY, "page3"))
    )
    assert run_and_collect_visits() == []
    append_to_feed(streams, at(("u2", "s2", 1800, "a", DAY)), PURCHASES)
    abandoned_visits.mark_complete(streams, T0 + 5 * DAY)
    assert run_and_collect_visits() == [("U1", "S1", T0, T0 + 1800, "PAGE2", 2)]
    abandoned_visits.mark_ended(streams, T0 + 5 * DAY)
    assert [visit[0] for visit in run_and_collect_visits()] == ["U1", "U3"]


def test_csv_files_are_ingested_once_with_source_file_names(streams):
    file_names = ["monday.csv", "a+b 100%.csv"]
    for file_name in file_names:
        Path(streams.folder(csv_ingest.CSV_FOLDER), file_name).write_text(
            "header\nu1,s1,5,page1\n"
        )
        await_all_queries(csv_ingest.start(streams))
    ingested_df = streams.appended(csv_ingest.INGESTED_VIEWS)
    assert collect_multiset(ingested_df) == Counter(
        ("u1", "s1", 5, "page1", file_name) for file_name in file_names
    )
