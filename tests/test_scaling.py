"""Test physical plans and the code paths that only run on large data."""

import random
import re

import pytest

from shoptrail.plans.concurrency import map_concurrently
from shoptrail.queries import discover_queries, get_expected_sql
from tests.helpers import (
    assert_same_rows,
    capture_executed_plans,
    run_sql,
    collect_tuples,
    write_archive,
)
from tests.samples import at

QUERIES = discover_queries()
ORDER_DEPENDENT_QUERIES = [
    "journey_step_order",
    "session_steps",
    "purchase_page_before",
    "top_purchase_paths",
    "orphan_purchase_matches",
    "page_transitions",
    "page_dwell_times",
    "late_arrival_report",
]


@pytest.fixture
def plan_of(spark, archives, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, archives["small"]).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "journey_table",
        "page_metrics",
        "purchase_attribution",
        "daily_conversion",
        *ORDER_DEPENDENT_QUERIES,
    ],
)
def test_report_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    plan_of, name
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan_of(name)
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    plan = plan_of("clean_purchases")
    assert plan.count("Exchange") == 1
    assert "partial_min(txn_type" in plan.split("Exchange")[1]


@pytest.mark.parametrize(
    ("name", "raw_views"),
    [
        ("page_metrics", "page_views.parquet"),
        ("page_metrics_without_robots", "page_views.parquet"),
        ("user_total_journey", "page_views.parquet"),
        ("user_transactions", "page_views.parquet"),
    ],
)
def test_raw_views_are_scanned_once(spark, archives, name, raw_views):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    if name == "page_metrics_without_robots":
        # AQE sometimes prunes an empty hot-key probe from the final plan, hiding its scan.
        session.conf.set(
            "spark.sql.adaptive.optimizer.excludedRules",
            "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation",
        )
    plans = capture_executed_plans(
        session, lambda: QUERIES[name](session, archives["small"]).collect()
    )
    scans = [
        node for node in plans if node.startswith("FileScan") and raw_views in node
    ]
    # Robot scoring sorts each session, which takes an extra scan to detect very long sessions.
    assert len(scans) == 1 + (name == "page_metrics_without_robots")


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("page_value_audit")
    assert "PushedFilters: [IsNotNull(page)], ReadSchema: struct<page:string>" in plan
    assert "received_s" not in plan_of("journey_table")


def assert_match_sql(spark, archive: str, query_names: list[str]) -> None:
    results = map_concurrently(
        spark, query_names, lambda name: collect_tuples(QUERIES[name](spark, archive))
    )
    for name, rows in results.items():
        assert_same_rows(
            rows, collect_tuples(run_sql(get_expected_sql(QUERIES[name]), archive))
        )


@pytest.mark.usefixtures("every_group_hot")
def test_slicing_hot_groups_preserves_results(spark, archives):
    assert_match_sql(spark, archives["awkward"], ORDER_DEPENDENT_QUERIES)


def test_compacting_long_sessions_preserves_page_sequences(spark, tmp_path):
    rng = random.Random(14)
    pages = ["page1"] * 60 + ["page2"] * 30 + [f"page{n}" for n in range(3, 11)]
    gaps = enumerate([1, 600, 5000, 50_000] * 5)
    session_times = ((f"s{i}", step * gap) for i, gap in gaps for step in range(200))
    views = at(
        *(("u1", session, time, rng.choice(pages)) for session, time in session_times)
    )
    archive = write_archive(tmp_path / "archive", page_views=views)
    assert_match_sql(spark, archive, ["frequent_page_sequences", "page_funnel"])


def test_page_sets_support_more_than_64_frequent_pages(spark, tmp_path):
    views = at(
        *(("u1", f"s{n}", t, f"page1.{n * 2 + t}") for n in range(70) for t in range(3))
    )
    purchases = at(*(("u1", f"s{n}", 9, "a") for n in range(0, 70, 3)))
    archive = write_archive(tmp_path / "archive", page_views=views, purchases=purchases)
    assert_match_sql(spark, archive, ["page_purchase_rules", "frequent_page_sequences"])
