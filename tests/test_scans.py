"""Test how often jobs scan their inputs, and that reducing scans does not drop rows."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shoptrail.functions.clock import DAY
from shoptrail.operators.joins import salted_join
from shoptrail.plans.browsing import upsert
from shoptrail.schemas import USER_BROWSING, USER_TOTAL_JOURNEY, VIEWS
from shoptrail.sources.tables import Table
from tests.helpers import collect_multiset, make_df, count_scans
from tests.samples import T0

SESSION_VIEWS = [
    (f"U{user}", "S1", T0 + time, "PAGE2") for user in range(4) for time in range(50)
]
# Synthetic rows that a corrupted table might contain.
INVALID_ROWS = [
    *[(None, "S1", T0, "PAGE9"), (None, None, None, None), ("U7", "S1", T0, None)] * 2,
    ("U0", "S1", None, "PAGE9"),
    ("U0", "S1", -DAY, "PAGE9"),
    ("", "", T0, ""),
]


@pytest.mark.usefixtures("fixed_partitions")
def test_salted_join_partitions_identically_with_precomputed_counts(spark):
    left = spark.range(400).select(
        F.greatest(F.col("id") - 300, F.lit(0)).alias("key"), "id"
    )
    right = make_df(
        spark, [(0, 0), *((7, n) for n in range(200))], "key bigint, number bigint"
    )
    counts_df = left.groupBy("key", F.col("id") % 10).agg(F.count("*").alias("rows"))

    def join_with_partition_ids(**kwargs) -> Counter:
        joined_df = salted_join(left, right, ["key"], rows_per_task=50, **kwargs)
        return collect_multiset(joined_df.withColumn("task", F.spark_partition_id()))

    rows = join_with_partition_ids(left_counts=counts_df)
    assert rows == join_with_partition_ids()
    assert all(len({row[-1] for row in rows if row[0] == key}) > 1 for key in (0, 7))


def test_upsert_scans_matches_twice_and_preserves_invalid_rows(spark, warehouse):
    table = warehouse.table(USER_BROWSING)
    views_df = make_df(spark, SESSION_VIEWS * 2, VIEWS.schema)
    replaced = SESSION_VIEWS[::50]
    existing = [
        *replaced[:2],
        replaced[0],
        ("U2", "S1", T0, "PAGE1"),
        ("U3", "S1", T0, None),
    ]
    table.append(make_df(spark, existing + INVALID_ROWS, USER_BROWSING.schema))
    unchanged = [(*row, "kept") for row in INVALID_ROWS]
    results = []

    scan_counts = count_scans(
        spark, lambda: results.append(collect_multiset(upsert(table, views_df)))
    )
    upserted = [
        (*row, "replaced" if row in replaced else "inserted") for row in SESSION_VIEWS
    ]
    assert results == [Counter(upserted + unchanged)] and table.version() == 2
    assert collect_multiset(upsert(table, views_df)) == Counter(
        [(*row, "replaced") for row in SESSION_VIEWS] + unchanged
    )
    assert collect_multiset(upsert(table, views_df.limit(0))) == Counter(
        [(*r, "kept") for r in SESSION_VIEWS] + unchanged
    )
    assert scan_counts["matched_views"] == 2


def test_noop_upsert_scans_table_once(spark, warehouse):
    table = warehouse.table(USER_BROWSING)
    views_df = make_df(spark, SESSION_VIEWS, VIEWS.schema)
    table.append(make_df(spark, SESSION_VIEWS, USER_BROWSING.schema))
    assert count_scans(spark, lambda: upsert(table, views_df))["user_browsing"] == 1
