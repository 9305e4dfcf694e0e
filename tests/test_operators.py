"""Test the skew-safe operators against their standard Spark equivalents."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoptrail.operators import running
from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import salted_join
from shoptrail.operators.numbering import sort_and_number
from shoptrail.operators.quantiles import histogram, percentiles
from shoptrail.schemas import USER_BROWSING
from tests.helpers import collect_multiset, make_df, collect_tuples


def max_partition_fraction(df) -> float:
    sizes = [
        size for _, size in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, how):
    def make_join_input(key_counts: dict, value_col: str):
        rows = [
            (key, i // 2) for key, count in key_counts.items() for i in range(count)
        ]
        return make_df(spark, rows, f"key string, {value_col} bigint")

    left = make_join_input(
        {"hot left": 90, "hot right": 3, "only left": 50, "cold": 2, None: 40}, "a"
    )
    right = make_join_input(
        {"hot left": 2, "hot right": 70, "only right": 50, "cold": 1, None: 2}, "b"
    )
    joined_df = salted_join(left, right, ["key"], how, rows_per_task=10)
    assert collect_multiset(joined_df) == collect_multiset(left.join(right, "key", how))


@pytest.mark.usefixtures("fixed_partitions")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_splits_hot_key_using_count_column_from_right_side(spark, how):
    left = spark.range(3000).select(F.expr("if(id < 2900, 0, id)").alias("key"), "id")
    right = left.filter("id < 2950").groupBy("key").count()
    joined_df = salted_join(
        left, right, ["key"], how, rows_per_task=50, left_rows="count"
    )
    assert collect_multiset(joined_df) == collect_multiset(left.join(right, "key", how))
    assert max_partition_fraction(joined_df) < 0.3


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.usefixtures("fixed_partitions")
def test_salted_join_splits_key_with_high_fan_out(spark):
    left, right = (
        spark.range(300).select(F.lit("hot"), "id").toDF("key", name) for name in "ab"
    )
    assert (
        max_partition_fraction(salted_join(left, right, ["key"], rows_per_task=1000))
        < 0.3
    )


def test_running_aggregates_match_window_functions_for_small_and_skewed_groups(spark):
    df = spark.range(200_000).select(
        F.expr("if(id % 4 = 0, id % 1000, -1)").alias("key"),
        F.expr("id * 5 + if(id > 100000, 10000000, -300000)").alias("time"),
        F.expr("if(id % 15013 < 2 OR id BETWEEN 60000 AND 61000, id, NULL)").alias(
            "value"
        ),
    )
    actual_df = running.with_running_aggregates(
        df,
        ["key"],
        ["time"],
        total=running.running_sum("value"),
        earliest=running.first_non_null("value"),
        latest=running.last_non_null("value"),
    )
    window = (
        Window.partitionBy("key")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*", *(agg_fn("value").over(window) for agg_fn in (F.sum, F.min, F.max))
    )
    assert collect_multiset(actual_df) == collect_multiset(expected_df)


@pytest.mark.usefixtures("every_group_hot")
def test_last_n_non_null_carries_values_across_sparse_slices(spark):
    rng = random.Random(4)
    times = sorted(rng.sample(range(-20 * 86_400, 20 * 86_400), 90))
    rows = [("key", time, rng.choice([None, time])) for time in times]
    input_df = make_df(
        spark, [*rows, (None, 1, 1)], "key string, time bigint, value bigint"
    )
    actual_df = running.with_running_aggregates(
        input_df, ["key"], ["time"], few=running.last_n_non_null("value", 3)
    )
    expected = [
        (
            *row,
            [value for *_, value in reversed(rows[:index]) if value is not None][:3]
            or None,
        )
        for index, row in enumerate(rows)
    ]
    assert sorted(collect_tuples(actual_df)) == expected


@pytest.mark.usefixtures("fixed_partitions")
def test_row_numbers_follow_sort_order_across_partitions(spark):
    values = random.Random(5).sample(range(10**6), 3000)
    numbered_df = sort_and_number(
        make_df(spark, zip(values), "value bigint"), ["value"], "number"
    )
    assert collect_tuples(numbered_df) == list(enumerate(sorted(values), start=1))
    assert max_partition_fraction(numbered_df) < 0.3


def test_percentiles_are_exact_order_statistics(spark):
    rng = random.Random(6)
    groups = {
        f"n={n}": [rng.randint(-9, 9) ** 7 for _ in range(n)]
        for n in (1, 2, 10, 20, 501)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    histogram_df = histogram(
        make_df(spark, rows, "key string, value bigint"), ["key"], "value"
    )
    actual_df = percentiles(
        histogram_df, ["key"], "value", {"p50": 50, "p95": 95, "p100": 100}
    )
    assert set(collect_tuples(actual_df)) == {
        (
            key,
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in (50, 95, 100)
            ),
        )
        for key, values in groups.items()
    }


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = [f"chain {i}" for i in random.Random(7).sample(range(3000), 3000)]
    spokes = [f"spoke {i}" for i in range(150)]
    pairs = [(f"left {i}", f"right {i}") for i in range(20)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", spoke) for spoke in spokes),
        *pairs,
        *pairs,
    ]
    components_df = connected_components(
        make_df(spark, edges, "one string, other string")
    )
    members = defaultdict(list)
    for node, component_id in collect_tuples(components_df):
        members[component_id].append(node)
    expected = [chain, ["hub", *spokes], *pairs]
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, expected))
