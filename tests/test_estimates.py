"""Tests that compare sketch-based estimates with exact values."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from shoptrail.analytics.estimates import find_heavy_users
from shoptrail.functions.clock import DAY
from shoptrail.queries import estimates
from tests import brute_force
from tests.helpers import make_df, collect_tuples


@pytest.fixture(params=["awkward", "medium"])
def archive(request, archives) -> str:
    return archives[request.param]


def valid_views(archive: str) -> list[tuple]:
    return brute_force.filter_valid_events(
        brute_force.raw_rows(archive, "page_views"), brute_force.PAGE
    )


def test_page_reach_is_within_five_percent(spark, archive):
    views_by_page = defaultdict(list)
    for view in valid_views(archive):
        views_by_page[view[3]].append(view)
        views_by_page["ALL"].append(view)
    actual = collect_tuples(estimates.approx_page_reach(spark, archive))
    assert sorted(row[:2] for row in actual) == sorted(
        (page, len(v)) for page, v in views_by_page.items()
    )
    for page, _, *reach in actual:
        exact = [
            len({view[column] for view in views_by_page[page]}) for column in (0, 1)
        ]
        assert reach == pytest.approx(exact, rel=0.05, abs=2)


def test_rolling_users_count_a_returning_user_once(spark, archive):
    users_by_page_day = defaultdict(list)
    for user, _, epoch_s, page in valid_views(archive):
        users_by_page_day[page, epoch_s // DAY].append(user)
    actual = collect_tuples(estimates.approx_rolling_users(spark, archive))
    assert len(actual) == len(users_by_page_day)
    for page, view_date, view_count, *rolling_counts in actual:
        day = (view_date - date(1970, 1, 1)).days
        exact = [
            len(
                {
                    user
                    for lag in range(window_days)
                    for user in users_by_page_day.get((page, day - lag), [])
                }
            )
            for window_days in (1, 7, 28)
        ]
        assert view_count == len(users_by_page_day[page, day])
        assert rolling_counts == pytest.approx(exact, rel=0.06, abs=3)


def test_quantile_rank_error_is_within_one_percent(spark, archive):
    views, purchases = brute_force.clean_sessions(archive)
    minutes_by_page = defaultdict(list)
    for session in views.keys() & purchases.keys():
        (start, page), (end, _) = views[session][0], purchases[session][0]
        if 0 < end - start < DAY:
            minutes_by_page[page].append(round((end - start) / 60, 2))
    actual = collect_tuples(estimates.approx_minutes_quantiles(spark, archive))
    assert sorted(row[:2] for row in actual) == sorted(
        (page, len(v)) for page, v in minutes_by_page.items()
    )
    for page, count, *quantiles in actual:
        sorted_minutes = sorted(minutes_by_page[page])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = min(math.ceil((probability + 0.01) * count), count)
            assert (
                sorted_minutes[min_rank - 1] <= estimate <= sorted_minutes[max_rank - 1]
            )


def assert_heavy_hitters(actual: list[tuple], users: list[str]) -> None:
    exact = Counter(users)
    error_bound = len(users) / 1000
    heavy_hitters = {user for user, count in exact.items() if count > 2 * error_bound}
    assert heavy_hitters <= {user for user, *_ in actual}
    for user, estimate, total in actual:
        assert total == len(users)
        assert exact[user] >= error_bound
        assert abs(estimate - exact[user]) <= error_bound


def test_finds_all_heavy_users(spark, archive):
    actual = collect_tuples(estimates.approx_heavy_users(spark, archive))
    assert_heavy_hitters(actual, [view[0] for view in valid_views(archive)])


def test_finds_heavy_users_when_cardinality_exceeds_sketch_capacity(spark):
    users = [f"U{number}" for number in range(150_000)]
    users += ["crawler"] * 49_400 + ["just heavy"] * 401 + ["just light"] * 199
    random.Random(9).shuffle(users)
    assert_heavy_hitters(
        collect_tuples(find_heavy_users(make_df(spark, zip(users), "user_id string"))),
        users,
    )
