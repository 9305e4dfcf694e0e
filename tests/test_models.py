"""Test the models on held-out sessions, against simple baselines and on synthetic patterns."""

import random
import re
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pandas as pd
import pytest

from shoptrail.analytics import forecast, predictions, robots, segments
from shoptrail.functions.clock import DAY, HOUR
from shoptrail.operators.sessions import aggregate_sessions
from shoptrail.queries import dashboard, models
from shoptrail.queries.models import FORECAST_START, TRAINING_CUTOFF
from shoptrail.schemas import PURCHASES, VIEWS
from tests import brute_force
from tests.helpers import make_df, collect_tuples, write_archive

CUTOFF_S = int(TRAINING_CUTOFF.timestamp())


def area_under_roc(labels: list[bool], scores: list[float]) -> float:
    rank_sum = pd.Series(scores).rank()[labels].sum()
    n_pos = sum(labels)
    return (rank_sum - n_pos * (n_pos + 1) / 2) / (n_pos * (len(labels) - n_pos))


def split(sessions: dict) -> tuple[dict, dict]:
    """Split sessions into train and test sets by whether they start before the cutoff."""
    train = {
        session: views for session, views in sessions.items() if views[0][0] < CUTOFF_S
    }
    return train, {
        session: views for session, views in sessions.items() if session not in train
    }


def events(spark, views: list[tuple], purchases: list[tuple]):
    return make_df(spark, views, VIEWS.schema), make_df(
        spark, purchases, PURCHASES.schema
    )


def make_session_views(
    session_id: str, start_s: int, page_numbers, gap_s: int = 10
) -> list[tuple]:
    return [
        ("U1", session_id, start_s + step * gap_s, f"PAGE{n}")
        for step, n in enumerate(page_numbers)
    ]


@pytest.mark.parametrize("archive", ["awkward", "medium"])
def test_propensity_auc_is_comparable_to_two_page_prefix_baseline(
    spark, archives, archive
):
    sessions, purchases = brute_force.clean_sessions(archives[archive])
    train, test = split(sessions)
    scored = collect_tuples(models.purchase_propensity(spark, archives[archive]))
    actual = {row[:2]: row[2:] for row in scored}
    assert len(actual) == len(scored)
    assert {key: bought for key, (bought, _) in actual.items()} == {
        k: k in purchases for k in test
    }

    def get_page_prefix(session: tuple, length: int) -> tuple:
        return tuple(page for _, page in sessions[session][:length])

    prefix_scores = {
        (get_page_prefix(session, 3), score) for session, (_, score) in actual.items()
    }
    assert len(prefix_scores) == len(dict(prefix_scores))
    labels, scores = map(list, zip(*actual.values()))
    assert 0 <= min(scores) <= max(scores) <= 1
    if archive == "medium":
        labels_by_prefix = defaultdict(list)
        for session in train:
            labels_by_prefix[get_page_prefix(session, 2)].append(session in purchases)
        rates = {prefix: mean(bought) for prefix, bought in labels_by_prefix.items()}
        overall_rate = mean(session in purchases for session in train)
        baseline = [
            rates.get(get_page_prefix(session, 2), overall_rate) for session in actual
        ]
        assert area_under_roc(labels, scores) >= area_under_roc(labels, baseline) - 0.02


@pytest.mark.parametrize("archive", ["awkward", "medium"])
def test_minutes_to_purchase_error_is_comparable_to_median_baseline(
    spark, archives, archive
):
    sessions, purchases = brute_force.clean_sessions(archives[archive])
    minutes = {
        session: round((purchases[session][0][0] - views[0][0]) / 60, 2)
        for session, views in sessions.items()
        if session in purchases
        and views[-1][0] < purchases[session][0][0] < views[0][0] + DAY
    }
    train, test = split({session: sessions[session] for session in minutes})
    actual = collect_tuples(models.minutes_to_purchase_model(spark, archives[archive]))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, minutes[key]) for key in test
    )
    assert all(0 <= row[3] <= 1440 for row in actual)
    if archive == "medium":
        minutes_by_length = defaultdict(list)
        for session, views in train.items():
            minutes_by_length[len(views)].append(minutes[session])
        train_minutes = [minutes[session] for session in train]
        baseline = {
            key: median(minutes_by_length[len(views)] or train_minutes)
            for key, views in test.items()
        }
        baseline_errors = [abs(minutes[key] - baseline[key]) for key in test]
        assert median(abs(row[2] - row[3]) for row in actual) <= 1.5 * median(
            baseline_errors
        )


@pytest.mark.parametrize("archive", ["awkward", "medium"])
def test_next_page_accuracy_is_comparable_to_most_frequent_successor(
    spark, archives, archive
):
    train, test = split(brute_force.clean_sessions(archives[archive])[0])

    def get_transitions(sessions: dict) -> list[tuple]:
        return [
            (*key, *a, b[1])
            for key, views in sessions.items()
            for a, b in zip(views, views[1:])
        ]

    actual = collect_tuples(models.next_page_model(spark, archives[archive]))
    assert sorted(row[:5] for row in actual) == sorted(get_transitions(test))
    assert {row[5] for row in actual} <= {
        page for views in train.values() for _, page in views
    }
    if archive == "medium":
        counts = Counter(transition[3:] for transition in get_transitions(train))
        top_successor = dict(
            sorted(counts, key=lambda pair: (-counts[pair], pair), reverse=True)
        )
        baseline_accuracy = mean(top_successor.get(row[3]) == row[4] for row in actual)
        assert mean(row[5] == row[4] for row in actual) >= baseline_accuracy - 0.02


def test_propensity_trains_only_on_sessions_before_cutoff(spark):
    views, purchases = [], []
    for i in range(400):
        is_test, third_page = i >= 100, 3 + i % 2
        views += make_session_views(
            f"S{i}", CUTOFF_S - (not is_test), [1, 2, third_page, i % 7 + 1]
        )
        if (third_page == 3) != is_test:
            purchases.append(("U1", f"S{i}", CUTOFF_S + 99, "A"))
    scored_df = predictions.score_purchase_propensity(
        *events(spark, views, purchases), TRAINING_CUTOFF
    )
    scores = dict(collect_tuples(scored_df.select("bought", "score")))
    assert scores[False] > 0.75 and scores[True] < 0.25


def test_minutes_to_purchase_trains_only_on_sessions_before_cutoff(spark):
    views, purchases = [], []
    for i in range(1500):
        is_test, first_page = i >= 1400, 1 + i % 2
        start_s = CUTOFF_S - (not is_test)
        views += make_session_views(f"S{i}", start_s, [first_page, 5])
        purchases.append(
            ("U1", f"S{i}", start_s + first_page * (6000 if is_test else 600), "A")
        )
    sessions_df = aggregate_sessions(*events(spark, views, purchases))
    predicted_df = predictions.predict_minutes_to_purchase(sessions_df, TRAINING_CUTOFF)
    assert dict(row[2:] for row in collect_tuples(predicted_df)) == pytest.approx(
        {100: 10, 200: 20}, rel=0.05
    )


def test_next_page_uses_previous_page_and_trains_only_on_sessions_before_cutoff(spark):
    train_paths = [[1, 5, 2], [3, 5, 4]] * 50
    test_paths = [[1, 5, 9], [3, 5, 8]] * 200
    views = [
        view
        for i, path in enumerate(train_paths + test_paths)
        for view in make_session_views(f"S{i}", CUTOFF_S - (path in train_paths), path)
    ]
    predicted_df = predictions.next_page(
        make_df(spark, views, VIEWS.schema), TRAINING_CUTOFF
    )
    expected = {("PAGE5", "PAGE5"), ("PAGE9", "PAGE2"), ("PAGE8", "PAGE4")}
    assert {row[4:] for row in collect_tuples(predicted_df)} == expected


def test_models_handle_empty_training_set(spark):
    views_df = make_df(spark, make_session_views("S1", CUTOFF_S, [1, 2]), VIEWS.schema)
    purchases_df = make_df(spark, [("U1", "S1", CUTOFF_S + 60, "A")], PURCHASES.schema)
    assert (
        predictions.score_purchase_propensity(views_df, purchases_df, TRAINING_CUTOFF)
        .first()
        .score
        == 0.5
    )
    minutes_df = predictions.predict_minutes_to_purchase(
        aggregate_sessions(views_df, purchases_df), TRAINING_CUTOFF
    )
    assert 0 <= minutes_df.first().predicted_minutes <= 1440
    assert (
        predictions.next_page(views_df, TRAINING_CUTOFF).first().predicted_page is None
    )


def squared_distances(profiles: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each profile to each segment centroid."""
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((profiles[:, None] - centroids) ** 2).sum(axis=2)


def find_min_clustering_cost(profiles: np.ndarray) -> float:
    rng, costs = np.random.default_rng(10), []
    for _ in range(30):
        labels = rng.integers(4, size=len(profiles))
        for _ in range(40):
            labels = squared_distances(profiles, labels).argmin(axis=1)
        costs.append(squared_distances(profiles, labels).min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("archive", ["awkward", "medium"])
def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    spark, archives, archive
):
    counts = defaultdict(lambda: np.zeros(10))
    for (user, _), views in brute_force.clean_sessions(archives[archive])[0].items():
        for _, page in views:
            counts[user][int(re.search("[0-9]+", page)[0]) - 1] += 1
    actual = collect_tuples(models.user_segments(spark, archives[archive]))
    assert sorted(row[:2] for row in actual) == sorted(
        (user, n.sum()) for user, n in counts.items()
    )
    profiles = np.array([counts[user] / view_count for user, view_count, _ in actual])
    labels = np.array([segment for *_, segment in actual])
    distances = squared_distances(profiles, labels)
    assert set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert distances[
        np.arange(len(labels)), labels
    ].sum() <= 1.5 * find_min_clustering_cost(profiles)


@pytest.mark.parametrize("profiles", [1, 4, 5])
def test_rare_profiles_populate_available_segments(spark, profiles):
    page_numbers = [1] * 3000 + list(range(1, profiles + 1))
    views = [(f"U{user}", "S1", 0, f"PAGE{n}") for user, n in enumerate(page_numbers)]
    actual = collect_tuples(segments.user_segments(make_df(spark, views, VIEWS.schema)))
    profile_segments = {
        (page_numbers[int(user[1:])], segment) for user, _, segment in actual
    }
    assert len(profile_segments) == profiles
    assert {segment for _, segment in profile_segments} == set(range(min(profiles, 4)))


def make_human_and_robot_views() -> list[tuple]:
    rng, views = random.Random(11), []
    for i in range(500):
        time, page = 0, rng.randint(1, 3)
        for _ in range(rng.randint(1, 15)):
            views.append((f"U{i + 2}", f"S{i}", time, f"PAGE{page}"))
            time += 1 + int(rng.lognormvariate(3.5, 1))
            page = min(max(page + rng.choice([-1, 1, 1]), 1), 9)
    crawler_views = make_session_views(
        "S0 crawler", 0, [rng.randint(1, 10) for _ in range(5000)], gap_s=120
    )
    return (
        views
        + crawler_views
        + make_session_views("S0 scraper", 0, [1, 4, 7, 10] * 10, gap_s=1)
    )


def test_robot_scores_flag_only_robot_sessions(spark):
    views_df = make_df(spark, make_human_and_robot_views(), VIEWS.schema)
    purchases_df = make_df(spark, [("U1", "S0 crawler", 5, "A")], PURCHASES.schema)
    scores = robots.robot_scores(views_df, purchases_df).collect()
    assert len(scores) == 502 and all(0 <= row.robot_score <= 1 for row in scores)
    assert {row.session_id for row in scores if row.is_robot} == {
        "S0 crawler",
        "S0 scraper",
    }


def test_page_metrics_exclude_robots(spark, tmp_path):
    views = make_human_and_robot_views()
    archive = write_archive(
        tmp_path / "archive", page_views=[(*view, 0) for view in views]
    )
    humans_per_page = Counter(
        page for _, page in {(user, page) for user, *_, page in views if user != "U1"}
    )
    actual = collect_tuples(models.page_metrics_without_robots(spark, archive))
    assert sorted(actual) == sorted(
        (page, users, users, 0) for page, users in humans_per_page.items()
    )


@pytest.mark.parametrize("archive", ["small", "medium"])
def test_sample_crawler_is_flagged_with_low_overall_flag_rate(spark, archives, archive):
    scores = models.robot_session_scores(spark, archives[archive]).collect()
    flagged = {(row.user_id, row.session_id) for row in scores if row.is_robot}
    assert ("U0", "S0") in flagged and len(flagged) <= 0.003 * len(scores)
    metrics_with_robots = collect_tuples(
        dashboard.page_metrics(spark, archives[archive])
    )
    assert (
        collect_tuples(models.page_metrics_without_robots(spark, archives[archive]))
        != metrics_with_robots
    )


def test_robot_classifier_agrees_with_held_out_reviews(spark, archives):
    classified_df = models.robot_classifier(spark, archives["medium"])
    rows = classified_df.filter("held_out AND reviewed_as IS NOT NULL").collect()
    labels = [row.reviewed_as == "robot" for row in rows]
    assert (
        len(rows) > 300
        and area_under_roc(labels, [row.robot_chance for row in rows]) > 0.9
    )
    assert mean(row.is_robot == is_robot for row, is_robot in zip(rows, labels)) > 0.92


def test_session_label_requires_majority_of_valid_verdicts(spark):
    verdicts = {
        "s1": ["Person", "unsure", None],
        "s2": ["person", "ROBOT"],
        None: ["robot"],
    }
    reviews = [
        ("u1", session, vote) for session, votes in verdicts.items() for vote in votes
    ]
    classified_df = robots.classify_sessions(
        make_df(
            spark, [("U1", f"S{i}", 0, "PAGE1") for i in range(1, 5)], VIEWS.schema
        ),
        make_df(spark, reviews, "user_id string, session_id string, verdict string"),
    )
    labels = collect_tuples(
        classified_df.orderBy("session_id").select("reviewed_as", "robot_chance")
    )
    assert labels == [("person", 0.0), *[(None, 0.0)] * 3]


FORECAST_START_S = int(FORECAST_START.timestamp())


@pytest.mark.parametrize("archive", ["small", "medium"])
def test_forecast_mae_is_no_worse_than_four_week_average(spark, archives, archive):
    sessions, _ = brute_force.clean_sessions(archives[archive])
    counts = Counter(
        (int(re.search("[0-9]+", page)[0]), time // HOUR * HOUR)
        for views in sessions.values()
        for time, page in views
    )
    rows = sorted(
        collect_tuples(models.page_traffic_forecast(spark, archives[archive]))
    )
    page_hours = [
        (page, FORECAST_START_S + hour * HOUR)
        for page in range(1, 11)
        for hour in range(168)
    ]
    assert [row[:3] for row in rows] == [(*key, counts[key]) for key in page_hours]
    baseline = [
        mean(counts[page, time - 7 * DAY * n] for n in range(1, 5))
        for page, time in page_hours
    ]
    baseline_mae = mean(
        abs(predicted - counts[key]) for predicted, key in zip(baseline, page_hours)
    )
    assert (
        mean(abs(predicted - actual) for *_, actual, predicted in rows) <= baseline_mae
    )


def test_forecast_reproduces_weekly_pattern_without_leaking_future_views(spark):
    weekly_pattern = [(5 * HOUR, "PAGE1"), (5 * HOUR + 1, "PAGE01"), (3 * DAY, "PAGE7")]
    week_starts = [FORECAST_START_S - 7 * DAY * weeks for weeks in range(1, 7)]
    views = [
        ("U1", "S1", start + offset, page)
        for start in week_starts
        for offset, page in weekly_pattern
    ]
    views += [("U1", "S1", FORECAST_START_S + second, "PAGE2") for second in range(50)]
    rows = collect_tuples(
        forecast.hourly_forecast(make_df(spark, views, VIEWS.schema), FORECAST_START)
    )
    assert sorted(row for row in rows if row[2] or row[3]) == [
        (1, FORECAST_START_S + 5 * HOUR, 0, 2.0),
        (2, FORECAST_START_S, 50, 0.0),
        (7, FORECAST_START_S + 3 * DAY, 0, 1.0),
    ]
