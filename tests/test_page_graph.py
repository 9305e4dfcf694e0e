"""Test PageRank and removal effects against iterative reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest

from shoptrail.analytics import page_graph
from shoptrail.operators.walks import compute_expected_source_visits
from shoptrail.queries import pages
from shoptrail.schemas import PURCHASES, VIEWS
from shoptrail.sources.scratch import Scratch
from tests import brute_force
from tests.helpers import assert_same_rows, make_df, collect_tuples, write_archive


def count_transitions(paths: list[list[str]]) -> tuple[Counter, Counter]:
    transitions = Counter(edge for path in paths for edge in zip(path, path[1:]))
    return transitions, Counter(state for path in paths for state in path[:-1])


def compute_reference_page_rank(views: dict, damping: float = 0.85) -> list[tuple]:
    paths = [[page for _, page in session] for session in views.values()]
    transitions, out_counts = count_transitions(paths)
    in_counts = Counter(page for path in paths for page in path[1:])
    nodes = {page for path in paths for page in path}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        teleport_mass = sum(
            scores[page] * (1 - damping if out_counts[page] else 1) for page in nodes
        )
        next_scores = dict.fromkeys(nodes, teleport_mass / len(nodes))
        for (source, target), weight in transitions.items():
            next_scores[target] += (
                damping * scores[source] * weight / out_counts[source]
            )
        scores = next_scores
    return [(page, scores[page], in_counts[page], out_counts[page]) for page in nodes]


def compute_reference_removal_effects(views: dict, purchases: dict) -> list[tuple]:
    paths = []
    for session, session_views in views.items():
        txns = purchases.get(session)
        if path := [
            page for time, page in session_views if not txns or time < txns[0][0]
        ]:
            paths.append(["START", *path, "BUY" if txns else "EXIT"])
    transitions, out_counts = count_transitions(paths)

    # Track one conversion probability for the full Markov chain and one per removed page.
    removed_pages = np.array(["", *(page for page in out_counts if page != "START")])
    is_retained = {target: removed_pages != target for _, target in transitions}
    probs = {}
    for _ in range(500):
        prev_probs, probs = probs, {"BUY": 1.0}
        for (source, target), weight in transitions.items():
            contribution = (
                is_retained[target]
                * prev_probs.get(target, 0.0)
                * (weight / out_counts[source])
            )
            probs[source] = probs.get(source, 0.0) + contribution
    baseline_prob, *removal_probs = probs["START"].tolist()
    return [
        (page, baseline_prob, prob)
        for page, prob in zip(removed_pages[1:].tolist(), removal_probs)
    ]


@pytest.mark.parametrize("archive", ["awkward", "small"])
def test_page_rank(spark, archives, archive):
    views, _ = brute_force.clean_sessions(archives[archive])
    assert_same_rows(
        collect_tuples(pages.page_rank(spark, archives[archive])),
        compute_reference_page_rank(views),
    )


@pytest.mark.parametrize("archive", ["awkward", "small"])
def test_removal_effect(spark, archives, archive):
    expected = compute_reference_removal_effects(
        *brute_force.clean_sessions(archives[archive])
    )
    assert_same_rows(
        collect_tuples(pages.page_removal_effect(spark, archives[archive])), expected
    )


def test_scores_are_uniform_without_transitions_or_purchases(spark):
    views_df = make_df(
        spark, [("U1", "S1", 1, "PAGE1"), ("U2", "S2", 1, "PAGE2")], VIEWS.schema
    )
    ranks_df = page_graph.page_rank(views_df)
    assert_same_rows(
        collect_tuples(ranks_df), [("PAGE1", 0.5, 0, 0), ("PAGE2", 0.5, 0, 0)]
    )
    effects_df = page_graph.removal_effect(
        views_df, make_df(spark, [], PURCHASES.schema)
    )
    assert_same_rows(
        collect_tuples(effects_df), [("PAGE1", 0.0, 0.0), ("PAGE2", 0.0, 0.0)]
    )


def test_complete_graph_needs_far_fewer_passes_than_states(spark, monkeypatch):
    transition_matrix = np.random.default_rng(0).dirichlet(np.ones(60), 60) * 0.9
    rows = [(*edge, float(prob)) for edge, prob in np.ndenumerate(transition_matrix)]
    expected = np.linalg.inv(np.eye(60) - transition_matrix).T

    def stage_spy(scratch, df, label, dense=False):
        labels.append(label)
        return original_stage(scratch, df, label, dense)

    original_stage, labels = Scratch.stage, []
    monkeypatch.setattr(Scratch, "stage", stage_spy)
    actual_df = compute_expected_source_visits(
        make_df(spark, rows, "source bigint, target bigint, chance double")
    )
    assert_same_rows(
        collect_tuples(actual_df),
        [(*pair, float(n)) for pair, n in np.ndenumerate(expected)],
    )
    assert len(labels) < 15


@pytest.fixture(scope="module")
def large_graph(tmp_path_factory) -> str:
    """Write an archive with three common pages, over 1,000 rare page variants and a long chain."""
    rng = random.Random(8)
    common_pages = ["PAGE1", "PAGE2", "PAGE3"]
    paths = [
        [*rng.choices(common_pages, k=2), f"PAGE4.{n}", *common_pages[: n % 3]]
        for n in range(1100)
    ]
    paths += [
        ["PAGE1", *(f"PAGE5.{n}" for n in range(120))],
        ["PAGE9"],
        ["PAGE7", "PAGE8"],
    ]
    views = [
        ("U1", f"S{n}", *view, 0)
        for n, path in enumerate(paths)
        for view in enumerate(path)
    ]
    purchases = [
        ("U1", f"S{n}", 3 if n % 7 else 999, "A", 0) for n in range(0, 1100, 5)
    ]
    purchases += [("U1", "S1100", 999, "A", 0)]
    archive_dir = tmp_path_factory.mktemp("graph") / "archive"
    return write_archive(archive_dir, page_views=views, purchases=purchases)


def test_page_rank_on_large_graph(spark, large_graph):
    views, _ = brute_force.clean_sessions(large_graph)
    assert_same_rows(
        collect_tuples(pages.page_rank(spark, large_graph)),
        compute_reference_page_rank(views),
    )


def test_removal_effect_on_large_graph(spark, large_graph):
    expected = compute_reference_removal_effects(
        *brute_force.clean_sessions(large_graph)
    )
    assert_same_rows(
        collect_tuples(pages.page_removal_effect(spark, large_graph)), expected
    )
