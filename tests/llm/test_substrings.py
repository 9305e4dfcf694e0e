import random
from collections import Counter
from itertools import count, repeat

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoptrail.llm.substrings import remove_repeated_spans
from shoptrail.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import collect_multiset, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)


def compute_retained_words(rows: list[tuple], window_size: int) -> dict[int, list[str]]:
    seen, retained_words = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return retained_words


def assert_matches_brute_force(
    spark, rows: list[tuple], window_size: int, **kwargs
) -> None:
    result = remove_repeated_spans(
        documents(spark, rows), window_size, **kwargs
    ).collect()
    assert {
        row.doc_id: split_words(row.text) for row in result
    } == compute_retained_words(rows, window_size)
    word_counts = {doc_id: len(split_words(text)) for doc_id, text in rows}
    assert {
        row.doc_id: len(split_words(row.text)) + row.n_removed for row in result
    } == word_counts


@given(st.text("ab", max_size=30), st.text("abc", max_size=30), st.integers(0, 30))
def test_matching_statistics_are_the_longest_suffixes_before_the_limit(
    reference, text, limit
):
    def get_longest_suffix_length(query: str, stop: int, corpus: str) -> int:
        return max(
            size for size in range(stop + 1) if query[stop - size : stop] in corpus
        )

    automaton = SuffixAutomaton(reference)
    assert automaton.matching_statistics(text, repeat(limit)) == [
        get_longest_suffix_length(text, stop, reference[:limit])
        for stop in range(1, len(text) + 1)
    ]
    assert automaton.matching_statistics(reference, count()) == [
        get_longest_suffix_length(reference, stop, reference[: stop - 1])
        for stop in range(1, len(reference) + 1)
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**26])
def test_removes_dense_repeats_across_small_passages_and_shards(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr("shoptrail.llm.substrings._TEXT_BYTES_PER_BUCKET", 500)
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 90))) for _ in range(60)]
    rows = list(zip(rng.sample(range(-100, 100), 68), texts + EDGE_CASE_TEXTS))
    assert_matches_brute_force(
        spark,
        rows,
        6,
        passage_words=7,
        shard_passages=5,
        max_broadcast_bytes=max_broadcast_bytes,
    )


def test_matches_brute_force_on_threshold_long_and_high_frequency_spans(spark):
    source_words = generate_text(60_000, 0).split()
    shared_passage = generate_text(30, 1)
    rows = [
        (1, " ".join(source_words)),
        (2, " ".join(source_words[250:269])),
        (3, " ".join(source_words[250:270])),
        (4, " ".join(source_words[250:270]).upper()),
        (5, " ".join(source_words[:30_000] + ["edit"] + source_words[30_001:])),
        (6, "again " * 1000),
        *(
            (n, f"{generate_text(3, n)} {shared_passage} {generate_text(3, -n)}")
            for n in range(9, 3000)
        ),
    ]
    assert_matches_brute_force(spark, rows, 20, max_broadcast_bytes=0)


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [(1, "a b c"), (2, "  x\n\na  b\tc\ny  z "), (3, None), (4, " a b ")]
    assert sorted(collect_tuples(remove_repeated_spans(documents(spark, rows), 3))) == [
        (1, "a b c", [], 0),
        (2, "  x\n\ny  z ", [{"start": 1, "stop": 4}], 3),
        (3, None, [], 0),
        (4, " a b ", [], 0),
    ]


def test_handles_null_ids_duplicate_rows_shared_ids_and_column_collisions(spark):
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (8, "p q r 1"), (8, "p q r 2")]
    result = remove_repeated_spans(
        with_clashing_columns(documents(spark, rows), "n_removed"), 3
    )
    assert collect_multiset(result.select("doc_id", "n_removed")) == Counter(
        [(None, 3), (7, 0), (7, 0), (8, 0), (8, 3)]
    )
    assert_clashing_columns_kept(result)
