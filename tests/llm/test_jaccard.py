import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoptrail.llm.hashing import mix64
from shoptrail.llm.jaccard import (
    SimilarityRule,
    _build_band_sketches,
    drop_near_duplicates,
    parity_sketches,
    similar_pairs,
    similarity_components,
)
from tests.helpers import collect_multiset, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
)


def assert_matches_brute_force(
    spark, texts: list[str | None], similarity: SimilarityRule
) -> None:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        width = similarity.shingle_words
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    rows = sorted(zip(random.Random(0).sample(range(10_000), len(texts)), texts))
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    components, edges = {doc_id: {doc_id} for doc_id in shingles}, []
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * len(left & right) >= similarity.percent * len(left | right):
            edges.append((left_id, right_id, len(left & right) / len(left | right)))
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    components_df = similarity_components(documents(spark, rows), similarity).drop(
        "text"
    )
    assert sorted(collect_tuples(components_df)) == [
        (doc_id, len(shingles[doc_id]), min(members), len(members))
        for doc_id, members in components.items()
    ]

    canonical_ids = {text: doc_id for doc_id, text in reversed(rows)}
    pairs_df, members_df = similar_pairs(documents(spark, rows), similarity)
    assert sorted(collect_tuples(pairs_df)) == [
        edge for edge in edges if {*edge[:2]} <= {*canonical_ids.values()}
    ]
    assert sorted(collect_tuples(members_df)) == [
        (doc_id, canonical_ids[text]) for doc_id, text in rows if shingles[doc_id]
    ]


@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300)), st.integers(1, 5))
def test_hamming_distance_never_exceeds_the_symmetric_difference(left, right, width):
    hashed_sets = [mix64(np.array(list(values), np.uint64)) for values in (left, right)]
    left_sketch, right_sketch = parity_sketches(hashed_sets, width)
    assert np.bitwise_count(left_sketch ^ right_sketch).sum() <= len(left ^ right)


def test_sets_at_the_threshold_share_a_block_at_every_size():
    similarity = SimilarityRule(shingle_words=1)
    for size in [*range(1, 140), *[4] * 3000, 511, 512, 1023]:
        words = [b"%d" % random.getrandbits(60) for _ in range(size + size // 4)]
        texts = {"text": [b" ".join(words[:size]), b" ".join(words)]}
        batch = pa.record_batch(
            texts | dict.fromkeys(("key", "doc_id", "copies"), [0, 1])
        )
        sketches = pa.table(_build_band_sketches(batch, similarity)).to_pylist()
        small = [row for row in sketches if row["key"] == 0][-1]
        assert any(
            set(small["blocks"]) & set(large["blocks"])
            and len(set(small["blocks"]) - set(large["blocks"])) <= small["reach"] + 1
            for large in sketches
            if large["key"] == 1
        )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**26])
def test_matches_brute_force_on_threshold_chained_and_edge_case_texts(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr("shoptrail.llm.frames.MAX_BROADCAST_BYTES", max_broadcast_bytes)
    words = generate_text(400, 0).split()
    long_text = generate_text(40_000, 1)
    threshold_cases = [words[:84], words[:104], words[200:284], words[200:305]]
    chain = [
        generate_text(300, 2).split()[start : start + 100] for start in range(0, 200, 8)
    ]
    short_texts = ["a b c", "A  B\nC", "a b b c", "a b c d", "É", "é"]
    texts = [
        *map(" ".join, threshold_cases + chain),
        *short_texts,
        long_text,
        f"{long_text} more",
        *EDGE_CASE_TEXTS * 2,
    ]
    assert_matches_brute_force(spark, texts, SimilarityRule())


@pytest.mark.parametrize(
    "similarity", [SimilarityRule(5, 80, 3000), SimilarityRule(1, 60, 1500)]
)
def test_matches_brute_force_on_dense_clusters_across_many_tiles(spark, similarity):
    rng = random.Random(3)
    original = generate_text(90, 3).split()

    def make_variant() -> str:
        edit_positions = rng.sample(range(0, 90, 6), rng.randint(1, 5))
        return " ".join(
            "edit" if i in edit_positions else word for i, word in enumerate(original)
        )

    dense_texts = [
        " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(1, 7)))
        for _ in range(150)
    ]
    assert_matches_brute_force(
        spark, [make_variant() for _ in range(150)] + dense_texts, similarity
    )


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    rows = [
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (6, "A B"),
        (None, "c"),
        (7, None),
        (8, None),
    ]
    input_df = with_clashing_columns(documents(spark, rows), "component_id")
    result = similarity_components(input_df)
    assert collect_multiset(
        result.select("doc_id", "component_id", "component_size")
    ) == Counter(
        [
            (None, 5, 4),
            (5, 5, 4),
            (5, 5, 4),
            (6, 5, 4),
            (None, None, 1),
            (7, 7, 1),
            (8, 8, 1),
        ]
    )
    assert_clashing_columns_kept(result)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        [(5, "a b"), (None, "c"), (7, None), (8, None)]
    )
