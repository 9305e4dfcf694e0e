import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoptrail.llm.cross_entropy import cross_entropy_difference
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_clashing_columns


def compute_leave_one_out_scores(
    rows: list[tuple], order: int, prior_weight: float
) -> list[tuple]:
    """Score each row with target and background models rebuilt from all other rows."""
    texts = [
        re.findall(rb"[a-z0-9\x80-\xff]+", (row[1] or "").encode().lower())
        for row in rows
    ]
    target_indices = [i for i, row in enumerate(rows) if row[2] == 1]
    word_counts = Counter(word for i in target_indices for word in texts[i])
    vocabulary = {word for word, count in word_counts.items() if count > 1}
    texts = [
        [*(word if word in vocabulary else "?" for word in text), "end"]
        for text in texts
    ]
    target_size = sum(len(texts[i]) for i in target_indices)

    def extract_ngrams(text: list) -> list[list[tuple]]:
        padded = ["start"] * order + text
        stops = range(order + 1, len(padded) + 1)
        return [
            [tuple(padded[stop - n : stop]) for n in range(1, order + 1)]
            for stop in stops
        ]

    counts_by_doc = [
        Counter(ngram for ngrams in extract_ngrams(text) for ngram in ngrams)
        for text in texts
    ]

    def compute_loss(held_out: int, corpus: list[int], scale: float) -> float:
        ngram_counts = sum(
            (counts_by_doc[i] for i in corpus if i != held_out), Counter()
        )
        context_counts = Counter()
        for ngram, count in ngram_counts.items():
            context_counts[ngram[:-1]] += count
        bits = 0
        for ngrams in extract_ngrams(texts[held_out]):
            probability = 1 / (len(vocabulary) + 2)
            for ngram in ngrams:
                probability = scale * ngram_counts[ngram] + prior_weight * probability
                probability /= scale * context_counts[ngram[:-1]] + prior_weight
            bits -= math.log2(probability)
        return bits / len(texts[held_out])

    result = []
    for i, (doc_id, _, label) in enumerate(rows):
        target_loss = compute_loss(i, target_indices, 1)
        background_loss = compute_loss(
            i, list(range(len(rows))), target_size / sum(map(len, texts))
        )
        losses = target_loss, background_loss, target_loss - background_loss
        result.append((doc_id, label == 1, len(texts[i]), *losses))
    return result


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_brute_force_with_edge_cases_and_duplicates(spark, order):
    rng = random.Random(0)
    words = [
        "the",
        "The,",
        "of",
        "é",
        "cat",
        "dog",
        "9",
        *(f"rare{i}" for i in range(9)),
    ]
    sizes = [*(rng.randint(1, 40) for _ in range(30)), 20_000]
    texts = [" ".join(rng.choices(words, [40] * 7 + [1] * 9, k=size)) for size in sizes]
    texts += EDGE_CASE_TEXTS
    rows = [
        (doc_id, text, [None, 1, 0, 1][doc_id % 4]) for doc_id, text in enumerate(texts)
    ]
    rows += [rows[1], (None, "the cat", 1)]
    docs_df = with_clashing_columns(
        documents(spark, rows, ", label bigint"), "score", "in_target"
    )
    scores_df = cross_entropy_difference(
        docs_df, F.col("label") == 1, order, 5.0, block_tokens=2000
    )
    assert_same_rows(
        collect_tuples(scores_df), compute_leave_one_out_scores(rows, order, 5.0)
    )


def test_word_seen_twice_stays_in_vocabulary_of_large_target_corpus(spark):
    rows = [(doc_id, "a " * 100_000, 1) for doc_id in range(22)]
    rows += [(22, "twice twice once", 1), (23, "twice", 0), (24, "never", 0)]
    docs_df = documents(spark, rows, ", label bigint")
    scores_df = cross_entropy_difference(
        docs_df, F.col("label") == 1, order=1, prior_weight=4.0
    )

    def compute_loss(word_count: int) -> float:
        """Return the mean loss of a word and the end token, add-one smoothed over four types."""
        return (
            sum(-math.log2((count + 1) / (2_200_026 + 4)) for count in (word_count, 23))
            / 2
        )

    scores_df = scores_df.filter(~F.col("in_target")).select("doc_id", "target_loss")
    assert_same_rows(
        collect_tuples(scores_df), [(23, compute_loss(2)), (24, compute_loss(1))]
    )


@pytest.mark.parametrize("order, broadcast_words", [(2, 1), (3, 20)])
def test_broadcast_word_limit_does_not_change_scores(
    spark, monkeypatch, order, broadcast_words
):
    monkeypatch.setattr("shoptrail.llm.cross_entropy._BROADCAST_WORDS", broadcast_words)
    rng, ranks = random.Random(2), range(1, 200)
    words = [f"w{rank}" for rank in ranks]
    weights = [1 / rank for rank in ranks]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randint(1, 60))) for _ in range(50)
    ]
    rows = [
        (doc_id, text, doc_id % 2)
        for doc_id, text in enumerate(texts + EDGE_CASE_TEXTS)
    ]
    rows += [rows[1], (None, texts[3], 0)]
    docs_df = documents(spark, rows, ", label bigint")
    scores_df = cross_entropy_difference(
        docs_df, F.col("label") == 1, order, 5.0, block_tokens=25
    )
    assert_same_rows(
        collect_tuples(scores_df), compute_leave_one_out_scores(rows, order, 5.0)
    )


def test_unlabelled_text_with_target_word_order_scores_lowest(spark):
    rng = random.Random(1)

    def make_text(step: int) -> str:
        start = rng.randrange(30)
        return " ".join(f"w{(start + step * position) % 30}" for position in range(60))

    rows = [(n, make_text(1 if n < 60 else 7), int(n < 40)) for n in range(200)]
    scores_df = cross_entropy_difference(
        documents(spark, rows, ", label bigint"), F.col("label") == 1
    )
    lowest_scoring = scores_df.filter(~F.col("in_target")).orderBy("score").take(20)
    assert {row.doc_id for row in lowest_scoring} == set(range(40, 60))


def test_scores_are_zero_without_target_documents(spark):
    scores_df = cross_entropy_difference(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(False)
    )
    assert collect_tuples(scores_df.select("score")) == [(0.0,), (0.0,)]
