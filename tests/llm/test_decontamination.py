import random
import re
from collections import Counter

import pytest

from shoptrail.llm.decontamination import (
    ContaminationRule,
    remove_benchmark_spans,
    drop_contaminated,
    mark_contamination,
)
from tests.helpers import collect_multiset, make_df, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def verdict(text: str | None, items: list[tuple], ngram_size: int) -> tuple:
    def tokenize(value: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(len(item), ngram_size)
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {"None"}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**26])
def test_mark_contamination_matches_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(0)

    def random_text(max_words: int) -> str:
        words = rng.choices(["a", "B", "b", "é", "É", "7"], k=rng.randint(2, max_words))
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [
        *((item_id, random_text(8)) for item_id in range(12)),
        (12, None),
        (13, "?"),
        (None, "one"),
    ]
    items += items[:2]
    texts = [
        *(random_text(60) for _ in range(80)),
        *EDGE_CASE_TEXTS,
        f"{generate_text(50_000, 0)} {items[0][1]}",
    ]
    marked_df = mark_contamination(
        documents(spark, list(enumerate(texts))),
        make_df(spark, items, ITEM_SCHEMA),
        ContaminationRule(4, max_broadcast_bytes=max_broadcast_bytes),
    )
    result_df = marked_df.orderBy("doc_id").select(
        "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert collect_tuples(result_df) == [verdict(text, items, 4) for text in texts]


def test_drops_documents_with_at_least_five_percent_13_gram_overlap(spark):
    item = generate_text(13, 0)
    rows = [
        (1, f"{generate_text(247, 1)} {item}"),
        (2, f"{generate_text(248, 2)} {item}"),
        (3, item.rpartition(" ")[0]),
        (4, None),
    ]
    clean_df = drop_contaminated(
        documents(spark, rows), make_df(spark, [(1, item)], ITEM_SCHEMA)
    )
    assert sorted(collect_tuples(clean_df)) == rows[1:]


def test_removes_benchmark_spans_from_original_text(spark):
    rows = [(1, "(Say) WHAT is two, plus two? Four."), (2, "what is three"), (3, None)]
    clean_df = remove_benchmark_spans(
        documents(spark, rows), make_df(spark, [(1, "what is two")], ITEM_SCHEMA)
    )
    assert sorted(collect_tuples(clean_df)) == [(1, "(Say) plus two? Four."), *rows[1:]]


def test_handles_null_ids_duplicate_rows_clashing_columns_and_empty_benchmark(spark):
    rows = [(None, "a b"), (None, "c"), (1, "a b"), (1, "a b"), (1, "c")]
    docs_df = with_clashing_columns(documents(spark, rows), "n_hit", "item_ids")
    marked_df = mark_contamination(docs_df, make_df(spark, [(1, "a b")], ITEM_SCHEMA))
    assert collect_multiset(marked_df.select("text", "n_hit")) == Counter(
        {("a b", 2): 3, ("c", 0): 2}
    )
    assert_clashing_columns_kept(marked_df)
    assert drop_contaminated(docs_df, make_df(spark, [], ITEM_SCHEMA)).count() == len(
        rows
    )
