import random
from collections import Counter

from shoptrail.llm.quality import (
    BoilerplateThresholds,
    remove_frequent_lines,
    text_metrics,
)
from tests.helpers import collect_multiset, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)


def measures(text: str | None) -> tuple:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab#  \n", k=rng.randint(0, 200))) for _ in range(100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        f"{generate_text(50_000, 0)}\n" * 2,
    ]
    metrics_df = documents(spark, list(enumerate(texts))).withColumn(
        "own", text_metrics("text")
    )
    assert collect_tuples(metrics_df.orderBy("doc_id").select("own.*")) == list(
        map(measures, texts)
    )


def test_removes_lines_above_per_host_thresholds(spark):
    # (host, document count, number of documents with the footer)
    hosts = [
        ("over", 40, 11),
        ("at", 40, 10),
        ("small", 13, 4),
        ("even", 20, 6),
        (None, 3, 3),
    ]
    rows, expected = [], {}
    for host, doc_count, footer_count in hosts:
        for i in range(doc_count):
            body = f"{generate_text(30, len(rows))}\n---"
            text = (
                f"{body}\nPage {i}: all  RIGHTS reserved!" if i < footer_count else body
            )
            expected[len(rows)] = body if host in ("over", "small") else text
            rows.append((len(rows), text, host))
    result = remove_frequent_lines(
        documents(spark, rows, ", site string"), "site"
    ).collect()
    assert {row.doc_id: row.text for row in result} == expected
    assert Counter(
        (row.n_lines_removed, row.n_words_removed, row.depleted) for row in result
    ) == {
        (1, 5, False): 15,
        (0, 0, False): len(rows) - 15,
    }


def test_handles_depleted_documents_edge_case_rows_and_column_collisions(spark):
    menu = "m e n u x y"
    rows = [
        (1, f"{menu}\na b", None),
        (2, f"{menu}\nc d\n{menu}", None),
        (None, f"e\n{menu}", None),
        *[(3, "same row\nsame row", None)] * 3,
        (4, None, "x"),
        (5, "", "x"),
    ]
    input_df = with_clashing_columns(
        documents(spark, rows, ", source string"), "depleted"
    )
    thresholds = BoilerplateThresholds(
        max_documents=2, min_words=2, min_kept_percent=25
    )
    result = remove_frequent_lines(input_df, limits=thresholds)
    assert collect_multiset(
        result.select("doc_id", "text", "n_lines_removed", "depleted")
    ) == Counter(
        [
            (1, "a b", 1, False),
            (2, "c d", 2, True),
            (None, "e", 1, True),
            *[(3, "same row\nsame row", 0, False)] * 3,
            (4, None, 0, True),
            (5, "", 0, True),
        ]
    )
    assert_clashing_columns_kept(result)
