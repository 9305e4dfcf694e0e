import random
from collections import Counter

from shoptrail.llm.edit_counts import apply_edits, count_tokens
from tests.helpers import collect_multiset, make_df, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

EDIT_SCHEMA = (
    "doc_id bigint, sequence bigint, start bigint, length bigint, replacement string"
)


def test_token_counts_match_tiktoken_across_two_random_edit_logs(
    spark, codec, tiktoken_ids, tmp_path
):
    rng = random.Random(0)

    def random_text(*sizes: int) -> str:
        return "".join(rng.choices("aelrstv''   \n19!é🙂", k=rng.choice(sizes)))

    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(random_text(5, 300, 2000) for _ in range(80))])
    )
    counts_df = count_tokens(documents(spark, list(texts.items())), codec)
    for log_name in ("first", "second"):
        previous_texts, edits = dict(texts), []
        for doc_id, text in previous_texts.items():
            text = text or ""
            for sequence in range(rng.randint(0, 30)):
                start = rng.randint(0, len(text))
                length = rng.choice([0, 0, 1, 3, 200, 5000])
                replacement = random_text(0, 1, 1, 4, 900)
                edits.append((doc_id, sequence, start, length, replacement))
                text = text[:start] + replacement + text[start + length :]
            texts[doc_id] = text
        rng.shuffle(edits)
        apply_edits(counts_df, make_df(spark, edits, EDIT_SCHEMA), codec).write.parquet(
            str(tmp_path / log_name)
        )
        counts_df = spark.read.parquet(str(tmp_path / log_name))
        assert sorted(
            collect_tuples(
                counts_df.select("doc_id", "text", "n_tokens_before", "n_tokens")
            )
        ) == [
            (
                doc_id,
                text,
                len(tiktoken_ids(previous_texts[doc_id])),
                len(tiktoken_ids(text)),
            )
            for doc_id, text in texts.items()
        ]


def test_edit_reencodes_only_surrounding_text(spark, codec, tiktoken_ids):
    text = generate_text(50_000, 0)
    counts_df = count_tokens(documents(spark, [(1, text), (2, text)]), codec)
    edits_df = make_df(spark, [(1, 1, 200_000, 3, "new words")], EDIT_SCHEMA)
    edited, unedited = (
        apply_edits(counts_df, edits_df, codec).orderBy("doc_id").collect()
    )
    assert edited.n_tokens == len(
        tiktoken_ids(f"{text[:200_000]}new words{text[200_003:]}")
    )
    assert 0 < edited.n_chars_encoded < 700
    assert (unedited.n_tokens, unedited.n_chars_encoded) == (len(tiktoken_ids(text)), 0)


def test_handles_edge_case_edits_duplicate_rows_and_clashing_columns(
    spark, codec, tiktoken_ids
):
    rows = [(1, "abc"), (1, "abc"), (2, None), (3, "abc"), (None, "abc")]
    edits = [
        *[(1, 1, None, None, "!")] * 2,
        (1, None, -5, 1, None),
        (2, 1, 99, 99, "new"),
        (3, 1, 1, -1, "y"),
        (3, 1, 1, -1, "x"),
        (None, 1, 0, 3, ""),
        (9, 1, 0, 0, "nowhere"),
    ]
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, rows), "tree"), codec
    )
    edits = with_clashing_columns(make_df(spark, edits, EDIT_SCHEMA), "text")
    edited_df = apply_edits(with_clashing_columns(counts_df), edits, codec)
    expected = [(1, "bc!!"), (1, "bc!!"), (2, "new"), (3, "ayxbc"), (None, "abc")]
    assert collect_multiset(edited_df.select("doc_id", "text", "n_tokens")) == Counter(
        (doc_id, text, len(tiktoken_ids(text))) for doc_id, text in expected
    )
