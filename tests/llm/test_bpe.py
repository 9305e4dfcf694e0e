import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.llm import bpe
from shoptrail.llm.byte_pairs import pre_token_at, pre_tokens
from tests.helpers import collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

EDGE_CASE_CHARS = "aelrstv'''   \n\t19!.é世🙂 "


@settings(deadline=None)
@given(
    st.text(EDGE_CASE_CHARS, max_size=80) | st.text("aeht", min_size=40, max_size=200)
)
def test_merges_match_tiktoken(codec, tiktoken_ids, text):
    assert codec.encode(pre_tokens(text))[0].tolist() == tiktoken_ids(text)


def test_pre_tokenization_matches_tiktoken_across_code_points(codec, tiktoken_ids):
    """After a letter or digit, "'s" is one token; after a symbol, the apostrophe joins that symbol."""
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    for start in range(0, len(code_points), 4096):
        text = "".join(
            f"{chr(code_point)}'s " for code_point in code_points[start : start + 4096]
        )
        assert codec.encode(pre_tokens(text))[0].tolist() == tiktoken_ids(text)


@settings(deadline=None)
@given(st.text(EDGE_CASE_CHARS + "\u088f\U00011de0\U000323b0", min_size=1, max_size=30))
def test_handles_recent_unicode_letters_and_digits(codec, tiktoken_ids, text):
    pieces = pre_tokens(text)
    assert codec.encode(pieces)[0].tolist() == tiktoken_ids(text)
    assert pre_token_at(text, 0) == pieces[0]


@pytest.mark.parametrize(
    "chunk_chars, overlap_chars", [(16_384, 256), (23, 12), (5, 4)]
)
def test_chunked_encoding_matches_whole_text_and_round_trips(
    spark, codec, tiktoken_ids, chunk_chars, overlap_chars
):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randint(1, 300))) for _ in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, generate_text(9_000, 0)]
    docs_df = documents(spark, list(enumerate(texts)))
    encoded_df = bpe.encode(docs_df, codec, chunk_chars, overlap_chars)
    result_df = encoded_df.select("doc_id", "token_ids", bpe.decode("token_ids", codec))
    assert sorted(collect_tuples(result_df)) == [
        (doc_id, tiktoken_ids(text), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_encodes_pre_token_spanning_multiple_chunks(spark, codec, tiktoken_ids):
    text = f"start {generate_text(8_000, 0).replace(' ', '')} end"
    assert collect_tuples(bpe.encode(documents(spark, [(1, text)]), codec)) == [
        (1, tiktoken_ids(text))
    ]


def test_handles_null_ids_duplicate_rows_and_clashing_columns(
    spark, codec, tiktoken_ids
):
    text_a = generate_text(50, 1)
    text_b = generate_text(50, 2)
    rows = [
        (None, text_a),
        (None, text_b),
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (2, "a"),
        (2, "a"),
    ]
    encoded_df = bpe.encode(
        with_clashing_columns(documents(spark, rows), "token_ids"), codec, 64, 32
    )
    assert Counter(
        (doc_id, *ids) for doc_id, ids in collect_tuples(encoded_df)
    ) == Counter((doc_id, *tiktoken_ids(text)) for doc_id, text in rows)


def test_handles_malformed_text_and_null_token_arrays(spark, codec):
    # Synthetic corrupt text: the byte 0xFF never occurs in valid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    null_token_ids = F.lit(None).cast("array<int>")
    result_df = bpe.encode(malformed_df, codec).select(
        bpe.decode("token_ids", codec).alias("decoded"),
        bpe.decode(null_token_ids, codec).alias("of_null"),
        bpe.to_little_endian_bytes(F.lit([1, 258])),
    )
    assert collect_tuples(result_df) == [
        ("a�b".encode(), b"", bytes([1, 0, 0, 0, 2, 1, 0, 0]))
    ]
