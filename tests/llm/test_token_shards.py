import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm.byte_pairs import read_vocabulary_file
from shoptrail.llm.json_tokenizer import JsonTokenizer
from shoptrail.llm.token_shards import TokenShards, write_token_shards
from shoptrail.llm.wavelet import WaveletMatrix
from tests.helpers import collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def definition() -> bytes:
    return read_vocabulary_file("byte_bpe_50k.json")


def encode_with_reference_tokenizer(
    definition: bytes, texts: list[str | None], literal: bool = False
) -> list[list]:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = literal
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=40)
@given(
    st.sampled_from([0, 1, 63, 512, 513, 3000]),
    st.sampled_from([1, 5, 256, 70_000]),
    st.randoms(),
)
def test_wavelet_matrix_queries_match_plain_array(length, vocab_size, rng):
    ids = np.random.default_rng(rng.getrandbits(32)).zipf(1.3, length) % vocab_size
    matrix = WaveletMatrix(WaveletMatrix.serialise(ids), length)
    assert (
        matrix.ids().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    query_ids = np.array([-1, 0, 1, 2, vocab_size, 2**20, *ids[:3]])
    stop = length // 2
    assert matrix.count(query_ids, stop).tolist() == [
        (ids[:stop] == token_id).sum() for token_id in query_ids
    ]
    for token_id, count in zip(query_ids.tolist(), matrix.count(query_ids)):
        assert matrix.occurrences(token_id, np.arange(count)).tolist() == [
            *np.flatnonzero(ids == token_id)
        ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("literal", [False, True])
def test_batch_encoding_matches_reference_tokenizer(name, literal):
    rng = random.Random(0)
    definition = read_vocabulary_file(name)
    alphabet = "aelrst'''   \n\t19!.,é×÷ж世🙂 "
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(alphabet, k=size)) for size in range(400)),
    ]
    ids, offsets = JsonTokenizer(definition, literal).encode(
        [text.encode() for text in texts]
    )
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == encode_with_reference_tokenizer(definition, texts, literal)


@pytest.mark.usefixtures("fixed_partitions")
def test_shards_round_trip_and_support_lookups(spark, definition, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(40, seed) for seed in range(100)),
        "a " * 60_000,
    ]
    rows = [(3 * i - 20, text) for i, text in enumerate(texts)]
    path = tmp_path / "shards"
    write_token_shards(
        documents(spark, rows), str(path), JsonTokenizer(definition), 7, 2000
    )
    assert len(list(path.glob("*.zstd.parquet"))) > 12

    shards = TokenShards(spark, str(path))
    encoded = [[*ids, 7] for ids in encode_with_reference_tokenizer(definition, texts)]
    starts = np.cumsum([0, *map(len, encoded)]).tolist()
    assert sorted(collect_tuples(shards.documents())) == [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), start, ids in zip(rows, starts, encoded)
    ]
    stream = [
        (token_id, row[0], offset)
        for row, ids in zip(rows, encoded)
        for offset, token_id in enumerate(ids)
    ]
    positions = range(0, len(stream), 997)
    assert sorted(collect_tuples(shards.tokens_at([-1, *positions, len(stream)]))) == [
        (position, stream[position][0]) for position in positions
    ]
    counts = Counter(token_id for token_id, _, _ in stream)
    query_ids = [7, counts.most_common(1)[0][0], 50_000, 10**6]
    assert dict(collect_tuples(shards.counts(query_ids))) == {
        token_id: counts[token_id] for token_id in query_ids
    }
    for query_id in query_ids[:3]:
        assert sorted(collect_tuples(shards.occurrences(query_id))) == [
            (position, *location)
            for position, (token_id, *location) in enumerate(stream)
            if token_id == query_id
        ]


def test_null_ids_sort_last_and_duplicate_rows_are_preserved(
    spark, definition, tmp_path
):
    input_df = with_clashing_columns(
        documents(spark, [(None, "a"), (2, "a b"), (2, "a b"), (1, None)])
    )
    shards = write_token_shards(
        input_df, str(tmp_path / "shards"), JsonTokenizer(definition)
    )
    assert collect_tuples(shards.documents().drop("ids").orderBy("start")) == [
        (1, 0, 1),
        (2, 1, 3),
        (2, 4, 3),
        (None, 7, 2),
    ]
