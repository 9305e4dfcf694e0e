"""Tests for the predefined text queries on sample and empty tables."""

import hashlib
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoptrail.llm import chat, queries
from shoptrail.llm.byte_pairs import read_vocabulary_file
from shoptrail.sources.scratch import Scratch
from tests.helpers import assert_same_rows, make_df, collect_tuples
from tests.llm.samples import plan_of

TABLES = ("documents", "benchmark", "labels", "conversations")
QUERIES_WITH_SQL = [
    queries.repeated_spans,
    queries.line_quality,
    queries.near_duplicates,
    queries.benchmark_overlap,
]


def chat_digests(spark, data_dir: str):
    return queries.chat_digests(queries.read_table(spark, data_dir, "conversations"))


def counts_without_first_letters(spark, data_dir: str):
    documents = queries.read_table(spark, data_dir, "documents")
    edits = documents.selectExpr(
        "doc_id", "1 sequence", "0 start", "1 length", "'' replacement"
    )
    return queries.edited_token_counts(documents, edits)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(archives) -> list[tuple]:
    table = pq.read_table(
        f"{archives['medium']}/documents.parquet", columns=["doc_id", "text"]
    )
    return sorted(collect_tuples(table))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, archives, query):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{archives['medium']}/{name}.parquet").create_view(name)
        expected = conn.sql(queries.expected_sql(query)).to_arrow_table()
    actual = query(spark, archives["medium"]).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def test_bpe_digests_match_tiktoken(spark, archives, texts, tiktoken_ids):
    encoded = [np.array(tiktoken_ids(text), "<u4") for _, text in texts]
    assert sorted(
        collect_tuples(queries.bpe_round_trip(spark, archives["medium"]))
    ) == [
        (doc_id, len(ids), sha256(ids.tobytes()), sha256(text.encode()))
        for (doc_id, text), ids in zip(texts, encoded)
    ]


def test_shard_checksums_match_tokenizers_library(spark, archives, texts):
    tokenizer = Tokenizer.from_buffer(read_vocabulary_file("byte_bpe_50k.json"))
    expected = []
    start = 0
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        sorted(
            collect_tuples(queries.token_shard_round_trip(spark, archives["medium"]))
        )
        == expected
    )


def test_chat_digests_match_input_digests(spark, archives):
    rows = sorted(
        collect_tuples(pq.read_table(f"{archives['medium']}/conversations.parquet"))
    )
    actual = collect_tuples(chat_digests(spark, archives["medium"]))
    assert len(actual) == len({row[0] for row in rows})
    for conv_id, *digests, _ in actual:
        turns = [
            (role, text)
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert digests == [
            len(turns),
            sha256(transcript.encode()),
            len(loss_text),
            sha256(loss_text.encode()),
        ]


def test_long_chat_is_formatted_in_chunks_and_hashed_in_full(spark, monkeypatch):
    results = []
    format_conversations = chat.format_conversations

    def format_and_record(*args, **kwargs):
        results.append(format_conversations(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(chat, "format_conversations", format_and_record)
    rows, expected = [], []
    for conv_id, turn_numbers in {
        7: [*range(-2, 9000), 50_000, None],
        None: [0, None],
        8: [0],
    }.items():
        # Generate synthetic turns.
        turns = [
            (("user", "assistant")[i % 2], f"é {i}") for i in range(len(turn_numbers))
        ]
        rows += [
            (conv_id, turn_number, *turn)
            for turn_number, turn in zip(turn_numbers, turns)
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        char_count = sum(
            len(f"<|start|>{role}<|message|>{text}<|end|>") for role, text in turns
        )
        digests = (
            sha256(transcript.encode()),
            len(loss_text),
            sha256(loss_text.encode()),
        )
        expected.append((conv_id, len(turns), *digests, char_count))
    input_df = make_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    assert_same_rows(
        collect_tuples(queries.chat_digests(input_df.repartition(3))), expected
    )
    assert (
        max(
            n_turns
            for df in results
            for (n_turns,) in collect_tuples(df.select("n_turns"))
        )
        == 4096
    )


def test_held_out_language_predictions_are_accurate_and_accepted(spark, archives):
    ground_truth_df = queries.read_table(spark, archives["medium"], "documents")
    held_out_df = queries.language_predictions(spark, archives["medium"]).filter(
        "held_out"
    )
    rows = held_out_df.join(ground_truth_df, "doc_id").collect()
    assert len(rows) > 300 and all(
        zlib.crc32(b"%d" % row.doc_id) % 3 == 1 for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
    assert np.mean([row.rejected for row in rows]) < 0.02


def test_high_quality_documents_are_more_similar_than_low_quality_documents(
    spark, archives
):
    labels = queries.read_table(spark, archives["medium"], "labels")
    scored_df = queries.quality_likeness(spark, archives["medium"]).join(
        labels, "doc_id"
    )
    mean_scores = dict(collect_tuples(scored_df.groupBy("quality").agg(F.avg("score"))))
    assert mean_scores[1] < mean_scores[0]


@pytest.mark.parametrize(
    "query", [chat_digests, queries.line_quality, queries.benchmark_overlap]
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, archives, monkeypatch, query
):
    captured_dfs, original_stage = [], Scratch.stage
    monkeypatch.setattr(
        Scratch,
        "stage",
        lambda self, df, label, dense=False: captured_dfs.append(df)
        or original_stage(self, df, label, dense),
    )
    captured_dfs.append(query(spark, archives["small"]))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(map(plan_of, captured_dfs))
    )


@pytest.mark.parametrize(
    "query",
    [
        *QUERIES_WITH_SQL,
        chat_digests,
        counts_without_first_letters,
        queries.bpe_round_trip,
        queries.quality_likeness,
        queries.token_shard_round_trip,
        queries.language_predictions,
    ],
)
def test_empty_tables_give_an_empty_result(spark, archives, tmp_path, query):
    for name in TABLES:
        schema = pq.read_schema(Path(archives["small"], f"{name}.parquet"))
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
