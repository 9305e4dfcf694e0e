import hashlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shoptrail.llm.queries import read_table
from shoptrail.sources.scratch import stage
from tests.helpers import make_arrow_table, collect_tuples
from tests.llm.samples import generate_text, with_clashing_columns

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM = generate_text(20, -1)
PASSAGE = generate_text(60, -2)


def write_tables(folder, rows: list[tuple]) -> str:
    pq.write_table(
        make_arrow_table(rows, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    benchmark = make_arrow_table([(1, ITEM)], "item_id bigint, text string")
    pq.write_table(benchmark, folder / "benchmark.parquet")
    return str(folder)


@pytest.fixture
def corpus(tmp_path) -> str:
    texts = [
        (1, f"{generate_text(200, 11)} {PASSAGE}"),
        (1, f"{generate_text(200, 11)} {PASSAGE}"),
        (2, f"{generate_text(200, 11)} {PASSAGE} edited"),
        (3, f"{PASSAGE} {generate_text(200, 13)}"),
        (4, f"{generate_text(100, 14)} {ITEM}"),
        (5, None),
        (6, "12 34 !"),
        (7, PASSAGE),
        (None, generate_text(20_000, 18)),
    ]
    return write_tables(
        tmp_path, [(*row, None if row[0] == 3 else "xx", None, 0) for row in texts]
    )


def test_each_stage_filters_expected_documents_and_preserves_schema(spark, corpus):
    docs_df, ids_by_stage = (
        with_clashing_columns(read_table(spark, corpus, "documents"), "score", "n_hit"),
        [],
    )
    for name, transform_fn in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, stage(
            transform_fn(spark, docs_df, corpus), name
        )
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 7],
        [0, 1, 3, 4, 7],
        [0, 1, 3, 4],
        [0, 1, 3],
    ]
    trimmed_df = docs_df.filter("doc_id = 3").select("text", "n_chars", "score")
    assert collect_tuples(trimmed_df) == [
        (generate_text(200, 13), len(generate_text(200, 13)), "score")
    ]


def test_run_encodes_retained_documents(spark, corpus, tiktoken_ids):
    expected = {
        1: f"{generate_text(200, 11)} {PASSAGE}",
        3: generate_text(200, 13),
        None: generate_text(20_000, 18),
    }
    rows = corpus_pipeline.run(spark, corpus).collect()
    assert {row.doc_id: (row.token_ids, row.decoded_sha256) for row in rows} == {
        doc_id: (tiktoken_ids(text), hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected.items()
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
