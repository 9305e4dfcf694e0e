"""Test every built-in query against its expected schema and reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shoptrail.queries import discover_queries, get_expected_sql
from tests.helpers import assert_same_rows, run_sql, collect_tuples

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_expected_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
_, *_LINES = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
EXPECTED_COLUMNS = dict(line.split(": ") for line in _LINES)


@pytest.fixture(scope="module")
def result_of(request, spark, archives):
    """Start the selected cases concurrently up front, since one small query leaves most cores idle."""

    def run_query(archive: str, name: str):
        df = QUERIES[name](spark, archives[archive])
        schema = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
        assert schema == EXPECTED_COLUMNS.get(name, schema)
        return df.toArrow()

    def get_result(archive: str, name: str):
        if not Path(archives[archive]).exists():
            pytest.skip(f"The data folder has no {archive} archive.")
        return futures[archive, name].result()

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {
        (case["archive"], case["name"]): pool.submit(run_query, **case)
        for case in cases
    }
    yield get_result
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("archive", ["awkward", "small", "odd", "empty"])
def test_query_matches_reference_sql(result_of, archives, archive, name):
    actual = result_of(archive, name)
    expected = run_sql(get_expected_sql(QUERIES[name]), archives[archive])
    assert actual.column_names == expected.column_names
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("archive", ["odd"])
def test_estimates_and_models_handle_nulls_and_duplicates(result_of, archive, name):
    assert result_of(archive, name).num_rows > 0


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("archive", ["empty"])
def test_estimates_and_models_handle_empty_input(result_of, archive, name):
    result = result_of(archive, name)
    if name == "page_traffic_forecast":
        assert result["forecast"].to_pylist() == [0.0] * 1680
    else:
        assert result.num_rows == 0
