"""Helpers for building test input and comparing results."""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from shoptrail.schemas import PURCHASES, USER_BROWSING, VIEWS

CSV_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
_ARCHIVE_SCHEMAS = {
    "page_views": VIEWS.collected_schema,
    "purchases": PURCHASES.collected_schema,
    "view_csv_lines": CSV_LINE_SCHEMA,
    "purchase_csv_lines": CSV_LINE_SCHEMA,
    "stored_browsing": USER_BROWSING.schema,
    "reviewed_views": VIEWS.collected_schema,
    "session_reviews": "user_id string, session_id string, verdict string",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("s", "UTC"),
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table, ignoring values beyond the schema. Pass timestamps as epoch seconds."""
    rows, columns = list(rows), {}
    for index, (name, dtype) in enumerate(field.split() for field in schema.split(",")):
        values = pa.array([row[index] for row in rows], _ARROW_TYPES[dtype])
        columns[name] = (
            values.cast(pa.timestamp("us", "UTC")) if dtype == "timestamp" else values
        )
    return pa.table(columns)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_feeds(spark, views: list[tuple], purchases: list[tuple]) -> dict:
    rows_by_feed = {VIEWS: views, PURCHASES: purchases}
    return {
        feed: make_df(spark, rows, feed.schema) for feed, rows in rows_by_feed.items()
    }


def write_archive(folder: Path, **tables: list[tuple]) -> str:
    """Write an archive and return its path. Tables that are not provided are written empty."""
    folder.mkdir()
    for name, schema in _ARCHIVE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(statement: str, archive: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in _ARCHIVE_SCHEMAS:
            conn.read_parquet(f"{archive}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def capture_executed_plans(spark: SparkSession, job: Callable[[], object]) -> list[str]:
    """Run a job and return the description of every node in its final executed plans."""
    store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            store.executionsList().last().executionId()
            if store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    job()
    execution_ids = range(previous_id + 1, get_last_execution_id() + 1)
    graphs = (
        store.planGraph(i) for i in execution_ids if store.execution(i).isDefined()
    )
    return [node.desc() for graph in graphs for node in as_java(graph.allNodes())]


def count_scans(spark: SparkSession, job: Callable[[], object]) -> Counter:
    """Count the file scans that a job executes, by table name or staging label.

    Rows set aside by a rewrite have a null ``part``; scans of them don't count toward the table.
    """
    options = {
        "spark.sql.maxMetadataStringLength": "1000",
        # This rule prunes empty relations from the final plan, which would hide their scans.
        "spark.sql.adaptive.optimizer.excludedRules": (
            "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
        ),
    }
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        scans = [
            node
            for node in capture_executed_plans(spark, job)
            if node.startswith("FileScan")
        ]
    finally:
        for name in options:
            spark.conf.unset(name)
    matches = (re.search(r"/(\w+)(/write-|-[0-9a-f]{12}\])", scan) for scan in scans)
    return Counter(
        match[1] for match in matches if match and "part=__HIVE" not in match.string
    )


def measure_largest_shuffles(job: Callable[[], object]) -> Counter:
    """Return the largest shuffle's row count for each table or staging label that a job writes."""

    def get_max_shuffle_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return get_max_shuffle_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return get_max_shuffle_rows(node.plan())
        counts = [
            get_max_shuffle_rows(children.apply(i)) for i in range(children.size())
        ]
        if node_type == "ShuffleExchangeExec":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        return max(counts, default=0)

    def measure_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        label = Path(path).name.rpartition("-")[0]
        name = Path(path).parent.name if label == "write" else label
        plan = writer._df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        max_shuffle_rows[name] = max(max_shuffle_rows[name], get_max_shuffle_rows(plan))
        original_write(writer, path, **options)

    max_shuffle_rows = Counter()
    original_write = DataFrameWriter.parquet
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", measure_and_write)
        job()
    return max_shuffle_rows


def _column_to_list(column: pa.ChunkedArray) -> list:
    is_timestamp = pa.types.is_timestamp(column.type)
    return (
        column.cast(pa.timestamp("s")).cast(pa.int64()) if is_timestamp else column
    ).to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to epoch seconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*map(_column_to_list, table.columns)))


def collect_multiset(result: DataFrame | pa.Table) -> Counter:
    """Collect rows and count the occurrences of each."""
    return Counter(collect_tuples(result))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding errors."""

    def split_floats(rows: Iterable[tuple]) -> tuple[Counter, list[float]]:
        keyed = sorted(
            (
                repr([... if isinstance(value, float) else value for value in row]),
                [value for value in row if isinstance(value, float)],
            )
            for row in rows
        )
        return Counter(key for key, _ in keyed), [
            value for _, floats in keyed for value in floats
        ]

    (actual_keys, actual_floats), (expected_keys, expected_floats) = split_floats(
        actual
    ), split_floats(expected)
    assert list(actual_keys - expected_keys) == [], "surplus rows"
    assert list(expected_keys - actual_keys) == [], "missing rows"
    assert actual_floats == pytest.approx(expected_floats, rel=1e-9, abs=1e-9)
