"""Tests that compare interrupted, multi-batch loads with a single uninterrupted load."""

from collections import Counter
from contextlib import contextmanager

import pytest

from shoptrail.functions.clock import DAY
from shoptrail.plans import browsing
from shoptrail.plans.retention import archive_sessions
from shoptrail.schemas import USER_BROWSING, USER_TOTAL_JOURNEY, VIEWS
from shoptrail.sources.tables import Table, Warehouse
from tests.helpers import (
    collect_multiset,
    make_df,
    collect_tuples,
)
from tests.samples import T0, at


@contextmanager
def stopping_at(table_name: str, warehouse: Warehouse):
    """Inject a write failure for the given table and assert that the job raises it."""
    original_write_files = Table._write_files

    def write_or_fail(table, *args):
        if table.path == f"{warehouse.root}/{table_name}":
            raise ConnectionError(table_name)
        return original_write_files(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_write_files", write_or_fail)
        yield


DUPLICATE_KEY_ROW = ("U1", "S1", T0, "PAGE9")
SAME_DAY_ROW = (None, "S1", T0, "PAGE9")
OTHER_DAY_ROWS = [("U1", "S1", T0 - DAY, "PAGE9"), ("U1", "S1", None, "PAGE9")]
NEW_VIEWS = [("U1", "S1", T0, "PAGE1"), ("U1", "S1", T0 + DAY, "PAGE2")]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            browsing.append_new,
            [DUPLICATE_KEY_ROW, DUPLICATE_KEY_ROW, SAME_DAY_ROW, NEW_VIEWS[1]],
        ),
        (browsing.upsert, [SAME_DAY_ROW, *NEW_VIEWS]),
        (browsing.reload_days, NEW_VIEWS),
    ],
)
def test_browsing_jobs_are_idempotent_and_preserve_other_partitions(
    spark, warehouse, job, expected
):
    table = warehouse.table(USER_BROWSING)
    table.append(
        make_df(
            spark,
            [DUPLICATE_KEY_ROW, DUPLICATE_KEY_ROW, SAME_DAY_ROW, *OTHER_DAY_ROWS],
            USER_BROWSING.schema,
        )
    )
    unaffected_partitions = {
        path for path in table.folders() if not path.endswith("2025-05-05")
    }
    for _ in range(2):
        job(table, make_df(spark, NEW_VIEWS, VIEWS.schema))
        assert collect_multiset(table.read()) == Counter(expected + OTHER_DAY_ROWS)
        assert unaffected_partitions <= set(table.folders())
