"""Tests for the target tables and charts, using a dataset small enough to verify by hand."""

import pytest
from shoptrail.analytics import charts
from shoptrail.plans import dashboard
from tests.helpers import make_df, collect_tuples


def test_collect_for_plotting_raises_instead_of_truncating_above_max_rows(spark):
    chart_df = make_df(
        spark, [("PAGE1", 1), ("PAGE2", 2)], dashboard.PAGE_VISITED.schema
    )
    assert list(dashboard.collect_for_plotting(chart_df, max_rows=2).visited) == [1, 2]
    with pytest.raises(ValueError, match="more than 1 rows"):
        dashboard.collect_for_plotting(chart_df, max_rows=1)
