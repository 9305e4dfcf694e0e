"""Running values over ordered groups of any size: lags, ranks, sums and as-of lookups.

A plain window sends a whole group to one task, and a crawler's session can hold a third of all
rows. Here such a group is cut into slices of 86,400 consecutive order values: a day, if the order
is time. Windows run inside each slice, and a second window over one closing row per slice tells
each what came before it. A group of usual size is a single slice and costs only the first window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.functions.clock import DAY, slot
from shoptrail.functions.columns import ColumnOrName, as_column, none_null
from shoptrail.operators.hot_keys import (
    ROWS_PER_TASK,
    select_hot_keys,
    key_hash,
    mark_hot_keys,
)

# Group sizes are estimated from one in this many order values.
_ESTIMATE_FROM_ONE_IN = 256

Merge = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Fold:
    """An associative summary of rows, in which null stands for "no rows".

    ``value`` summarises one row, and ``merge`` combines an earlier summary with a later one.
    In an ordered window, ``of_earlier_rows`` summarises the rows before the current one, and
    ``of_earlier_summaries`` does the same for rows that hold a summary each.
    """

    value: Column
    merge: Merge
    of_earlier_rows: Callable[[WindowSpec], Column]
    of_earlier_summaries: Callable[[Column, WindowSpec], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _aggregate_fold(
    value: ColumnOrName, function: Callable[[Column], Column], merge: Merge
) -> Fold:
    def of_earlier(values: Column, window: WindowSpec) -> Column:
        return function(values).over(_preceding_frame(window))

    return Fold(
        as_column(value), merge, partial(of_earlier, as_column(value)), of_earlier
    )


def running_sum(value: ColumnOrName) -> Fold:
    """The sum of the values."""
    return _aggregate_fold(
        value, F.sum, lambda one, other: F.coalesce(one + other, one, other)
    )


def first_non_null(value: ColumnOrName) -> Fold:
    """The first value that isn't null."""
    return _aggregate_fold(value, partial(F.first, ignorenulls=True), F.coalesce)


def last_non_null(value: ColumnOrName) -> Fold:
    """The last value that isn't null."""
    return _aggregate_fold(
        value,
        partial(F.last, ignorenulls=True),
        lambda earlier, later: F.coalesce(later, earlier),
    )


def last_n_non_null(name: str, count: int) -> Fold:
    """An array of a column's last ``count`` values that aren't null, the newest first."""

    def merge(earlier: Column, later: Column) -> Column:
        return F.coalesce(F.slice(F.concat(later, earlier), 1, count), later, earlier)

    def of_earlier_rows(window: WindowSpec) -> Column:
        back = [
            F.expr(f"lag(`{name}`, {n + 1}) IGNORE NULLS").over(window)
            for n in range(count)
        ]
        filled = (
            F.when(back[n].isNotNull(), F.array(back[: n + 1])) for n in range(count)
        )
        return F.coalesce(*reversed(list(filled)))

    def of_earlier_summaries(arrays: Column, window: WindowSpec) -> Column:
        back = [last_non_null(arrays).of_earlier_rows(window)]
        while len(back) < count:
            back.append(
                last_non_null(F.when(arrays.isNotNull(), back[-1])).of_earlier_rows(
                    window
                )
            )
        return reduce(merge, reversed(back))

    value = F.when(F.col(name).isNotNull(), F.array(name))
    return Fold(value, merge, of_earlier_rows, of_earlier_summaries)


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **folds: Fold
) -> DataFrame:
    """Add a column per fold that summarises the rows before each row in its group.

    The first order column must be an integer, and the order columns together must leave no ties in
    a group. Rows with a null in a key or in that integer belong to no group and are left out.
    """
    grouped = rows.filter(none_null([*keys, order[0]]))
    hot = select_hot_keys(_estimate_group_sizes(grouped, keys, order[0]), ROWS_PER_TASK)
    group = [*keys, "_slice"]
    sliced = (
        mark_hot_keys(grouped, keys, hot)
        .withColumn(
            "_slice", F.when(F.col("_work").isNull(), 0).otherwise(slot(order[0], DAY))
        )
        .drop("_work")
        .repartition(*group)
    )
    # Sorting by all columns makes both readers of the slices need the same ones, so that they
    # share one shuffle.
    others = [name for name in rows.columns if name not in (*keys, *order)]
    inside = Window.partitionBy(*group).orderBy(*order, *others)
    across = Window.partitionBy(*keys).orderBy("_slice")
    in_slice = {name: fold.of_earlier_rows(inside) for name, fold in folds.items()}

    closing = (
        mark_hot_keys(sliced, keys, hot, "inner")
        .withColumns({**in_slice, "_closes": F.lead("_slice").over(inside).isNull()})
        .filter("_closes")
        .withColumns(
            {name: fold.merge(F.col(name), fold.value) for name, fold in folds.items()}
        )
    )
    carried = closing.select(
        *group,
        *(
            fold.of_earlier_summaries(F.col(name), across).alias(f"_{name}")
            for name, fold in folds.items()
        ),
    )
    whole = (
        fold.merge(F.col(f"_{name}"), F.col(name)).alias(name)
        for name, fold in folds.items()
    )
    return (
        sliced.withColumns(in_slice)
        .join(carried, group, "left")
        .select(*rows.columns, *whole)
    )


def _estimate_group_sizes(
    rows: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Unlike a random sample, a filter on the order column reaches the scan, ahead of cleaning."""
    probed = rows.filter(F.pmod(F.xxhash64(order), F.lit(_ESTIMATE_FROM_ONE_IN)) == 0)
    return probed.groupBy(key_hash(keys)).agg(
        (F.count("*") * _ESTIMATE_FROM_ONE_IN).alias("_work")
    )
