"""A salted equi-join that distributes skewed keys across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import union_all
from shoptrail.operators.hot_keys import (
    ROWS_PER_TASK,
    select_hot_keys,
    key_hash,
    mark_hot_keys,
)

_MAX_SALTS = 10_000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    left_rows: str | None = None,
    salt_by: Sequence[str] | None = None,
    left_counts: DataFrame | None = None,
) -> DataFrame:
    """Run ``left.join(right, keys, how)`` as a salted inner, left, left-semi or left-anti join.

    Adaptive query execution only sees input sizes, so it misses keys whose output explodes. For
    each hot key, one side is split across salts and the other is replicated per salt. The salt is
    a hash of the row's values, so it is deterministic across task retries. ``salt_by`` restricts
    that hash to the given left columns so that the others can still be pruned.

    Detecting hot keys costs an extra scan of the inputs. If ``right`` has one row per key, skip it
    by setting ``left_rows`` to the column of ``right`` that estimates the key's left row count. An
    inner join can scan ``left_counts`` (keys with a ``rows`` count) instead of the left side.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join can't be spread.")
    if left_rows:
        counts = right.select(key_hash(keys), F.col(left_rows).alias("_work"))
        skewed_groups = counts.filter(F.col("_work") > rows_per_task).groupBy("_key")
        key_sizes = skewed_groups.agg(
            F.max("_work").alias("_work"), F.lit(True).alias("_split_left")
        )
    elif how == "inner":
        key_sizes = _join_sizes_per_key(left, right, keys, left_counts)
    else:
        # Replicating left rows would change the result of these joins, so always split the left.
        counts = left.groupBy(key_hash(keys)).agg(F.count("*").alias("_work"))
        key_sizes = counts.withColumn("_split_left", F.lit(True))
    hot_keys = select_hot_keys(key_sizes, rows_per_task)
    num_salts = F.ceil(F.least(F.col("_work") / rows_per_task, F.lit(_MAX_SALTS))).cast(
        "int"
    )

    def add_salt(
        df: DataFrame, is_split_side: Column, hash_cols: Sequence[str]
    ) -> DataFrame:
        hash_salt = F.pmod(F.xxhash64(*hash_cols), num_salts).cast("int")
        row_salts = (
            F.when(F.col("_work").isNull(), F.array(F.lit(0)))
            .when(is_split_side, F.array(hash_salt))
            .otherwise(F.sequence(F.lit(0), num_salts - 1))
        )
        return mark_hot_keys(df, keys, hot_keys).select(
            *df.columns, F.explode(row_salts).alias("_salt")
        )

    split_left = F.col("_split_left")
    left = add_salt(left, split_left, salt_by or left.columns)
    return left.join(
        add_salt(right, ~split_left, right.columns), [*keys, "_salt"], how
    ).drop("_salt")


def _join_sizes_per_key(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_counts: DataFrame | None,
) -> DataFrame:
    """Return, per key, the product of both sides' row counts and whether to split the left."""

    def tag_side(df: DataFrame, is_left: bool, *extra_cols: str) -> DataFrame:
        return df.select(key_hash(keys), F.lit(is_left).alias("is_left"), *extra_cols)

    if left_counts is None:
        left_side = tag_side(left, True)
        left_total = F.count_if("is_left")
    else:
        left_side = tag_side(left_counts, True, "rows")
        left_total = F.sum("rows")
    combined = union_all([left_side, tag_side(right, False)])
    left_rows = F.greatest(left_total, F.lit(1))
    right_rows = F.greatest(F.count_if(~F.col("is_left")), F.lit(1))
    return combined.groupBy("_key").agg(
        (left_rows.cast("double") * right_rows).alias("_work"),
        (left_rows >= right_rows).alias("_split_left"),
    )
