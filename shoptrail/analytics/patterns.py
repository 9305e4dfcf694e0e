"""Frequent itemset and sequential pattern mining over the pages viewed in each session.

Both algorithms prune infrequent pages, index the remaining ones and merge sessions that become
identical into one weighted row. Patterns are extended from their suffixes, so each session counts
at most once per pattern.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import DAY, slot
from shoptrail.functions.columns import ColumnOrName, or_zero, union_all
from shoptrail.operators.sessions import aggregate_purchases
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources.scratch import stage

# Sequences up to this length are cheaper to keep than to condense.
_CONDENSE_THRESHOLD = 64
_WORD_BITS = 64


def _slice_after(pages: ColumnOrName, position: Column) -> Column:
    """Return the array suffix after the 1-based ``position``."""
    return F.slice(pages, position + 1, F.size(pages))


def _index_frequent_pages(
    views: DataFrame, min_support: Fraction
) -> tuple[DataFrame, list[str]]:
    """Return the views with indexed pages (null if infrequent) and the sorted candidate pages.

    The view threshold is half the minimum support count, based on a session estimate accurate to
    1%. Mining later prunes any infrequent pages that pass. The list size is therefore bounded by
    the mean views per session times ``2 / min_support``, regardless of the number of sessions.
    """
    views = stage(views, "views")
    sketch = F.hll_sketch_agg(F.xxhash64(*SESSION_KEY), lgConfigK=14)
    min_views = views.agg(F.hll_sketch_estimate(sketch)).scalar() * float(
        min_support / 2
    )
    candidates = views.groupBy("page").count().filter(F.col("count") >= min_views)
    pages = sorted(row.page for row in candidates.collect())
    position = F.array_position(F.lit(pages).cast("array<string>"), F.col("page")).cast(
        "int"
    )
    return views.withColumn("page", F.nullifzero(position) - 1), pages


def _decode_page_indexes(
    indexes: ColumnOrName, pages: list[str], separator: str
) -> Column:
    names = F.lit(pages).cast("array<string>")
    return F.array_join(F.transform(indexes, lambda index: names[index]), separator)


def mine_purchase_rules(
    views: DataFrame, purchases: DataFrame, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Mine association rules from frequent page sets to a purchase, with confidence and lift."""
    views, pages = _index_frequent_pages(views.drop("epoch_s"), min_support)
    baskets = stage(_build_baskets(views, purchases, len(pages)), "baskets")
    totals = (or_zero(F.sum(name)) for name in ("sessions", "buying_sessions"))
    session_count, buying_session_count = baskets.agg(*totals).first()
    confidence = F.col("buying_sessions") / F.col("sessions")
    return _mine_frequent_itemsets(baskets, ceil(session_count * min_support)).select(
        _decode_page_indexes("pages", pages, "|").alias("page_set"),
        F.size("pages").alias("set_size"),
        "sessions",
        "buying_sessions",
        confidence.alias("confidence"),
        F.try_divide(confidence * session_count, F.lit(buying_session_count)).alias(
            "lift"
        ),
    )


def _build_baskets(
    views: DataFrame, purchases: DataFrame, page_count: int
) -> DataFrame:
    """Count sessions per distinct page set, storing the set in ``rest`` as the initial suffix.

    Each session's pages are aggregated into a bitset, whose size is independent of session length.
    """
    bitset_words = [
        F.expr(
            f"bit_or(if(page div {_WORD_BITS} = {word}, shiftleft(1L, page % {_WORD_BITS}), 0))"
        )
        for word in range(page_count // _WORD_BITS + 1)
    ]

    def is_viewed(page: Column) -> Column:
        return (
            F.getbit(F.col("words")[F.floor(page / _WORD_BITS)], page % _WORD_BITS) == 1
        )

    return (
        views.groupBy(*SESSION_KEY)
        .agg(F.array(bitset_words).alias("words"))
        .join(aggregate_purchases(purchases), list(SESSION_KEY), "left")
        .groupBy("words")
        .agg(
            F.count("*").alias("sessions"),
            F.count("purchases").alias("buying_sessions"),
        )
        .withColumn(
            "rest", F.filter(F.sequence(F.lit(0), F.lit(page_count)), is_viewed)
        )
        .drop("words")
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_sessions: int) -> DataFrame:
    """Extend itemsets one page at a time from each basket's ``rest``, pruning infrequent ones."""
    support_aggs = [F.sum(name).alias(name) for name in ("sessions", "buying_sessions")]
    prefixes = baskets.withColumn("pages", F.array().cast("array<int>"))
    itemsets_by_size = []
    while True:
        candidates = (
            prefixes.select("*", F.posexplode("rest"))
            .groupBy(
                F.array_append("pages", F.col("col")).alias("pages"),
                _slice_after("rest", F.col("pos") + 1).alias("rest"),
            )
            .agg(*support_aggs)
        )
        candidates = stage(candidates, "page_sets")
        frequent = (
            candidates.groupBy("pages")
            .agg(*support_aggs)
            .filter(F.col("sessions") >= min_sessions)
        )
        itemsets_by_size.append(frequent)
        if candidates.isEmpty():
            return union_all(itemsets_by_size)
        prefixes = candidates.join(frequent.select("pages"), "pages", "left_semi")


def mine_frequent_sequences(
    views: DataFrame, min_support: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Mine frequent subsequences of two or three pages, which need not be contiguous."""
    views, pages = _index_frequent_pages(views, min_support)
    sequences = _build_page_sequences(views).groupBy(F.col("pages").alias("rest"))
    prefixes = stage(sequences.agg(F.count("*").alias("sessions")), "page_orders")
    (session_count,) = prefixes.agg(or_zero(F.sum("sessions"))).first()
    for name in ("first", "second"):
        prefixes = prefixes.withColumn(
            name, F.explode(F.array_distinct("rest"))
        ).withColumn(
            "rest", _slice_after("rest", F.array_position("rest", F.col(name)))
        )
    third_pages = F.array_append(F.array_distinct("rest"), F.lit(None).cast("int"))
    path = F.array_compact(F.array("first", "second", "third"))
    return (
        prefixes.select(
            "first", "second", F.explode(third_pages).alias("third"), "sessions"
        )
        .groupBy("first", "second", "third")
        .agg(F.sum("sessions").alias("sessions"))
        .filter(F.col("sessions") >= ceil(session_count * min_support))
        .select(
            _decode_page_indexes(path, pages, ">").alias("path"),
            F.size(path).alias("path_length"),
            "sessions",
            (F.col("sessions") / session_count).alias("support"),
        )
    )


def _build_page_sequences(views: DataFrame) -> DataFrame:
    """Collect each session's ``pages`` in time order, condensing per day to bound array sizes."""
    # Pack the second of day into the high 32 bits and the page into the low 32 to sort views as longs.
    packed_view = F.shiftleft(F.pmod("epoch_s", F.lit(DAY)), 32) + F.col("page")
    pages = F.transform(
        F.sort_array(F.collect_list(packed_view)), lambda n: (n % 2**32).cast("int")
    )
    daily_sequences = views.groupBy(
        *SESSION_KEY, slot("epoch_s", DAY).alias("day")
    ).agg(pages.alias("pages"))
    return (
        daily_sequences.withColumn("pages", _condense_sequence(F.col("pages")))
        .groupBy(*SESSION_KEY)
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("day", "pages"))).pages
            ).alias("pages")
        )
        .withColumn("pages", _condense_sequence(F.col("pages")))
    )


def _condense_sequence(pages: Column) -> Column:
    """Shorten a page sequence while preserving its exact set of subsequences up to length three.

    Any subsequence (a, b, c) can be matched by the first a, the first b after it, and the last c.
    """
    distinct_pages = F.array_distinct(pages)
    first_positions = F.transform(
        distinct_pages, lambda page: F.array_position(pages, page)
    )
    second_positions = F.transform(
        first_positions,
        lambda first_pos: F.transform(
            distinct_pages,
            lambda page: first_pos
            + F.array_position(_slice_after(pages, first_pos), page),
        ),
    )
    last_positions = F.transform(
        distinct_pages,
        lambda page: F.size(pages) + 1 - F.array_position(F.reverse(pages), page),
    )
    positions = F.sort_array(
        F.array_distinct(
            F.concat(first_positions, F.flatten(second_positions), last_positions)
        )
    )
    condensed = F.transform(
        positions, lambda position: F.element_at(pages, position.cast("int"))
    )
    return F.when(F.size(pages) > _CONDENSE_THRESHOLD, condensed).otherwise(pages)
