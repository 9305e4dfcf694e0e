"""Data quality reports on the raw input and the effects of cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import DAY, HOUR, seconds_between, to_timestamp, utc_date
from shoptrail.functions.columns import none_null, or_zero, union_all
from shoptrail.functions.rules import (
    page_number,
    valid_page,
    is_valid_session_id,
    is_valid_user_id,
)
from shoptrail.operators.cleaning import (
    clean_for_keys,
    filter_valid_ids,
    deduplicate_events,
    upper_case_text_columns,
)
from shoptrail.operators.constraints import any_too_long, overlong_values, repeated_keys
from shoptrail.operators.copies import surplus_rows
from shoptrail.operators.joins import salted_join
from shoptrail.operators.quantiles import histogram, percentiles
from shoptrail.schemas import EVENT_KEY, SESSION_KEY, Feed
from shoptrail.sources.csv_files import is_blank, parse_epoch, split_fields
from shoptrail.sources.scratch import stage


def _first_violated_rule(feed: Feed) -> Column:
    """Return the first validation rule that an upper-cased row violates, or null."""
    return (
        F.when(~feed.accepts(feed.payload), "bad_payload")
        .when(~is_valid_user_id("user_id"), "bad_user")
        .when(~is_valid_session_id("session_id"), "bad_session")
    )


def rejected_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return every raw row that cleaning drops, upper-cased, with the first applicable ``reason``."""
    normalized = upper_case_text_columns(raw.select(*feed.columns), feed)
    complete_rows = normalized.filter(none_null(feed.columns))
    has_duplicates = F.col("copies") > 1
    is_invalid = F.col("reason").isNotNull()
    validated = deduplicate_events(complete_rows, feed).withColumn(
        "reason", _first_violated_rule(feed)
    )
    flagged = stage(validated.filter(has_duplicates | is_invalid), "suspects")
    duplicates = surplus_rows(complete_rows, flagged.filter(has_duplicates), EVENT_KEY)
    rejected = union_all(
        [
            normalized.filter(~none_null(feed.columns)).withColumn(
                "reason", F.lit("null_field")
            ),
            duplicates.withColumn("reason", F.lit("duplicate")),
            flagged.filter(is_invalid).drop("copies"),
        ]
    )
    return rejected.withColumnRenamed(feed.payload, "payload")


def cleaning_losses(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return a one-row reconciliation of raw rows, rows dropped by each rule and clean rows."""
    normalized = upper_case_text_columns(raw, feed).withColumn(
        "complete", none_null(feed.columns)
    )
    key_counts = normalized.groupBy(*EVENT_KEY, "complete").agg(
        F.min(feed.payload).alias(feed.payload), F.count("*").alias("copies")
    )
    is_complete = F.col("complete")
    copies = F.col("copies")
    violated_rule = _first_violated_rule(feed)
    return key_counts.agg(
        or_zero(F.sum(copies)).alias("raw_rows"),
        or_zero(F.sum(F.when(~is_complete, copies))).alias("null_field"),
        or_zero(F.sum(F.when(is_complete, copies - 1))).alias("duplicate"),
        *(
            F.count_if(is_complete & (violated_rule == name)).alias(name)
            for name in ("bad_payload", "bad_user", "bad_session")
        ),
        F.count_if(is_complete & violated_rule.isNull()).alias("clean_rows"),
    )


def key_conflicts(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return keys with conflicting payloads, flagging where an invalid one displaced a valid one."""
    return (
        upper_case_text_columns(raw.filter(none_null(feed.columns)), feed)
        .groupBy(*EVENT_KEY, feed.payload)
        .agg(F.count("*").alias("copies"))
        .groupBy(*EVENT_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("payloads"),
            F.min(feed.payload).alias("kept_payload"),
            F.bool_or(feed.accepts(feed.payload)).alias("any_valid"),
        )
        .filter(F.col("payloads") > 1)
        .select(
            *SESSION_KEY,
            "epoch_s",
            "row_count",
            "payloads",
            "kept_payload",
            (F.col("any_valid") & ~feed.accepts("kept_payload")).alias("valid_lost"),
        )
    )


def profile_page_values(raw_views: DataFrame) -> DataFrame:
    """Return each upper-cased page value with its row count, page number and validation result."""
    return (
        raw_views.filter(F.col("page").isNotNull())
        .groupBy(F.upper("page").alias("page"))
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {"page_number": page_number("page"), "accepted": valid_page("page")}
        )
    )


def count_csv_errors(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count blank lines and short, long or unusable records in each file.

    All lines are counted and the header's contribution is then subtracted, which needs a single
    aggregation and avoids sorting a file's lines.
    """
    fields = {
        name: F.nullif(F.get("fields", position), F.lit(""))
        for position, name in enumerate(feed.columns)
    }
    parsed = (
        lines.withColumn("fields", split_fields("line_text"))
        .withColumns(fields)
        .withColumn("filled_line_no", F.when(~is_blank("line_text"), F.col("line_no")))
        .withColumn("good_time", parse_epoch("epoch_s").isNotNull())
    )
    metric_conditions = {
        "records": F.lit(True),
        "short_records": F.size("fields") < len(feed.columns),
        "long_records": F.size("fields") > len(feed.columns),
        "bad_times": F.col("epoch_s").isNotNull() & ~F.col("good_time"),
        "complete_records": none_null(feed.text_columns) & F.col("good_time"),
    }
    is_non_blank = F.col("filled_line_no").isNotNull()

    def count_records(condition: Column) -> Column:
        header_count = F.min_by(condition.cast("long"), "filled_line_no")
        return F.count_if(is_non_blank & condition) - or_zero(header_count)

    return parsed.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(~is_non_blank).alias("blank_lines"),
        *(
            count_records(condition).alias(name)
            for name, condition in metric_conditions.items()
        ),
    )


def arrival_delays(arrivals: DataFrame) -> DataFrame:
    """Summarize arrival delays per feed and day from raw ``feed, epoch_s, received_s`` rows."""
    group_keys = ["feed", "received_date"]
    delays = arrivals.select(
        "feed",
        utc_date("received_s").alias("received_date"),
        seconds_between("epoch_s", "received_s").alias("delay"),
    )
    frequencies = histogram(delays, group_keys, "delay")
    delay = F.col("delay")
    delay_buckets = {
        "no_time": delay.isNull(),
        "ahead": delay < 0,
        "within_hour": delay.between(0, HOUR),
        "within_day": delay.between(HOUR + 1, DAY),
        "over_a_day": delay > DAY,
    }
    counts = frequencies.groupBy(*group_keys).agg(
        F.sum("frequency").alias("row_count"),
        *(
            or_zero(F.sum(F.when(condition, F.col("frequency")))).alias(name)
            for name, condition in delay_buckets.items()
        ),
    )
    delay_percentiles = percentiles(
        frequencies, group_keys, "delay", {"p95_delay_s": 95, "max_delay_s": 100}
    )
    return counts.join(delay_percentiles, group_keys, "left")


def overlong_clean_values(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return ``overlong_values`` for a feed's clean events, cleaning only keys with overlong text."""
    candidates = filter_valid_ids(raw, feed).filter(any_too_long(feed.text_columns))
    candidates = stage(candidates.select(*EVENT_KEY).distinct(), "suspects")
    return overlong_values(
        clean_for_keys(candidates, raw, feed, EVENT_KEY), feed.text_columns
    )


def multi_purchase_sessions(purchases: DataFrame) -> DataFrame:
    """Return sessions with multiple purchases; a join fans each view out to ``copies`` rows."""
    return repeated_keys(purchases, SESSION_KEY)


def duplicate_journey_keys(
    views: DataFrame, multi_purchase_keys: DataFrame
) -> DataFrame:
    """Return the ``user_total_journey`` keys duplicated by ``multi_purchase_sessions``.

    The keys are derived without building the table.
    """
    return salted_join(views.drop("page"), multi_purchase_keys, SESSION_KEY).select(
        *SESSION_KEY, to_timestamp("epoch_s").alias("browse_timestamp"), "copies"
    )
