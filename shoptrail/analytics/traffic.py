"""Traffic over time: session concurrency and anomaly detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import (
    DAY,
    HOUR,
    day_number,
    seconds_between,
    add_seconds,
    slot,
    slot_start,
    to_timestamp,
)
from shoptrail.functions.columns import stable_max_by, or_zero
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources.scratch import stage

# Days are split into this many buckets to build the page-by-day grid.
_CALENDAR_BUCKETS = 64


def concurrent_sessions(views: DataFrame) -> DataFrame:
    """Return, per hour, the number of sessions started and the peak concurrency at a session start.

    Sessions of a day or longer are excluded. The rest add +1 to a running sum at their start and -1
    at their end, plus another +1 at midnight if they cross it, so each day is summed independently.
    """
    spans = (
        views.groupBy(*SESSION_KEY)
        .agg(
            F.min("epoch_s").alias("opens_s"),
            add_seconds(F.max("epoch_s"), 1).alias("closed_s"),
        )
        .filter(seconds_between("opens_s", "closed_s") <= DAY)
    )

    def make_delta(epoch_s: Column, open_delta: int, started_count: int) -> Column:
        return F.struct(
            epoch_s.alias("second"),
            F.lit(open_delta).alias("opened"),
            F.lit(started_count).alias("started"),
        )

    opens_s = F.col("opens_s")
    closed_s = F.col("closed_s")
    midnight = slot_start(slot(closed_s, DAY), DAY)
    deltas = F.array(
        make_delta(opens_s, 1, 1),
        make_delta(F.when(midnight > opens_s, midnight), 1, 0),
        make_delta(closed_s, -1, 0),
    )
    day_window = Window.partitionBy(slot("second", DAY)).orderBy("second")
    concurrency = (
        spans.select(F.inline(deltas))
        .filter(F.col("second").isNotNull())
        .groupBy("second")
        .agg(F.sum("opened").alias("opened"), F.sum("started").alias("started"))
        .withColumn("open", F.sum("opened").over(day_window))
    )
    return (
        concurrency.filter(F.col("started") > 0)
        .groupBy(
            to_timestamp(slot_start(slot("second", HOUR), HOUR)).alias("hour_start")
        )
        .agg(
            F.sum("started").alias("started"),
            F.max("open").alias("peak_open"),
            to_timestamp(stable_max_by("second", "open")).alias("peak_time"),
        )
    )


def traffic_anomalies(
    views: DataFrame, lookback_days: int = 14, z_threshold: int = 3
) -> DataFrame:
    """Compare each page's views on each day with any traffic to the previous ``lookback_days`` days.

    The check uses integer arithmetic, so a z-score of exactly ``z_threshold`` is never an anomaly.
    The calendar and the windows scale with the number of days, not the number of views.
    """
    counts = stage(
        views.groupBy("page", day_number("epoch_s").alias("day")).agg(
            F.count("*").alias("views")
        ),
        "daily_views",
    )
    calendar = counts.select(
        "day", F.pmod("day", F.lit(_CALENDAR_BUCKETS)).alias("strip")
    )
    series = (
        counts.select("page")
        .distinct()
        .withColumn(
            "strip", F.explode(F.sequence(F.lit(0), F.lit(_CALENDAR_BUCKETS - 1)))
        )
        .join(calendar.distinct(), "strip")
        .join(counts, ["page", "day"], "left")
        .fillna(0)
    )
    lookback_window = (
        Window.partitionBy("page").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    daily_views = F.col("views").cast("decimal(15, 0)")
    total = or_zero(F.sum(daily_views).over(lookback_window))
    # The deviation from the mean is scaled by ``lookback_days``, and the variance by its square.
    deviation = daily_views * lookback_days - total
    variance = (
        or_zero(F.sum(daily_views * daily_views).over(lookback_window)) * lookback_days
        - total * total
    )
    return series.select(
        "page",
        F.date_from_unix_date("day").alias("view_date"),
        "views",
        (total.cast("double") / lookback_days).alias("baseline"),
        F.try_divide(deviation.cast("double"), F.sqrt(variance)).alias("z_score"),
        ((variance > 0) & (deviation * deviation > variance * z_threshold**2)).alias(
            "anomaly"
        ),
    )
