"""Forecast hourly views per page for the next week."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import HOUR, slot, to_timestamp
from shoptrail.functions.columns import or_zero
from shoptrail.functions.rules import PAGE_NUMBERS, page_number
from shoptrail.sources.scratch import stage

_HOURS_PER_WEEK = 7 * 24
_FORECAST_KEYS = ["page_number", "hour"]
# Grid search candidates: (weight of the smoothed forecast, whether to predict the median count).
_BLEND_CANDIDATES = [
    (step / 10, as_median) for step in range(11) for as_median in (False, True)
]


def hourly_forecast(
    views: DataFrame, start: datetime, history_weeks: int = 4, backtest_weeks: int = 2
) -> DataFrame:
    """Return actual ``views`` and a ``forecast`` per page and hour for the week from ``start``.

    Blends a seasonal mean (the same hour in previous weeks), which is noisy for low-traffic pages,
    with a smoothed forecast that allocates the mean's total by page, weekday and hour-of-day share.
    The chosen blend minimizes absolute error over the ``backtest_weeks`` before ``start``.
    """
    start_s = int(start.timestamp())
    lookback_weeks = history_weeks + backtest_weeks
    counts = stage(_weekly_counts(views, start_s, lookback_weeks), "hourly_views")

    def build_forecasts(week: int) -> Column:
        """Return both forecasts and the actual. Windows are bounded to 10 pages by 168 hours."""
        mean = (
            sum(F.col("views")[week - offset - 1] for offset in range(history_weeks))
            / history_weeks
        )
        smoothed = total = counts.agg(F.sum(mean)).scalar()
        for factor in (F.col("page_number"), slot("hour", 24), F.col("hour") % 24):
            smoothed *= or_zero(
                F.try_divide(F.sum(mean).over(Window.partitionBy(factor)), total)
            )
        actual = F.col("views")[week]
        return F.struct(
            mean.alias("mean"), smoothed.alias("smooth"), actual.alias("true")
        )

    def blend_forecasts(week: Column, weight: float, as_median: bool) -> Column:
        """Return the blend or its Poisson median (~ mean + 1/3), which minimizes absolute error."""
        expected = (1 - weight) * week["mean"] + weight * week["smooth"]
        return F.floor(expected + 1 / 3).cast("double") if as_median else expected

    forecasts = counts.select(
        *_FORECAST_KEYS,
        F.array(*map(build_forecasts, range(history_weeks, lookback_weeks + 1)))
    )
    forecasts = stage(forecasts.toDF(*_FORECAST_KEYS, "weeks"), "forecasts")
    *backtests, target_week = (
        F.col("weeks")[index] for index in range(backtest_weeks + 1)
    )
    abs_errors = (
        sum(F.abs(blend_forecasts(week, *params) - week["true"]) for week in backtests)
        for params in _BLEND_CANDIDATES
    )
    total_errors = forecasts.agg(*map(F.sum, abs_errors)).first()
    return forecasts.select(
        "page_number",
        to_timestamp(start_s + F.col("hour") * HOUR).alias("hour_start"),
        target_week["true"].alias("views"),
        blend_forecasts(
            target_week, *min(zip(total_errors, _BLEND_CANDIDATES))[1]
        ).alias("forecast"),
    )


def _weekly_counts(views: DataFrame, start_s: int, lookback_weeks: int) -> DataFrame:
    """Count ``views`` per page number and hour of week, for each week through the forecast week."""
    first_s, end_s = (
        start_s + week_offset * _HOURS_PER_WEEK * HOUR
        for week_offset in (-lookback_weeks, 1)
    )
    hour_index = slot(F.col("epoch_s") - first_s, HOUR)
    observed = views.filter(F.col("epoch_s").between(first_s, end_s - 1)).select(
        page_number("page"),
        hour_index % _HOURS_PER_WEEK,
        slot(hour_index, _HOURS_PER_WEEK),
    )
    page_hour_grid = views.sparkSession.range(_HOURS_PER_WEEK, numPartitions=1).select(
        F.explode(F.lit(list(PAGE_NUMBERS))), "id", F.lit(None)
    )
    counts = F.array(
        *(F.count_if(F.col("week") == week) for week in range(lookback_weeks + 1))
    )
    return (
        observed.union(page_hour_grid)
        .toDF(*_FORECAST_KEYS, "week")
        .groupBy(*_FORECAST_KEYS)
        .agg(counts.alias("views"))
    )
