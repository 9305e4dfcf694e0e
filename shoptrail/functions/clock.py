"""Time arithmetic on epoch seconds.

Jobs compute on whole seconds and convert to timestamps and dates only for output, so no result
depends on the session time zone. A faulty clock may send any 64-bit value. Keys, ordering and
durations use the raw value; a result is clamped only when it would overflow its data type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MIN_LONG, _MAX_LONG = -(2**63), 2**63 - 1
# The largest epoch second that fits in a timestamp (a 64-bit count of microseconds).
_MAX_EPOCH_S = _MAX_LONG // 1_000_000
# 1970-01-01 was a Thursday, three days after a Monday.
_EPOCH_WEEKDAY = 3


def fits_timestamp(epoch_s: ColumnOrName) -> Column:
    return as_column(epoch_s).between(-_MAX_EPOCH_S, _MAX_EPOCH_S)


def _clamp_to_timestamp_range(epoch_s: ColumnOrName) -> Column:
    clamped = F.greatest(F.least(epoch_s, F.lit(_MAX_EPOCH_S)), F.lit(-_MAX_EPOCH_S))
    return F.when(as_column(epoch_s).isNotNull(), clamped)


def to_timestamp(epoch_s: ColumnOrName) -> Column:
    """Convert to a timestamp for output, clamped to about 292,000 years either side of 1970."""
    return F.timestamp_seconds(_clamp_to_timestamp_range(epoch_s))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start``, clamped to the 64-bit range on overflow."""
    start, end = as_column(start), as_column(end)
    overflow_bound = F.when(end > start, _MAX_LONG).when(end < start, _MIN_LONG)
    return F.coalesce(F.try_subtract(end, start), overflow_bound)


def add_seconds(epoch_s: ColumnOrName, seconds: int) -> Column:
    """Add seconds to a non-null epoch time, clamping to the 64-bit range on overflow."""
    overflow_bound = _MAX_LONG if seconds > 0 else _MIN_LONG
    return F.coalesce(F.try_add(epoch_s, F.lit(seconds)), F.lit(overflow_bound))


def _integer_divide(value: ColumnOrName, divisor: int) -> Column:
    """Divide and truncate toward zero. Unlike ``/``, this stays exact beyond 2^53."""
    return F.call_function("div", value, F.lit(divisor))


def slot(seconds: ColumnOrName, width: int) -> Column:
    """Return the index of the ``width``-second bucket containing a time; negative before 1970."""
    return _integer_divide(seconds, width) - (as_column(seconds) % width < 0).cast(
        "long"
    )


def slot_start(slot_index: ColumnOrName, width: int) -> Column:
    """Return the first epoch second of a time bucket. The index must not be null."""
    return F.coalesce(F.try_multiply(slot_index, F.lit(width)), F.lit(_MIN_LONG))


def slots_of_next_day(epoch_s: ColumnOrName, width: int) -> Column:
    """Return an array of the bucket indexes covering the 86,399 seconds after ``epoch_s``."""
    return F.sequence(
        slot(add_seconds(epoch_s, 1), width), slot(add_seconds(epoch_s, DAY - 1), width)
    )


def day_number(epoch_s: ColumnOrName) -> Column:
    """Return the UTC date of ``to_timestamp(epoch_s)`` as days since the epoch."""
    return F.floor(_clamp_to_timestamp_range(epoch_s) / DAY).cast("int")


def period_start(epoch_s: ColumnOrName, days: int) -> Column:
    """Return the first epoch day of the enclosing ``days``-day period; weeks start on Monday."""
    epoch_day = day_number(epoch_s)
    return epoch_day - F.pmod(epoch_day + _EPOCH_WEEKDAY, F.lit(days))


def utc_date(time: ColumnOrName) -> Column:
    """Convert a timestamp or epoch seconds to a UTC date."""
    return F.date_from_unix_date(day_number(as_column(time).cast("long")))


def minutes(seconds: ColumnOrName) -> Column:
    """Convert a duration to minutes, rounded to two decimal places."""
    return F.round(as_column(seconds) / MINUTE, 2)


def whole_minutes(seconds: ColumnOrName) -> Column:
    """Convert a duration to whole minutes, truncating toward zero."""
    return _integer_divide(seconds, MINUTE)


def minute_field(seconds: ColumnOrName) -> Column:
    """Return the minutes component of a duration as HH:MM:SS, e.g. 2 for 3725 seconds."""
    return (whole_minutes(seconds) % 60).cast("int")
