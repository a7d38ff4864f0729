"""UTC date and time arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
# The Unix epoch fell on a Thursday.
FIRST_MONDAY_OFFSET = 4 * DAY
GRAINS = {"hour": (HOUR, 0), "day": (DAY, 0), "week": (WEEK, FIRST_MONDAY_OFFSET)}


def floor_time(ts: Column | str, seconds: int, origin: int = 0) -> Column:
    """Round ``ts`` down to the start of its ``seconds``-long interval, aligned to ``origin``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(
        micros
        - F.pmod(micros - origin * MICROS_PER_SECOND, seconds * MICROS_PER_SECOND)
    )


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``ts``."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def batch_end(ts: Column | str, seconds: int) -> Column:
    """Return the end of the batch interval ``[start, end)`` that contains ``ts``."""
    return add_seconds(floor_time(ts, seconds), seconds)


def hour_start(ts: Column | str) -> Column:
    """Truncate ``ts`` to the UTC hour."""
    return floor_time(ts, HOUR)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of ``ts``."""
    return F.date_from_unix_date(
        (F.unix_seconds(floor_time(ts, DAY)) / DAY).cast("int")
    )


def calendar_periods(ts: Column | str) -> Column:
    """Return the UTC hour, day and week of ``ts`` as an array of ``(grain, period_start)``."""
    return F.array(
        *(
            F.struct(
                F.lit(grain).alias("grain"),
                floor_time(ts, *interval).alias("period_start"),
            )
            for grain, interval in GRAINS.items()
        )
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def batch_time_label(ts: Column | str) -> Column:
    """Format ``ts`` as UTC ``HH:mm:ss``. Labels wrap at midnight, so never sort by them."""
    day_seconds = F.pmod(F.unix_seconds(ts), DAY)
    parts = (
        F.floor(day_seconds / HOUR),
        F.floor(day_seconds % HOUR / MINUTE),
        day_seconds % MINUTE,
    )
    return F.when(day_seconds.isNotNull(), F.format_string("%02d:%02d:%02d", *parts))
