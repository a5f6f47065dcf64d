"""UTC calendar arithmetic on epoch values.

An ``hour`` or ``day`` is the number of whole hours or days since 1970-01-01 00:00 UTC.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertide.functions.numbers import floor_div

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Quotes fetched at or after this minute of the hour are bucketed by fetch time instead of update time.
LATE_FETCH_MINUTE = 44

# An ISO-8601 date and time with optional seconds and fraction, then Z or an offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)

# 1970-01-01 was a Thursday, three days after a Monday.
_DAYS_SINCE_MONDAY = 3


def epoch_hour(seconds: Column) -> Column:
    """Convert epoch seconds to an epoch hour."""
    return floor_div(seconds, HOUR)


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to an epoch day."""
    return floor_div(seconds, DAY)


def day_of_hour(hour: Column) -> Column:
    """Convert an epoch hour to an epoch day."""
    return floor_div(hour, DAY // HOUR)


def hour_of_day(hour: Column) -> Column:
    """Return the hour of day (0-23) for an epoch hour."""
    return F.pmod(hour, F.lit(DAY // HOUR)).cast("int")


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.timestamp_seconds(hour * HOUR)


def truncate_to_day(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC day."""
    return F.timestamp_seconds(epoch_day(F.unix_seconds(timestamp)) * DAY)


def epoch_day_to_date(day: Column) -> Column:
    """Convert an epoch day to a calendar date."""
    return F.date_from_unix_date(day.cast("int"))


def weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return (F.pmod(day + _DAYS_SINCE_MONDAY, F.lit(7)) + 1).cast("int")


def monday(day: Column) -> Column:
    """Truncate an epoch day to the Monday of its week."""
    return day - weekday(day) + 1


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp. Return null if it is malformed or has no time zone."""
    with_seconds = F.when(F.substring(text, 17, 1) == ":", text).otherwise(
        F.overlay(text, F.lit(":00"), 17, 0)
    )
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )


def minute_epoch(timestamp: Column) -> Column:
    """Floor a timestamp to the minute and return it in epoch seconds."""
    return floor_div(F.unix_seconds(timestamp), MINUTE) * MINUTE


def quote_hour(updated_at: Column, fetched_at: Column) -> Column:
    """Return the start of a quote's hourly bucket in epoch seconds."""
    fetched_seconds = F.unix_seconds(fetched_at)
    is_late_fetch = F.pmod(fetched_seconds, F.lit(HOUR)) >= LATE_FETCH_MINUTE * MINUTE
    return (
        epoch_hour(F.when(is_late_fetch, fetched_seconds).otherwise(updated_at)) * HOUR
    )
