"""UTC date and time helpers, independent of the session time zone and daylight saving time."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.arrays import let

EPOCH = datetime.fromtimestamp(0, UTC)
DAY, HOUR = timedelta(days=1), timedelta(hours=1)
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# The feed's two date formats, without the leading weekday.
_FEED_DATE = "MMM d HH:mm:ss Z yyyy"
_MAIL_DATE = "d MMM yyyy HH:mm:ss Z"


def micros(span: timedelta) -> int:
    """Convert a duration to microseconds."""
    return span // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer floor division."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def time_slot(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index, counted from the epoch, of the time bucket containing the timestamp."""
    return floor_div(F.unix_micros(timestamp), micros(bucket_size))


def hour_start(epoch_hour: int) -> datetime:
    """Return the start time of an hour counted from the epoch."""
    return EPOCH + epoch_hour * HOUR


def hours_of(days: Iterable[date]) -> set[int]:
    """Return all epoch hours in the given UTC days."""
    return {24 * (day - EPOCH.date()).days + hour for day in days for hour in range(24)}


def hours_around(
    hours: Iterable[int],
    before: timedelta = timedelta(),
    after: timedelta = timedelta(),
) -> set[int]:
    """Expand the epoch hours to include those within the given durations ``before`` and ``after`` each one."""
    return {
        hour + offset
        for hour in hours
        for offset in range(-before // HOUR, 1 - (-after // HOUR))
    }


def within_hours(time_col: str, hours: set[int | None]) -> Column:
    """Build a range predicate from the first through the last of ``hours`` that allows Parquet row group skipping.

    ``None`` in ``hours`` matches null timestamps.
    """
    null_filter = F.col(time_col).isNull() if None in hours else F.lit(False)
    if not (non_null := hours - {None}):
        return null_filter
    return null_filter | (F.col(time_col) >= F.lit(hour_start(min(non_null)))) & (
        F.col(time_col) < F.lit(hour_start(max(non_null) + 1))
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(time_slot(timestamp, HOUR) * micros(HOUR))


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(floor_div(seconds, 86_400).try_cast("int"))


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to fractional epoch seconds."""
    return F.unix_micros(timestamp) / 1e6


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def parse_feed_date(text: Column) -> Column:
    """Parse ``Tue Mar 03 09:15:00 +0200 2026`` or ``Tue, 03 Mar 2026 09:15:00 +0200`` to epoch seconds; 0 on failure.

    The weekday is dropped without validation: it is redundant, and Spark's datetime patterns cannot parse it.
    """

    def parse(date_str: Column) -> Column:
        starts_with_day = F.ascii(date_str) <= ord("9")
        return F.when(
            starts_with_day, F.try_to_timestamp(date_str, F.lit(_MAIL_DATE))
        ).otherwise(F.try_to_timestamp(date_str, F.lit(_FEED_DATE)))

    without_weekday = F.substr(text, F.instr(text, " ") + 1)
    return F.coalesce(F.unix_seconds(let(without_weekday, parse)), F.lit(0))


def format_utc(seconds: Column) -> Column:
    """Epoch seconds as ``2026-03-02 09:05:00``."""
    day_secs = F.pmod(seconds, F.lit(86_400))
    day = epoch_day(seconds).cast("string")
    return F.format_string(
        "%s %02d:%02d:%02d",
        day,
        floor_div(day_secs, 3600),
        floor_div(day_secs, 60) % 60,
        day_secs % 60,
    )
