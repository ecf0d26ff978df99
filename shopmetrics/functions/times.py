"""Event timestamp parsing and date part extraction.

Dates, hours and weeks are UTC. They are derived from epoch seconds, because ``to_date`` and
``hour`` depend on the session time zone.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Formats for dates (2020-04-01) and event timestamps (2020-04-01 13:05:09 UTC).
_DATE_PATTERN = r"\d\d\d\d-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d UTC"


def _matches_format(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?!0000){pattern}\z")


def parse_date_prefix(text: Column) -> Column:
    """Parse the date prefix of a timestamp string, which is far cheaper than parsing the full timestamp."""
    return text.try_cast("date")


def is_valid_time(text: Column) -> Column:
    """Check whether a string is a valid timestamp formatted exactly as ``YYYY-MM-DD HH:MM:SS UTC``. Never null."""
    return (
        _matches_format(text, _TIMESTAMP_PATTERN) & parse_date_prefix(text).isNotNull()
    )


def parse_validated_timestamp(text: Column) -> Column:
    """Parse a timestamp string whose format has already been validated.

    Avoids a timestamp cast, whose per-row time zone lookup costs more than the rest of the parsing.
    """
    hours, minutes, seconds = (
        F.substring(text.cast("binary"), position, 2).cast("string").try_cast("int")
        for position in (12, 15, 18)
    )
    midnight_seconds = (
        F.unix_date(parse_date_prefix(text)).cast("bigint") * SECONDS_PER_DAY
    )
    return F.timestamp_seconds(
        midnight_seconds + hours * SECONDS_PER_HOUR + minutes * 60 + seconds
    )


def parse_event_time(text: Column, strict: bool = False) -> Column:
    """Parse an event timestamp. Malformed input returns null, or fails the query if ``strict``."""
    timestamp = F.when(
        _matches_format(text, _TIMESTAMP_PATTERN), parse_validated_timestamp(text)
    )
    if not strict:
        return timestamp
    parse_error = F.raise_error(F.concat(F.lit("Malformed event_time: "), text))
    return F.when(text.isNotNull(), F.coalesce(timestamp, parse_error))


def parse_date(text: Column) -> Column:
    """Parse a date formatted exactly as ``YYYY-MM-DD``, or return null if invalid."""
    return F.when(_matches_format(text, _DATE_PATTERN), text.try_cast("date"))


def date_literal(day: date) -> Column:
    """Build a date literal. ``lit(day)`` uses Java's legacy calendar, which shifts or rejects some early dates."""
    return F.lit(day.isoformat()).cast("date")


def midnight(day: date, offset_days: int = 0) -> Column:
    """Return the timestamp of midnight UTC on ``day`` plus ``offset_days``."""
    return F.timestamp_seconds(
        F.lit(((day - date(1970, 1, 1)).days + offset_days) * SECONDS_PER_DAY)
    )


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether a column's value is one of the given dates."""
    return F.col(column).isin([date_literal(day) for day in dates])


def time_bucket(instant: Column, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket that contains the timestamp."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the difference in epoch seconds from ``start`` to ``end``."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def event_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def hour_of_day(instant: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(time_bucket(instant, SECONDS_PER_HOUR), F.lit(24)).cast("int")


def weekday_name(weekday: Column) -> Column:
    """Return the English name for a weekday number, where 0 is Monday."""
    return F.get(F.lit(list(WEEKDAYS)), weekday)


def day_of_week(instant: Column) -> Column:
    """Return the English name of a timestamp's UTC weekday."""
    return weekday_name(F.weekday(event_date(instant)))


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.date_sub(day, F.weekday(day))


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def weeks_between(start_monday: Column, end_monday: Column) -> Column:
    """Return the number of calendar weeks between two Mondays."""
    return (F.datediff(end_monday, start_monday) / 7).cast("int")
