"""Transformations from the raw event log to the silver and cleaned datasets.

*Silver* events feed the business metrics: they have a user and a valid timestamp, and duplicates are kept.
*Cleaned* events feed the exploratory analysis: they have a session, missing labels are filled in,
and duplicates are removed.
"""

import math
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions import times
from shopmetrics.functions.events import UNKNOWN, id_to_string, main_category
from shopmetrics.functions.fields import parse_decimal, parse_integer
from shopmetrics.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    repartition_by_size,
)
from shopmetrics.schemas import EVENT_COLUMNS, ID_COLUMNS, LABEL_COLUMNS

_FINGERPRINT_COLUMNS = ["fingerprint_0", "fingerprint_1"]
_PARTITION_KEY_COLUMN = "_group"


def drop_missing_keys(
    events: DataFrame, keys: Sequence[str] = ("event_time", "user_id")
) -> DataFrame:
    """Drop rows with a null in any of ``keys``. Unlike ``dropna`` this is pushed down to the scan."""
    for key in keys:
        events = events.filter(F.col(key).isNotNull())
    return events


def drop_missing_session(events: DataFrame) -> DataFrame:
    """Drop rows without a session token."""
    return drop_missing_keys(events, ["user_session"])


def fill_unknown(
    events: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Replace missing labels with ``unknown``."""
    return events.fillna(UNKNOWN, subset=list(columns))


def exclude_unknown(events: DataFrame, column: str) -> DataFrame:
    """Drop rows whose label is ``unknown``, whether it was filled in or present in the source."""
    return events.filter(F.col(column) != UNKNOWN)


def with_parsed_numbers(raw: DataFrame, allow_infinite: bool = False) -> DataFrame:
    """Parse the numeric event columns from strings. A malformed field becomes null without affecting the others.

    A price of exactly ``NaN`` is kept; infinite prices are kept only with ``allow_infinite``.
    """
    parsed_ids = {name: parse_integer(F.col(name)) for name in ID_COLUMNS}
    price = F.when(F.col("price") == "NaN", math.nan).otherwise(
        parse_decimal(F.col("price"), allow_infinite)
    )
    return raw.withColumns({**parsed_ids, "price": price})


def with_parsed_time(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``event_time`` as a timestamp; a malformed value becomes null, or raises if ``strict``."""
    return raw.withColumn(
        "event_time", times.parse_event_time(F.col("event_time"), strict)
    )


def build_silver_events(raw: DataFrame) -> DataFrame:
    """Keep events with a user and a valid timestamp, parse the timestamp and add ``event_date``.

    Validating before converting checks each timestamp once: a filter on the parsed column would be pushed
    below the projection and parse it twice.
    """
    raw_time = F.col("event_time")
    valid_events = drop_missing_keys(raw).filter(times.is_valid_time(raw_time))
    return valid_events.withColumns(
        {
            "event_time": times.parse_validated_timestamp(raw_time),
            "event_date": times.parse_date_prefix(raw_time),
        }
    )


def build_silver_events_for_dates(raw: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Apply :func:`build_silver_events` to the given dates only.

    Valid timestamps sort lexicographically, so each run of consecutive dates becomes a range predicate on the raw
    column. That lets the scan skip files and row groups; a filter on the parsed date could not be pushed down.
    """
    raw_time, range_filters = F.col("event_time"), []
    for _, consecutive_dates in groupby(
        enumerate(sorted(set(dates))), lambda entry: entry[1].toordinal() - entry[0]
    ):
        days = [day for _, day in consecutive_dates]
        range_filters.append(
            (raw_time >= f"{days[0]} 00") & (raw_time < f"{days[-1]} 24")
        )
    return build_silver_events(raw.filter(reduce(or_, range_filters, F.lit(False))))


def filter_day(silver: DataFrame, day: date) -> DataFrame:
    """Filter events to one UTC date. On the stored silver table this reads a single partition."""
    return silver.filter(F.col("event_date") == times.date_literal(day))


def standardise_events(raw: DataFrame) -> DataFrame:
    """Apply the cleaning steps that precede deduplication; filling in labels can create duplicates."""
    filled = fill_unknown(drop_missing_session(raw.select(*EVENT_COLUMNS)))
    return with_parsed_time(filled)


def drop_duplicates(events: DataFrame, together: Column | None = None) -> DataFrame:
    """Remove exact duplicate rows.

    Rows are repartitioned first, so a task holds the distinct rows of one shuffle partition.
    On its own, ``distinct`` would first hold each input split in memory, at many times its on-disk size.
    ``together`` is an optional partition key, which must have the same value for duplicate rows.
    """
    if together is not None:
        return (
            _repartition_by_key(events, together).distinct().drop(_PARTITION_KEY_COLUMN)
        )
    return repartition_by_size(
        events, *[events[index] for index in range(len(events.columns))]
    ).distinct()


def with_string_category_id(events: DataFrame) -> DataFrame:
    """Convert ``category_id`` to a string: it is an identifier, and would lose precision as a double."""
    return events.withColumn("category_id", id_to_string(F.col("category_id")))


def with_analysis_columns(events: DataFrame) -> DataFrame:
    """Convert ``category_id`` to a string, and add ``main_category`` and the calendar columns."""
    event_time = F.col("event_time")
    return with_string_category_id(events).withColumns(
        {
            "main_category": main_category(),
            "day_of_week": times.day_of_week(event_time),
            "hour_of_day": times.hour_of_day(event_time),
            "date": times.event_date(event_time),
        }
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """Return deduplicated events with a session. Derived columns are added after the only shuffle to keep it small."""
    return with_analysis_columns(
        drop_duplicates(standardise_events(raw), together=_session_hour_key())
    )


def clean_and_select_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return only the given columns of :func:`clean_events`.

    Duplicates are identified by their :func:`fingerprint`, so unused columns stay out of the shuffle.
    """
    events = with_analysis_columns(
        standardise_events(raw).select("*", *fingerprint(EVENT_COLUMNS))
    )
    return drop_duplicates(events.select(*_FINGERPRINT_COLUMNS, *columns)).select(
        *columns
    )


def find_new_events(
    events: DataFrame, existing: DataFrame, candidate_filter: Column | None = None
) -> DataFrame:
    """Return deduplicated events not in ``existing``. ``events`` is read several times, so it should be persisted.

    A semi join on a hash finds the few existing events that may match, which are then compared on all nine columns.
    Unless the batch is very large, its hashes are broadcast and the other existing events are never shuffled.
    A single shuffle co-locates each event with its duplicates and its existing match. Any additional column
    takes its minimum value across the duplicates.

    If ``candidate_filter`` is given, only events that satisfy it are looked up in ``existing``.
    """
    row_hash = fingerprint(EVENT_COLUMNS)[0]
    candidates = events if candidate_filter is None else events.filter(candidate_filter)
    candidate_hashes = broadcast_if_small(candidates.select(row_hash))
    hash_matches = null_safe_join(
        existing.select(*EVENT_COLUMNS, row_hash),
        candidate_hashes,
        _FINGERPRINT_COLUMNS[:1],
        "semi",
    ).select(*EVENT_COLUMNS)
    combined = events.unionByName(
        hash_matches.withColumn("_stored", F.lit(True)), allowMissingColumns=True
    )
    min_aggregates = [
        F.min(name).alias(name) for name in combined.drop(*EVENT_COLUMNS).columns
    ]
    deduplicated = (
        _repartition_by_key(combined, _session_hour_key())
        .groupBy(_PARTITION_KEY_COLUMN, *EVENT_COLUMNS)
        .agg(*min_aggregates)
    )
    return deduplicated.filter(F.col("_stored").isNull()).select(*events.columns)


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of ``columns`` as two 64-bit columns. Rows that ``distinct`` treats as equal share a hash.

    The probability of any collision among a trillion distinct rows is about 1 in 10**15.
    """
    # Spark's hashes skip nulls, so without the null flags (null, 7) would collide with (7, null).
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    return [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(name)
        for seed, name in enumerate(_FINGERPRINT_COLUMNS)
    ]


def _session_hour_key() -> Column:
    """Build a partition key by hashing session and hour, or all event columns if either is null.

    Events in a session-hour share most string values, so co-locating them greatly improves shuffle and file
    compression. Including the hour keeps a very long session from skewing one task.
    """
    session = F.col("user_session")
    hour = times.time_bucket(F.col("event_time"), times.SECONDS_PER_HOUR)
    return F.when(
        session.isNotNull() & hour.isNotNull(), F.hash(session, hour)
    ).otherwise(F.hash(*EVENT_COLUMNS))


def _repartition_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Add ``key`` as a column and repartition by it. A grouping that includes that column needs no further shuffle."""
    return repartition_by_size(
        df.withColumn(_PARTITION_KEY_COLUMN, key), _PARTITION_KEY_COLUMN
    )
