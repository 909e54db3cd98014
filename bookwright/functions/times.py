"""Timestamp parsing, formatting and windowing.

Keys, ordering and validity intervals always use UTC timestamps. Local time strings are for display, because they are
ambiguous for an hour when daylight saving time ends. These expressions require the session time zone to be UTC.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000

# Time zones, timestamp format and open-ended validity sentinel used in the stored tables.
EASTERN = "America/New_York"
BERLIN = "Europe/Berlin"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
OPEN_END = "9999-12-31 23:59:59.999999"

# Epoch values at or above this limit are assumed to use a unit other than milliseconds.
EPOCH_LIMIT = 4_000_000_000_000

_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{6}"
_ZONE_PATTERN = r"\|[A-Z]{3}[+-](?:[01]\d|2[0-3])[0-5]\d"


def open_end() -> Column:
    """Return the sentinel end timestamp for current versions. It is out of range for pandas, so pass it as a string."""
    return F.lit(OPEN_END).cast("timestamp")


def is_epoch(millis: Column) -> Column:
    """Check that an integer is within the accepted range of epoch milliseconds."""
    return millis.between(1, EPOCH_LIMIT - 1)


def from_epoch(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null if out of range."""
    return F.timestamp_millis(F.when(is_epoch(millis), millis))


def plus_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def window_start(timestamp: Column | str, window_seconds: Column | int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains a timestamp."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros
        - F.pmod(micros, F.lit(window_seconds).cast("bigint") * MICROS_PER_SECOND)
    )


def format_timestamp(
    timestamp: Column | str,
    time_zone: str | None = None,
    time_format: str = TIME_FORMAT,
) -> Column:
    """Format a timestamp as local time in the given time zone, UTC by default."""
    return F.date_format(
        F.from_utc_timestamp(timestamp, time_zone) if time_zone else timestamp,
        time_format,
    )


def format_eastern_with_zone(timestamp: Column | str) -> Column:
    """Format a timestamp as an Eastern receipt time, e.g. ``2024-11-03 01:02:03.250000|EST-0500``."""
    is_dst = (
        micros_between(timestamp, F.from_utc_timestamp(timestamp, EASTERN))
        == -4 * HOUR * MICROS_PER_SECOND
    )
    return F.concat(
        format_timestamp(timestamp, EASTERN),
        F.when(is_dst, "|EDT-0400").otherwise("|EST-0500"),
    )


def is_timestamp_string(text: Column, with_zone: bool = False) -> Column:
    """Check that a string is a valid ``TIME_FORMAT`` timestamp, with a receipt time's zone suffix if ``with_zone``."""
    matches_format = text.rlike(
        rf"\A{_TIME_PATTERN}{_ZONE_PATTERN if with_zone else ''}\z"
    )
    return matches_format & _byte_substring(text, 1, 10).try_cast("date").isNotNull()


def parse_receipt_timestamp(text: Column) -> Column:
    """Parse a valid receipt time string using its UTC offset. The time zone abbreviation is ignored."""
    offset_hhmm = _byte_substring(text, 31, 5).try_cast("int")
    offset_seconds = (offset_hhmm / 100).cast("int") * HOUR + offset_hhmm % 100 * MINUTE
    return plus_seconds(
        _byte_substring(text, 1, 26).try_cast("timestamp"), -offset_seconds
    )


def parse_eastern_timestamp(text: Column) -> Column:
    """Parse a valid Eastern time string. Ambiguous or nonexistent times use the offset before the DST transition."""
    return F.to_utc_timestamp(text.try_cast("timestamp"), EASTERN)


def is_ambiguous_eastern_time(text: Column) -> Column:
    """Check whether an Eastern time falls in the hour that repeats when DST ends."""
    return F.from_utc_timestamp(
        plus_seconds(parse_eastern_timestamp(text), HOUR), EASTERN
    ) == text.try_cast("timestamp")


def _byte_substring(text: Column, start: int, length: int) -> Column:
    """Extract a substring by byte position to avoid scanning the string character by character."""
    return text.cast("binary").substr(start, length).cast("string")
