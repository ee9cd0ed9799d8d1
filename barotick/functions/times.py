"""Helpers for time windows, dates and ISO-8601 timestamps, always in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_like,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    translate,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE_SECONDS = 60
WINDOW_SECONDS = 1800
HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# Capture groups: date and time to the minute, optional seconds, optional offset.
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)
# ISO-8601 basic format (no separators), up to the minute.
_BASIC_ISO_MINUTE_PATTERN = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(?!:)"
# The common case: extended format with seconds and an offset, which needs no normalization.
_FULL_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)


def floor_to_window(
    timestamp: Column | str, window_seconds: int = WINDOW_SECONDS
) -> Column:
    """Return the start, in epoch seconds, of the epoch-aligned window containing ``timestamp``."""
    epoch_seconds = unix_seconds(timestamp)
    return epoch_seconds - pmod(epoch_seconds, lit(window_seconds))


def round_to_window(
    timestamp: Column | str, window_seconds: int = WINDOW_SECONDS
) -> Column:
    """Round ``timestamp`` to the nearest multiple of ``window_seconds``, in epoch seconds, with ties to even."""
    window_micros = window_seconds * MICROS_PER_SECOND
    shifted_micros = unix_micros(timestamp) + window_micros // 2
    is_tie_at_odd_multiple = (
        pmod(shifted_micros, lit(2 * window_micros)) == window_micros
    )
    return floor_to_window(
        timestamp_micros(shifted_micros - is_tie_at_odd_multiple.cast("int")),
        window_seconds,
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def shift(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds`` to ``timestamp``."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an extended or basic ISO-8601 calendar date and time, defaulting to UTC. Return null if invalid.

    The format is validated first because Spark's cast also accepts strings such as ``2025`` or ``10:15``.
    """
    extended = regexp_replace(
        translate(text, ",", "."),
        _BASIC_ISO_MINUTE_PATTERN + r"(\d\d)",
        "$1-$2-$3T$4:$5:$6",
    )
    extended = regexp_replace(extended, _BASIC_ISO_MINUTE_PATTERN, "$1-$2-$3T$4:$5")
    minute_prefix, seconds, offset = (
        regexp_extract(extended, _ISO_TIMESTAMP_PATTERN, group) for group in (1, 2, 3)
    )
    normalized = concat(
        minute_prefix,
        regexp_replace(seconds, "^$", ":00"),
        regexp_replace(offset, "^$", "Z"),
    )
    is_full_format = regexp_like(text, lit(_FULL_TIMESTAMP_PATTERN))
    return when(is_full_format, try_to_timestamp(text)).otherwise(
        try_to_timestamp(normalized)
    )


def format_iso_timestamp(timestamp: Column | str, suffix: str = "+00:00") -> Column:
    """Format a timestamp in UTC, e.g. ``2025-09-01T08:05:09.120000+00:00``, omitting the fraction if it is zero."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND))
    fraction = when(micros > 0, lpad(micros.cast("string"), 6, "0"))
    formatted = concat_ws(".", translate(utc_ntz.cast("string"), " ", "T"), fraction)
    return when(micros.isNotNull(), concat(formatted, lit(suffix)))
