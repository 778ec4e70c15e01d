"""Timestamp arithmetic, epoch microsecond conversion and formatting, always in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    left,
    lit,
    lpad,
    pmod,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The first and last microsecond of the years 1 to 9999.
EARLIEST_MICROS = -62_135_596_800_000_000
LATEST_MICROS = 253_402_300_799_999_999

# Options that preserve microsecond precision in ``to_json`` and ``from_json``.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp, or null if outside the years 1 to 9999."""
    return when(
        micros.between(EARLIEST_MICROS, LATEST_MICROS), timestamp_micros(micros)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def micros_since_start_of(instant: Column | str, unit: int) -> Column:
    """Return the microseconds elapsed since the start of the timestamp's second, minute, hour or UTC day."""
    return pmod(unix_micros(instant), lit(unit))


def truncate_timestamp(instant: Column | str, unit: int) -> Column:
    """Truncate a timestamp to the start of its second, minute, hour or UTC day."""
    return timestamp_micros(unix_micros(instant) - micros_since_start_of(instant, unit))


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_ntz(instant).cast("date")


def iso_text(instant: Column | str) -> Column:
    """Format a timestamp as ISO-8601 with the fewest fractional digits (0, 3 or 6) that preserve its value."""
    seconds = translate(
        to_utc_ntz(truncate_timestamp(instant, SECOND)).cast("string"), " ", "T"
    )
    fraction = micros_since_start_of(instant, SECOND)
    fraction_text = concat(lit("."), lpad(fraction.cast("string"), 6, "0"))
    fraction_length = when(fraction == 0, 0).when(fraction % 1000 == 0, 4).otherwise(7)
    return concat(seconds, left(fraction_text, fraction_length), lit("Z"))


def format_labelled_timestamp(label: str, instant: Column | str) -> Column:
    """Return a string such as ``STT: 2025-01-01T10:00:00Z``, or null if the timestamp is null."""
    return concat(lit(f"{label}: "), iso_text(instant))
