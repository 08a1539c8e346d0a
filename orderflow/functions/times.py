"""UTC timestamp arithmetic that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` first cast a ``timestamp_ntz`` to the session
time zone, which shifts timestamps in a daylight-saving gap. These functions avoid that cast.
"""

from datetime import datetime, timedelta, timezone
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    greatest,
    hour,
    least,
    length,
    lit,
    replace,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_MICROSECOND = timedelta(microseconds=1)
_EPOCH = datetime(1970, 1, 1)
_TWO_THOUSAND_YEARS = timedelta(days=730_485)
# Separators in YYYY-MM-DDTHH:MM:SSZ, keyed by 1-based position.
_ISO_PUNCTUATION = {5: b"-", 8: b"-", 11: b"T", 14: b":", 17: b":", 20: b"Z"}


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def as_utc(value: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(timezone.utc))


def timestamp_literal(value: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal."""
    return lit(as_utc(value).isoformat()).cast("timestamp_ntz")


def to_iso_string(value: datetime) -> str:
    """Format a datetime as ``YYYY-MM-DDTHH:MM:SSZ``."""
    return as_utc(value).isoformat(timespec="seconds") + "Z"


@cache
def parse_iso(column: str) -> Column:
    """Parse a string column strictly as ``YYYY-MM-DDTHH:MM:SSZ``, returning null if invalid."""
    # Once the separators match, the cast rejects non-digits everywhere except at the very end.
    # Single-byte comparisons make validation a third faster than a regular expression.
    raw_bytes = col(column).cast("binary")
    matches_format = (
        (length(raw_bytes) == 20)
        & raw_bytes.substr(19, 1).between(b"0", b"9")
        & (raw_bytes >= b"0001")
    )
    for position, separator in _ISO_PUNCTUATION.items():
        matches_format &= raw_bytes.substr(position, 1) == separator
    return when(
        matches_format, raw_bytes.substr(1, 19).cast("string").try_cast("timestamp_ntz")
    )


def format_iso(time: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SSZ``, truncating fractional seconds."""
    whole_seconds = _to_column(time).cast("string").substr(1, 19)
    return concat(replace(whole_seconds, lit(" "), lit("T")), lit("Z"))


def iso_hour(iso_string: Column | str) -> Column:
    """Return the ``YYYY-MM-DDTHH`` prefix of an ISO string, which preserves its sort order."""
    return _to_column(iso_string).substr(1, 13)


def day_of(time: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return _to_column(time).cast("date")


def month_of(time: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM``, clamped to years 1 to 9999 so that it sorts correctly."""
    min_date = to_date(lit("0001-01-01"))
    max_date = to_date(lit("9999-12-31"))
    return least(greatest(day_of(time), min_date), max_date).cast("string").substr(1, 7)


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(time).cast("timestamp_ntz") + hour(time) * lit(HOUR)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return call_function("div", _to_column(end) - _to_column(start), lit(_MICROSECOND))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / 1e6


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    return timestamp_literal(_EPOCH) + unix_micros(timestamp) * lit(_MICROSECOND)


def to_event_time(time: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to the time-zone-aware timestamp that watermarks require.

    A stream's watermark starts at 1970, so even the first batch would drop placeholder dates such
    as 1900-01-01 as late data. Event times are therefore shifted forward by exactly 2,000 years.
    Use ``from_event_time`` to convert back.
    """
    return timestamp_micros(
        micros_between(
            timestamp_literal(_EPOCH), _to_column(time) + lit(_TWO_THOUSAND_YEARS)
        )
    )


def from_event_time(event_time: Column | str) -> Column:
    """Convert an event time back to its ``timestamp_ntz``. Inverse of ``to_event_time``."""
    return to_utc_ntz(event_time) - lit(_TWO_THOUSAND_YEARS)
