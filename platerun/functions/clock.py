"""Order timestamp parsing, business calendar helpers, and document and message formatting.

All timestamps are timezone-naive (``timestamp_ntz``) values in either UTC or the business time
zone, so results don't depend on the Spark session or system time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    expr,
    format_string,
    get,
    hour,
    lit,
    regexp_replace,
    rpad,
    timestamp_add,
    to_date,
    translate,
    unix_millis,
    weekday,
    when,
)

from platerun.functions.logic import first_matching_label

BUSINESS_TIMEZONE = "+09:00"
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
SUPPORTED_TIMESTAMP_RANGE = ("1900-01-01 00:00:00", "9999-12-31 23:59:59.999999")

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?"
_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}:?[0-9]{2})"
_TIMESTAMP_PATTERNS = {
    "offset": f"{_DATE_PATTERN}T{_TIME_PATTERN}{_OFFSET_PATTERN}",
    "utc": f"{_DATE_PATTERN}T{_TIME_PATTERN}",
    "date": _DATE_PATTERN,
    "epoch": "-?[0-9]+",
}
_SQL_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"
_DOCUMENT_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\.[0-9]{{1,3}}\z"
)
# Well beyond the supported range, but small enough to convert to microseconds without overflow.
_MAX_EPOCH_MILLIS = 10**15


def wall_clock(text: str) -> Column:
    """Build a ``timestamp_ntz`` literal. A Python ``datetime`` would use the system time zone."""
    return lit(text).cast("timestamp_ntz")


def detect_timestamp_format(text: Column) -> Column:
    """Return the format (``offset``, ``utc``, ``date`` or ``epoch``), or null if unrecognised."""
    return first_matching_label(
        {
            fmt: text.rlike(rf"\A{pattern}\z")
            for fmt, pattern in _TIMESTAMP_PATTERNS.items()
        }
    )


def parse_utc(text: Column, fmt: Column) -> Column:
    """Parse ``text`` in format ``fmt`` to UTC, truncated to milliseconds; null if invalid."""
    epoch_millis = text.try_cast("bigint")
    with_offset = (
        when(fmt == "offset", text)
        .when(fmt == "utc", concat(text, lit("Z")))
        .when(fmt == "date", concat(text, lit("T00:00:00Z")))
    )
    millis = when(
        fmt != "epoch", unix_millis(with_offset.try_cast("timestamp_ltz"))
    ).when(epoch_millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), epoch_millis)
    return timestamp_add("MILLISECOND", millis, wall_clock("1970-01-01"))


def to_local(utc_time: Column, zone: str = BUSINESS_TIMEZONE) -> Column:
    return convert_timezone(lit("Z"), lit(zone), utc_time)


def to_utc(local_time: Column, zone: str = BUSINESS_TIMEZONE) -> Column:
    return convert_timezone(lit(zone), lit("Z"), local_time)


def is_in_supported_range(local_time: Column) -> Column:
    return local_time.between(*map(wall_clock, SUPPORTED_TIMESTAMP_RANGE))


def millis_between(start: Column, end: Column) -> Column:
    """Return whole milliseconds elapsed. ``timestamp_diff`` would count session-zone DST shifts."""
    return call_function("div", end - start, expr("INTERVAL '0.001' SECOND"))


def start_of_hour(time: Column) -> Column:
    return timestamp_add("HOUR", hour(time), to_date(time).cast("timestamp_ntz"))


def weekday_name(time: Column) -> Column:
    """Return the lowercase English weekday name."""
    return get(lit(list(WEEKDAYS)), weekday(time))


def parse_sql_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds; null if invalid."""
    return when(text.rlike(_SQL_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def _format_timestamp(time: Column, precision: int) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.`` followed by exactly ``precision`` fractional digits.

    ``date_format`` would convert through the session time zone and shift times in a DST gap.
    """
    with_decimal_point = regexp_replace(time.cast("string"), r"\A.{19}\z", "$0.")
    return rpad(with_decimal_point, len("yyyy-MM-dd HH:mm:ss.") + precision, "0")


def format_document_time(local_time: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSS``, stripping up to two trailing zeros."""
    return regexp_replace(_format_timestamp(local_time, 3), r"00?\z", "")


def parse_document_time(text: Column) -> Column:
    """Parse the format written by ``format_document_time``; null if invalid."""
    return when(text.rlike(_DOCUMENT_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_message_time(utc_time: Column, zone: str = BUSINESS_TIMEZONE) -> Column:
    """Local ISO text with microseconds and offset, like ``2025-02-03T12:34:56.120000+0900``."""
    local_time = to_local(utc_time, zone)
    offset_minutes = (millis_between(utc_time, local_time) / 60_000).cast("int")
    offset_hhmm = (offset_minutes / 60).cast("int") * 100 + offset_minutes % 60
    return concat(
        translate(_format_timestamp(local_time, 6), " ", "T"),
        format_string("%+05d", offset_hhmm),
    )
