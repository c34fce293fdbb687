"""Strict timestamp parsing and formatting, independent of the session time zone."""

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from rollbook.functions.expressions import floor_div, full_match
from rollbook.functions.registry import transform

# A timestamp parameter: an ISO 8601 string, epoch milliseconds or a datetime.
Instant = str | int | datetime

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3_600, 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_DATE_TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION = r"(?:\.[0-9]+)?"
_OFFSET = r"[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"


def to_epoch_micros(instant: Instant) -> int:
    """Convert an instant to epoch microseconds. Naive values are treated as UTC; invalid strings raise ValueError."""
    if isinstance(instant, int):
        return instant * 1_000
    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant)
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return (instant - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(instant: Instant, plus_seconds: int = 0) -> Column:
    """Convert an instant to a timestamp literal, which allows predicate pushdown to file scans."""
    return F.timestamp_micros(
        F.lit(to_epoch_micros(instant) + plus_seconds * MICROS_PER_SECOND)
    )


@transform
def parse_zoneless(text: Column) -> Column:
    """Parse a timestamp like ``2019-04-03T00:00:00`` as UTC, with optional fractional seconds. Null if invalid."""
    return F.when(full_match(text, _DATE_TIME + _FRACTION), _parse_as_utc(text))


@transform
def parse_zulu(text: Column) -> Column:
    """Parse a timestamp formatted exactly like ``2019-04-03T00:00:00Z``. Null if invalid."""
    return F.when(full_match(text, _DATE_TIME + "Z"), text.try_cast(TimestampType()))


@transform
def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp ending in ``Z`` or an offset, truncated to microseconds. Null if invalid."""
    # Apply the offset manually because Spark's parser only supports offsets up to 18 hours.
    hours, minutes = (F.substring(text, start, 2).cast("long") for start in (-5, -2))
    offset_seconds = F.when(F.substring(text, -6, 1) == "+", 1).otherwise(-1) * (
        hours * HOUR + minutes * MINUTE
    )
    local_time = _parse_as_utc(F.left(text, F.length(text) - 6))
    return F.when(
        full_match(text, _DATE_TIME + _FRACTION + "Z"), text.try_cast(TimestampType())
    ).when(
        full_match(text, _DATE_TIME + _FRACTION + _OFFSET),
        shifted(local_time, -offset_seconds),
    )


@transform
def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp. Returns null for 0, which means unset."""
    return F.timestamp_micros(
        F.try_multiply(F.nullifzero(millis).cast("long"), F.lit(1_000))
    )


@transform
def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Returns null for 0, which means unset."""
    return F.timestamp_micros(F.nullifzero(micros))


@transform
def shifted(time: Column, seconds: Column | int) -> Column:
    """Add a number of elapsed seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


@transform
def micros_until(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


@transform
def is_expired(expiry: Column, now: Instant) -> Column:
    """Return whether ``expiry`` is strictly before ``now``. A null expiry never expires."""
    return expiry.isNotNull() & (expiry < timestamp_literal(now))


@transform
def period_start(time: Column, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of ``seconds`` seconds."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, seconds * MICROS_PER_SECOND))


@transform
def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_seconds(time), DAY).cast("int"))


@transform
def time_text(
    time: Column, layout: str = "%Y-%m-%dT%H:%M:%SZ", zone: str = "UTC"
) -> Column:
    """Format a timestamp in ``zone``. ``layout`` supports literal text and ``%Y %m %d %H %M %S %f``."""
    local_time = time if zone == "UTC" else F.from_utc_timestamp(time, zone)
    local_date = utc_date(local_time)
    second_of_day = F.pmod(F.unix_seconds(local_time), DAY)
    formatters = {
        "%Y": lambda: F.when(
            F.year(local_date).between(0, 999), _zero_pad(F.year(local_date), 4)
        ).otherwise(F.year(local_date).cast("string")),
        "%m": lambda: _zero_pad(F.month(local_date), 2),
        "%d": lambda: _zero_pad(F.day(local_date), 2),
        "%H": lambda: _zero_pad(floor_div(second_of_day, HOUR), 2),
        "%M": lambda: _zero_pad(floor_div(second_of_day % HOUR, MINUTE), 2),
        "%S": lambda: _zero_pad(second_of_day % MINUTE, 2),
        "%f": lambda: _zero_pad(
            F.pmod(F.unix_micros(local_time), MICROS_PER_SECOND), 6
        ),
        "%%": lambda: F.lit("%"),
    }
    tokens = re.findall(r"%.?|[^%]+", layout)
    unsupported = [
        token for token in tokens if token.startswith("%") and token not in formatters
    ]
    if unsupported:
        raise ValueError(f"unsupported time fields {unsupported} in {layout!r}")
    return F.concat(
        *[
            formatters[token]() if token in formatters else F.lit(token)
            for token in tokens
        ]
    )


@transform
def millis_display(text: Column) -> Column:
    """Format an RFC 3339 string for display: replace T with a space and truncate UTC values to milliseconds."""
    return F.regexp_replace(F.translate(text, "T", " "), r"(\.[0-9]{3})[0-9]*Z\z", "$1")


def _parse_as_utc(text: Column) -> Column:
    return F.concat(text, F.lit("Z")).try_cast(TimestampType())


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")
