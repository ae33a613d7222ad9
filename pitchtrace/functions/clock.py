"""Column expressions for match clock strings in ``HH:mm:ss.SS`` format.

Integer arithmetic keeps results independent of the session time zone and the current date.
Malformed clock values are common in the feed, so they return null instead of raising an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchtrace.units import FPS

_CLOCK_PATTERN = r"\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d\d\z"
_SECONDS_PER_DAY = 24 * 3600


def valid_clock_or_null(clock: Column) -> Column:
    """Return the clock if it is a valid time of day in the feed's exact format, otherwise null."""
    return F.when(clock.rlike(_CLOCK_PATTERN), clock)


def truncate_to_seconds(clock: Column) -> Column:
    """Truncate the clock's fractional seconds to ``.00``."""
    return F.concat(F.substring(valid_clock_or_null(clock), 1, 8), F.lit(".00"))


def to_milliseconds(clock: Column) -> Column:
    """Convert the clock to milliseconds since ``00:00:00.00``."""
    return F.when(
        clock.rlike(_CLOCK_PATTERN),
        _to_seconds(clock) * 1000 + _parse_field(clock, 10) * 10,
    )


def frames(clock: Column) -> Column:
    """Convert the clock to whole frames since ``00:00:00.00``."""
    return F.floor(to_milliseconds(clock) * FPS / 1000)


def add_seconds(clock: Column, seconds: int) -> Column:
    """Add ``seconds`` to the clock, preserving fractional seconds and wrapping at 24 hours."""
    total_seconds = F.pmod(_to_seconds(clock) + seconds, F.lit(_SECONDS_PER_DAY))
    formatted = F.format_string(
        "%02d:%02d:%02d.%02d",
        F.floor(total_seconds / 3600),
        F.floor(total_seconds / 60) % 60,
        total_seconds % 60,
        _parse_field(clock, 10),
    )
    return F.when(clock.rlike(_CLOCK_PATTERN), formatted)


def _to_seconds(clock: Column) -> Column:
    return (
        _parse_field(clock, 1) * 3600
        + _parse_field(clock, 4) * 60
        + _parse_field(clock, 7)
    )


def _parse_field(clock: Column, position: int) -> Column:
    return F.substring(clock, position, 2).try_cast("bigint")
