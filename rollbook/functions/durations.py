"""Formatting of durations as strings. Negative durations return null."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import floor_div
from rollbook.functions.names import counted
from rollbook.functions.registry import transform
from rollbook.functions.times import DAY, HOUR, MINUTE


@transform
def elapsed_text(seconds: Column) -> Column:
    """Format an operation's elapsed time, e.g. ``26H3S`` or ``<1S``."""
    return _format_non_zero_units(seconds, {"H": HOUR, "M": MINUTE, "S": 1}, zero="<1S")


@transform
def lifetime_text(seconds: Column) -> Column:
    """Format a resource's time to live, e.g. ``1d2h3m4s``, ``14d`` or ``0s``."""
    return _format_non_zero_units(
        seconds, {"d": DAY, "h": HOUR, "m": MINUTE, "s": 1}, zero="0s"
    )


@transform
def coarse_text(seconds: Column) -> Column:
    """Format a duration rounded down to its largest unit, e.g. ``0 seconds``, ``1 minute`` or ``3 days``."""
    units = {"day": DAY, "hour": HOUR, "minute": MINUTE}
    candidates = [
        F.when(seconds >= size, counted(floor_div(seconds, size), unit))
        for unit, size in units.items()
    ]
    return F.coalesce(*candidates, F.when(seconds >= 0, counted(seconds, "second")))


def _format_non_zero_units(
    seconds: Column, units: Mapping[str, int], zero: str
) -> Column:
    parts, remainder = [], seconds
    for suffix, size in units.items():
        parts.append(
            F.when(
                remainder >= size,
                F.concat(floor_div(remainder, size).cast("string"), F.lit(suffix)),
            )
        )
        remainder = seconds % size
    return F.when(seconds == 0, zero).when(seconds > 0, F.concat_ws("", *parts))
