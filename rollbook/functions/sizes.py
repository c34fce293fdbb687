"""Column functions for sizes, capacities and byte ranges."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import floor_div
from rollbook.functions.registry import transform

BYTE_UNITS = {"TiB": 2**40, "GiB": 2**30, "MiB": 2**20, "KiB": 2**10, "B": 1}


@transform
def whole_units(size_bytes: Column, unit: str = "GiB") -> Column:
    """Convert a byte count to the given unit, rounding down."""
    return floor_div(size_bytes, BYTE_UNITS[unit])


@transform
def size_text(size_bytes: Column) -> Column:
    """Format a byte count in the largest unit that fits, e.g. ``12 MiB``; null unless it is positive."""
    return F.coalesce(
        *[
            F.when(
                size_bytes >= unit_bytes,
                F.concat(
                    whole_units(size_bytes, unit).cast("string"), F.lit(f" {unit}")
                ),
            )
            for unit, unit_bytes in BYTE_UNITS.items()
        ]
    )


@transform
def mib_as_gib(mebibytes: Column) -> Column:
    """Convert MiB to GiB, rounding half up to two decimal places."""
    return (mebibytes.cast("decimal(20,0)") * F.expr("0.0009765625BD")).try_cast(
        "decimal(18,2)"
    )


@transform
def usage_text(used: Column, provisioned: Column) -> Column:
    """Format usage as ``40 / 50 (80%)``, flooring each number; null if nothing is provisioned."""
    numbers = [used, provisioned, F.try_divide(100 * used, provisioned)]
    # Doubles of magnitude 2**53 or more are already integral and could overflow floor's 64-bit result.
    floored = [
        F.when(F.abs(n) < 2.0**53, F.floor(n)).otherwise(n).cast("double")
        for n in numbers
    ]
    return F.when(
        used.isNotNull() & (provisioned != 0),
        F.format_string("%.0f / %.0f (%.0f%%)", *floored),
    )


@transform
def byte_range(content: Column, start: int, end: int | None = None) -> Column:
    """Return the bytes from zero-based offset ``start`` to ``end``, inclusive.

    A negative ``start`` counts from the end of the content and is clamped to its beginning.
    """
    data = content.cast("binary")
    size = F.octet_length(data)
    start_offset = F.greatest(size + start, F.lit(0)) if start < 0 else F.lit(start)
    return F.substring(
        data, start_offset + 1, (size if end is None else F.lit(end + 1)) - start_offset
    )
