"""Selection of array elements by index sets such as ``0-3,5`` or ``ALL``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.arrays import count_of
from rollbook.functions.expressions import bind, full_match, record


def select_by_indexes(items: Column, selection: Column) -> Column:
    """Return the selected elements in array order, each index at most once, or null if the selection is invalid.

    A selection is ``ALL`` (case-insensitive) or a comma-separated list of zero-based indexes and ascending
    ranges; empty tokens are skipped. It is invalid if it is malformed, selects nothing or
    is out of bounds. Ranges are never expanded, so large ranges add no cost.
    """
    size = count_of(items)

    def parse_range(token: Column) -> Column:
        first, last = (
            F.substring_index(token, "-", side).try_cast("long") for side in (1, -1)
        )
        is_index = full_match(token, r"[0-9]+")
        is_range = full_match(token, r"[0-9]+-[0-9]+") & (first < last)
        return F.when(
            (is_index | is_range) & (last < size), record(first=first, last=last)
        )

    def filter_by_ranges(ranges: Column) -> Column:
        is_valid = (F.size(ranges) > 0) & F.forall(
            ranges, lambda span: span.isNotNull()
        )
        selected = F.filter(
            items,
            lambda _, i: F.exists(
                ranges, lambda span: i.between(span["first"], span["last"])
            ),
        )
        return F.when(is_valid, selected)

    parsed_ranges = F.transform(
        F.array_remove(F.split(selection, ","), ""), parse_range
    )
    return F.when(full_match(selection, "(?i)all"), F.when(size > 0, items)).otherwise(
        bind(parsed_ranges, filter_by_ranges)
    )
