"""Functions on array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import bind, record
from rollbook.functions.registry import transform


@transform
def or_empty(items: Column) -> Column:
    """Return the array, or an empty array if it is null."""
    return F.coalesce(items, F.array())


@transform
def count_of(items: Column) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0))


@transform
def sorted_set(items: Column) -> Column:
    """Return the distinct non-null elements in ascending order, so equal sets produce equal arrays."""
    return F.sort_array(F.array_distinct(F.array_compact(or_empty(items))))


@transform
def set_difference(items: Column, removed: Column) -> Column:
    """Return the sorted, distinct non-null elements that are not in ``removed``."""
    return F.array_except(sorted_set(items), or_empty(removed))


@transform
def sublist(items: Column, start: int = 0, stop: int | None = None) -> Column:
    """Return ``items[start:stop]``. Indexes are zero-based, and negative ones count from the end."""

    def slice_array(values: Column) -> Column:
        size = F.array_size(values)

        def resolve_index(index: int) -> Column:
            return F.greatest(size + index, F.lit(0)) if index < 0 else F.lit(index)

        start_index = resolve_index(start)
        stop_index = size if stop is None else resolve_index(stop)
        return F.slice(
            values, start_index + 1, F.greatest(stop_index - start_index, F.lit(0))
        )

    return bind(items, slice_array)


@transform
def sorted_by(items: Column, key: Callable[[Column], Column]) -> Column:
    """Sort the array by ``key``, with null keys last. The sort is stable."""
    keyed_items = F.transform(
        items,
        lambda item, i: record(last=key(item).isNull(), key=key(item), i=i, item=item),
    )
    return F.sort_array(keyed_items)["item"]


@transform
def first_where(items: Column, condition: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies the condition."""
    return F.get(F.filter(items, condition), 0)


@transform
def list_text(items: Column, separator: str = ", ") -> Column:
    """Join the non-null elements into a string, or return null if there are none."""
    return bind(
        F.array_compact(items),
        lambda values: F.when(F.size(values) > 0, F.array_join(values, separator)),
    )


@transform
def running_sums(amounts: Column) -> Column:
    """Return the cumulative sums of the array."""
    return prefix_scan(amounts, lambda acc, x: F.coalesce(acc, F.lit(0)) + x)


def prefix_scan(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. ``combine`` must be associative and accept null as its first argument.

    Each pass doubles the look-back offset (a Hillis-Steele scan). This takes O(n log n) steps,
    whereas appending to an accumulator would copy the array n times.
    """

    def scan_step(acc: Column, power: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(acc, lambda value, i: combine(F.get(acc, i - offset), value))

    def scan(values: Column) -> Column:
        powers = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        )
        return F.aggregate(powers, values, scan_step)

    return bind(items, scan)
