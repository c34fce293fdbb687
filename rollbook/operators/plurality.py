"""Determine whether conditions match zero, one or many records, reading as few files as possible."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.expressions import any_of

# Each batch reads this many times as many files as the previous one, so a full scan needs few jobs and an early
# exit wastes little work.
BATCH_GROWTH_FACTOR = 4


def find_first_matches(
    files: Sequence[str],
    read_files: Callable[[Sequence[str]], DataFrame],
    conditions: Mapping[str, Column],
    name_col: Column,
) -> dict[str, list]:
    """Return up to two distinct names of matching records per condition. Fewer than two means there are no others.

    Records may be duplicated within or across files. Each batch evaluates only the unresolved conditions, pushed down
    to the file scan, and collects up to two names per condition to the driver. Reading stops once all are resolved.
    """
    names_by_label = {label: set() for label in conditions}
    start, batch_size = 0, 1
    while start < len(files) and (
        pending_labels := [
            label for label in conditions if len(names_by_label[label]) < 2
        ]
    ):
        batch_df = read_files(files[start : start + batch_size]).filter(
            any_of(conditions[label] for label in pending_labels)
        )
        matches = [F.when(conditions[label], name_col) for label in pending_labels]
        min_max_names = batch_df.agg(
            *[F.array_compact(F.array(F.min(match), F.max(match))) for match in matches]
        ).first()
        for label, names in zip(pending_labels, min_max_names):
            names_by_label[label].update(names)
        start = start + batch_size
        batch_size = batch_size * BATCH_GROWTH_FACTOR
    return {label: sorted(names)[:2] for label, names in names_by_label.items()}
