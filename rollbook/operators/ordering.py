"""Skew-tolerant row numbers, lag/lead and running totals that avoid sending a large group through one task.

A window function sorts each group in a single task. This module first samples the rows to detect oversized
groups and choose boundaries that split them into consecutive slices. All rows are then shuffled once, by group and
slice, into a regular window. Only slices of oversized groups are corrected, using summaries of the other slices.

Select only the columns you need beforehand, as every input column is shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollbook.functions.expressions import ColumnOrName, aliased, as_column, record
from rollbook.operators.joins import join_skewed_lookup, measured
from rollbook.workspace import checkpoint_df, checkpoint_with_metrics

# Up to this limit, each task's top rows are merged into one partition; larger limits use a global sort.
MAX_TOP_K = 1_000
# Target slice size: this many rows, or a fraction of the average shuffle partition size if that is larger.
MIN_SLICE_ROWS, _SLICES_PER_TASK = 250_000, 4
# Number of sampled rows per slice, enough to keep slice sizes balanced.
_SAMPLES_PER_SLICE = 32

_SLICE, _POSITION = "_slice", "_position"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def numbered(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers in one shuffle. Only one count per slice is collected to the driver."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced_df = checkpoint_df(
        sorted_df.withColumns(
            {_SLICE: F.spark_partition_id(), _POSITION: position_in_partition()}
        )
    )
    slice_sizes = dict(sliced_df.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0))),
        initial=start,
    )
    slice_offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        F.col(_SLICE)
    ]
    return sliced_df.withColumn(name, slice_offset + F.col(_POSITION)).drop(
        _SLICE, _POSITION
    )


def get_top_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int | None, name: str
) -> DataFrame:
    """Return the first ``limit`` rows in sort order, or all rows if it is None, with 1-based row numbers."""
    if limit is not None and limit <= MAX_TOP_K:
        top_df = (
            df.orderBy(*order_by)
            .limit(limit)
            .coalesce(1)
            .sortWithinPartitions(*order_by)
        )
        return top_df.withColumn(name, position_in_partition() + 1)
    ranked_df = numbered(df, order_by, name)
    return ranked_df if limit is None else ranked_df.filter(F.col(name) <= limit)


def position_in_partition() -> Column:
    """Return the row's 0-based index within its partition: the low 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)


def with_bisect_right(
    df: DataFrame, name: str, sorted_array_col: str, value: Column, max_size: int
) -> DataFrame:
    """Add a column counting the elements of an ascending array that are less than or equal to ``value``.

    The binary search is unrolled: a lambda would fall out of codegen and copy a joined array for every row.
    """
    count = F.col(name)
    df = df.withColumn(name, F.lit(0))
    for power in reversed(range(max_size.bit_length())):
        next_count = count + 2**power
        df = df.withColumn(
            name,
            F.when(
                F.get(sorted_array_col, next_count - 1) <= value, next_count
            ).otherwise(count),
        )
    return df


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    from_other_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    from_files: bool = False,
    **measures: SlicedWindowFunction,
) -> DataFrame:
    """Add a column per measure, computed over each group in ascending order, nulls first. The order must have no ties.

    The input is read more than once, so it is checkpointed unless ``from_files`` marks it as a direct file scan.
    """
    if not keys:
        single_group_df = df.withColumn("_whole", F.lit(0))
        return apply_sliced_window(
            single_group_df, ["_whole"], order_by, from_files=from_files, **measures
        ).drop("_whole")
    if from_files:
        metrics = {"size": df.count()}
    else:
        df, metrics = checkpoint_with_metrics(df, size=F.count("*"))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = max(
        MIN_SLICE_ROWS, metrics["size"] // (_SLICES_PER_TASK * num_partitions)
    )
    boundaries_df = (
        _cuts(df, keys, order_by, rows_per_slice)
        if metrics["size"] > rows_per_slice
        else None
    )
    max_boundaries = (
        boundaries_df and boundaries_df.agg(F.max(F.size("_cuts"))).first()[0]
    )
    if not max_boundaries:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        unsliced_results = {
            name: measure.combine(measure.within_slice(group_window), F.lit(None))
            for name, measure in measures.items()
        }
        return df.select(*df.columns, *aliased(unsliced_results))

    sliced_df = with_bisect_right(
        join_skewed_lookup(df, boundaries_df, keys),
        _SLICE,
        "_cuts",
        F.struct(*order_by),
        max_boundaries,
    ).drop("_cuts")
    # Assign a group's slices to consecutive partitions; hashing them could put several in the same one.
    assigned_df = sliced_df.withColumn(
        "_task", F.pmod(F.hash(*keys), F.lit(num_partitions)) + F.col(_SLICE)
    )
    slice_window = Window.partitionBy("_task", *keys).orderBy(*order_by)
    partial_results = {
        name: measure.within_slice(slice_window) for name, measure in measures.items()
    }
    partial_df = assigned_df.repartitionById(num_partitions, "_task").withColumns(
        partial_results
    )
    joined_df = join_skewed_lookup(
        partial_df,
        _compute_slice_corrections(sliced_df, boundaries_df, keys, order_by, measures),
        [*keys, _SLICE],
    )
    results = {
        name: measure.combine(F.col(name), F.col(f"_{name}"))
        for name, measure in measures.items()
    }
    return joined_df.select(*df.columns, *aliased(results))


def _cuts(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Return the oversized groups, each with the sort key values at which its slices begin.

    The sample has a few dozen rows per shuffle partition, regardless of table or group size.
    """
    sample_interval = max(1, rows_per_slice // _SAMPLES_PER_SLICE)
    sample_df = df.filter(
        F.pmod(F.xxhash64(*keys, *order_by), F.lit(sample_interval)) == 0
    )
    sorted_samples = F.sort_array(F.collect_list(F.struct(*order_by)))
    boundaries = F.filter(
        sorted_samples,
        lambda _, index: (index > 0)
        & (index % (rows_per_slice // sample_interval) == 0),
    )
    return measured(
        sample_df.groupBy(*keys)
        .agg(boundaries.alias("_cuts"))
        .filter(F.size("_cuts") > 0)
    )


def _compute_slice_corrections(
    sliced_df: DataFrame,
    boundaries_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, SlicedWindowFunction],
) -> DataFrame:
    """Compute the correction for each slice of an oversized group from summaries of the group's slices."""
    cross_slice_window = Window.partitionBy(*keys).orderBy(_SLICE)
    summaries = {
        name: measure.slice_summary(F.struct(*order_by))
        for name, measure in measures.items()
    }
    corrections = {
        f"_{name}": measure.from_other_slices(F.col(name), cross_slice_window)
        for name, measure in measures.items()
    }
    summary_df = (
        join_skewed_lookup(sliced_df, boundaries_df, keys, "left_semi")
        .groupBy(*keys, _SLICE)
        .agg(*aliased(summaries))
    )
    return measured(summary_df.select(*keys, _SLICE, *aliased(corrections)))


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def running_sum(amount: ColumnOrName) -> SlicedWindowFunction:
    """Return the cumulative sum up to and including the current row. ``amount`` must not be null."""
    return SlicedWindowFunction(
        within_slice=lambda window: F.sum(amount).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        slice_summary=lambda order_key: F.sum(amount),
        from_other_slices=lambda slice_total, window: F.sum(slice_total).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=_add_carry,
    )


def group_sum(amount: ColumnOrName) -> SlicedWindowFunction:
    """Return the sum of ``amount`` over the entire group."""
    return _make_group_aggregate(F.sum, amount)


def group_min(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the minimum value over the entire group."""
    return _make_group_aggregate(F.min, value)


def group_max(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the maximum value over the entire group."""
    return _make_group_aggregate(F.max, value)


def preceding_max(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the maximum non-null value over the preceding rows, excluding the current row."""
    return SlicedWindowFunction(
        within_slice=lambda window: F.max(value).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        slice_summary=lambda order_key: F.max(value),
        from_other_slices=lambda slice_max, window: F.max(slice_max).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=F.greatest,
    )


def lag_value(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the previous row's value, or null for the first row of a group."""
    return _make_offset_function(value, F.lag, F.max_by)


def lead_value(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the next row's value, or null for the last row of a group."""
    return _make_offset_function(value, F.lead, F.min_by)


def _make_group_aggregate(
    agg_func: Callable, value: ColumnOrName
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within_slice=lambda window: agg_func(value).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        slice_summary=lambda order_key: agg_func(value),
        from_other_slices=lambda summary, window: agg_func(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda own, group_result: F.coalesce(group_result, own),
    )


def _make_offset_function(
    value: ColumnOrName, offset_func: Callable, boundary_agg: Callable
) -> SlicedWindowFunction:
    # Wrap the value in a struct to distinguish an adjacent row with a null value from one in another slice.
    wrapped_value = record(value=as_column(value))
    return SlicedWindowFunction(
        within_slice=lambda window: offset_func(wrapped_value).over(window),
        slice_summary=lambda order_key: boundary_agg(wrapped_value, order_key),
        from_other_slices=lambda boundary_value, window: offset_func(
            boundary_value
        ).over(window),
        combine=lambda own, carried: F.coalesce(own, carried)["value"],
    )


def _add_carry(own: Column, carried: Column) -> Column:
    return own + F.coalesce(carried, F.lit(0))
