"""Find the values at given ranks without a full sort.

A histogram locates the bucket that contains each rank. Only those buckets are subdivided and recounted, and a bucket's
values are sorted only once it is small. Counts are partially aggregated before the shuffle, so hot groups cause no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.expressions import aliased, any_of, null_as_false
from rollbook.operators.joins import join_skewed_lookup, measured
from rollbook.workspace import checkpoint_with_metrics

# Buckets with at most MAX_SORTED_VALUES values are sorted; larger ones are split into FAN_OUT equal-width buckets.
MAX_SORTED_VALUES, FAN_OUT = 2**20, 2**10
# The initial histogram is log-scale, so it needs no value range: it has this many buckets per power of two.
_BUCKETS_PER_OCTAVE = 16
_MIN_EXPONENT = -1075


def build_refined_histogram(
    values: DataFrame, group_columns: Sequence[str], ranks: Sequence[Column]
) -> DataFrame:
    """Bucket each group's ``_value`` so that any bucket containing one of the ranks has a single distinct value.

    Ranks are 0-based and may depend on ``_total``, the group's non-null count. Each bucket has a row count ``_rows``,
    a non-null count ``_size``, the ``_low``, ``_high``, ``_mean`` and ``_variance`` of its values, and an inclusive
    cumulative count ``_through``. It also has the ``_total`` and the ``_value_sum`` of its group.
    """
    if not group_columns:
        return build_refined_histogram(
            values.withColumn("_whole", F.lit(0)), ["_whole"], ranks
        )
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    size = F.col("_size")
    values, metrics = checkpoint_with_metrics(values, largest=F.count("*"))
    magnitude = F.rint((F.log2(F.abs(value)) - _MIN_EXPONENT) * _BUCKETS_PER_OCTAVE)
    coarse_bucket = F.coalesce(F.signum(value) * magnitude, value)
    buckets = _counted(
        values,
        group_columns,
        coarse_bucket if metrics["largest"] > MAX_SORTED_VALUES else value,
    )

    while (metrics["largest"] or 0) > MAX_SORTED_VALUES:
        cumulative_count, needs_refinement = F.col("_through"), F.col("_is_open")
        contains_rank = any_of(
            rank.between(cumulative_count - size, cumulative_count - 1)
            for rank in ranks
        )
        ranked_df = _with_cumulative_counts(buckets, group_columns).withColumn(
            "_is_open", null_as_false(contains_rank & (low < high))
        )
        ranked_df, metrics = checkpoint_with_metrics(
            ranked_df, largest=F.max(F.when(needs_refinement, size))
        )
        target_buckets_df = measured(
            ranked_df.filter(needs_refinement).select(*group_columns, low, high, size)
        )
        in_range_df = join_skewed_lookup(
            values, target_buckets_df, group_columns, "inner"
        ).filter(value.between(low, high))
        fine_bucket = F.when(
            size > MAX_SORTED_VALUES, F.rint((value - low) / (high - low) * FAN_OUT)
        ).otherwise(value)
        buckets = (
            ranked_df.filter(~needs_refinement)
            .select(buckets.columns)
            .union(_counted(in_range_df, group_columns, low, fine_bucket))
        )
    return _with_cumulative_counts(buckets, group_columns)


def _counted(
    values: DataFrame, group_columns: Sequence[str], *bucket_exprs: Column
) -> DataFrame:
    agg_functions = {
        "_size": F.count,
        "_low": F.min,
        "_high": F.max,
        "_mean": F.avg,
        "_variance": F.var_pop,
    }
    aggregations = {"_rows": F.count("*")} | {
        name: func("_value") for name, func in agg_functions.items()
    }
    bucket_keys = aliased({f"_key_{i}": expr for i, expr in enumerate(bucket_exprs)})
    return (
        values.groupBy(*group_columns, *bucket_keys)
        .agg(*aliased(aggregations))
        .select(*group_columns, *aggregations)
    )


def _with_cumulative_counts(
    buckets: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    ordered_window = Window.partitionBy(*group_columns).orderBy("_low")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return buckets.withColumns(
        {
            "_through": F.sum("_size").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_total": F.sum("_size").over(unbounded_window),
            "_value_sum": F.sum(F.col("_size") * F.col("_mean")).over(unbounded_window),
        }
    )
