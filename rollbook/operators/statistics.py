"""Column profiling: exact statistics based on value counts, and approximate sketches for very large tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.arrays import or_empty
from rollbook.functions.expressions import aliased, record, sum_or_zero
from rollbook.operators.histograms import build_refined_histogram
from rollbook.operators.reshape import unpivot_columns
from rollbook.workspace import checkpoint_df

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14
# Tracking this many values bounds each frequency's error to 0.35 percent of the row count.
MAX_TRACKED_VALUES = 768
# Sketches are merged in two stages, so that no single task has to merge all of them.
SKETCH_MERGE_GROUPS = 256


def describe_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    value: Column,
    percentiles: Sequence[int],
    dedup_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute ``non_null``, ``missing``, ``mean``, ``std``, ``minimum``, exact ``pNN`` and ``maximum`` per group.

    Percentiles interpolate linearly at position p/100*(n-1) of the sorted values. Spark's built-in ``percentile`` holds
    all distinct values of a group in one task's memory; this function sorts only the values near a target rank.
    If ``dedup_keys`` is given, rows with the same group, value and ``dedup_keys`` columns count once.
    """
    values_df = df.select(*group_by, value.cast("double").alias("_value"), *dedup_keys)
    bucket_size = F.col("_size")
    total_count = F.col("_total")
    positions = {percent: percent / 100 * (total_count - 1) for percent in percentiles}
    ranks = [
        round_func(position)
        for position in positions.values()
        for round_func in (F.floor, F.ceil)
    ]
    histogram_df = build_refined_histogram(
        values_df.distinct().drop(*dedup_keys) if dedup_keys else values_df,
        group_by,
        ranks,
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("_through") > rank, F.col("_low")))

    def interpolate_percentile(position: Column) -> Column:
        lower = value_at_rank(F.floor(position))
        upper = value_at_rank(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    mean = F.try_divide("_value_sum", total_count)
    sum_of_squares = F.sum(
        bucket_size * (F.col("_variance") + F.pow(F.col("_mean") - mean, 2))
    )
    statistics = {
        "non_null": F.sum(bucket_size),
        "missing": F.sum(F.col("_rows") - bucket_size),
        "mean": F.max(mean),
        "std": F.sqrt(F.try_divide(sum_of_squares, F.sum(bucket_size) - 1)),
        "minimum": F.min("_low"),
        **{
            f"p{percent}": interpolate_percentile(position)
            for percent, position in positions.items()
        },
        "maximum": F.max("_high"),
    }
    return histogram_df.groupBy(*group_by).agg(*aliased(statistics))


def describe_fields(df: DataFrame, map_col: Column) -> DataFrame:
    """Profile records stored as maps, whose keys need not be known in advance.

    Returns, per ``field``: ``non_null``, ``missing`` (absent or null), exact ``distinct_values``, and the most
    frequent value as ``top_value`` with its ``top_count``. Ties go to the lowest value.
    """
    # Append a null-key sentinel entry to each record, so that the same pass also counts the records.
    entries_df = df.select(
        F.inline(F.array_append(F.map_entries(map_col), None)).alias("field", "value")
    )
    value_counts_df = entries_df.groupBy("field", "value").agg(
        F.count("*").alias("rows")
    )
    non_null_count = F.when(F.col("value").isNotNull(), F.col("rows"))
    field_stats_df = checkpoint_df(
        value_counts_df.groupBy("field").agg(
            F.sum("rows").alias("rows"),
            sum_or_zero(non_null_count).alias("non_null"),
            F.count("value").alias("distinct_values"),
            F.min_by(
                "value",
                F.when(non_null_count.isNotNull(), F.struct(-non_null_count, "value")),
            ).alias("top_value"),
            F.coalesce(F.max(non_null_count), F.lit(0)).alias("top_count"),
        )
    )
    record_count = (
        field_stats_df.filter(F.col("field").isNull()).select("rows").scalar()
    )
    return field_stats_df.filter(F.col("field").isNotNull()).select(
        "field",
        "non_null",
        (record_count - F.col("non_null")).alias("missing"),
        "distinct_values",
        "top_value",
        "top_count",
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's ``field`` name, ``data_type``, and ``non_null`` and ``missing`` counts in one pass."""
    column_stats = [
        record(
            field=F.lit(name),
            data_type=F.lit(data_type),
            non_null=F.count(df[name]),
            missing=F.count("*") - F.count(df[name]),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def sketch_text_columns(
    df: DataFrame, columns: Mapping[str, Column], min_frequency: float = 0.015
) -> DataFrame:
    """Profile text columns in one pass, shuffling only fixed-size sketches.

    Returns, per ``field``: exact ``non_null`` and ``missing`` counts, a ``distinct_estimate``, and the sorted
    ``frequent_values`` whose estimated fraction of the non-null rows is at least ``min_frequency``.
    """
    value = F.col("value")
    is_present = F.col("present")
    # Sketch nulls separately, so that they don't inflate the error for a mostly null column.
    partial_sketches_df = (
        unpivot_columns(df, [], "field", "value", columns)
        .withColumns(
            {
                "present": value.isNotNull(),
                "merge_group": F.spark_partition_id() % SKETCH_MERGE_GROUPS,
            }
        )
        .groupBy("field", "present", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            # Hash the value first, because the HLL sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64(value), DISTINCT_SKETCH_BITS).alias("distinct"),
            F.call_function(
                "approx_top_k_accumulate", value, F.lit(MAX_TRACKED_VALUES)
            ).alias("top"),
        )
    )
    merged_sketches_df = partial_sketches_df.groupBy("field", "present").agg(
        F.sum("rows").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct"),
        F.call_function(
            "approx_top_k_combine", F.col("top"), F.lit(MAX_TRACKED_VALUES)
        ).alias("top"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("top"), F.lit(MAX_TRACKED_VALUES)
    )
    frequent_values = F.filter(
        top_k, lambda entry: entry["count"] >= min_frequency * F.col("rows")
    )["item"]
    profile_df = merged_sketches_df.groupBy("field").agg(
        sum_or_zero(F.when(is_present, F.col("rows"))).alias("non_null"),
        sum_or_zero(F.when(~is_present, F.col("rows"))).alias("missing"),
        sum_or_zero(F.when(is_present, F.col("distinct"))).alias("distinct_estimate"),
        F.sort_array(
            F.flatten(F.collect_list(F.when(is_present, frequent_values)))
        ).alias("frequent_values"),
    )
    return fill_missing_fields(profile_df, list(columns)).withColumn(
        "frequent_values", or_empty("frequent_values")
    )


def fill_missing_fields(profile_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the profile with a row for every field, even if the table was empty. Missing counts default to 0."""
    fields_df = profile_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(fields))).alias("field")
    )
    count_cols = [
        name for name, data_type in profile_df.dtypes if data_type == "bigint"
    ]
    return fields_df.join(profile_df, "field", "left").fillna(0, count_cols)
