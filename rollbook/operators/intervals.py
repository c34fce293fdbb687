"""Time intervals from ``start`` to ``end``. Intervals with zero or negative length, or a null bound, are empty."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.expressions import aliased, null_as_false, record
from rollbook.operators.joins import join_skewed_lookup
from rollbook.operators.ordering import preceding_max, running_sum, apply_sliced_window
from rollbook.operators.reshape import union_by_name
from rollbook.workspace import checkpoint_df


def merged(spans: DataFrame, keys: Sequence[str], **totals: Column) -> DataFrame:
    """Merge overlapping or adjacent intervals per key, and assign each a 1-based ``number`` in chronological order.

    Each of the ``totals`` must be a sum, minimum or maximum of the column with the same name.
    """
    aggregations = aliased({"end": F.max("end"), **totals})
    longest_df = (
        spans.filter(F.col("end") > F.col("start"))
        .groupBy(*keys, "start")
        .agg(*aggregations)
    )
    max_end_df = apply_sliced_window(
        longest_df, keys, ["start"], reached=preceding_max("end")
    )
    starts_new_interval = ~null_as_false(F.col("start") <= F.col("reached"))
    numbered_df = apply_sliced_window(
        max_end_df, keys, ["start"], number=running_sum(starts_new_interval.cast("int"))
    )
    return numbered_df.groupBy(*keys, "number").agg(
        F.min("start").alias("start"), *aggregations
    )


def intersect_intervals(
    spans: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each interval's row once per overlap with ``other_df`` on the same key, clipped to that overlap.

    Avoids a per-key cross join: the other intervals are merged and numbered, and running counts of their starts and
    ends give the range of numbers that each interval overlaps. The cost therefore scales with the output size.
    """
    merged_df = checkpoint_df(merged(other_df, keys))
    spans = checkpoint_df(spans.withColumn("span_id", F.monotonically_increasing_id()))
    boundaries = F.inline(
        F.array(
            *[
                record(time=F.col(bound), edge=F.lit(bound))
                for bound in ("start", "end")
            ]
        )
    )
    is_other = F.col("span_id").isNull()
    is_start = F.col("edge") == "start"
    timeline_df = apply_sliced_window(
        union_by_name(
            [
                merged_df.select(*keys, boundaries),
                spans.select(*keys, "span_id", boundaries),
            ]
        ),
        keys,
        ["time", "span_id", "edge"],
        begun=running_sum((is_other & is_start).cast("int")),
        ended=running_sum((is_other & ~is_start).cast("int")),
    )
    first_overlap = F.max(F.when(is_start, F.col("ended") + 1))
    last_overlap = F.max(F.when(~is_start, F.col("begun")))
    ranges_df = (
        timeline_df.filter(~is_other)
        .groupBy("span_id")
        .agg(first_overlap.alias("first"), last_overlap.alias("last"))
    )
    matched_df = spans.join(
        ranges_df.filter(F.col("first") <= F.col("last")), "span_id"
    )
    matched_df = matched_df.withColumn("number", F.explode(F.sequence("first", "last")))
    overlaps_df = join_skewed_lookup(
        matched_df,
        merged_df.withColumnsRenamed({"start": "cover_start", "end": "cover_end"}),
        [*keys, "number"],
    )
    overlaps_df = overlaps_df.withColumns(
        {
            "start": F.greatest("start", "cover_start"),
            "end": F.least("end", "cover_end"),
        }
    )
    return overlaps_df.filter(F.col("end") > F.col("start")).select(
        *spans.drop("span_id").columns
    )


def find_interval_gaps(
    spans: DataFrame, subintervals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the maximal gaps in each key's single interval that no subinterval covers. Subintervals may overlap."""
    # Add the interval's bounds as zero-length sentinels, so that every gap lies between two subintervals.
    sentinels = F.array(
        *[record(start=F.col(bound), end=F.col(bound)) for bound in ("start", "end")]
    )
    combined_df = union_by_name(
        [
            subintervals_df.select(*keys, "start", "end"),
            spans.select(*keys, F.inline(sentinels)),
        ]
    )
    longest_df = combined_df.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    gaps_df = apply_sliced_window(
        longest_df, keys, ["start"], reached=preceding_max("end")
    ).filter(F.col("start") > F.col("reached"))
    return gaps_df.select(
        *keys, F.col("reached").alias("start"), F.col("start").alias("end")
    )
