"""Operators for versioned tables, which store multiple versions of each record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.predicates import compare_time, in_time_range, overlaps
from rollbook.functions.times import Instant, to_epoch_micros
from rollbook.operators.ordering import lead_value, apply_sliced_window


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Partial aggregation before the shuffle prevents skew from hot keys."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(
        F.struct(*value_cols), F.struct(*order_by) if len(order_by) > 1 else order_by[0]
    )
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def get_snapshot_as_of(
    versions_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_deleted: Column,
    as_of: Instant | None = None,
) -> DataFrame:
    """Return the records that exist at ``as_of``, or the latest state by default.

    The first ``order_by`` column must be the version timestamp. A record whose latest version is a
    deletion is excluded rather than falling back to an older version.
    """
    return get_latest_by_key(
        versions_df.filter(in_time_range(order_by[0], None, as_of)), keys, order_by
    ).filter(~is_deleted)


def get_versions_in_window(
    versions_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    start: Instant,
    end: Instant,
) -> DataFrame:
    """Return the versions whose validity interval overlaps a time window.

    ``valid_from`` is the version's timestamp and ``valid_to`` is the next version's. Outside the window,
    only each key's closest version on either side is needed. The rest are pruned before the shuffle,
    so querying a short window of a long history stays cheap.
    """
    if to_epoch_micros(start) > to_epoch_micros(end):
        raise ValueError("the window ends before it starts")
    version = F.struct(*versions_df.columns)
    sort_key = F.struct(*order_by)
    is_before = compare_time(order_by[0], "<", start)
    is_inside = in_time_range(order_by[0], start, end)
    nearest_version = F.when(F.col("_before"), F.max_by(version, sort_key)).otherwise(
        F.min_by(version, sort_key)
    )
    candidates_df = (
        versions_df.withColumn("_before", is_before)
        .groupBy(*keys, "_before", F.when(is_inside, sort_key))
        .agg(nearest_version.alias("_version"))
        .select("_version.*")
    )
    intervals_df = apply_sliced_window(
        candidates_df, keys, order_by, valid_to=lead_value(order_by[0])
    ).withColumn("valid_from", F.col(order_by[0]))
    return intervals_df.filter(overlaps("valid_from", "valid_to", start, end))


def get_latest_and_last_live(
    versions_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_deleted: Column,
) -> DataFrame:
    """Return each key's latest version as ``last`` and its latest non-deleted version, if any, as ``kept``."""
    version = F.struct(*[name for name in versions_df.columns if name not in keys])
    sort_key = F.struct(*order_by)
    return versions_df.groupBy(*keys).agg(
        F.max_by(version, sort_key).alias("last"),
        F.max_by(version, F.when(~is_deleted, sort_key)).alias("kept"),
    )
