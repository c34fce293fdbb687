"""Equi-joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.arrays import or_empty
from rollbook.functions.expressions import all_of, sum_or_zero
from rollbook.workspace import checkpoint_with_metrics

MAX_BROADCAST_BYTES = 64 * 2**20
# Per-row overhead in a join's hash table, excluding the row's values.
_HASH_ENTRY_BYTES = 80


def join_skewed_lookup(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
    which is not the case for a side that was just aggregated by the same keys. A null-safe join
    partitions by different expressions than any aggregation, so both sides always get their own
    shuffle. Nothing is broadcast unless Spark finds it small enough.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return skewed_df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is within the threshold. Otherwise the join shuffles."""
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def measured(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint only if its measured size is small enough."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _HASH_ENTRY_BYTES
    checkpointed_df, metrics = checkpoint_with_metrics(
        df.withColumn("_bytes", row_bytes), size=sum_or_zero("_bytes")
    )
    return broadcast_if_small(checkpointed_df.drop("_bytes"), metrics["size"])


def attach_children(
    parents_df: DataFrame,
    children_df: DataFrame,
    key: str,
    child_value: Column,
    output_column: str,
) -> DataFrame:
    """Add to each parent a sorted array of ``child_value`` for its children, or an empty array if it has none.

    Orphaned children are dropped before the arrays are collected.
    """
    matched_df = join_skewed_lookup(
        children_df, parents_df.select(key), [key], "left_semi"
    )
    collected_df = matched_df.groupBy(key).agg(
        F.sort_array(F.collect_list(child_value)).alias(output_column)
    )
    return parents_df.join(collected_df, key, "left").withColumn(
        output_column, or_empty(output_column)
    )


def first_ending_with(wanted: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add to each row the minimum ``match`` in its ``scope`` whose ``text`` ends with its non-empty ``fragment``.

    Comparing every fragment with every text in its scope is quadratic in a large scope. Instead, each text is
    exploded into its suffixes of only the lengths requested in that scope. These are prefiltered by hash, which
    keeps the lookup side small enough to broadcast up to a point; the final join compares the exact strings.
    """
    fragment_hash = F.xxhash64("scope", "fragment").alias("piece_hash")
    requests_df = wanted.select(
        "scope", fragment_hash, F.length("fragment").alias("length")
    ).filter(F.col("length") > 0)
    requests_df = measured(requests_df.distinct())
    suffixes_df = _explode_requested_lengths(candidates, requests_df).withColumn(
        "fragment", F.right("text", "length")
    )
    prefiltered_df = join_skewed_lookup(
        suffixes_df.select("scope", "fragment", "match", fragment_hash),
        requests_df,
        ["piece_hash"],
        "left_semi",
    )
    first_matches_df = prefiltered_df.groupBy("scope", "fragment").agg(
        F.min("match").alias("match")
    )
    return join_skewed_lookup(wanted, first_matches_df, ["scope", "fragment"])


def _explode_requested_lengths(
    candidates: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Return one row per text and ``length`` requested in its scope, skipping lengths that exceed the text's."""
    lengths_df = requests_df.groupBy("scope").agg(
        F.collect_set("length").alias("lengths")
    )
    return (
        join_skewed_lookup(candidates, lengths_df, ["scope"], "inner")
        .select("scope", "text", "match", F.explode("lengths").alias("length"))
        .filter(F.col("length") <= F.length("text"))
    )
