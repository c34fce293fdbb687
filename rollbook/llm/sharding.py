"""Shuffle rows uniformly at random into equal-sized shards, using only DataFrame functions.

Under a uniform permutation, the number of rows that each partition sends to each shard follows a
multivariate hypergeometric distribution. Sampling this communication matrix up front avoids a global sort: each
partition is permuted locally and split according to its row of the matrix, the rows are exchanged once, and each
shard is permuted again (Gustedt, "Randomized permutations in a coarse grained parallel environment", 2003).
"""

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.ordering import position_in_partition, with_bisect_right
from rollbook.workspace import materialize

# Partitions are coalesced so that the matrix has at most this many cells, which bounds its broadcast size.
MAX_MATRIX_CELLS = 2**20
_BUCKETS_PER_TASK = 16


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous ``slot`` within it, with every permutation equally likely.

    Shard sizes differ by at most one row, with the larger shards first. Assignment ignores column values, so nulls,
    duplicates and hot keys are distributed like any other rows. The result is deterministic for a given seed and
    input partitioning. If the input is empty or has fewer rows than shards, the trailing shards are empty.
    """
    if not 0 < num_shards <= MAX_MATRIX_CELLS:
        raise ValueError(
            f"shards must be between 1 and {MAX_MATRIX_CELLS}, not {num_shards}"
        )
    alias_to_name = {f"column_{index}": name for index, name in enumerate(df.columns)}
    blocks = materialize(
        df.toDF(*alias_to_name)
        .coalesce(MAX_MATRIX_CELLS // num_shards)
        .withColumn("draw", F.xxhash64(F.lit(seed), F.monotonically_increasing_id()))
        .sortWithinPartitions("draw")
        .select(
            *alias_to_name,
            F.spark_partition_id().alias("block"),
            position_in_partition().alias("position"),
        )
    )
    with_boundaries = blocks.join(F.broadcast(_cuts(blocks, num_shards, seed)), "block")
    sharded = with_bisect_right(
        with_boundaries, "shard", "cuts", F.col("position"), num_shards
    )
    sharded = sharded.withColumn("draw", F.xxhash64(F.lit(seed), "block", "position"))
    input_columns = [
        F.col(alias).alias(name)
        for alias, name in alias_to_name.items()
        if name.lower() not in ("shard", "slot")
    ]
    return _assign_slots(sharded, num_shards).select(*input_columns, "shard", "slot")


def sample_communication_matrix(
    sent: Sequence[int], received: Sequence[int], rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows each sender sends to each receiver under a uniform permutation with these totals."""
    matrix = np.zeros((len(sent), len(received)), np.int64)
    capacities = list(received)
    for sender, remaining in enumerate(sent):
        capacity_after = sum(capacities)
        for receiver, capacity in enumerate(capacities):
            capacity_after -= capacity
            matrix[sender, receiver] = count = sample_hypergeometric(
                capacity, capacity_after, remaining, rng
            )
            capacities[receiver] -= count
            remaining -= count
    return matrix


def sample_hypergeometric(
    num_good: int, num_bad: int, num_draws: int, rng: np.random.Generator
) -> int:
    """Sample the number of good items drawn without replacement. NumPy's own sampler is limited to a billion items.

    Uses inverse transform sampling within 12 standard deviations of the mean; the tail probability beyond that is
    below double precision.
    """
    lower = max(0, num_draws - num_bad)
    upper = min(num_draws, num_good)
    if lower == upper:
        return lower
    mean = num_draws * num_good / (num_good + num_bad)
    radius = 12 * math.sqrt(mean * num_bad / (num_good + num_bad)) + 32
    counts = np.arange(
        max(lower, int(mean - radius)), min(upper, int(mean + radius)), dtype=float
    )
    log_ratios = np.log(
        (num_good - counts)
        * (num_draws - counts)
        / ((counts + 1) * (num_bad - num_draws + counts + 1))
    )
    log_weights = np.concatenate([[0], np.cumsum(log_ratios)])
    cumulative_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
    return int(counts[0]) + int(
        np.searchsorted(cumulative_weights, rng.random() * cumulative_weights[-1])
    )


def _cuts(blocks: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Return the shard boundaries of each block: the position at which the rows for each shard end."""
    block_sizes = dict(blocks.groupBy("block").count().collect())
    sent = [
        block_sizes.get(block, 0) for block in range(max(block_sizes, default=0) + 1)
    ]
    base_size, remainder = divmod(sum(sent), num_shards)
    received = [base_size + (shard < remainder) for shard in range(num_shards)]
    boundaries = sample_communication_matrix(
        sent, received, np.random.default_rng(seed)
    ).cumsum(axis=1)
    literal = F.from_json(
        F.lit(json.dumps(boundaries.tolist())), "array<array<bigint>>"
    )
    return blocks.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(literal).alias("block", "cuts")
    )


def _assign_slots(sharded: DataFrame, num_shards: int) -> DataFrame:
    """Number each shard's rows by their random ``draw``, in buckets so that no single task sorts a whole shard.

    The bucket count is a small multiple of the number of shards and shuffle partitions, which bounds the broadcast.
    """
    num_partitions = int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = sharded.withColumn(
        "bucket",
        F.pmod(
            "draw", F.lit(math.ceil(_BUCKETS_PER_TASK * num_partitions / num_shards))
        ),
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("bucket"))
    offsets = (
        bucketed.groupBy("shard", "bucket")
        .count()
        .withColumn("first_slot", running_count - F.col("count"))
    )
    rank = F.row_number().over(
        Window.partitionBy("shard", "bucket").orderBy("draw", "block", "position")
    )
    return bucketed.join(F.broadcast(offsets), ["shard", "bucket"]).withColumn(
        "slot", F.col("first_slot") + rank - 1
    )
