import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_extra_columns
from tests.support import assert_same_rows, get_executed_plan, to_tuples


def assert_contiguous_positions(positions, num_rows, num_shards):
    assert sorted(positions) == sorted(
        (row % num_shards, row // num_shards) for row in range(num_rows)
    )


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    frequencies = Counter(sample_hypergeometric(6, 9, 5, rng) for _ in range(10_000))
    for count in range(6):
        expected_probability = (
            math.comb(6, count) * math.comb(9, 5 - count) / math.comb(15, 5)
        )
        assert frequencies[count] / 10_000 == pytest.approx(
            expected_probability, abs=0.015
        )


def test_hypergeometric_sampling_scales_to_a_trillion_rows():
    rng = np.random.default_rng(2)
    samples = [
        sample_hypergeometric(25 * 10**10, 75 * 10**10, 10**6, rng) for _ in range(400)
    ]
    assert np.mean(samples) == pytest.approx(250_000, abs=100) and np.std(
        samples
    ) == pytest.approx(433, rel=0.15)


def test_communication_matrix_distribution_matches_uniform_permutation():
    rng = np.random.default_rng(3)
    matrices = [
        sample_communication_matrix([2, 0, 1, 3], [3, 2, 1], rng) for _ in range(4000)
    ]
    assert all(
        m.sum(axis=1).tolist() == [2, 0, 1, 3] and m.sum(axis=0).tolist() == [3, 2, 1]
        for m in matrices
    )
    for cells, frequency in Counter(
        tuple(matrix.ravel()) for matrix in matrices
    ).items():
        expected_probability = (
            (2 * 6)
            * (6 * 2)
            / math.factorial(6)
            / math.prod(map(math.factorial, cells))
        )
        assert frequency / 4000 == pytest.approx(expected_probability, abs=0.025)


def test_shard_and_slot_are_independent_of_input_order(spark, many_partitions):
    sharded_df = shuffle_into_shards(spark.range(12_001, numPartitions=5), 4)
    rows = to_tuples(sharded_df)
    assert sorted(row[0] for row in rows) == list(range(12_001))
    assert_contiguous_positions([row[1:] for row in rows], 12_001, 4)
    cell_counts = Counter(
        (row_id // 1201, shard, slot // 601) for row_id, shard, slot in rows
    )
    chi_square = sum((count - 60) ** 2 / 60 for count in cell_counts.values())
    assert len(cell_counts) == 200 and 110 < chi_square < 240
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_executed_plan(sharded_df)
    )


def test_single_shard_of_identical_rows_avoids_partition_skew(spark, many_partitions):
    sharded_df = shuffle_into_shards(
        spark.range(7000).select(F.lit("same").alias("text")), 1
    )
    partition_stats = (
        sharded_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("slot"))
        .collect()
    )
    assert all(size < 2000 for _, size, _ in partition_stats)


def test_shuffle_is_deterministic_per_seed(spark):
    first, same_seed, other_seed = (
        sorted(to_tuples(shuffle_into_shards(spark.range(50), 3, seed)))
        for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed


@pytest.mark.parametrize(
    ("texts", "shards"), [(EDGE_CASE_TEXTS * 2, 3), (EDGE_CASE_TEXTS, 24), ([], 2)]
)
def test_edge_case_rows(spark, texts, shards):
    df = documents(spark, texts, [None] * len(texts))
    df = with_extra_columns(
        df, "shard SLOT block position draw bucket cuts count column_1"
    )
    sharded_df = shuffle_into_shards(df, shards)
    assert_same_rows(
        sharded_df.drop("shard", "slot"), to_tuples(df.drop("shard", "SLOT"))
    )
    assert_contiguous_positions(
        to_tuples(sharded_df.select("shard", "slot")), len(texts), shards
    )
