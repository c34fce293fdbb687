import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.operators import histograms
from rollbook.operators.histograms import build_refined_histogram
from rollbook.operators.statistics import describe_numbers
from tests.support import assert_same_rows, to_tuples


@pytest.fixture
def narrowing(monkeypatch):
    monkeypatch.setattr(histograms, "MAX_SORTED_VALUES", 20)
    monkeypatch.setattr(histograms, "FAN_OUT", 32)


def test_refined_histogram_percentiles_match_full_sort(
    spark, narrowing, many_partitions
):
    rng = random.Random(1)
    percentiles = (0, 1, 50, 90, 100)
    groups = {
        "both signs": [rng.gauss(0, 1) for _ in range(900)] + [0.0, -0.0] * 30,
        "all magnitudes": [10 ** rng.uniform(-320, 100) for _ in range(900)],
        "crowded": [1000 + rng.random() ** 9 for _ in range(3000)],
        None: [7.0] * 900 + [7.000001, 6.9],
        "pair": [1.0, 2.0],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]
    stats_df = describe_numbers(
        spark.createDataFrame(rows, "key string, v double"),
        ["key"],
        F.col("v"),
        percentiles,
    )
    expected = [
        (
            group,
            len(v),
            1,
            statistics.mean(v),
            statistics.stdev(v),
            min(v),
            *np.percentile(v, percentiles).tolist(),
            max(v),
        )
        for group, v in groups.items()
    ]
    assert_same_rows(stats_df, [*expected, ("empty", 0, 1, *[None] * 9)])


def test_adjacent_and_extreme_doubles_get_separate_buckets(spark, narrowing):
    values = [
        -math.inf,
        -1.7e308,
        -5e-324,
        5e-324,
        *[1 + step * 2**-52 for step in range(300)],
        1.7e308,
        math.inf,
    ]
    df = spark.createDataFrame(
        [(value,) for value in [*values, math.nan]], "_value double"
    )
    target_ranks = [0, 1, 2, 3, 150, 304, 305]
    buckets = to_tuples(
        build_refined_histogram(df, [], [*map(F.lit, target_ranks)]).select(
            "_through", "_low", "_high"
        )
    )
    assert {(rank + 1, values[rank], values[rank]) for rank in target_ranks} < set(
        buckets
    )


def test_sorts_only_values_near_target_rank(spark, monkeypatch):
    monkeypatch.setattr(histograms, "MAX_SORTED_VALUES", 100)
    df = spark.range(500_000).select(F.col("id").cast("double").alias("_value"))
    buckets = to_tuples(
        build_refined_histogram(df, [], [F.floor(F.col("_total") / 2)]).select(
            "_low", "_high"
        )
    )
    assert (250_000, 250_000) in buckets and len(buckets) < 1500
