"""Test that sliced windows match standard window functions without processing a hot key in a single task."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rollbook.operators import ordering
from rollbook.operators.listing import Pager, list_records, paginate
from rollbook.operators.statistics import describe_numbers
from tests.support import assert_same_rows, get_executed_plan, to_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    choice = random.Random(1).choice
    data = [
        (
            choice(["hot"] * 4 + [None] * 3 + [f"k{i % 40}"]),
            i,
            choice([None, -2, 0, 5, i]),
        )
        for i in range(600)
    ]
    return spark.createDataFrame(data, "key string, position int, value int")


@pytest.fixture(
    params=[(10**6, 2**20), (1, 2**20), (1, 0)],
    ids=["one slice", "many slices", "nothing broadcast"],
)
def slicing(request, many_partitions, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", request.param[0])
    monkeypatch.setattr(
        "rollbook.operators.joins.MAX_BROADCAST_BYTES", request.param[1]
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_matches_window_functions(rows, keys, slicing):
    amount = F.zeroifnull("value")
    window = Window.partitionBy(*keys).orderBy("position")
    result_df = ordering.apply_sliced_window(
        rows,
        keys,
        ["position"],
        number=ordering.row_number(),
        running=ordering.running_sum(amount),
        total=ordering.group_sum(amount),
        greatest=ordering.preceding_max("value"),
        before=ordering.lag_value("value"),
        after=ordering.lead_value("value"),
    )
    expected_df = rows.select(
        "*",
        F.row_number().over(window),
        F.sum(amount).over(window),
        F.sum(amount).over(Window.partitionBy(*keys)),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lag("value").over(window),
        F.lead("value").over(window),
    )
    assert_same_rows(result_df, to_tuples(expected_df))


def test_hot_key_is_distributed_across_partitions(spark):
    result_df = ordering.apply_sliced_window(
        spark.range(7000).withColumn("key", F.lit("hot")),
        ["key"],
        ["id"],
        n=ordering.row_number(),
    )
    partition_stats = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count("n"), F.max(F.col("n") - F.col("id")))
        .collect()
    )
    assert all(size < 1500 and offset == 1 for _, size, offset in partition_stats)


@pytest.mark.parametrize(
    "key",
    ["id DIV 9", "least(id, 3000)"],
    ids=["ordinary keys", "a hot key among them"],
)
def test_rows_are_shuffled_once(spark, key):
    df = spark.range(7000).selectExpr("id", f"{key} AS key")
    plan = get_executed_plan(
        ordering.apply_sliced_window(
            df, ["key"], ["id"], from_files=True, before=ordering.lag_value("id")
        )
    )
    assert len(re.findall(r"(?<!Broadcast)Exchange ", plan)) == 1


def test_row_numbering_respects_sort_order_and_avoids_single_partition(rows):
    numbered_df = ordering.numbered(rows, [F.desc("position")], "n")
    assert all(row.n == 600 - row.position for row in numbered_df.collect())
    assert "SinglePartition" not in get_executed_plan(numbered_df)


def test_empty_input_returns_no_rows(rows):
    assert ordering.numbered(rows.limit(0), ["position"], "n").count() == 0
    assert (
        ordering.apply_sliced_window(
            rows.limit(0), ["key"], ["position"], n=ordering.row_number()
        ).count()
        == 0
    )


def test_paginate_assigns_page_number_and_slot(rows):
    assert all(
        row.position == (row.page_no - 1) * 7 + row.slot - 1
        for row in paginate(rows, ["position"], 7).collect()
    )


@pytest.mark.parametrize("rows_per_second", [1, 20_000], ids=["spread", "bursts"])
def test_offset_pagination_deduplicates_ids(spark, rows_per_second):
    entries_df = spark.range(30_000).withColumn(
        "time", F.timestamp_seconds(F.floor(F.col("id") / rows_per_second))
    )
    pager = Pager(entries_df.union(entries_df), "time", "id")
    pages_df = pager.pages(
        {"a": 0, "b": 19_999, "c": 29_999, "d": 30_000}, limit=2
    ).select("page", "row_index", "id")
    assert pager.row_count() == 30_000
    assert sorted(to_tuples(pages_df)) == [
        (page, n, n) for page, n in zip("aabbc", (0, 1, 19_999, 20_000, 29_999))
    ]


def test_outlier_timestamp_does_not_force_full_sort_when_paging(spark, monkeypatch):
    monkeypatch.delattr(ordering, "numbered")
    seconds = F.when(F.col("id") == 29_999, 10**11).otherwise(F.col("id"))
    pager = Pager(
        spark.range(30_000).withColumn("time", F.timestamp_seconds(seconds)),
        "time",
        "id",
    )
    assert to_tuples(
        pager.pages({"deep": 20_000}, limit=1).select("row_index", "id")
    ) == [(20_000, 20_000)]


@pytest.mark.parametrize("limit", [5, 20_000, None])
def test_list_records_sorts_nulls_last_and_limits_after_filtering(rows, limit):
    result_df = list_records(
        rows,
        {"at": F.col("position")},
        ["~value", "position"],
        ["position < 50"],
        limit,
    )
    filtered_rows = [row for row in rows.collect() if row.position < 50]
    sorted_rows = sorted(
        filtered_rows,
        key=lambda row: (row.value is None, -(row.value or 0), row.position),
    )[:limit]
    assert sorted(to_tuples(result_df)) == [
        (row_no, row.position) for row_no, row in enumerate(sorted_rows, 1)
    ]
    assert result_df.dtypes[0] == ("row_no", "bigint")


def test_statistics_match_numpy(rows):
    expected = []
    for key, size, values in (
        rows.groupBy("key").agg(F.count("*"), F.collect_list("value")).collect()
    ):
        stddev = float(np.std(values, ddof=1)) if len(values) > 1 else None
        percentiles = (
            np.percentile(values, [0, 0, 25, 99, 100, 100]).tolist()
            if values
            else [None] * 6
        )
        expected.append(
            (
                key,
                len(values),
                size - len(values),
                float(np.mean(values)) if values else None,
                stddev,
                *percentiles,
            )
        )
    assert_same_rows(
        describe_numbers(rows, ["key"], F.col("value"), (0, 25, 99, 100)), expected
    )


def test_percentiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "v int")
    assert describe_numbers(df, [], F.col("v"), [90]).first().p90 == pytest.approx(7.9)
