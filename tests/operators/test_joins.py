import random
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from rollbook.operators import removals as removals_module
from rollbook.operators.hierarchy import build_ancestor_chains
from rollbook.operators.containment import first_containing
from rollbook.operators.joins import first_ending_with, join_skewed_lookup
from rollbook.operators.removals import contests, remove_once
from rollbook.plans.requests import updates
from rollbook.session import overriding
from tests import by_hand
from tests.support import assert_same_rows, get_executed_plan, to_tuples


def test_skew_join_splits_hot_key_against_aggregated_lookup(spark, many_partitions):
    skewed_df = spark.range(30_000, numPartitions=6).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("k"), "id"
    )
    lookup_df = skewed_df.groupBy("k").count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overriding(spark, skew_conf):
        assert "skew=true" in get_executed_plan(
            join_skewed_lookup(skewed_df, lookup_df, ["k"])
        )


@pytest.mark.parametrize(
    ("search", "test"),
    [(first_ending_with, str.endswith), (first_containing, str.__contains__)],
)
@pytest.mark.parametrize("broadcast_bytes", [0, 2**20], ids=["shuffled", "broadcast"])
def test_substring_searches_match_brute_force(
    spark, many_partitions, monkeypatch, search, test, broadcast_bytes
):
    monkeypatch.setattr("rollbook.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)

    def generate_text(max_length):
        return "".join(rng.choices("ab🙂", k=rng.randint(0, max_length)))

    queries = [(rng.choice("xyz"), generate_text(4)) for _ in range(80)] + [("x", None)]
    candidates = [
        (rng.choice("xyw"), generate_text(7), match_id) for match_id in range(40)
    ] + [("x", None, -1)]
    expected = {}
    for scope, fragment in queries:
        for candidate_scope, text, match_id in candidates:
            if candidate_scope == scope and fragment and text and test(text, fragment):
                expected.setdefault((scope, fragment), match_id)
    matches_df = search(
        spark.createDataFrame(queries, "scope string, fragment string"),
        spark.createDataFrame(candidates, "scope string, text string, match int"),
    )
    assert_same_rows(matches_df, [(*query, expected.get(query)) for query in queries])
    assert ("Broadcast" in get_executed_plan(matches_df)) == bool(broadcast_bytes)


def test_ancestor_chains_have_no_depth_limit_and_stop_at_cycles(spark, monkeypatch):
    # The chains exceed this threshold as they grow, exercising both broadcast and shuffle joins.
    monkeypatch.setattr("rollbook.operators.joins.MAX_BROADCAST_BYTES", 2**20)
    parents = {n: n + 1 for n in range(-1000, 150)} | {
        150: 140,
        200: 200,
        300: 999,
        400: None,
    }
    nodes_df = spark.createDataFrame(
        [(name, "folders", parent) for name, parent in parents.items()],
        "name int, kind string, parent int",
    )
    chains = dict(
        to_tuples(
            build_ancestor_chains(nodes_df).select(
                "name", F.col("chain.name").alias("chain")
            )
        )
    )
    assert chains[-1000] == list(range(-1000, 151))
    assert chains[145] == [*range(145, 151), *range(140, 145)]
    assert [chains[name] for name in (200, 300, 400)] == [[200], [300], [400]]


@pytest.mark.parametrize("passes", [0, 2])
def test_removals_are_independent_of_pass_count_before_replay(spark, passes):
    owners_df = spark.createDataFrame(
        [("s", ["a1", "b1", "a2", None, "c1", "d1"]), ("t", None)],
        "name string, items array<string>",
    )
    key_lists = [
        ["a", "x"],
        ["a", "a"],
        ["b"],
        ["a", "b"],
        None,
        ["b"],
        ["x"],
        ["c", "a"],
        ["a"],
        ["c", "d"],
    ]
    requests = [("s", i, keys) for i, keys in enumerate(key_lists)] + [
        ("t", 20, ["a"]),
        ("unknown", 21, ["a"]),
    ]
    requests_df = spark.createDataFrame(
        requests, "name string, request_id long, keys array<string>"
    )
    removals = remove_once(
        owners_df, requests_df, lambda item: F.substring(item, 1, 1), passes
    )
    assert sorted(to_tuples(removals.remaining)) == [("s", ["d1"]), ("t", [])]
    missing_keys = {
        0: ["x"],
        3: ["b"],
        5: ["b"],
        6: ["x"],
        8: ["a"],
        9: ["c"],
        20: ["a"],
    }
    assert dict(to_tuples(removals.rejected.drop("name"))) == missing_keys


def test_replay_matches_sequential_reference_on_edge_cases(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(updates, "remove_once", partial(remove_once, passes=0))
    result = updates.share_clients_remove_once(spark, awkward_dir)
    assert_same_rows(result, by_hand.share_clients_remove_once(awkward_dir))


def test_chained_removal_conflicts_are_resolved_in_request_order(spark):
    owners_df = spark.range(1).select(
        F.lit("s").alias("name"), F.sequence(F.lit(0), F.lit(3000)).alias("items")
    )
    keys = F.array("id", F.col("id") + 1).cast("array<int>").alias("keys")
    requests_df = spark.range(3000).select(
        F.lit("s").alias("name"), F.col("id").alias("request_id"), keys
    )
    removals = remove_once(owners_df, requests_df, lambda item: item)
    assert to_tuples(removals.remaining) == [("s", [3000])]
    assert sorted(to_tuples(removals.rejected)) == [
        ("s", i, [i]) for i in range(1, 3000, 2)
    ]


def test_single_key_removals_take_one_pass_regardless_of_volume(spark, monkeypatch):
    pass_spy = Mock(wraps=removals_module._counted)
    monkeypatch.setattr(removals_module, "_counted", pass_spy)
    owners_df = spark.range(1).selectExpr(
        "'s' AS name", "transform(sequence(0L, 99999L), n -> n DIV 2) AS items"
    )
    requests_df = spark.range(100_000).selectExpr(
        "'s' AS name", "id AS request_id", "array(id DIV 4) AS keys"
    )
    removals = remove_once(owners_df, requests_df, lambda item: item)
    assert removals.remaining.first()["items"] == [
        i // 2 for i in range(50_000, 100_000)
    ]
    assert removals.rejected.count() == 50_000 and pass_spy.call_count == 1


def test_finds_substrings_of_varying_length_with_common_prefix(spark):
    text = "".join(random.Random(3).choices("abcdefgh", k=700))
    queries_df = spark.createDataFrame(
        [("x", text[9:end]) for end in range(100, 500)], "scope string, fragment string"
    )
    matches_df = first_containing(
        queries_df,
        spark.createDataFrame([("x", text, 1)], "scope string, text string, match int"),
    )
    assert {row.match for row in matches_df.collect()} == {1}


def test_requests_of_one_owner_split_into_connected_components_by_shared_keys(spark):
    keys = F.explode(
        F.array(
            "id", F.when(F.col("id") % 50 < 49, F.col("id") + 1).otherwise(F.col("id"))
        )
    )
    claims_df = spark.range(400).select(
        F.lit("share").alias("name"), F.col("id").alias("request_id"), keys.alias("key")
    )
    components_df = (
        contests(claims_df)
        .groupBy("contest")
        .agg(F.min("request_id"), F.max("request_id"), F.count("*"))
    )
    assert_same_rows(
        components_df.drop("contest"),
        [(first_id, first_id + 49, 50) for first_id in range(0, 400, 50)],
    )
