"""Apply atomic requests that each remove the first remaining match for each of their keys from a list.

A request depends on earlier ones only through the remaining item count (``stock``) of each key. A single-key request
succeeds if any item is left, so its position among that key's consumers determines the outcome. A multi-key request
is accepted once every key has enough stock for all earlier requests that might succeed, and rejected once any key is
exhausted by those certain to succeed. Both checks are running sums per key, computed in parallel. Only the requests
still unresolved after that are replayed sequentially against a counter per key. Requests not linked through contended
keys form separate connected components (``contest``), which separate tasks can replay, even within one owner.

Owners have a unique ``name`` and ``items``. Requests have ``name``, ``request_id`` and ``keys``.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.arrays import or_empty, sorted_set
from rollbook.functions.expressions import null_as_false
from rollbook.operators.joins import join_skewed_lookup
from rollbook.operators.ordering import running_sum, apply_sliced_window
from rollbook.workspace import checkpoint_df, checkpoint_with_metrics

# The first pass accepts requests certain to succeed; the second rejects those that need a key exhausted by them.
SCREENING_PASSES = 2

_ITEM_KEY = ["name", "key"]


class RemovalResult(NamedTuple):
    """Each owner's remaining ``items``, and the rejected requests with their ``missing_keys``."""

    remaining: DataFrame
    rejected: DataFrame


def remove_once(
    owners: DataFrame,
    requests: DataFrame,
    key_of: Callable[[Column], Column],
    passes: int = SCREENING_PASSES,
) -> RemovalResult:
    """Apply requests in order. Null lists are treated as empty, null elements dropped and request keys deduplicated."""
    owners = checkpoint_df(
        owners.select("name", F.array_compact(or_empty("items")).alias("items"))
    )
    items_df = owners.select(
        "name", F.posexplode("items").alias("place", "item")
    ).withColumn("key", key_of(F.col("item")))
    stock_df = items_df.groupBy(*_ITEM_KEY).agg(
        F.count("*").alias("stock"), F.min("place").alias("key_no")
    )
    matched_requests_df = join_skewed_lookup(
        requests, owners.select("name"), ["name"], "left_semi"
    ).withColumn("keys", sorted_set("keys"))
    # A claim is one (request, key) pair. ``takes`` is whether it consumes an item if one is left, or null if unresolved.
    is_single_key = F.when(F.size("keys") == 1, True).alias("takes")
    claims = matched_requests_df.select(
        "name", "request_id", is_single_key, F.explode("keys").alias("key")
    )
    claims, has_unresolved = _counted(
        join_skewed_lookup(claims, stock_df, _ITEM_KEY).fillna({"stock": 0})
    )
    for resolve in [*[_screen_requests] * passes, _resolve_conflicts_sequentially]:
        if has_unresolved:
            decisions_df = claims.join(
                resolve(claims.filter(F.col("takes").isNull())), "request_id", "left"
            )
            claims, has_unresolved = _counted(
                decisions_df.withColumn("takes", F.coalesce("takes", "accepted"))
            )

    missing_by_request = claims.filter(F.col("left_at_most") <= 0).groupBy(
        "name", "request_id"
    )
    removal_counts_df = claims.groupBy(*_ITEM_KEY).agg(
        F.count_if("takes").alias("takers")
    )
    occurrence_number = F.row_number().over(
        Window.partitionBy(*_ITEM_KEY).orderBy("place")
    )
    remaining_df = (
        join_skewed_lookup(
            items_df.withColumn("turn", occurrence_number), removal_counts_df, _ITEM_KEY
        )
        .filter(F.col("turn") > F.zeroifnull("takers"))
        .groupBy("name")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "item")))["item"].alias(
                "kept"
            )
        )
    )
    return RemovalResult(
        owners.join(remaining_df, "name", "left").select(
            "name", or_empty("kept").alias("items")
        ),
        missing_by_request.agg(
            F.sort_array(F.collect_list("key")).alias("missing_keys")
        ),
    )


def _counted(claims: DataFrame) -> tuple[DataFrame, bool]:
    """Return the claims with upper and lower bounds on their key's remaining stock, and whether any is unresolved."""
    min_consumed = null_as_false(F.col("takes")).cast("int")
    max_consumed = F.coalesce("takes", F.lit(True)).cast("int")
    claims = claims.select(*_ITEM_KEY, "request_id", "takes", "stock", "key_no")
    bounds_df = apply_sliced_window(
        claims,
        _ITEM_KEY,
        ["request_id"],
        surely=running_sum(min_consumed),
        maybe=running_sum(max_consumed),
    ).withColumns(
        {
            "left_at_most": F.col("stock") - F.col("surely") + min_consumed,
            "left_at_least": F.col("stock") - F.col("maybe") + max_consumed,
        }
    )
    bounds_df, metrics = checkpoint_with_metrics(
        bounds_df, open=F.count_if(F.col("takes").isNull())
    )
    return bounds_df, metrics["open"] > 0


def _screen_requests(claims: DataFrame) -> DataFrame:
    is_accepted = F.when(F.min("left_at_most") <= 0, False).when(
        F.min("left_at_least") > 0, True
    )
    return claims.groupBy("request_id").agg(is_accepted.alias("accepted"))


def contests(claims: DataFrame) -> DataFrame:
    """Label each ``request_id`` with its connected component (``contest``), where shared keys connect requests.

    Each key starts as its own component. In each pass, a component takes the label of the lowest-hash component it
    shares a request with. The hash is reseeded every pass, so the number of passes is logarithmic for any chain.
    """
    labels_df = claims.select("request_id", F.xxhash64(*_ITEM_KEY).alias("contest"))
    for seed in count():
        priority = F.struct(F.xxhash64(F.lit(seed), "contest").alias("lot"), "contest")
        requests_df, metrics = checkpoint_with_metrics(
            labels_df.groupBy("request_id").agg(
                F.collect_set("contest").alias("contests"),
                F.min(priority).alias("least"),
            ),
            divided=F.count_if(F.size("contests") > 1),
        )
        labels_df = requests_df.select(
            "request_id", "least", F.explode("contests").alias("contest")
        )
        if not metrics["divided"]:
            return labels_df.drop("least")
        label_mapping_df = labels_df.groupBy("contest").agg(
            F.min("least")["contest"].alias("merged")
        )
        labels_df = join_skewed_lookup(labels_df, label_mapping_df, ["contest"]).select(
            "request_id", F.col("merged").alias("contest")
        )


def _resolve_conflicts_sequentially(claims: DataFrame) -> DataFrame:
    """Resolve each component's requests in order. Requests are streamed; only a counter per key is kept in memory."""

    def replay_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_component, consumed = None, Counter()
        for batch in batches:
            accepted = []
            for *component, request_claims in zip(
                *[batch[name].to_pylist() for name in ("name", "contest", "wanted")]
            ):
                if component != current_component:
                    current_component, consumed = component, Counter()
                accepted.append(
                    all(
                        consumed[claim["key_no"]] < claim["left_at_most"]
                        for claim in request_claims
                    )
                )
                if accepted[-1]:
                    consumed.update(claim["key_no"] for claim in request_claims)
            yield pa.record_batch(
                {
                    "request_id": batch["request_id"],
                    "accepted": pa.array(accepted, pa.bool_()),
                }
            )

    # A key with enough stock for every possible claim cannot affect an outcome, so it does not connect requests.
    contended_keys_df = (
        claims.filter(F.col("left_at_least") <= 0).select(*_ITEM_KEY).distinct()
    )
    collected_claims = F.collect_list(F.struct("key_no", "left_at_most")).alias(
        "wanted"
    )
    return (
        claims.groupBy("name", "request_id")
        .agg(collected_claims)
        .join(
            contests(
                join_skewed_lookup(claims, contended_keys_df, _ITEM_KEY, "left_semi")
            ),
            "request_id",
            "left",
        )
        .withColumn("contest", F.coalesce("contest", "request_id"))
        .repartition("name", "contest")
        .sortWithinPartitions("name", "contest", "request_id")
        .mapInArrow(replay_requests, "request_id bigint, accepted boolean")
    )
