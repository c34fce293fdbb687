"""Apply ordered edits to the labels and lists of resources.

The result is the same as applying the edits sequentially, but they are never replayed: that would
put all requests for a hot resource in one task. The final state of each label, member or endpoint
depends only on the last request that references it, which can be computed with an aggregation.

Resources are unique by ``name``. Requests have a ``request_id`` and their target's ``name``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.arrays import count_of, or_empty, set_difference, sorted_set
from rollbook.functions.expressions import null_as_false, record
from rollbook.operators.joins import attach_children, join_skewed_lookup
from rollbook.operators.reshape import union_by_name
from rollbook.operators.versions import get_latest_by_key

CONNECTIONS_PER_ENDPOINT = 2


def edit_labels(resources_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Upsert each request's ``update_labels``, then delete its ``remove_labels``. Output labels are sorted by key."""

    def to_upsert(entry: Column) -> Column:
        return record(key=entry["key"], value=entry["value"], removed=F.lit(False))

    def to_tombstone(key: Column) -> Column:
        return record(key=key, value=F.lit(None).cast("string"), removed=F.lit(True))

    upserts = or_empty(F.transform(F.map_entries("update_labels"), to_upsert))
    tombstones = F.transform(sorted_set("remove_labels"), to_tombstone)
    labels_df = _resolve_latest_edits(
        resources_df.select(
            "name", F.inline(F.transform(F.map_entries("labels"), to_upsert))
        ),
        requests_df.select(
            "name", "request_id", F.inline(F.concat(upserts, tombstones))
        ),
    )
    edited_df = attach_children(
        resources_df, labels_df, "name", F.struct("key", "value"), "_labels"
    )
    return edited_df.withColumn("labels", F.map_from_entries("_labels")).drop("_labels")


def edit_field(
    resources_df: DataFrame, requests_df: DataFrame, field: str
) -> DataFrame:
    """Clear a field where ``clear_<field>`` is true, otherwise set it where the request has a non-null value.

    Adds ``edits``, the number of requests for the resource, including no-ops.
    """
    should_clear = null_as_false(F.col(f"clear_{field}"))
    value = F.col(field)
    effective_request_id = F.when(should_clear | value.isNotNull(), F.col("request_id"))
    latest_edits_df = requests_df.groupBy("name").agg(
        F.count("*").alias("edits"),
        F.max_by(
            record(value=F.when(~should_clear, value)), effective_request_id
        ).alias("_decision"),
    )
    latest_edit = F.col("_decision")
    updates = {
        field: F.when(latest_edit.isNull(), value).otherwise(latest_edit["value"]),
        "edits": F.zeroifnull("edits"),
    }
    return (
        resources_df.join(latest_edits_df, "name", "left")
        .withColumns(updates)
        .drop("_decision")
    )


def edit_members(
    groups_df: DataFrame, requests_df: DataFrame, removes: Column
) -> DataFrame:
    """Add each request's ``names`` to its group's set of ``members``, or remove them where ``removes`` is true.

    Adds the net counts of ``added`` and ``removed`` members.
    """
    members_df = _resolve_latest_edits(
        groups_df.select(
            "name",
            F.explode(sorted_set("members")).alias("key"),
            F.lit(False).alias("removed"),
        ),
        requests_df.select(
            "name",
            "request_id",
            F.explode(sorted_set("names")).alias("key"),
            removes.alias("removed"),
        ),
    )
    before = sorted_set("members")
    after = F.col("_members")
    change_counts = {
        "added": F.size(set_difference(after, before)),
        "removed": F.size(set_difference(before, after)),
    }
    edited_df = attach_children(groups_df, members_df, "name", F.col("key"), "_members")
    return (
        edited_df.withColumns(change_counts)
        .withColumn("members", after)
        .drop("_members")
    )


def endpoints_are_valid(endpoints: Column) -> Column:
    """Check that every endpoint of a request has exactly two connections, counting nulls."""
    return F.forall(
        or_empty(endpoints),
        lambda endpoint: count_of(endpoint["connections"]) == CONNECTIONS_PER_ENDPOINT,
    )


def edit_endpoints(
    clusters_df: DataFrame, requests_df: DataFrame, removes: Column
) -> DataFrame:
    """Append each request's ``endpoints`` or, where ``removes`` is true, drop those with the same set of connections.

    An endpoint is retained unless its connection set is removed by a later request than the one that added it.
    """

    def explode_endpoints(df: DataFrame, *id_columns: str) -> DataFrame:
        exploded_df = df.select(
            *id_columns, F.posexplode("endpoints").alias("position", "endpoint")
        )
        return exploded_df.withColumn("ids", sorted_set("endpoint.connections"))

    additions_df = explode_endpoints(requests_df.filter(~removes), "name", "request_id")
    removals_df = explode_endpoints(requests_df.filter(removes), "name", "request_id")
    latest_removals_df = removals_df.groupBy("name", "ids").agg(
        F.max("request_id").alias("removed_by")
    )
    endpoints_df = join_skewed_lookup(
        union_by_name([explode_endpoints(clusters_df, "name"), additions_df]),
        latest_removals_df,
        ["name", "ids"],
    )
    retained_df = endpoints_df.filter(
        F.col("removed_by").isNull() | (F.col("request_id") > F.col("removed_by"))
    )
    edited_df = attach_children(
        clusters_df,
        retained_df,
        "name",
        F.struct("request_id", "position", "endpoint"),
        "_staying",
    )
    return edited_df.withColumn("endpoints", F.col("_staying.endpoint")).drop(
        "_staying"
    )


def _resolve_latest_edits(initial_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Return the latest entry per name and key, unless it is a removal. Initial entries (no request ID) sort first."""
    return get_latest_by_key(
        union_by_name([initial_df, edits_df]),
        ["name", "key"],
        ["request_id", "removed"],
    ).filter(~F.col("removed"))
