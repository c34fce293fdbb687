"""Resolve nested groups from direct memberships: rows of ``group_name``, ``member_name`` and ``member_type``.

Membership is transitive through members of type ``group``. Cycles are allowed, but a group is never its own member.
Duplicate memberships count once, and rows with a null group or member name are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import join_skewed_lookup
from rollbook.workspace import checkpoint_with_metrics

GROUP = "group"


def get_transitive_members(
    memberships_df: DataFrame, member: str | None = None
) -> DataFrame:
    """Return all direct and indirect memberships, optionally for a single member, with the shortest ``distance``.

    The transitive closure is computed over groups only; users, which far outnumber them, are added in one final join.
    """
    direct_df = memberships_df.select(
        "group_name", "member_name", "member_type"
    ).dropna(subset=["group_name", "member_name"])
    closure_df = _compute_group_closure(direct_df.filter(F.col("member_type") == GROUP))
    selected_df = (
        direct_df
        if member is None
        else direct_df.filter(F.col("member_name") == member)
    )
    selected_df = selected_df.withColumn("distance", F.lit(1))
    return _keep_shortest_paths(
        selected_df.unionByName(_extend_chains(selected_df, closure_df))
    )


def is_member(memberships_df: DataFrame, member: str, group: str) -> bool:
    """Return whether the member belongs to the group, directly or transitively."""
    return (
        not get_transitive_members(memberships_df, member)
        .filter(F.col("group_name") == group)
        .isEmpty()
    )


def _compute_group_closure(edges_df: DataFrame) -> DataFrame:
    """Compute the groups' transitive closure. Each pass doubles the depth, extending only paths at the current limit."""
    closure_df = _keep_shortest_paths(edges_df.withColumn("distance", F.lit(1)))
    max_depth = 1
    while True:
        closure_df, metrics = checkpoint_with_metrics(
            closure_df, longest=F.max("distance")
        )
        if metrics["longest"] != max_depth:
            return closure_df
        closure_df = _keep_shortest_paths(
            closure_df.unionByName(
                _extend_chains(
                    closure_df.filter(F.col("distance") == max_depth), closure_df
                )
            )
        )
        max_depth *= 2


def _extend_chains(paths_df: DataFrame, closure_df: DataFrame) -> DataFrame:
    ancestor = F.struct("group_name", "distance")
    ancestors_df = closure_df.select(
        F.col("member_name").alias("group_name"), ancestor.alias("above")
    )
    distance = (F.col("distance") + F.col("above.distance")).alias("distance")
    joined_df = join_skewed_lookup(paths_df, ancestors_df, ["group_name"], "inner")
    return joined_df.select("above.group_name", "member_name", "member_type", distance)


def _keep_shortest_paths(paths_df: DataFrame) -> DataFrame:
    no_self_loops_df = paths_df.filter(F.col("group_name") != F.col("member_name"))
    return no_self_loops_df.groupBy("group_name", "member_name", "member_type").agg(
        F.min("distance").alias("distance")
    )
