"""Resolve ancestors and inherited settings in a parent-child hierarchy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.arrays import or_empty
from rollbook.functions.expressions import record, sum_or_zero
from rollbook.operators.joins import broadcast_if_small, join_skewed_lookup
from rollbook.workspace import checkpoint_df, checkpoint_with_metrics

# Number of joins between checkpoints. With three, chains grow fourfold in each pass.
_JOINS_PER_PASS = 3
# Memory overhead per chain element, excluding its name and kind strings.
_BYTES_PER_LINK = 128


def build_ancestor_chains(nodes_df: DataFrame) -> DataFrame:
    """Return each node's ``chain`` of names and kinds, from the node itself up through its ancestors.

    ``nodes_df`` has one row per ``name``, with its ``kind`` and ``parent``. A chain ends at a parent
    that is null, unknown or already in the chain. There is no depth limit: chains are self-joined
    (pointer jumping), so the number of passes is logarithmic in the depth. Only internal nodes are
    iterated over; the leaves, which are the vast majority, are attached in one final join.
    """
    initial_columns = {
        "names": F.array("name"),
        "kinds": F.array("kind"),
        "next": F.col("parent"),
    }
    chains_df, metrics = _stored(
        nodes_df.withColumns(initial_columns).select("name", *initial_columns)
    )
    parents_df = chains_df.select(F.col("next").alias("name")).distinct()
    internal_df = chains_df.join(
        broadcast_if_small(parents_df, metrics["size"]), "name", "left_semi"
    )
    while metrics["unfinished"]:
        internal_df, metrics = _stored(
            _extend_chains(internal_df, internal_df, metrics["size"], _JOINS_PER_PASS)
        )
    complete_df = _extend_chains(chains_df, internal_df, metrics["size"], times=1)
    chain = F.arrays_zip(F.col("names").alias("name"), F.col("kinds").alias("kind"))
    return complete_df.select(
        "name", F.col("kinds")[0].alias("kind"), chain.alias("chain")
    )


def resolve_inherited_settings(nodes_df: DataFrame) -> DataFrame:
    """Return the nearest non-null value on the chain per ``name`` and ``setting``, with its source node and depth.

    ``nodes_df`` is as for :func:`build_ancestor_chains`, plus a ``settings`` map. Chains are built only for parents,
    whose resolved settings are then joined to all nodes in a single join.
    """
    nodes_df = checkpoint_df(
        nodes_df.withColumn(
            "settings", F.map_filter("settings", lambda _, value: value.isNotNull())
        )
    )
    parents_df = checkpoint_df(
        nodes_df.join(
            nodes_df.select(F.col("parent").alias("name")).distinct(),
            "name",
            "left_semi",
        )
    )
    ancestors_df = build_ancestor_chains(parents_df).select(
        "name", F.posexplode("chain.name").alias("depth", "set_on")
    )
    parent_settings_df = parents_df.select(
        F.col("name").alias("set_on"),
        F.explode("settings").alias("setting", "effective_value"),
    )
    nearest = F.min(
        F.struct((F.col("depth") + 1).alias("depth"), "effective_value", "set_on")
    )
    inherited_df = (
        join_skewed_lookup(ancestors_df, parent_settings_df, ["set_on"], "inner")
        .groupBy(F.col("name").alias("parent"), "setting")
        .agg(nearest.alias("source"))
        .groupBy("parent")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("setting", "source"))).alias(
                "inherited"
            )
        )
    )

    def resolve_setting(_: Column, local_value: Column, inherited: Column) -> Column:
        override = record(
            depth=F.lit(0), effective_value=local_value, set_on=F.col("name")
        )
        return F.when(local_value.isNotNull(), override).otherwise(inherited)

    merged_settings = F.map_zip_with(
        *[F.coalesce(name, F.create_map()) for name in ("settings", "inherited")],
        resolve_setting
    )
    settings_df = join_skewed_lookup(nodes_df, inherited_df, ["parent"]).select(
        "name", F.explode(merged_settings).alias("setting", "source")
    )
    return settings_df.select(
        "name", "setting", "source.effective_value", "source.set_on", "source.depth"
    )


def _stored(chains_df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    text_bytes = F.octet_length(F.col("names").cast("string")) + F.octet_length(
        F.col("kinds").cast("string")
    )
    total_bytes = sum_or_zero(
        text_bytes + F.size("names").cast("long") * _BYTES_PER_LINK
    )
    return checkpoint_with_metrics(
        chains_df, unfinished=F.count("next"), size=total_bytes
    )


def _extend_chains(
    chains_df: DataFrame, lookup_df: DataFrame, lookup_bytes: int, times: int
) -> DataFrame:
    """Extend each chain with the chain of its ``next`` node in ``lookup_df``. A duplicate name indicates a cycle."""
    ancestors_df = lookup_df.select(
        F.col("name").alias("next"), F.struct("names", "kinds", "next").alias("above")
    )
    all_names = F.concat("names", or_empty("above.names"))
    distinct_names = F.array_distinct(all_names)
    extended_columns = [
        distinct_names.alias("names"),
        F.slice(
            F.concat("kinds", or_empty("above.kinds")), 1, F.size(distinct_names)
        ).alias("kinds"),
        F.when(F.size(distinct_names) == F.size(all_names), F.col("above.next")).alias(
            "next"
        ),
    ]
    for _ in range(times):
        chains_df = join_skewed_lookup(
            chains_df, broadcast_if_small(ancestors_df, lookup_bytes), ["next"]
        ).select("name", *extended_columns)
    return chains_df
