"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected components in MapReduce and beyond", 2014. Neither step collects adjacency lists:
each is a min aggregation, which is pre-aggregated map-side, and a join, whose skewed partitions Spark can split.
Node degree is therefore unlimited. The edge count never grows, and the number of iterations is roughly
logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import broadcast_if_small, join_skewed_lookup
from rollbook.workspace import checkpoint_with_metrics

EDGES_PER_TASK = 2**19
# Estimated size of one node in a join hash table.
_NODE_BYTES = 96


def connected_components(links_df: DataFrame) -> DataFrame:
    """Label each ``id`` that has a neighbour with its ``component``, the minimum id reachable from it.

    Input rows are undirected edges between ``id`` and ``other``. Duplicate edges, self-loops and edges with
    a null endpoint are ignored.
    """
    node = F.col("id")
    neighbour = F.col("other")
    min_id = F.col("least")
    # Orient every edge from the larger id to the smaller one.
    edges_df = links_df.filter(node != neighbour).select(
        F.greatest(node, neighbour).alias("id"), F.least(node, neighbour).alias("other")
    )
    edges_df = edges_df.distinct()
    while True:
        edges_df, edge_metrics = checkpoint_with_metrics(edges_df, edges=F.count("*"))
        num_partitions = edge_metrics["edges"] // EDGES_PER_TASK + 1
        node_bytes = 2 * edge_metrics["edges"] * _NODE_BYTES
        edges_df = edges_df.coalesce(num_partitions)
        reversed_edges_df = edges_df.select(neighbour.alias("id"), node.alias("other"))
        # At convergence every component is a star, so any node with a smaller neighbour has degree 1.
        nodes_df, node_metrics = checkpoint_with_metrics(
            edges_df.union(reversed_edges_df)
            .groupBy("id")
            .agg(
                F.least(node, F.min(neighbour)).alias("least"),
                F.count("*").alias("degree"),
            )
            .coalesce(num_partitions),
            unsettled=F.count_if((min_id < node) & (F.col("degree") > 1)),
        )
        if not node_metrics["unsettled"]:
            return nodes_df.select("id", min_id.alias("component"))
        large_star_df = _large_star(
            reversed_edges_df, broadcast_if_small(nodes_df, node_bytes)
        )
        min_ids_df = (
            large_star_df.groupBy("id")
            .agg(F.min(neighbour).alias("least"))
            .coalesce(num_partitions)
        )
        edges_df = (
            _small_star(large_star_df, broadcast_if_small(min_ids_df, node_bytes))
            .distinct()
            .coalesce(num_partitions)
        )


def _large_star(reversed_edges_df: DataFrame, min_ids_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    return join_skewed_lookup(reversed_edges_df, min_ids_df, ["id"], "inner").select(
        F.col("other").alias("id"), F.col("least").alias("other")
    )


def _small_star(edges_df: DataFrame, min_ids_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    source_id = F.when(F.col("other") == F.col("least"), F.col("id")).otherwise(
        F.col("other")
    )
    return join_skewed_lookup(edges_df, min_ids_df, ["id"], "inner").select(
        source_id.alias("id"), F.col("least").alias("other")
    )
