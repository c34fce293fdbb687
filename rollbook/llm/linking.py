"""Link similar members within groups of any size, preserving connected components without materializing all pairs.

A task processes one tile (a bounded subset of one group) at a time and emits only its spanning forest. A small
group is a single tile. A large group is split into blocks, and each block is compared with the group's most
central member. This resolves a large cluster of near-duplicates in linear time, because members connected to the
center need not be compared with each other. Only the remaining unmatched members are then compared with the rest
of their group, one pair of blocks at a time.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import iter_sorted_groups
from rollbook.operators.joins import join_skewed_lookup, measured
from rollbook.workspace import checkpoint_with_metrics

# Groups above the minimum block size are split to increase parallelism. The maximums bound memory per task.
MIN_BLOCK_MEMBERS = 2**12
MAX_BLOCK_MEMBERS = 2**13
MAX_BLOCK_BYTES = 2**24
_ROWS_PER_BATCH = 128

# Takes a member's index and candidate indices within a tile; returns a mask of the candidates similar to that member.
Comparison = Callable[[int, np.ndarray], np.ndarray]
ComparisonFactory = Callable[[pa.Array], Comparison]


def find_links_within_tiles(
    members: DataFrame, comparison_factory: ComparisonFactory
) -> DataFrame:
    """Like :func:`find_spanning_links`, for groups known to be small. Members flagged ``leads`` are linked without comparison."""
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    forests_df = _build_spanning_forests(
        members.withColumns({"tile": F.lit(0), "returns": F.lit(False)}),
        comparison_factory,
        num_partitions,
    )
    return forests_df.filter(F.col("id") != F.col("other")).select("id", "other")


def find_spanning_links(
    members: DataFrame, comparison_factory: ComparisonFactory
) -> DataFrame:
    """Return ``(id, other)`` edges that span exactly the connected components of each group's similarity graph.

    ``members`` is scanned several times and must have non-null ``group``, ``id``, ``payload`` (64-bit integers)
    and ``centrality`` columns. ``comparison_factory`` builds a comparison function from a tile's payloads.
    Centrality only determines which member is compared first.
    """
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    center_id = F.min_by("id", F.struct(-F.col("centrality"), "id"))
    groups_df = members.groupBy("group").agg(
        _block_count(F.lit(True), num_partitions).alias("blocks"),
        center_id.alias("centre"),
    )
    is_center = F.col("id").eqNullSafe(F.col("centre"))
    num_blocks = F.coalesce("blocks", F.lit(1))
    tile_ids = F.when(is_center, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(_assign_block(num_blocks))
    )
    large_groups = measured(groups_df.filter(F.col("blocks") > 1))
    tiled_df = join_skewed_lookup(members, large_groups, ["group"]).withColumn(
        "tile", F.explode(tile_ids)
    )
    # Emit the payload once for each member of a large group, so the second pass doesn't rescan all members.
    emit_payload = (num_blocks > 1) & (F.col("tile") == _assign_block(num_blocks))
    forests_df = _build_spanning_forests(
        tiled_df.withColumns({"leads": is_center, "returns": emit_payload}),
        comparison_factory,
        num_partitions,
    )
    in_large_group = F.col("payload").isNotNull()
    forests_df, metrics = checkpoint_with_metrics(
        forests_df, strays=F.count_if(in_large_group & ~F.col("settled"))
    )
    if metrics["strays"]:
        forests_df = forests_df.union(
            _build_unmatched_forests(
                forests_df.filter(in_large_group), comparison_factory, num_partitions
            )
        )
    return forests_df.filter(F.col("id") != F.col("other")).select("id", "other")


def _build_unmatched_forests(
    members: DataFrame, comparison_factory: ComparisonFactory, num_partitions: int
) -> DataFrame:
    """Compare each block of unmatched members with every other block in its group. Unmatched blocks are numbered first."""
    is_unmatched = ~F.col("settled")
    block_counts_df = members.groupBy("group").agg(
        _block_count(is_unmatched, num_partitions).alias("stray_blocks"),
        _block_count(~is_unmatched, num_partitions).alias("settled_blocks"),
    )
    unmatched_blocks = F.col("stray_blocks")
    matched_blocks = F.col("settled_blocks")
    block_id = F.col("block")
    blocked_df = join_skewed_lookup(
        members,
        measured(block_counts_df.filter(unmatched_blocks > 0)),
        ["group"],
        "inner",
    ).withColumns(
        {
            "block": F.when(is_unmatched, _assign_block(unmatched_blocks)).otherwise(
                unmatched_blocks + _assign_block(matched_blocks)
            ),
            "leads": F.lit(False),
            "returns": F.lit(False),
        }
    )

    def get_tile_id(other_block_id: Column) -> Column:
        """Map an unordered pair of blocks to a tile id, numbering the pairs consecutively."""
        low = F.least(block_id, other_block_id)
        high = F.greatest(block_id, other_block_id)
        return (
            low * (unmatched_blocks + matched_blocks)
            + high
            - F.shiftright((low + 1) * (low + 2), 1)
        )

    candidate_block_ids = F.sequence(
        F.lit(0),
        F.when(is_unmatched, unmatched_blocks + matched_blocks).otherwise(
            unmatched_blocks
        )
        - 1,
    )
    tile_ids = F.transform(F.array_remove(candidate_block_ids, block_id), get_tile_id)
    return _build_spanning_forests(
        blocked_df.withColumn("tile", F.explode(tile_ids)),
        comparison_factory,
        num_partitions,
    )


def _block_count(condition: Column, num_partitions: int) -> Column:
    """Return an aggregate for the number of blocks that rows matching ``condition`` need for parallelism and memory limits."""
    member_count = F.count_if(condition)
    payload_bytes = F.sum(F.when(condition, 8 * F.size("payload")).otherwise(0))
    blocks_for_parallelism = F.least(
        F.ceil(member_count / MIN_BLOCK_MEMBERS), F.lit(math.isqrt(num_partitions))
    )
    return F.greatest(
        blocks_for_parallelism,
        F.ceil(member_count / MAX_BLOCK_MEMBERS),
        F.ceil(payload_bytes / MAX_BLOCK_BYTES),
    )


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_blocks)


def _build_spanning_forests(
    members: DataFrame, comparison_factory: ComparisonFactory, num_partitions: int
) -> DataFrame:
    """Return each tile's members with their tree root as ``other`` and the root's ``leads`` flag as ``settled``."""

    def build_partition_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles, roots = [], []
        for tile in iter_sorted_groups(batches, ["group", "tile"]):
            tiles.append(tile)
            roots += (
                len(roots)
                + _find_roots(
                    comparison_factory(tile["payload"]),
                    len(tile),
                    tile["leads"].true_count,
                )
            ).tolist()
            if len(roots) >= _ROWS_PER_BATCH:
                yield _build_forest_batch(pa.concat_batches(tiles), roots)
                tiles, roots = [], []
        if tiles:
            yield _build_forest_batch(pa.concat_batches(tiles), roots)

    # Assign a group's tiles to consecutive partitions; hash partitioning would cause skew when tiles collide.
    partition_id = F.pmod(F.hash("group") + F.col("tile"), F.lit(num_partitions)).cast(
        "int"
    )
    payload_type = members.schema["payload"].dataType.simpleString()
    return (
        members.select("group", "tile", "leads", "returns", "id", "payload")
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("group", "tile", F.desc("leads"), "id")
        .mapInArrow(
            build_partition_forests,
            f"group bigint, id bigint, other bigint, settled boolean, payload {payload_type}",
        )
    )


def _find_roots(compare: Comparison, size: int, num_leaders: int) -> np.ndarray:
    """Find each member's root by traversing from the leaders, then from each unvisited member. Visited members aren't retested."""
    roots = np.arange(size)
    frontier = list(range(num_leaders))
    unvisited = np.arange(num_leaders, size)
    roots[:num_leaders] = 0
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        while frontier and len(unvisited):
            member = frontier.pop()
            is_similar = compare(member, unvisited)
            roots[unvisited[is_similar]] = roots[member]
            frontier.extend(unvisited[is_similar])
            unvisited = unvisited[~is_similar]
    return roots


def _build_forest_batch(members: pa.RecordBatch, roots: list[int]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "group": members["group"],
            "id": members["id"],
            "other": members["id"].take(roots),
            "settled": members["leads"].take(roots),
            "payload": members["payload"].take(
                pc.if_else(members["returns"], np.arange(len(members)), None)
            ),
        }
    )
