"""Link the members of candidate groups by exact Jaccard similarity, for groups of any size.

A small group is compared within a single task. In a large group, such as pages generated from one template, each
member is reduced to its deviations: the symmetric difference between its set and that of the group's most central
member. Most near-duplicates link directly to that centre (``settled``). The remaining members, the outliers, can
link only through shared deviations.

A member's excess is the amount by which the cost of its deviations exceeds its share of the allowance for a link.
Two members link if their shared deviations offset their combined excess. With deviations sorted rarest first within
the group, the first shared one must therefore be followed by enough others in both members. This prefix filter (Xiao
et al., "Efficient similarity joins for near duplicate detection", 2008) has no false negatives, and most variants of
a template produce no candidate pairs at all.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.batches import counts_to_offsets, ranges
from rollbook.llm.linking import (
    MAX_BLOCK_BYTES,
    Comparison,
    find_links_within_tiles,
    find_spanning_links,
)
from rollbook.operators.joins import join_skewed_lookup, measured
from rollbook.workspace import materialize

# A group is small if it has at most this many members and its sets fit in MAX_BLOCK_BYTES.
SMALL_FAMILY_MEMBERS = 256
# Prefixes are hashed into one bucket per this many outliers in the group, so a few outliers aren't heavily replicated.
STRAYS_PER_BUCKET = 128

# Number of header fields in a bucket payload: prefix_bits, spare, excess and settled.
_HEAD_SIZE = 4

# Takes the index of one set and the indices of others, and returns the size of its intersection with each.
OverlapCounter = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class JaccardLinker:
    """Links sets whose intersection is at least ``min_percent`` of their union."""

    min_percent: int

    def links(self, members: DataFrame) -> DataFrame:
        """Return (``id``, ``other``) edges that span the connected components of each ``group``'s similarity graph.

        Each member must have a non-empty ``set`` of 64-bit integers and a ``centrality``, which is only used to
        choose the centre.
        """
        members = materialize(
            members.withColumns(
                {"member": F.xxhash64("group", "id", "set"), "size": F.size("set")}
            )
        )
        is_large = (F.count("*") > SMALL_FAMILY_MEMBERS) | (
            8 * F.sum("size") > MAX_BLOCK_BYTES
        )
        centre = F.max(F.struct("centrality", "member"))["member"]
        groups = members.groupBy("group").agg(
            is_large.alias("is_large"), centre.alias("member")
        )
        large_groups = measured(groups.filter("is_large").drop("is_large"))
        small_groups = join_skewed_lookup(
            members, large_groups.select("group"), ["group"], "left_anti"
        )
        small_groups = small_groups.withColumns(
            {"payload": F.col("set"), "leads": F.lit(False)}
        )
        links = find_links_within_tiles(small_groups, self._compare_sets)
        return (
            links
            if large_groups.isEmpty()
            else links.union(self._links_of_large(members, large_groups))
        )

    def overlaps(
        self, elements: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> OverlapCounter:
        """Return a function that computes intersection sizes between the given sets, which must be non-empty."""
        unique_elements, element_ids = np.unique(elements, return_inverse=True)
        last_seen_in = np.full(len(unique_elements), -1, np.int32)

        def count_overlaps(member: int, others: np.ndarray) -> np.ndarray:
            last_seen_in[
                element_ids[starts[member] : starts[member] + sizes[member]]
            ] = member
            hits = (
                last_seen_in[element_ids[ranges(starts[others], sizes[others])]]
                == member
            )
            return np.add.reduceat(
                hits, counts_to_offsets(sizes[others])[:-1], dtype=np.int64
            )

        return count_overlaps

    @property
    def _difference_cost(self) -> int:
        """Cost per differing element. Two sets link if the total cost is within the allowance of all their elements."""
        return 100 + self.min_percent

    def _links_of_large(self, members: DataFrame, large_groups: DataFrame) -> DataFrame:
        centres = join_skewed_lookup(
            members, large_groups, ["group", "member"], "left_semi"
        )
        centres = centres.select(
            "group", F.col("id").alias("other"), F.col("set").alias("centre")
        )
        cost, allowance = (
            F.lit(value).cast("long")
            for value in (self._difference_cost, 100 - self.min_percent)
        )
        member_diffs = materialize(
            join_skewed_lookup(members, measured(centres), ["group"], "inner")
            .withColumn(
                "deviations",
                F.concat(
                    F.array_except("set", "centre"), F.array_except("centre", "set")
                ),
            )
            .withColumn(
                "excess", cost * F.size("deviations") - allowance * F.col("size")
            )
            .withColumn("settled", F.col("excess") <= allowance * F.size("centre"))
            .drop("set", "centre")
        )
        centre_links = member_diffs.filter("settled").select("id", "other")
        outliers_by_group = member_diffs.filter(~F.col("settled")).groupBy("group")
        bucket_counts = measured(
            outliers_by_group.agg(
                F.ceil(F.count("*") / STRAYS_PER_BUCKET).alias("buckets")
            )
        )
        if bucket_counts.isEmpty():
            return centre_links

        assignments = self._buckets(
            join_skewed_lookup(member_diffs, bucket_counts, ["group"], "inner")
        )
        payload = F.concat(
            F.array("prefix_bits", "spare", "excess", F.col("settled").cast("long")),
            "deviations",
        )
        bucketed = (
            member_diffs.drop("group")
            .join(assignments, "member")
            .select(
                "group",
                "id",
                payload.alias("payload"),
                (-F.col("excess")).alias("centrality"),
            )
        )
        return centre_links.union(
            find_spanning_links(materialize(bucketed), self._compare_deviations)
        )

    def _buckets(self, members: DataFrame) -> DataFrame:
        """Assign each ``member`` to the buckets (output as ``group``) of its deviations that pass the prefix filter."""
        excess = F.col("excess")
        slack = F.col("spare")
        holders_hash = F.col("holders")
        is_outlier = ~F.col("settled")
        exploded = members.select(
            "group",
            "buckets",
            "member",
            "excess",
            "settled",
            F.explode("deviations").alias("one"),
        )
        exploded = exploded.withColumn("one", F.xxhash64("group", "one"))
        # Deviations that occur in exactly the same members, such as those from one changed word, get the same key.
        deviation_stats = exploded.groupBy("one").agg(
            F.count("*").alias("count"), F.bit_xor("member").alias("holders")
        )
        suffix_length = F.count("*").over(
            Window.partitionBy("member").orderBy(F.desc("count"), holders_hash)
        )
        ranked = materialize(
            join_skewed_lookup(
                exploded,
                measured(deviation_stats.filter(F.col("count") > 1)),
                ["one"],
                "inner",
            )
            .withColumn("spare", 2 * self._difference_cost * suffix_length - excess)
            .drop("one", "count")
            .distinct()
        )
        # Settled members are already connected through the centre, so they only need to be compared with outliers.
        partner_bounds = ranked.groupBy(holders_hash).agg(
            F.struct(F.min(excess).alias("excess"), F.max(slack).alias("spare")).alias(
                "of_all"
            ),
            F.struct(
                F.min(F.when(is_outlier, excess)).alias("excess"),
                F.max(F.when(is_outlier, slack)).alias("spare"),
            ).alias("of_strays"),
        )
        partner = F.when(is_outlier, F.col("of_all")).otherwise(F.col("of_strays"))
        prefix_bit = F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftrightunsigned(holders_hash, 58).cast("int"),
        )
        return (
            join_skewed_lookup(ranked, partner_bounds, ["holders"], "inner")
            .filter((slack >= partner["excess"]) & (partner["spare"] >= excess))
            .groupBy(
                "member",
                F.xxhash64("group", F.pmod(holders_hash, "buckets")).alias("group"),
            )
            .agg(F.bit_or(prefix_bit).alias("prefix_bits"), F.max(slack).alias("spare"))
        )

    def _compare_sets(self, sets: pa.Array) -> Comparison:
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        count_overlaps = self.overlaps(
            sets.flatten().to_numpy(), counts_to_offsets(sizes)[:-1], sizes
        )

        def is_linked(member: int, others: np.ndarray) -> np.ndarray:
            overlap = count_overlaps(member, others)
            return 100 * overlap >= self.min_percent * (
                sizes[member] + sizes[others] - overlap
            )

        return is_linked

    def _compare_deviations(self, payloads: pa.Array) -> Comparison:
        values = payloads.flatten().to_numpy()
        offsets = counts_to_offsets(payloads.value_lengths().to_numpy())
        prefix_bits, slack, excess, settled = (
            values[offsets[:-1] + field] for field in range(_HEAD_SIZE)
        )
        count_overlaps = self.overlaps(
            values, offsets[:-1] + _HEAD_SIZE, np.diff(offsets) - _HEAD_SIZE
        )

        def is_linked(member: int, others: np.ndarray) -> np.ndarray:
            linked = settled[others] & settled[member] == 1
            may_link = (
                (slack[others] >= excess[member])
                & (excess[others] <= slack[member])
                & ~linked
            )
            if len(
                candidates := np.flatnonzero(
                    may_link & (prefix_bits[others] & prefix_bits[member] != 0)
                )
            ):
                overlap_credit = (
                    2
                    * self._difference_cost
                    * count_overlaps(member, others[candidates])
                )
                linked[candidates] = (
                    overlap_credit >= excess[member] + excess[others[candidates]]
                )
            return linked

        return is_linked
