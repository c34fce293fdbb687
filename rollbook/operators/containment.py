"""Multi-pattern substring search over many texts."""

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import join_skewed_lookup, measured
from rollbook.operators.reshape import union_by_name
from rollbook.workspace import checkpoint_df

# Approximate bytes per task of a scope's fragments (held in memory) and of its texts (streamed).
BLOCK_BYTES, SLICE_BYTES = 2**22, 2**27
# Maximum suffix length added to the automaton. Longer fragments are compared in full wherever their suffix matches.
ENDING_CHARS = 1_000

_TILE_KEY = ["scope", "block", "slice"]


def first_containing(wanted: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add to each row the minimum ``match`` in its ``scope`` whose ``text`` contains its non-empty ``fragment``.

    A scope's fragments are compiled into an Aho-Corasick automaton, which finds them all in one pass over a text, so
    the cost scales with text length and match count. A large scope is partitioned into blocks of fragments and slices
    of texts, and each block-slice pair (a tile) is searched independently.
    """
    fragments_df = (
        wanted.filter(F.length("fragment") > 0).select("scope", "fragment").distinct()
    )
    combined_df = checkpoint_df(
        union_by_name(
            [
                fragments_df,
                candidates.select("scope", "text", "match").dropna(
                    subset=["text", "match"]
                ),
            ]
        )
    )
    bucket_counts_df = combined_df.groupBy("scope").agg(
        F.ceil(F.sum(F.octet_length("fragment")) / BLOCK_BYTES).alias("blocks"),
        F.ceil(F.sum(F.octet_length("text")) / SLICE_BYTES).alias("slices"),
    )

    def hash_or_replicate(hash_column: str, count_column: str) -> Column:
        hash_bucket = F.array(F.pmod(F.xxhash64(hash_column), F.col(count_column)))
        return F.explode(
            F.when(F.col(hash_column).isNotNull(), hash_bucket).otherwise(
                F.sequence(F.lit(0), F.col(count_column) - 1)
            )
        )

    bucketed_df = join_skewed_lookup(
        combined_df,
        measured(bucket_counts_df.filter("blocks > 0 AND slices > 0")),
        ["scope"],
        "inner",
    )
    bucketed_df = bucketed_df.withColumn(
        "block", hash_or_replicate("fragment", "blocks")
    )
    bucketed_df = bucketed_df.withColumn("slice", hash_or_replicate("match", "slices"))
    tiles_df = bucketed_df.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "match"
    )
    matches_df = tiles_df.mapInArrow(
        _make_search_function(ENDING_CHARS),
        combined_df.select("scope", "match", "fragment").schema,
    )
    return join_skewed_lookup(
        wanted,
        matches_df.groupBy("scope", "fragment").agg(F.min("match").alias("match")),
        ["scope", "fragment"],
    )


def _make_search_function(suffix_length: int):
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each fragment's first match per tile. Texts follow fragments in match order, so it is the minimum."""
        current_tile = None
        for batch in batches:
            matched_indices, matched_fragments = [], []
            columns = [
                batch[name].to_pylist() for name in ("fragment", "text", *_TILE_KEY)
            ]
            for row_index, (fragment, text, *tile) in enumerate(zip(*columns)):
                if tile != current_tile:
                    current_tile = tile
                    automaton = ahocorasick.Automaton()
                    unmatched_count = 0
                if fragment is not None:
                    if (suffix := fragment[-suffix_length:]) not in automaton:
                        automaton.add_word(suffix, set())
                    automaton.get(suffix).add(fragment)
                    unmatched_count += 1
                elif unmatched_count:
                    automaton.make_automaton()
                    for end, pending in automaton.iter(text):
                        for pattern in [
                            pattern
                            for pattern in pending
                            if text.endswith(pattern, 0, end + 1)
                        ]:
                            pending.remove(pattern)
                            unmatched_count -= 1
                            matched_indices.append(row_index)
                            matched_fragments.append(pattern)
            matched_batch = batch.select(["scope", "match"]).take(
                pa.array(matched_indices, pa.int64())
            )
            yield matched_batch.append_column(
                "fragment", pa.array(matched_fragments, batch["fragment"].type)
            )

    return search_batches
