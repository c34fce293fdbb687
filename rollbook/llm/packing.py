"""Pack documents into training sequences, splitting only those that exceed the sequence capacity."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import (
    binary_array,
    counts_to_offsets,
    offsets_to_segment_ids,
    ranges,
    slices,
)
from rollbook.llm.bin_completion import Bin, complete_bins
from rollbook.llm.tokens import ENCODE_SLICE_BYTES, BroadcastEncoder
from rollbook.operators.reshape import union_by_name
from rollbook.workspace import materialize

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split oversized documents into full pieces plus a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` within the document, ``length`` and ``ids`` as
    little-endian 32-bit values. Every row is treated as a document, even if its id is duplicated or null.
    A null or empty text yields only ``end_id``.
    """
    encoder = BroadcastEncoder(documents.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"], ENCODE_SLICE_BYTES):
                token_ids, offsets = encoder.encode(batch["text"][row_slice])
                token_counts = np.diff(offsets) + 1
                piece_counts = -(-token_counts // capacity)
                doc_index = offsets_to_segment_ids(counts_to_offsets(piece_counts))
                piece_index = ranges(0, piece_counts)
                lengths = np.minimum(
                    token_counts[doc_index] - piece_index * capacity, capacity
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_index),
                        "piece": piece_index.astype(np.int32),
                        "start": piece_index * capacity,
                        "length": lengths,
                        "ids": binary_array(
                            np.insert(token_ids, offsets[1:], end_id).astype("<u4"),
                            counts_to_offsets(lengths),
                        ),
                    }
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int,
    pool_size: int = 2**14,
    steps_per_piece: int = 64,
) -> DataFrame:
    """Bin-pack pieces with a ``length`` from 1 to ``capacity``, adding ``sequence_id`` and a contiguous ``offset``.

    Each piece starts in its own sequence. Sequences are hash-partitioned into pools of about ``pool_size``
    pieces, which gives all pools the same length distribution and avoids skew. Each task repacks one pool at a
    time using bin completion. ``steps_per_piece`` limits the search effort; every piece is placed regardless.
    Partially filled sequences are then repartitioned and repacked, as long as each round at least halves the
    number of pools. Other columns are passed through. Empty input yields an empty result.

    Pieces of equal length are interchangeable and are placed in input order, so the packing is deterministic
    for the same rows and partitioning, and does not depend on the other columns.
    """

    def repack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [
                ("length", "ascending"),
                ("sequence_id", "ascending"),
                ("offset", "ascending"),
            ]
        )
        lengths = pool["length"].fill_null(0).to_pylist()
        sequence_ids = np.unique(pool["sequence_id"])
        if not 0 < min(lengths) <= max(lengths) <= capacity:
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        bins = complete_bins(lengths, capacity, steps_per_piece * pool_size)
        placements = (
            _compute_placements(bins, sequence_ids)
            if len(bins) <= len(sequence_ids)
            else {}
        )
        return pa.table(
            {name: pool[name] for name in pool.column_names if name != "pool"}
            | placements
        )

    passthrough_columns = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    length = F.col("length").cast("long")
    initial_placement = {
        "sequence_id": F.monotonically_increasing_id(),
        "offset": F.lit(0).cast("long"),
        "filled": length,
    }
    pending = materialize(
        pieces.select(
            F.struct(*passthrough_columns).alias("piece"), length
        ).withColumns(initial_placement)
    )
    shuffle_partitions = int(
        pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    completed, max_pools = [], math.inf
    while 0 < (num_pools := math.ceil(pending.count() / pool_size)) <= max_pools:
        pool_id = F.pmod(
            F.xxhash64("sequence_id", F.lit(num_pools)), F.lit(num_pools)
        ).cast("int")
        pooled = pending.withColumn("pool", pool_id).repartitionById(
            min(num_pools, shuffle_partitions), "pool"
        )
        packed = materialize(
            pooled.groupBy("pool").applyInArrow(repack_pool, pending.schema)
        )
        completed.append(packed.filter(F.col("filled") == capacity))
        pending = packed.filter(F.col("filled") < capacity)
        max_pools = num_pools // 2
    return union_by_name([*completed, pending]).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    piece_columns = [
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    ]
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select("sequence_id", token_ids.alias("ids"), *piece_columns)
    )


def _compute_placements(
    bins: list[Bin], sequence_ids: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each item's ``sequence_id``, ``offset`` within its bin and the bin's ``filled`` length, sorted by item size."""
    item_sizes = np.concatenate(bins)
    bin_offsets = counts_to_offsets([len(sizes) for sizes in bins])
    size_order = np.argsort(item_sizes, kind="stable")
    item_offsets = counts_to_offsets(item_sizes)
    bin_index = offsets_to_segment_ids(bin_offsets)[size_order]
    start = item_offsets[bin_offsets[bin_index]]
    end = item_offsets[bin_offsets[bin_index + 1]]
    return {
        "sequence_id": sequence_ids[bin_index],
        "offset": item_offsets[size_order] - start,
        "filled": end - start,
    }
