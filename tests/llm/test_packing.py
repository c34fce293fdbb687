import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbook.llm.bin_completion import best_fit_decreasing, complete_bins
from rollbook.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from rollbook.llm.tokens import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_extra_columns,
)
from tests.support import assert_same_rows, to_tuples


def optimal_bin_count(sizes, capacity):
    """Return the minimum bin count using bitmask DP over each subset's best (bins used, last bin load)."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        prev_states = [
            (*best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        ]
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in prev_states
            )
        )
    return best[-1][0]


def assert_contiguous_packing(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        to_tuples(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, num_improved = random.Random(1), 0
    for _ in range(800):
        min_size, max_size = rng.choice([(4, 12), (5, 10), (1, 24), (3, 14)])
        sizes = [rng.randint(min_size, max_size) for _ in range(rng.randint(1, 10))]
        bins = complete_bins(sizes, 24, max_steps=10**6)
        assert sorted(sum(bins, [])) == sorted(sizes) and max(map(sum, bins)) <= 24
        assert len(bins) == optimal_bin_count(sizes, 24)
        num_improved += len(bins) < len(best_fit_decreasing(sizes, 24))
    assert num_improved >= 10


@pytest.mark.parametrize("steps", [0, 1, 50, 5000])
def test_step_limited_search_packs_all_items_no_worse_than_best_fit(steps):
    rng = random.Random(2)
    sizes = [rng.randint(200, 500) for _ in range(600)]
    bins = complete_bins(sizes, 1000, steps)
    assert sorted(sum(bins, [])) == sorted(sizes) and max(map(sum, bins)) <= 1000
    assert len(bins) <= len(best_fit_decreasing(sizes, 1000))


def test_pooled_packing_uses_no_more_sequences_than_global_best_fit(
    spark, many_partitions
):
    pieces_df = spark.range(3000, numPartitions=5).select(
        F.lit(7).alias("doc_id"), (F.col("id") % 29 + 1).alias("length")
    )
    packed_df = pack_pieces(
        with_extra_columns(pieces_df, "pool filled piece offset"),
        capacity=64,
        pool_size=400,
    )
    assert packed_df.columns == [
        "doc_id",
        "length",
        "pool",
        "filled",
        "piece",
        "sequence_id",
        "offset",
    ]
    lengths = sorted(row.length for row in packed_df.collect())
    assert lengths == sorted(i % 29 + 1 for i in range(3000))
    assert assert_contiguous_packing(packed_df, 64) <= len(
        best_fit_decreasing(lengths, 64)
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng, capacity = random.Random(3), 64
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "a " * 127,
        *[generate_prose(rng, rng.randrange(50)) for _ in range(60)],
    ]
    doc_ids = [*range(len(texts) - 2), None, 0]
    docs_df = with_extra_columns(
        documents(spark, texts, doc_ids), "piece start length ids"
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(
            docs_df, get_tokenizer_path(), capacity=capacity, end_id=1
        ),
        capacity=capacity,
    )
    assembled = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    assert assert_contiguous_packing(packed_df, capacity) == len(sequences)

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in zip(doc_ids, texts):
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected += [
            (doc_id, start // capacity, start, token_ids[start : start + capacity])
            for start in range(0, len(token_ids), capacity)
        ]
    actual = [
        (p.doc_id, p.piece, p.start, sequences[p.sequence_id][p.offset :][: p.length])
        for p in packed_df.collect()
    ]
    assert_same_rows(actual, expected)


def test_empty_input(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, []), get_tokenizer_path(), capacity=8, end_id=1
    )
    assert assemble_sequences(pack_pieces(pieces_df, capacity=8)).isEmpty()


def test_placement_of_equal_length_pieces_depends_only_on_input_order(spark):
    def get_placements(label_col):
        pieces_df = spark.range(0, 40, 1, 2).select(
            "id", label_col.alias("label"), (3 + F.col("id") % 2).alias("length")
        )
        return sorted(
            to_tuples(
                pack_pieces(pieces_df, capacity=10).select(
                    "id", "sequence_id", "offset"
                )
            )
        )

    assert get_placements(F.col("id")) == get_placements(-F.col("id"))
