"""End-to-end job tests that check each output column against plain Python, using synthetic texts."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rollbook.llm import queries
from rollbook.llm.tokens import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_same_rows, to_tuples


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        generate_prose(rng, size) for size in [5000, *rng.choices(range(1, 900), k=80)]
    ] + EDGE_CASE_TEXTS[:5] * 2
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir), [text or "" for text in texts]


def test_document_shards(spark, corpus):
    data_dir, texts = corpus
    shards_df = queries.document_shards(spark, data_dir)
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows", None)
        for doc_id, data in enumerate(map(str.encode, texts))
    ]
    assert_same_rows(shards_df.drop("shard", "slot"), expected)
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(to_tuples(shards_df.select("shard", "slot"))):
        slots_by_shard[shard].append(slot)
    assert list(slots_by_shard) == list(range(24)) and all(
        slots in ([0, 1, 2], [0, 1, 2, 3]) for slots in slots_by_shard.values()
    )


def test_packed_documents(spark, corpus):
    data_dir, texts = corpus
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = np.split(token_ids, range(4096, len(token_ids), 4096))
        expected += [
            (doc_id, i, 4096 * i, len(piece), zlib.crc32(piece))
            for i, piece in enumerate(pieces)
        ]
    packed_df = queries.packed_documents(spark, data_dir)
    assert_same_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        to_tuples(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        max(sequence_lengths.values()) <= 4096
        and len(sequence_lengths) <= sum(sequence_lengths.values()) // 4096 + 2
    )
