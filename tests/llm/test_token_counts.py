import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbook.llm import tokens
from rollbook.llm.token_counts import count_document_tokens, write_token_files
from rollbook.llm.tokens import WORD_BPE_FILE, Encoder, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_extra_columns
from tests.support import assert_same_rows, to_tuples

END_OF_TEXT_TOKEN_ID = 49407
FILE_NAME_EXPR = "substring_index(path, '/', -1) AS file"


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_PIECES", 50)
    rng = random.Random(1)
    path = get_tokenizer_path(name)
    encoder = Encoder(Path(path).read_text())
    tokenizer = Tokenizer.from_file(path)
    fragments = [
        *" \t\n\v\f\r\x1c\x85  \x00",
        *"aJΣİß7.'🙂中́̌",
        "'s",
        "<|endoftext|>",
        "word ",
        " ",
    ]
    for size in (300, 0, 300):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(size)
        ] + [None][:size]
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected


def test_plain_word_ids_match_reference_tokenizer():
    rng, path = random.Random(3), get_tokenizer_path()
    letters = [character for character in map(chr, range(0x180)) if character.isalpha()]
    texts = [
        "".join(rng.choices(letters, k=3) + rng.choices(string.punctuation, k=n % 3))
        for n in range(9000)
    ]
    ids, _ = Encoder(Path(path).read_text()).encode(pa.array(texts))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path)
        .encode(" ".join(texts), add_special_tokens=False)
        .ids
    )


@pytest.mark.parametrize(
    ("id_bytes", "block_tokens"), [(2, 1), (2, 7), (4, 16), (2, 10**6)]
)
def test_counts_documents_spanning_block_boundaries(
    spark, tmp_path, many_partitions, id_bytes, block_tokens
):
    rng, separator = random.Random(2), 257
    files = {
        "mixed": [rng.choice([separator, 1, 256, 9]) for _ in range(200)]
        + [5] * 100
        + [separator],
        "no separator": [1] * 40,
        "only separators": [separator] * 9,
        "open": [1, separator, 2, 3],
        "empty": [],
    }
    expected = []
    for name, ids in files.items():
        (tmp_path / name).write_bytes(
            np.array(ids, f"<u{id_bytes}").tobytes()
            + b"\1" * (name in ("open", "empty"))
        )
        ends = [position for position, token in enumerate(ids) if token == separator]
        ends += [len(ids)] * (ids[-1:] not in ([], [separator]))
        starts = [0] + [end + 1 for end in ends]
        expected += [
            (name, n, start, end - start, end < len(ids))
            for n, (start, end) in enumerate(zip(starts, ends))
        ]
    counts_df = count_document_tokens(
        spark, str(tmp_path), separator, id_bytes=id_bytes, block_tokens=block_tokens
    )
    assert_same_rows(
        counts_df.withColumn("path", F.substring_index("path", "/", -1)), expected
    )


def test_edge_case_token_counts_match_reference_tokenizer(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "a <|endoftext|> b", "twice", "twice"]
    doc_ids = [*range(len(texts) - 2), None, None]
    df = with_extra_columns(documents(spark, texts, doc_ids), "file ordinal ends")
    index_df = write_token_files(
        df, f"{tmp_path}/tokens", get_tokenizer_path(), END_OF_TEXT_TOKEN_ID
    )
    counts_df = count_document_tokens(
        spark, f"{tmp_path}/tokens", END_OF_TEXT_TOKEN_ID, block_tokens=999
    ).selectExpr("*", FILE_NAME_EXPR)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    tokenizer.encode_special_tokens = True
    expected = zip(
        doc_ids,
        [len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts],
    )
    assert_same_rows(
        counts_df.join(index_df, ["file", "ordinal"], "full").select(
            "doc_id", "n_tokens"
        ),
        expected,
    )


def test_rejects_regular_token_as_separator(spark, tmp_path):
    (regular_token_id,) = Tokenizer.from_file(get_tokenizer_path()).encode("the").ids
    with pytest.raises(PySparkException, match="differ from the separator"):
        write_token_files(
            documents(spark, ["the end"]),
            f"{tmp_path}/tokens",
            get_tokenizer_path(),
            regular_token_id,
        )


def test_empty_input(spark, tmp_path):
    assert write_token_files(
        documents(spark, []),
        f"{tmp_path}/tokens",
        get_tokenizer_path(),
        END_OF_TEXT_TOKEN_ID,
    ).isEmpty()
    assert (
        to_tuples(
            count_document_tokens(spark, f"{tmp_path}/tokens", END_OF_TEXT_TOKEN_ID)
        )
        == []
    )
