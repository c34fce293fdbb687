"""Tokenize text on executors, using a tokenizer file that only needs to exist on the driver."""

import json
import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rollbook.llm.batches import counts_to_offsets, to_python_strings

WORD_BPE_FILE = "word_bpe_49k.json"
# Text is encoded in slices of this size. Each slice costs one pass over the piece cache.
ENCODE_SLICE_BYTES = 3 * 2**20
MAX_REMEMBERED_PIECES = 2**18
MAX_CACHE_BYTES = 2**24

# The pre-tokenizer pattern of word-level BPE vocabularies. Its matches never contain or depend on whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_BYTE_LEVEL_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
# _WORD_PATTERN splits a run of Latin-1 letters followed by this punctuation into exactly those two pieces.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.translate(str.maketrans("", "", "'<"))
_PLAIN_WORD = f"^[{_LETTERS}]*[{re.escape(_PUNCTUATION)}]*$"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PIECES_PER_BATCH = 4096


def get_tokenizer_path(name: str = WORD_BPE_FILE) -> str:
    """Return the path of a file in the directory given by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens.

    If the tokenizer drops whitespace, a text can be encoded word by word. Plain words are split here into
    letters and trailing punctuation, and these pieces are passed directly to the tokenizer's model. Each
    distinct piece is encoded once and cached, which is many times faster.
    """

    def __init__(self, definition: str, special_strings_as_text: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_strings_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _drops_whitespace(json.loads(definition))
        self._pieces = pa.array([], pa.string())
        self._piece_ids = pa.array([], _TOKEN_IDS_TYPE)
        self._uses = np.zeros(0, np.int64)
        if self._by_word:
            pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
            self._spelling = {
                ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS
            }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text. Null texts have no tokens."""
        if not self._by_word:
            ids = pa.array(
                [self._ids_of_text(text) for text in to_python_strings(texts)],
                _TOKEN_IDS_TYPE,
            )
            return ids.flatten().to_numpy(), counts_to_offsets(
                ids.value_lengths().to_numpy()
            )
        words = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of_words(dict_encoded.dictionary).take(dict_encoded.indices)
        word_offsets = counts_to_offsets(words.value_lengths().to_numpy())
        return (
            ids.flatten().to_numpy(),
            counts_to_offsets(ids.value_lengths().to_numpy())[word_offsets],
        )

    def _ids_of_text(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as two pieces: letters and punctuation if it is plain, otherwise the word and ``""``."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        plain_words = pc.if_else(is_plain, words, "")
        first_pieces = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(plain_words, _PUNCTUATION)), words
        )
        interleaved = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        ids = self._remembered(
            pa.concat_arrays([first_pieces, pc.utf8_ltrim(plain_words, _LETTERS)]).take(
                interleaved
            )
        )
        return pa.ListArray.from_arrays(ids.offsets.to_numpy()[::2], ids.values)

    def _remembered(self, pieces: pa.Array) -> pa.Array:
        num_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        distinct = dict_encoded.dictionary
        indices = dict_encoded.indices[num_cached:]
        cache_misses = [
            distinct.slice(start, _PIECES_PER_BATCH)
            for start in range(num_cached, len(distinct), _PIECES_PER_BATCH)
        ]
        ids = pa.concat_arrays([self._piece_ids, *map(self._learn, cache_misses)])
        use_counts = np.bincount(indices.to_numpy(), minlength=len(ids))
        use_counts[:num_cached] += self._uses

        most_used = np.argsort(-use_counts, kind="stable")[:MAX_REMEMBERED_PIECES]
        entry_bytes = (
            pc.binary_length(distinct).to_numpy() + 4 * ids.value_lengths().to_numpy()
        )
        retained = most_used[np.cumsum(entry_bytes[most_used]) <= MAX_CACHE_BYTES]
        self._pieces, self._piece_ids, self._uses = (
            distinct.take(retained),
            ids.take(retained),
            use_counts[retained],
        )
        return ids.take(indices)

    def _learn(self, pieces: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        plain_mask = np.array(pc.match_substring_regex(pieces, _PLAIN_WORD))
        ids = [
            (
                [token.id for token in tokenize(piece.translate(self._spelling))]
                if is_plain
                else self._ids_of_text(piece)
            )
            for piece, is_plain in zip(to_python_strings(pieces), plain_mask)
        ]
        return pa.array(ids, _TOKEN_IDS_TYPE)


class BroadcastEncoder:
    """An :class:`Encoder` for use in tasks. The tokenizer file is broadcast; its size doesn't depend on the data."""

    def __init__(
        self, spark: SparkSession, path: str, special_strings_as_text: bool = False
    ):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )
        self._special_strings_as_text = special_strings_as_text

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """See :meth:`Encoder.encode`."""
        # Workers reuse a broadcast value across tasks, so storing the encoder in it preserves the piece cache.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(
                state["definition"], self._special_strings_as_text
            )
        encoded = state["encoder"].encode(texts)
        pa.default_memory_pool().release_unused()
        return encoded


def _drops_whitespace(definition: dict) -> bool:
    normalizers = (definition["normalizer"] or {}).get("normalizers")
    pre_tokenizers = (definition["pre_tokenizer"] or {}).get("pretokenizers")
    added_tokens_are_tags = all(
        re.fullmatch(r"<\S+", token["content"]) for token in definition["added_tokens"]
    )
    return (
        normalizers == _WORD_NORMALIZERS
        and pre_tokenizers == [_WORD_SPLIT, _BYTE_LEVEL_PRETOKENIZER]
        and added_tokens_are_tags
    )
