"""Vectorised tokenisation and 64-bit hashing of words and word n-grams for batches of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rollbook.llm.batches import (
    counts_to_offsets,
    count_per_segment,
    flatten_bytes,
    ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def isin_bytes(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``byte_values``."""
    table = np.zeros(256, np.uint8)
    table[list(byte_values)] = 1
    return np.frombuffer(data.tobytes().translate(table.tobytes()), bool)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. Text ``i`` starts at word ``bounds[i]`` and at byte ``text_bounds[i]``."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts into words on ASCII separators. A null text has no words."""
        data, text_bounds = flatten_bytes(texts)
        is_separator = isin_bytes(data, separators)
        after_break = np.concatenate([[True], is_separator])
        before_break = np.concatenate([is_separator, [True]])
        after_break[text_bounds] = before_break[text_bounds] = True
        starts = np.flatnonzero(after_break[:-1] & ~is_separator)
        ends = np.flatnonzero(before_break[1:] & ~is_separator) + 1
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    def hashes(self) -> np.ndarray:
        """Hash all bytes of each word, ignoring ASCII case."""
        padded = self.data.tobytes().lower() + bytes(8)
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts

        def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            chunks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            return mixed(mixed(chunks) + bytes_left.astype(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        offsets = np.repeat(self.starts[long_words], extra_chunks) + 8 * ranges(
            1, extra_chunks
        )
        hashes[long_words] += np.add.reduceat(
            hash_chunks(
                offsets, np.repeat(self.ends[long_words], extra_chunks) - offsets
            ),
            counts_to_offsets(extra_chunks)[:-1],
        )
        return hashes


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``size``-word n-grams, and their per-text offsets.

    A non-empty text with fewer than ``size`` words produces a single n-gram.
    """
    word_counts = np.diff(bounds)
    padded_starts = bounds[:-1] + (size - 1) * np.arange(len(word_counts))
    length = len(hashes) + (size - 1) * len(word_counts)
    padded = np.zeros(length + size, np.uint64)
    padded[ranges(padded_starts, word_counts)] = hashes
    rolling_hashes = np.zeros(length, np.uint64)
    for step in range(size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[step : step + length]
    ngram_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    return mixed(
        rolling_hashes[ranges(padded_starts, ngram_counts)]
    ), counts_to_offsets(ngram_counts)


def count_unique_values(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct values in ascending order, their per-text offsets, and their counts."""
    sorted_values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        sorted_values[start:end].sort()
    is_new = np.ones(len(sorted_values) + 1, bool)
    is_new[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_new[bounds] = True
    return (
        sorted_values[is_new[:-1]],
        counts_to_offsets(count_per_segment(is_new, bounds)),
        np.diff(np.flatnonzero(is_new)),
    )
