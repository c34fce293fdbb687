"""Document fingerprints based on closed syncmers (Edgar, "Syncmers are more sensitive than minimizers", 2021).

A k-mer (``k`` consecutive characters) is an anchor if its minimum s-mer, by hash, is its first or last one.
Selection depends only on the k-mer itself, so an edit preserves every anchor it doesn't overlap. Any ``k - s``
consecutive k-mers include an anchor, so every sufficiently long shared passage is detected. A fingerprint is
the base64-encoded list of anchors and their positions.
"""

import base64
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import ColumnOrName
from rollbook.llm.alignment import lcs_length
from rollbook.llm.batches import (
    counts_to_offsets,
    offsets_to_segment_ids,
    ranges,
    to_python_strings,
    struct_array,
    make_text_udf,
)
from rollbook.llm.words import GOLDEN_GAMMA, mixed

# Serialized anchor: its end position as a delta from the previous anchor's, and its hash.
_ANCHOR_DTYPE = np.dtype([("step", "u1"), ("hash", "<u4")])
# Pad with a lone surrogate, which valid text can't contain, so that text boundaries and short texts get anchors too.
_PADDING = "\ud800"
# Up to this many matching pairs per anchor, enumerating the pairs is the faster of the two exact LCS algorithms.
_SPARSE_MATCH_FACTOR = 4


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer sampler that selects about ``2 / (k - s + 1)`` of all positions as anchors.

    A null text is treated as empty and has an empty fingerprint. Identical texts have identical fingerprints.
    """

    k: int = 32
    s: int = 5

    def __post_init__(self):
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError("k must exceed a positive s by 1 to 255")

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Compute the fingerprint of an entire text."""
        return self.compared(text, [])["fingerprint"]

    def compared(self, text: ColumnOrName, others: Sequence[ColumnOrName]) -> Column:
        """Return a struct of the text's ``fingerprint`` and, in ``others``, each other text's ``fingerprint`` and ``likeness``."""

        def compare_syncmers(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
            text_anchors = self.anchors(to_python_strings(texts))
            other_anchors = self.anchors(to_python_strings(other_texts.flatten()))
            similarities = [
                _anchor_similarity(text_anchors[index // len(others)], anchors)
                for index, anchors in enumerate(other_anchors)
            ]
            comparisons = struct_array(
                fingerprint=_encode_fingerprints(other_anchors),
                likeness=pa.array(similarities, pa.float64()),
            )
            offsets = np.arange(len(texts) + 1) * len(others)
            return struct_array(
                fingerprint=_encode_fingerprints(text_anchors),
                others=pa.ListArray.from_arrays(offsets, comparisons),
            )

        result_schema = "fingerprint string, others array<struct<fingerprint: string, likeness: double>>"
        return make_text_udf(compare_syncmers, result_schema, 2**17)(
            text, F.array(*others).cast("array<string>")
        )

    def anchors(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the anchors of each text, ordered by position."""
        if not texts:
            return []
        padding = _PADDING * (self.k - 1)
        code_points = np.frombuffer(
            padding.join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4"
        )
        anchor_starts = np.flatnonzero(self._is_closed(code_points))
        lengths = np.array([len(text) for text in texts])
        text_starts = counts_to_offsets(lengths + len(padding))
        offsets = np.searchsorted(anchor_starts, text_starts)

        hashes = np.zeros(len(anchor_starts), np.uint64)
        for i in range(self.k):
            hashes = hashes * GOLDEN_GAMMA + code_points[anchor_starts + i]
        all_anchors = np.empty(len(anchor_starts), _ANCHOR_DTYPE)
        all_anchors["hash"] = mixed(hashes) >> 32
        all_anchors["step"] = np.minimum(
            np.diff(anchor_starts, prepend=0),
            anchor_starts - text_starts[offsets_to_segment_ids(offsets)],
        )
        return [
            all_anchors[start : end if text else start]
            for text, (start, end) in zip(texts, pairwise(offsets))
        ]

    def _is_closed(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask of the k-mers whose minimum s-mer is their first or last one."""
        num_smers = len(code_points) - self.s + 1
        window_size = self.k - self.s + 1
        rolling_hashes = np.zeros(num_smers, np.uint64)
        for step in range(self.s):
            rolling_hashes += code_points[step : step + num_smers]
            rolling_hashes *= GOLDEN_GAMMA
        smer_hashes = (rolling_hashes >> 32).astype(np.uint32)
        is_padding = code_points == ord(_PADDING)
        smer_hashes[is_padding[:num_smers] | is_padding[self.s - 1 :]] = np.iinfo(
            np.uint32
        ).max

        window_min, covered = smer_hashes, 1
        while covered < window_size:
            step = min(covered, window_size - covered)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            covered = covered + step
        return (smer_hashes[: len(window_min)] == window_min) | (
            smer_hashes[window_size - 1 :] == window_min
        )


def likeness(fingerprint: ColumnOrName, other: ColumnOrName) -> Column:
    """Compute the similarity of two fingerprints: the fraction of their anchors that match in order, from 0 to 1.

    Insertions and deletions affect only the anchors they overlap; moved passages don't count as matches. Null is
    treated as an empty fingerprint, and two empty fingerprints have a similarity of 1.
    """

    def compute_similarity(
        fingerprints: pa.Array, other_fingerprints: pa.Array
    ) -> pa.Array:
        pairs = zip(
            to_python_strings(fingerprints), to_python_strings(other_fingerprints)
        )
        return pa.array(
            [
                _anchor_similarity(
                    _decode_fingerprint(left), _decode_fingerprint(right)
                )
                for left, right in pairs
            ],
            pa.float64(),
        )

    return make_text_udf(compute_similarity, "double")(fingerprint, other)


def anchor_positions(fingerprint: str) -> list[tuple[int, int]]:
    """Return ``(position, hash)`` per anchor. The position is its last character's and may be in the trailing padding."""
    anchors = _decode_fingerprint(fingerprint)
    return list(zip(np.cumsum(anchors["step"]).tolist(), anchors["hash"].tolist()))


def _encode_fingerprints(anchors_per_text: Sequence[np.ndarray]) -> pa.Array:
    return pa.array(
        [base64.b64encode(anchors.tobytes()) for anchors in anchors_per_text],
        pa.string(),
    )


def _decode_fingerprint(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), _ANCHOR_DTYPE)


def _anchor_similarity(left: np.ndarray, right: np.ndarray) -> float:
    if not len(left) or not len(right):
        return float(len(left) == len(right))
    return 2 * _lcs_length(left["hash"], right["hash"]) / (len(left) + len(right))


def _lcs_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common subsequence. A repeated hash may match any of its occurrences."""
    prefix_length = _common_prefix_length(left, right)
    suffix_length = _common_prefix_length(
        left[prefix_length:][::-1], right[prefix_length:][::-1]
    )
    left, right = (
        left[prefix_length : len(left) - suffix_length],
        right[prefix_length : len(right) - suffix_length],
    )
    order = np.argsort(right, kind="stable")
    starts, ends = (
        np.searchsorted(right[order], left, side) for side in ("left", "right")
    )
    match_counts = ends - starts
    if match_counts.sum() > _SPARSE_MATCH_FACTOR * (len(left) + len(right)):
        return (
            prefix_length
            + suffix_length
            + lcs_length(left[match_counts > 0].tolist(), right.tolist())
        )
    # List each anchor's matches in descending order, so an increasing subsequence uses at most one of them.
    return (
        prefix_length
        + suffix_length
        + _longest_increasing_subsequence_length(
            order[::-1][ranges(len(right) - ends, match_counts)]
        )
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())


def _longest_increasing_subsequence_length(positions: np.ndarray) -> int:
    if (positions[1:] > positions[:-1]).all():
        return len(positions)
    min_tails = []
    for position in positions.tolist():
        length = bisect_left(min_tails, position)
        min_tails[length : length + 1] = [position]
    return len(min_tails)
