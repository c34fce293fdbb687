"""Smith-Waterman local alignment of word sequences."""

import numpy as np

# Match score, mismatch (substitution) penalty and gap (insertion or deletion) penalty, per word.
MATCH, MISMATCH, GAP = 2, 1, 1

# Maximum number of words the search extends beyond the outermost seed hits and to either side of their diagonals.
BAND_MARGIN_WORDS = 64

_BLOCK_BITS = 2**14

# Minimum and maximum diagonal, where a diagonal is the passage position minus the aligned item position.
Band = tuple[int, int]


def seeded_alignment(
    item: np.ndarray, text: np.ndarray, hits: np.ndarray, min_score: int
) -> tuple[int, int, int]:
    """Return the best banded :func:`local_alignment` around the chains of seed hits, if any reaches ``min_score``.

    Each hit holds a text position and the first and last item positions of the same n-gram. Hits must be sorted by
    text position. A chain is skipped only if its LCS bound cannot reach ``min_score`` or beat the best score so far.
    """
    best = (0, 0, 0)
    margin = min(2 * len(item), BAND_MARGIN_WORDS)
    for chain in _chain_hits(hits, 2 * margin):
        # N-grams repeated in the item have an ambiguous diagonal, so use them only if they are at least half the chain.
        unambiguous = chain[chain[:, 1] == chain[:, 2]]
        positions, first_positions, last_positions = (
            unambiguous if 2 * len(unambiguous) > len(chain) else chain
        ).T
        item_start = max(first_positions.min() - margin, 0)
        text_start = max(chain[0, 0] - margin, 0)
        item_slice = item[item_start : last_positions.max() + margin]
        passage = text[text_start : chain[-1, 0] + margin]
        if MATCH * lcs_length(item_slice.tolist(), passage.tolist()) >= max(
            min_score, best[0] + 1
        ):
            shift = item_start - text_start
            band = (
                (positions - last_positions).min() + shift - margin,
                (positions - first_positions).max() + shift + margin,
            )
            score, start, end = local_alignment(item_slice, passage, band)
            if score > best[0]:
                best = (score, text_start + start, text_start + end)
    return best


def local_alignment(
    item: np.ndarray, passage: np.ndarray, band: Band | None = None
) -> tuple[int, int, int]:
    """Return the score of the best local alignment, with its start and end offsets in the passage.

    Ties are broken by earliest end, then by shortest span. Only one row of the DP matrix is kept in memory, and
    only cells within the band are computed. The start is recovered by aligning backwards from the end.
    """
    low, high = band or (-len(item), len(passage))
    score, item_end, end = _find_best_alignment_end(item, passage, low, high)
    _, _, length = _find_best_alignment_end(
        item[:item_end][::-1],
        passage[:end][::-1],
        end - item_end - high,
        end - item_end - low,
    )
    return score, end - length, end


def lcs_length(first: list[int], second: list[int]) -> int:
    """Return the length of the longest common subsequence, an upper bound on the matches in any alignment.

    Uses the bit-parallel algorithm of Crochemore et al. (2001), processed in blocks to bound memory usage.
    """
    length, carries = 0, [0] * len(second)
    for start in range(0, len(first), _BLOCK_BITS):
        block = first[start : start + _BLOCK_BITS]
        match_masks = {}
        for position, value in enumerate(block):
            match_masks[value] = match_masks.get(value, 0) | 1 << position
        row = block_mask = (1 << len(block)) - 1
        for index, value in enumerate(second):
            if value in match_masks or carries[index]:
                matches = row & match_masks.get(value, 0)
                total = row + matches + carries[index]
                row, carries[index] = (
                    total | (row ^ matches)
                ) & block_mask, total >> len(block)
        length += len(block) - row.bit_count()
    return length


def _chain_hits(hits: np.ndarray, max_gap: int) -> list[np.ndarray]:
    """Group nearby hits into chains. Bridge a gap over ``max_gap`` if each side's hit count exceeds its penalty."""
    chains = []
    for segment in np.split(hits, np.flatnonzero(np.diff(hits[:, 0]) > max_gap) + 1):
        should_merge = chains and GAP * (segment[0, 0] - chains[-1][-1, 0]) < min(
            len(segment), len(chains[-1])
        )
        chains.append(
            np.concatenate([chains.pop(), segment]) if should_merge else segment
        )
    return chains


def _find_best_alignment_end(
    item: np.ndarray, passage: np.ndarray, low: int, high: int
) -> tuple[int, int, int]:
    """Return the best score within the band, and the item and passage end offsets where it is first reached."""
    best = (0, 0, 0)
    row = np.zeros(len(passage) + 1, np.int32)
    gap_penalties = GAP * np.arange(len(passage), dtype=np.int32)
    for item_end in range(max(1 - high, 1), min(len(passage) - low, len(item)) + 1):
        start = max(item_end + low - 1, 0)
        stop = min(item_end + high, len(passage))
        match_scores = np.where(
            passage[start:stop] == item[item_end - 1],
            np.int32(MATCH),
            np.int32(-MISMATCH),
        )
        cells = np.maximum(
            row[start:stop] + match_scores, row[start + 1 : stop + 1] - GAP
        )
        # With a linear gap penalty, the dependency on the left cell reduces to a cumulative maximum.
        cells = (
            np.maximum.accumulate(np.maximum(cells, 0) + gap_penalties[: len(cells)])
            - gap_penalties[: len(cells)]
        )
        row[start + 1 : stop + 1] = cells
        if (score := int(cells.max(initial=0))) >= max(best[0], 1):
            end = start + 1 + int(cells.argmax())
            best = (score, item_end, end) if score > best[0] or end < best[2] else best
    return best
