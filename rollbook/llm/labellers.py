"""Heuristic labeling functions for text quality, and hashed features for training a scorer that improves on them."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa

from rollbook.llm.batches import (
    counts_to_offsets,
    count_per_segment,
    offsets_to_segment_ids,
)
from rollbook.llm.words import Words, mixed, hash_ngrams, count_unique_values

GOOD, ABSTAIN, BAD = 1, 0, -1

# Common function words in English, German, French and Spanish.
STOP_WORDS = """
    a and are as be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el las lo los no para por se una y
""".split()

# Bit flags for character classes. All non-ASCII bytes are treated as lowercase letters.
_SMALL = 1
_CAPITAL = 2
_DIGIT = 4
_SENTENCE_MARK = 8
_PUNCTUATION = 16
_SYMBOL = 32
_CLASS_MEMBERS = {
    _SMALL: b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    _CAPITAL: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    _DIGIT: b"0123456789",
    _SENTENCE_MARK: b".!?",
    _PUNCTUATION: b",;:'\"()-",
}
_CHAR_CLASS_TABLE = bytes(
    next(
        (bit for bit, members in _CLASS_MEMBERS.items() if code in members),
        _SYMBOL * (code > 32),
    )
    for code in range(256)
)
_LOOKBACK_WORDS = 4
_RATIO_BINS = 10


@dataclass(frozen=True)
class LabelingFunction:
    """Thresholds on a word ratio: vote good at or beyond ``good``, bad at or beyond ``bad``, and abstain in between."""

    good: float
    bad: float
    min_words: int


LABELING_FUNCTIONS = {
    "symbol_words": LabelingFunction(good=0.1, bad=0.3, min_words=5),
    "shouted_words": LabelingFunction(good=0.2, bad=0.5, min_words=5),
    "plain_words": LabelingFunction(good=0.8, bad=0.6, min_words=5),
    "stop_words": LabelingFunction(good=0.1, bad=0.03, min_words=25),
    "sentence_ends": LabelingFunction(good=0.02, bad=0.005, min_words=50),
    "commonest_word": LabelingFunction(good=0.2, bad=0.3, min_words=20),
    "echoed_words": LabelingFunction(good=0.1, bad=0.3, min_words=10),
    "recently_used_words": LabelingFunction(good=0.3, bad=0.45, min_words=15),
    "distinct_pairs": LabelingFunction(good=0.7, bad=0.4, min_words=10),
}


class TextProfile:
    """Term counts, word shapes and the per-text ratios used by the labeling functions, for a batch of texts."""

    def __init__(self, texts: pa.Array):
        words = Words.of(texts)
        self.word_counts = np.diff(words.bounds)
        self._bounds = words.bounds
        hashes = words.hashes()
        self._vocabulary = count_unique_values(hashes, words.bounds)

        char_classes = np.frombuffer(
            words.data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8
        )
        class_masks = np.bitwise_or.reduceat(char_classes, words.starts)
        lengths = words.ends - words.starts
        last_class = char_classes[words.ends - 1]
        penultimate_class = char_classes[np.maximum(words.ends - 2, words.starts)]
        # Row d flags the words that equal the word d + 1 positions earlier in the same text.
        repeats = np.zeros((_LOOKBACK_WORDS, len(hashes)), bool)
        salted_hashes = hashes + offsets_to_segment_ids(words.bounds).astype(np.uint64)
        for distance, row in enumerate(repeats, 1):
            row[distance:] = salted_hashes[distance:] == salted_hashes[:-distance]
        shape_features = [
            class_masks,
            last_class,
            penultimate_class,
            np.minimum(lengths // 3, 5),
            repeats[0],
        ]
        self._shapes = reduce(
            lambda acc, feature: acc << 8 | feature.astype(np.uint64),
            shape_features,
            np.uint64(1),
        )

        has_word_ending = (last_class | penultimate_class) & (_SMALL | _DIGIT) > 0
        flags = {
            "symbol_words": class_masks & _SYMBOL > 0,
            "shouted_words": (class_masks & (_SMALL | _CAPITAL) == _CAPITAL)
            & (lengths > 2),
            "plain_words": (class_masks & (_SMALL | _DIGIT | _SYMBOL) == _SMALL)
            & has_word_ending,
            "stop_words": np.isin(hashes, Words.of(pa.array(STOP_WORDS)).hashes()),
            "sentence_ends": (last_class == _SENTENCE_MARK) & has_word_ending,
            "echoed_words": repeats[0],
            "recently_used_words": repeats.any(axis=0),
        }
        _, vocabulary_offsets, term_counts = self._vocabulary
        max_term_counts = np.zeros(len(texts), np.int64)
        np.maximum.at(
            max_term_counts, offsets_to_segment_ids(vocabulary_offsets), term_counts
        )
        counts = {
            name: count_per_segment(mask, words.bounds) for name, mask in flags.items()
        } | {
            "commonest_word": max_term_counts,
            "distinct_pairs": np.diff(
                count_unique_values(*hash_ngrams(hashes, words.bounds, 2))[1]
            ),
        }
        self._shares = np.column_stack(
            [
                counts[name] / np.maximum(self.word_counts, 1)
                for name in LABELING_FUNCTIONS
            ]
        )
        self._is_long_enough = self.word_counts[:, None] >= [
            rule.min_words for rule in LABELING_FUNCTIONS.values()
        ]

    def votes(self) -> np.ndarray:
        """Return the label matrix, with one row per text and one column per labeling function."""
        good_thresholds, bad_thresholds = np.array(
            [(rule.good, rule.bad) for rule in LABELING_FUNCTIONS.values()]
        ).T
        scaled_ratios = (self._shares - good_thresholds) / (
            bad_thresholds - good_thresholds
        )
        return np.select(
            [~self._is_long_enough, scaled_ratios <= 0, scaled_ratios >= 1],
            [ABSTAIN, GOOD, BAD],
            ABSTAIN,
        )

    def features(self, num_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash words, word-shape bigrams and binned ratios into CSR arrays: bucket indices, values and row offsets."""
        row_ids, hashes, values = [], [], []
        for unique_hashes, offsets, term_counts in (
            self._vocabulary,
            count_unique_values(*hash_ngrams(mixed(self._shapes), self._bounds, 2)),
        ):
            row_ids.append(offsets_to_segment_ids(offsets))
            hashes.append(unique_hashes)
            values.append(np.sqrt(term_counts / self.word_counts[row_ids[-1]]))
        bins = np.where(
            self._is_long_enough, 1 + np.sqrt(self._shares) * _RATIO_BINS, 0
        ).astype(np.int64)
        row_ids.append(np.repeat(np.arange(len(bins)), len(LABELING_FUNCTIONS)))
        hashes.append(
            mixed(
                (bins * len(LABELING_FUNCTIONS) + np.arange(len(LABELING_FUNCTIONS)))
                .astype(np.uint64)
                .ravel()
            )
        )
        values.append(np.full(bins.size, len(LABELING_FUNCTIONS) ** -0.5))

        row_ids, hashes, values = map(np.concatenate, (row_ids, hashes, values))
        row_order = np.argsort(row_ids, kind="stable")
        offsets = counts_to_offsets(np.bincount(row_ids, minlength=len(bins)))
        return (
            (hashes[row_order] % num_buckets).astype(np.int32),
            values[row_order].astype(np.float32),
            offsets,
        )
