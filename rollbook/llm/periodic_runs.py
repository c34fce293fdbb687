"""Detect periodic runs in text, such as a phrase repeated many times by a generator or a scraper.

A square (tandem repeat) is a word sequence immediately followed by itself. Words are processed one at a time,
and catchers over completed blocks of 1, 2, 4, ... words report each square at its last word (based on Kosolobov,
"Online square detection", 2014). Squares with the same period at consecutive positions merge into a run. Periods
are unbounded, n words take about n log n steps, and each text is processed independently, so no shuffle is needed.
"""

from array import array
from collections import defaultdict
from collections.abc import Hashable, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import struct_array, make_text_udf

MIN_RUN_WORDS = 12

# Blocks of 2**level words are compared by Karp-Rabin fingerprints.
_MODULUS, _BASE = 2**61 - 1, 1_000_000_007
_BLOCK_POWERS = [pow(_BASE, 2**level, _MODULUS) for level in range(64)]
_RUNS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
)
_PERIODIC_RUNS_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"


class PeriodicRun(NamedTuple):
    """A maximal repetition of ``length`` words starting at word index ``start``, with smallest period ``period``."""

    start: int
    length: int
    period: int


class OnlineSquareDetector:
    """Consume words one at a time and track the squares that end at the latest word.

    The first half of a square whose period is two to four times ``2**level`` contains a full aligned block of
    ``2**level`` words. That block's catcher fires when the block recurs as a suffix, which determines the period.
    All blocks that end at the same word share a catcher, so each word adds one catcher and expires one.
    """

    def __init__(self, min_words: int = MIN_RUN_WORDS):
        self._min_words = min_words
        self._words: list[Hashable] = []
        self._fingerprints = array("q", [0])
        # End positions of the tracked blocks, keyed by their last word.
        self._catchers: dict[Hashable, list[int]] = defaultdict(list)
        # Candidate periods, and the periods to recheck, keyed by the text length at which they could form a square.
        self._caught: set[int] = set()
        self._due: dict[int, list[int]] = defaultdict(list)
        # Runs that extend to the latest word: smallest period -> (start, candidate periods the run covers).
        self._open: dict[int, tuple[int, list[int]]] = {}
        self._closed: list[PeriodicRun] = []

    def append(self, word: Hashable) -> None:
        """Process the next word."""
        words = self._words
        if self._open:
            for period in [period for period in self._open if words[-period] != word]:
                self._close(period)
        words.append(word)
        self._fingerprints.append(
            (self._fingerprints[-1] * _BASE + hash(word)) % _MODULUS
        )

        length = len(words)
        if (expired_end := length - 4 * (length & -length)) > 0:
            self._catchers[words[expired_end - 1]].remove(expired_end)
        block_ends = self._catchers[word]
        for block_end in block_ends:
            period = length - block_end
            if period not in self._caught and self._recurs(
                length, period, max(period.bit_length() - 2, 0)
            ):
                self._caught.add(period)
                self._compare_suffix(period)
        block_ends.append(length)
        for period in self._due.pop(length, ()):
            self._compare_suffix(period)

    def squares(self) -> list[int]:
        """Return the periods of squares ending at the latest word, excluding multiples of a square's smallest period."""
        return sorted(self._open)

    def runs(self) -> list[PeriodicRun]:
        """Return the runs found so far, sorted by start and then period."""
        open_runs = [
            PeriodicRun(start, len(self._words) - start, period)
            for period, (start, _) in self._open.items()
        ]
        all_runs = self._closed + [
            run for run in open_runs if run.length >= self._min_words
        ]
        return sorted(all_runs, key=lambda run: (run.start, run.period))

    def _compare_suffix(self, period: int) -> None:
        """Record a square of this period, schedule a recheck for when one could first complete, or discard the period."""
        words, length = self._words, len(self._words)
        for base_period, (start, multiples) in self._open.items():
            if period % base_period == 0 and length - start >= period + base_period:
                multiples.append(period)
                return
        match_length = 0
        for level in reversed(range(period.bit_length())):
            if self._recurs(length - match_length, period, level):
                match_length += 1 << level
        # Hash collisions can only overestimate the match length, so confirm by comparing the words directly.
        if match_length >= period and words[-2 * period : -period] == words[-period:]:
            self._open[period] = (length - 2 * period, [period])
        elif match_length:
            self._due[length + max(period - match_length, 1)].append(period)
        else:
            self._caught.remove(period)

    def _recurs(self, end: int, period: int, level: int) -> bool:
        """Check by fingerprint whether the ``2**level`` words before ``end`` also occur one period earlier."""
        fingerprints = self._fingerprints
        start = end - (1 << level)
        if start < period:
            return False
        prefix_diff = (
            fingerprints[start] - fingerprints[start - period]
        ) * _BLOCK_POWERS[level]
        return (
            fingerprints[end] - fingerprints[end - period] - prefix_diff
        ) % _MODULUS == 0

    def _close(self, period: int) -> None:
        start, multiples = self._open.pop(period)
        self._caught.difference_update(multiples)
        if (length := len(self._words) - start) >= self._min_words:
            self._closed.append(PeriodicRun(start, length, period))


def find_periodic_runs(
    documents: DataFrame, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Add each text's ``runs``, sorted by start and then period, and the ``collapsed`` text with repetitions removed.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. Each run has a ``start``, a
    ``length`` of at least ``min_words`` and at least two periods, and its smallest ``period``. Runs may overlap
    or nest. Collapsing drops every word past the first period of any run and joins the rest with single spaces.
    A null or blank text has no runs and collapses to an empty string. All rows are preserved, including duplicates.
    """

    def detect_runs(texts: pa.Array) -> pa.Array:
        runs_per_text, collapsed = [], []
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
            words = text.split()
            detector = OnlineSquareDetector(min_words)
            for word in words:
                detector.append(word)
            runs_per_text.append(detector.runs())
            collapsed.append(b" ".join(_collapse_runs(words, runs_per_text[-1])))
        return struct_array(
            runs=pa.array(runs_per_text, _RUNS_TYPE),
            collapsed=pa.array(collapsed, pa.binary()),
        )

    with_runs = documents.withColumn(
        "runs", make_text_udf(detect_runs, _PERIODIC_RUNS_SCHEMA)("text")
    )
    return with_runs.withColumns(
        {
            "runs": F.col("runs.runs"),
            "collapsed": F.col("runs.collapsed").cast("string"),
        }
    )


def _collapse_runs(words: list[bytes], runs: Iterable[PeriodicRun]) -> list[bytes]:
    collapsed, cursor = [], 0
    for start, end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        collapsed += words[cursor:start]
        cursor = max(cursor, end)
    return collapsed + words[cursor:]
