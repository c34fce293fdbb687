"""Select rare n-grams (seeds) to use as join keys between corpus passages and the benchmark items they may copy.

An n-gram is a sequence of consecutive words, optionally skipping one word before the last. Some n-grams therefore
survive in any copy that keeps more than half of an item's words in place. One pass over the corpus computes the
frequency of the items' n-grams, and two kinds are selected as seeds:

* N-grams that are rare both in the corpus and among the items. Corpus frequency is the number of distinct contexts
  (pairs of surrounding words), which stays low no matter how often a single paraphrase is repeated.
* N-grams that are frequent only because an enclosing window, long enough to count as a copy, is about as frequent.
  Every such window has a rarest n-gram, so no exact copy is missed, while stock phrases produce no seeds.

A window shared by many items and many documents forms one class. Passages are compared with the class once, and
only similar passages are joined to its items. Texts are matched to the benchmark with a fixed-size Bloom filter and
equi-joins, so the benchmark can be of any size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.batches import counts_to_offsets, ranges, slices
from rollbook.llm.words import GOLDEN_GAMMA, Words, mixed
from rollbook.operators.joins import join_skewed_lookup, measured
from rollbook.workspace import checkpoint_df

BLOOM_FILTER_BYTES = 2**24
# An n-gram is rare if it has at most RARE_CONTEXTS contexts, plus one per DOCUMENTS_PER_CONTEXT documents.
RARE_CONTEXTS, DOCUMENTS_PER_CONTEXT = 64, 10_000
# N-grams used by more items than this are scored by total occurrences, since each occurrence would join to every item.
MAX_RARE_OCCURRENCES = 16
# An n-gram can be this many times as frequent as a window's rarest one and still be attributed to that window's copies.
WINDOW_TOLERANCE = 4
# A passage matches a class if it contains at least this fraction of the class's words.
CLASS_FRACTION = 0.6

_SKIPS = (0, 1)
_CONTEXT_COUNT_ERROR = 0.1
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]"
_FILTER_PAGE_BYTES = 2**16
_OCCURRENCE_SCHEMA = (
    "position bigint, skip bigint, ngram bigint, context bigint, nearby array<bigint>"
)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return case-insensitive hashes of the alphanumeric words in the texts, and the word offsets of each text."""
    words = Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "),
        _SEPARATORS,
    )
    return words.hashes(), words.bounds


def select_seeds(texts: DataFrame, items: DataFrame, ngram_size: int) -> DataFrame:
    """Select the seeds that occur in the texts.

    ``items`` must have an ``item`` key, ``text``, ``words`` and a window length in ``stretch``.

    Each output row has the ``ngram``, its ``item``, its ``first`` and ``last`` position in that item, and ``is_rare``.
    For class seeds, ``passage`` holds the words of the class. ``seed`` is a hash of the n-gram and the passage.
    """
    sized_items = items.select("item", "stretch", F.size("words").alias("size"), "text")
    ngrams = checkpoint_df(
        _find_ngram_occurrences(sized_items, ngram_size).drop("context", "nearby")
    )
    corpus_counts = (
        _find_ngram_occurrences(texts.select("text"), ngram_size, ngrams)
        .groupBy("ngram")
        .agg(
            F.count("*").alias("occurrences"),
            F.approx_count_distinct("context", _CONTEXT_COUNT_ERROR).alias("contexts"),
        )
    )
    item_usage = ngrams.groupBy("ngram").agg(
        (F.count_distinct("item") > MAX_RARE_OCCURRENCES).alias("is_shared")
    )
    is_shared = F.col("is_shared")
    frequency = F.col("commonness")
    position = F.col("position")
    frequency_expr = F.zeroifnull(
        F.when(is_shared, F.col("occurrences")).otherwise(F.col("contexts"))
    ).alias("commonness")
    ngram_stats = item_usage.join(corpus_counts, "ngram", "left").select(
        "ngram", is_shared, frequency_expr
    )

    # Window frame bounds must be constant, so scale positions to put the n-grams of one window within a range of 1.
    ngrams_per_window = F.greatest(
        F.col("stretch") - ngram_size - F.col("skip") + 1, F.lit(1)
    )
    item_window = Window.partitionBy("item", "skip").orderBy("place")
    window_stats = F.struct(
        F.min(frequency).over(item_window.rangeBetween(0, 1)).alias("copies"), position
    )
    is_rare = ~is_shared & (
        frequency <= RARE_CONTEXTS + texts.count() / DOCUMENTS_PER_CONTEXT
    )
    is_copied = frequency <= RARE_CONTEXTS + WINDOW_TOLERANCE * F.col(
        "commonest.copies"
    )
    seed_ngrams = (
        join_skewed_lookup(ngrams, ngram_stats, ["ngram"])
        .withColumn("place", position / (ngrams_per_window - 0.5))
        .withColumn(
            "from_here",
            F.when(position + F.col("stretch") <= F.col("size"), window_stats),
        )
        .withColumns(
            {
                "commonest": F.max("from_here").over(item_window.rangeBetween(-1, 0)),
                "is_rare": is_rare,
            }
        )
        .filter((frequency > 0) & (F.col("is_rare") | is_copied))
    )
    passage = F.slice(
        "words",
        F.col("commonest.position").cast("int") + 1,
        F.col("stretch").cast("int"),
    )
    return checkpoint_df(
        join_skewed_lookup(seed_ngrams, items.select("item", "words"), ["item"])
        .groupBy(
            "ngram",
            "item",
            "is_rare",
            F.when(is_shared & (frequency > RARE_CONTEXTS), passage).alias("passage"),
        )
        .agg(F.min(position).alias("first"), F.max(position).alias("last"))
        .withColumn("seed", F.xxhash64("ngram", "passage"))
    )


def find_seed_hits(
    texts: DataFrame, seeds: DataFrame, ngram_size: int, max_window_size: int
) -> DataFrame:
    """Return one row per seed occurrence, with ``doc_id``, ``position``, ``skip``, ``seed`` and ``is_of_class``."""
    distinct_seeds = measured(seeds.select("ngram", "passage", "seed").distinct())
    is_class_seed = F.col("passage").isNotNull()
    wanted = seeds.select("ngram").union(
        seeds.filter(is_class_seed).select(F.bitwise_not("ngram"))
    )
    candidates = join_skewed_lookup(
        _find_ngram_occurrences(texts, ngram_size, wanted, max_window_size),
        distinct_seeds,
        ["ngram"],
        "inner",
    )
    matches_class = F.size(
        F.array_intersect("passage", "nearby")
    ) >= CLASS_FRACTION * F.size(F.array_distinct("passage"))
    hits = candidates.filter(~is_class_seed | matches_class)
    return hits.select(
        "doc_id", "position", "skip", "seed", is_class_seed.alias("is_of_class")
    )


def _find_ngram_occurrences(
    texts: DataFrame, size: int, wanted: DataFrame | None = None, radius: int = 0
) -> DataFrame:
    """Explode ``text`` into one row per n-gram occurrence.

    If ``wanted`` is given, only those n-grams are returned, along with a few Bloom filter false positives.
    ``context`` is a hash of the words on either side. If an n-gram's bitwise complement is also in ``wanted``,
    ``nearby`` holds the words within ``radius`` of it.
    """
    bloom_filter = (
        None
        if wanted is None
        else texts.sparkSession.sparkContext.broadcast(_build_bloom_filter(wanted))
    )

    def might_contain(ngrams: np.ndarray) -> np.ndarray:
        byte_indices, masks = _bloom_filter_bits(ngrams)
        return (
            np.ones(ngrams.shape, bool)
            if bloom_filter is None
            else bloom_filter.value[byte_indices] & masks == masks
        )

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        ):
            words, offsets = hash_words(chunk["text"])
            ngrams = _hash_skip_grams(words, size)
            skip, start = np.nonzero(might_contain(ngrams))
            row = np.searchsorted(offsets, start, "right") - 1
            in_bounds = start + size + skip <= offsets[row + 1]
            skip, start, row = skip[in_bounds], start[in_bounds], row[in_bounds]
            ngram = ngrams[skip, start]
            end = start + size + skip
            text_start = offsets[row]
            text_end = offsets[row + 1]
            prev_word = words[start - 1] * (start > text_start)
            next_word = words.take(end, mode="clip") * (end < text_end)
            nearby_start = np.maximum(start - radius, text_start)
            nearby_count = (
                np.minimum(start + radius, text_end) - nearby_start
            ) * might_contain(~ngram)
            nearby = words[ranges(nearby_start, nearby_count)].view(np.int64)
            yield pa.record_batch(
                {
                    **{
                        name: chunk[name].take(row)
                        for name in chunk.column_names
                        if name != "text"
                    },
                    "position": start - text_start,
                    "skip": skip,
                    "ngram": ngram.view(np.int64),
                    "context": (prev_word * GOLDEN_GAMMA + next_word).view(np.int64),
                    "nearby": pa.ListArray.from_arrays(
                        counts_to_offsets(nearby_count), nearby
                    ),
                }
            )

    return texts.mapInArrow(
        extract_ngrams,
        ", ".join([*map(" ".join, texts.drop("text").dtypes), _OCCURRENCE_SCHEMA]),
    )


def _hash_skip_grams(words: np.ndarray, size: int) -> np.ndarray:
    """Return one row of hashes per skip. The skip isn't hashed, so n-grams match across an inserted or deleted word."""
    padded, prefix_hash = np.append(words, np.zeros(size, np.uint64)), np.zeros(
        len(words), np.uint64
    )
    for offset in range(size - 1):
        prefix_hash = (prefix_hash + padded[offset:][: len(words)]) * GOLDEN_GAMMA
    return mixed(
        np.stack(
            [prefix_hash + padded[size - 1 + skip :][: len(words)] for skip in _SKIPS]
        )
    )


def _bloom_filter_bits(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's byte index in the Bloom filter and a mask of the two bits it sets in that byte."""
    high_byte = (ngrams >> 56).astype(np.uint8)
    return (ngrams & (BLOOM_FILTER_BYTES - 1)).view(np.int64), (
        1 << (high_byte & 7)
    ) | (1 << (high_byte >> 5))


def _build_bloom_filter(wanted: DataFrame) -> np.ndarray:
    """Build a Bloom filter of n-grams.

    Pages are built on the executors, so the driver collects at most ``BLOOM_FILTER_BYTES`` for any benchmark.
    """

    def build_page(table: pa.Table) -> pa.Table:
        byte_indices, masks = _bloom_filter_bits(
            table["ngram"].to_numpy().view(np.uint64)
        )
        content = np.zeros(_FILTER_PAGE_BYTES, np.uint8)
        np.bitwise_or.at(content, byte_indices % _FILTER_PAGE_BYTES, masks)
        return pa.table({"page": table["page"][:1], "content": [content.tobytes()]})

    page = F.floor(F.pmod("ngram", F.lit(BLOOM_FILTER_BYTES)) / _FILTER_PAGE_BYTES)
    ngrams_by_page = (
        wanted.select("ngram").distinct().withColumn("page", page).groupBy("page")
    )
    bloom_filter = np.zeros(
        (BLOOM_FILTER_BYTES // _FILTER_PAGE_BYTES, _FILTER_PAGE_BYTES), np.uint8
    )
    for page_index, content in ngrams_by_page.applyInArrow(
        build_page, "page bigint, content binary"
    ).collect():
        bloom_filter[page_index] = np.frombuffer(content, np.uint8)
    return bloom_filter.ravel()
