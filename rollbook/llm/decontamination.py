"""Detect test items in training documents, allowing for word substitutions, insertions and deletions.

The corpus is scanned twice: once to select the items' rare n-grams as ``seeds``, and once to find seed hits. A
document and an item with two nearby hits form a candidate pair. Only candidate documents are then shuffled, and
their passages are scored against the full items with Smith-Waterman alignment.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.expressions import bind, sum_or_zero
from rollbook.llm.alignment import MATCH, BAND_MARGIN_WORDS, seeded_alignment
from rollbook.llm.batches import (
    counts_to_offsets,
    offsets_to_segment_ids,
    struct_array,
    make_text_udf,
)
from rollbook.llm.seeds import select_seeds, find_seed_hits, hash_words
from rollbook.operators.joins import join_skewed_lookup, measured
from rollbook.workspace import checkpoint_df, checkpoint_with_metrics

# A passage with fewer than two rare seed hits is ignored as a common phrase unless it scores at least as much as
# this many matching words, or matches the entire item.
COMMON_PHRASE_WORDS = 8

_ITEM_WORDS_PER_ROW = 2**19
_ALIGNMENTS_SCHEMA = (
    "array<struct<item: bigint, score: bigint, word_start: bigint, word_end: bigint>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a test item. Words are case-insensitive runs of letters and digits.

    An alignment must reach ``min_similarity`` times the item's self-alignment score, and at least the score of
    ``min_words`` matching words; shorter items must match in full. The score of ``enough_words`` matching words
    suffices regardless of item length. The defaults detect a copy with up to 40 percent of its words replaced.
    Seeds are n-grams of ``seed_words`` words. Common phrases shorter than ``COMMON_PHRASE_WORDS`` are ignored
    at any threshold.
    """

    seed_words: int = 3
    min_similarity: float = 0.4
    min_words: int = 8
    enough_words: int = 13

    def least_score(self, perfect_score: Column) -> Column:
        """Return the minimum score needed to match an item whose self-alignment score is ``perfect_score``."""
        # The floating-point product may round either way, so check the threshold against the ratio.
        floor_score = F.floor(perfect_score * F.lit(self.min_similarity))
        similarity_cutoff = F.when(
            floor_score / perfect_score >= self.min_similarity, floor_score
        ).otherwise(floor_score + 1)
        min_score = F.greatest(
            similarity_cutoff,
            F.least(perfect_score, F.lit(MATCH * self.min_words)),
            F.lit(1),
        )
        return F.least(min_score, F.lit(MATCH * self.enough_words))


class ContaminationSearch:
    """The stages of a contamination search: ``seeds``, seed ``hits``, candidate pairs and verified matches."""

    def __init__(
        self,
        documents: DataFrame,
        items: DataFrame,
        config: MatchConfig = MatchConfig(),
    ):
        def hash_item_words(texts: pa.Array) -> pa.Array:
            word_hashes, offsets = hash_words(texts)
            return pa.ListArray.from_arrays(offsets, word_hashes.view(np.int64))

        text = F.make_valid_utf8("text").alias("text")
        word_count = F.size("words")
        self._texts = documents.select(F.col("doc_id").cast("long"), text)
        tokenized_df = items.select("item_id", text).withColumn(
            "words", make_text_udf(hash_item_words, "array<bigint>")("text")
        )
        # Items with identical word sequences share one ``item`` key.
        tokenized_df = tokenized_df.filter(word_count >= config.seed_words).withColumn(
            "item", F.xxhash64("words")
        )
        tokenized_df, metrics = checkpoint_with_metrics(
            tokenized_df.withColumn("perfect", MATCH * word_count),
            words=sum_or_zero(word_count),
        )
        self._pages = metrics["words"] // _ITEM_WORDS_PER_ROW + 1
        self.item_ids = tokenized_df.select("item", "item_id", "perfect").distinct()

        min_score = config.least_score(F.col("perfect"))
        common_phrase_cutoff = F.greatest(
            min_score, F.least("perfect", F.lit(MATCH * COMMON_PHRASE_WORDS))
        )
        self._items = tokenized_df.dropDuplicates(["item"]).withColumns(
            {
                "least": min_score,
                "beyond_stock": common_phrase_cutoff,
                "stretch": F.ceil(common_phrase_cutoff / MATCH),
                "one_hit_suffices": min_score <= MATCH * config.seed_words,
            }
        )
        self.seeds = select_seeds(self._texts, self._items, config.seed_words)
        max_span_words = max(config.enough_words, COMMON_PHRASE_WORDS)
        self.hits = find_seed_hits(
            self._texts, self.seeds, config.seed_words, max_span_words
        )

    def candidates(self, hits_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``item`` pairs to align, with their ``hits`` sorted by position."""

        def has_nearby_hits(pair_hits: Column) -> Column:
            gaps = F.transform(
                pair_hits,
                lambda hit, index: hit["position"]
                - F.get(pair_hits, index - 1)["position"],
            )
            return F.array_min(gaps) <= BAND_MARGIN_WORDS

        seeds_df = join_skewed_lookup(
            seeds_df.drop("ngram", "passage"),
            self._items.select("item", "one_hit_suffices"),
            ["item"],
        )
        sorted_hits = F.sort_array(
            F.collect_set(F.struct("position", "first", "last", "skip"))
        )
        return (
            join_skewed_lookup(hits_df, measured(seeds_df), ["seed"], "inner")
            .groupBy("doc_id", "item", "one_hit_suffices")
            .agg(sorted_hits.alias("hits"), F.count_if("is_rare").alias("rare_hits"))
            .filter(F.col("one_hit_suffices") | bind(F.col("hits"), has_nearby_hits))
        )

    def copies(self, hits_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
        """Return the candidates that reach their minimum score, with ``score``, ``word_start`` and ``word_end``."""
        pairs_df = checkpoint_df(self.candidates(hits_df, seeds_df))
        candidate_docs_df = join_skewed_lookup(
            self._texts,
            measured(pairs_df.select("doc_id").distinct()),
            ["doc_id"],
            "left_semi",
        )
        min_score = (
            F.when(F.col("rare_hits") > 1, F.col("least"))
            .otherwise(F.col("beyond_stock"))
            .alias("least")
        )
        # Group items into pages so that a document is tokenized once per page while rows stay small.
        pages_df = (
            join_skewed_lookup(
                pairs_df,
                self._items.select("item", "words", "least", "beyond_stock"),
                ["item"],
                "inner",
            )
            .groupBy("doc_id", F.pmod("item", F.lit(self._pages)).alias("page"))
            .agg(
                F.collect_list(F.struct("item", "words", "hits", min_score)).alias(
                    "candidates"
                )
            )
        )
        alignments = make_text_udf(_best_alignments, _ALIGNMENTS_SCHEMA)(
            "text", "candidates"
        )
        # Force a sort-merge join: the pages grow with the corpus, so they must not be broadcast.
        aligned_df = join_skewed_lookup(
            candidate_docs_df, pages_df.hint("merge"), ["doc_id"], "inner"
        ).select("doc_id", alignments.alias("found"))
        return aligned_df.select("doc_id", F.inline("found"))


def find_contamination(
    documents: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching document and item: ``doc_id``, ``item_id`` and their best alignment.

    The alignment columns are ``score``, ``similarity`` to the full item (0 to 1), and the document's word span from
    ``word_start`` to ``word_end`` (exclusive). Ties are broken by earliest end, then by shortest span. Null texts,
    and texts or items shorter than a seed, never match. Rows with the same id, including null, are reported once.
    The result is empty if either input is empty.
    """
    search = ContaminationSearch(documents, items, config)
    alignment = F.struct(
        "score",
        (F.col("score") / F.col("perfect")).alias("similarity"),
        "word_start",
        "word_end",
    )
    best_alignment = F.max_by(
        alignment, F.struct("score", -F.col("word_end"), "word_start")
    )
    matches_df = join_skewed_lookup(
        search.copies(search.hits, search.seeds), search.item_ids, ["item"], "inner"
    )
    return (
        matches_df.groupBy("doc_id", "item_id")
        .agg(best_alignment.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that match any item, preserving all columns. Rows with the same id are kept or dropped together.

    One match is enough, so a passage is first aligned with a single representative item per seed class. The other
    items in the class are checked only for documents that are still unmatched.
    """
    search = ContaminationSearch(documents, items, config)
    is_class_seed = F.col("passage").isNotNull()
    hits_df, metrics = checkpoint_with_metrics(
        search.hits, of_classes=F.count_if("is_of_class")
    )
    representatives_df = (
        search.seeds.filter(is_class_seed)
        .groupBy("seed")
        .agg(F.min_by(F.struct("*"), "item").alias("first"))
    )
    first_pass_seeds_df = search.seeds.filter(~is_class_seed).union(
        representatives_df.select("first.*")
    )
    contaminated_df = measured(
        search.copies(hits_df, first_pass_seeds_df).select("doc_id")
    )
    if metrics["of_classes"]:
        unmatched_df = join_skewed_lookup(
            hits_df.filter("is_of_class").select("doc_id").distinct(),
            contaminated_df,
            ["doc_id"],
            "left_anti",
        )
        second_pass_df = search.copies(
            join_skewed_lookup(hits_df, unmatched_df, ["doc_id"], "left_semi"),
            search.seeds,
        )
        contaminated_df = measured(
            contaminated_df.union(second_pass_df.select("doc_id"))
        )
    return join_skewed_lookup(documents, contaminated_df, ["doc_id"], "left_anti")


def _best_alignments(texts: pa.Array, candidates: pa.Array) -> pa.Array:
    """Return each text's best alignment per candidate item, omitting those below the minimum score (``least``)."""

    def split_by_list_lengths(lists: pa.Array, values: np.ndarray) -> list[np.ndarray]:
        return np.split(
            values, counts_to_offsets(lists.value_lengths().to_numpy())[1:-1]
        )

    word_hashes, offsets = hash_words(texts)
    documents = np.split(word_hashes.view(np.int64), offsets[1:-1])
    row_ids = offsets_to_segment_ids(
        counts_to_offsets(candidates.value_lengths().to_numpy())
    )
    pairs = candidates.flatten()
    items = pairs.field("words")
    hits = pairs.field("hits")
    min_scores = pairs.field("least").to_numpy()
    hit_positions = np.column_stack(
        [
            hits.flatten().field(name).to_numpy()
            for name in ("position", "first", "last")
        ]
    )
    best = np.zeros((3, len(pairs)), np.int64)
    for pair_index, (row_id, item, pair_hits) in enumerate(
        zip(
            row_ids,
            split_by_list_lengths(items, items.flatten().to_numpy()),
            split_by_list_lengths(hits, hit_positions),
        )
    ):
        best[:, pair_index] = seeded_alignment(
            item, documents[row_id], pair_hits, min_scores[pair_index]
        )
    is_match = best[0] >= min_scores
    alignments = struct_array(
        item=pairs.field("item"), score=best[0], word_start=best[1], word_end=best[2]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids[is_match], np.arange(len(texts) + 1)),
        alignments.filter(is_match),
    )
