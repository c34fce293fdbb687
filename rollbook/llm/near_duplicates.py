"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

1. Compute each text's shingle set digest, MinHash signature and LSH band keys in a single pass.
2. Deduplicate identical shingle sets to one representative, so exact duplicates add no cost to later stages.
3. Form candidate groups from representatives that share a band and have sufficiently similar signatures.
4. Recompute shingles for the candidates only, and link them by exact Jaccard similarity.

Candidate groups and final groups are connected components. Bucket and group sizes are not capped, and
candidate pairs are never enumerated.
"""

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import (
    binary_array,
    flatten_bytes,
    struct_array,
    make_text_udf,
)
from rollbook.llm.components import connected_components
from rollbook.llm.linking import Comparison, find_links_within_tiles
from rollbook.llm.set_links import JaccardLinker
from rollbook.llm.words import Words, mixed, hash_ngrams, count_unique_values
from rollbook.operators.joins import join_skewed_lookup, measured
from rollbook.workspace import materialize

# Signatures match if their estimated similarity is at most this many standard errors below the threshold.
SIGNATURE_TOLERANCE = 5
# Maximum size of an LSH bucket whose signatures are verified in a single task. Larger buckets count as oversized.
VERIFIED_BUCKET_MEMBERS = 2**10
_SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, signature binary, bands array<bigint>"
)


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text's shingle set holds the 64-bit
    hashes of its distinct ``shingle_words``-word n-grams; a shorter text yields a single shingle. Two texts are
    linked if their Jaccard similarity is at least ``min_percent``. With the default bands, the false negative
    rate is about one in a million for a pair at exactly 80 percent, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    rows_per_band: int = 5
    seed: int = 0

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, shingle set digest, signature (one byte per MinHash) and band keys."""
        shingles, offsets = self._shingles(texts)
        min_hashes = self._minima(shingles, offsets)
        band_keys = np.tile(
            mixed(np.arange(1, self.bands + 1, dtype=np.uint64)), (len(texts), 1)
        )
        for row in range(self.rows_per_band):
            band_keys = mixed(band_keys + min_hashes[:, row :: self.rows_per_band])
        digests = [
            hashlib.blake2b(shingles[start:end], digest_size=16).digest()
            for start, end in pairwise(offsets)
        ]
        row_offsets = np.arange(len(texts) + 1)
        return struct_array(
            n_shingles=np.diff(offsets),
            digest=pa.array(digests, pa.binary()),
            signature=binary_array(
                mixed(min_hashes).astype(np.uint8).ravel(),
                row_offsets * min_hashes.shape[1],
            ),
            bands=pa.ListArray.from_arrays(
                row_offsets * self.bands, band_keys.ravel().view(np.int64)
            ),
        )

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return the full set of shingle hashes for each text."""
        shingles, offsets = self._shingles(texts)
        return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

    def compare_signatures(self, signatures: pa.Array) -> Comparison:
        """Return a predicate that checks whether signatures are similar enough to remain candidates."""
        min_hashes = flatten_bytes(signatures)[0].reshape(len(signatures), -1)
        threshold = self.min_percent / 100
        num_hashes = min_hashes.shape[1]
        min_matches = threshold * num_hashes - SIGNATURE_TOLERANCE * math.sqrt(
            threshold * (1 - threshold) * num_hashes
        )
        return (
            lambda index, others: (min_hashes[others] == min_hashes[index]).sum(axis=1)
            >= min_matches
        )

    def set_linker(self) -> JaccardLinker:
        """Return the linker that verifies candidates by exact Jaccard similarity."""
        return JaccardLinker(self.min_percent)

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        return count_unique_values(
            *hash_ngrams(words.hashes(), words.bounds, self.shingle_words)
        )[:2]

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each text's MinHash values using multiply-add-shift universal hashing."""
        num_hashes = self.bands * self.rows_per_band
        hash_params = np.random.default_rng(self.seed).integers(
            2**64, size=(num_hashes, 2), dtype=np.uint64
        )
        keys = shingles >> 32
        hashes = np.empty_like(shingles)
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty_rows]
        min_hashes = np.zeros((len(offsets) - 1, num_hashes), np.uint64)
        for index, (multiplier, addend) in enumerate(hash_params):
            np.multiply(keys, multiplier, out=hashes)
            hashes += addend
            min_hashes[non_empty_rows, index] = np.minimum.reduceat(hashes, starts)
        return min_hashes >> 32


def find_near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id) and a ``kept`` flag for each row.

    Null or blank texts are never linked. Neither are rows with a null id, which are kept and get a null
    component. Rows that share an id are treated as one document for linking, and each gets its own output row.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketch = make_text_udf(minhash.sketches, _SKETCH_SCHEMA)("text")
    sketches = materialize(
        texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
    )
    first_value_aggs = [F.first(name).alias(name) for name in ("signature", "bands")]
    representatives = materialize(
        sketches.filter((F.col("n_shingles") > 0) & F.col("id").isNotNull())
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), *first_value_aggs)
    )

    candidates = measured(_find_candidate_groups(representatives, minhash))
    shingled = texts.join(candidates, "id").withColumn(
        "set", make_text_udf(minhash.shingle_sets, "array<bigint>")("text")
    )
    components = connected_components(
        minhash.set_linker().links(shingled.drop("text").distinct())
    )

    duplicate_groups = (
        representatives.join(measured(components), "id", "left")
        .filter((F.col("copies") > 1) | F.col("component").isNotNull())
        .select("digest", F.coalesce("component", "id").alias("component"))
    )
    component_id = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return join_skewed_lookup(sketches, measured(duplicate_groups), ["digest"]).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep only the rows with the minimum id in each near-duplicate group, preserving all columns."""
    duplicate_ids = (
        find_near_duplicate_groups(documents, minhash)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return join_skewed_lookup(
        documents, measured(duplicate_ids), ["doc_id"], "left_anti"
    )


def _find_candidate_groups(classes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``id``, candidate ``group`` and ``centrality`` for each representative that may have a near duplicate.

    Centrality is the total size of a text's LSH buckets, which is highest for the original of many edited copies.
    Members of oversized buckets skip signature verification, because the exact filter is cheaper there than
    pairwise comparison.
    """
    banded = classes.select("id", F.explode("bands").alias("group"))
    bucket_stats = banded.groupBy("group").agg(
        F.count("*").alias("count"), F.min("id").alias("crowd")
    )
    is_oversized = F.col("count") > VERIFIED_BUCKET_MEMBERS
    buckets = (
        join_skewed_lookup(
            banded,
            measured(bucket_stats.filter(F.col("count") > 1)),
            ["group"],
            "inner",
        )
        .groupBy("id")
        .agg(
            F.collect_list(F.when(~is_oversized, F.col("group"))).alias("groups"),
            F.collect_set(F.when(is_oversized, F.col("crowd"))).alias("crowds"),
            F.sum("count").alias("centrality"),
        )
    )
    candidates = materialize(
        buckets.join(classes.select("id", F.col("signature").alias("payload")), "id")
    )
    # Members of an oversized bucket use its minimum id in their other buckets, so many buckets yield the same few edges.
    oversized_bucket_id = F.array_min("crowds")
    members = candidates.select(
        F.explode("groups").alias("group"),
        F.coalesce(oversized_bucket_id, "id").alias("id"),
        "payload",
        oversized_bucket_id.isNotNull().alias("leads"),
    )
    verified_edges = find_links_within_tiles(members, minhash.compare_signatures)
    components = connected_components(
        verified_edges.union(candidates.select("id", F.explode("crowds")))
    )
    return components.join(candidates, "id").select(
        "id", F.col("component").alias("group"), "centrality"
    )
