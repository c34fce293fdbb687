import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import linking, near_duplicates, set_links
from rollbook.llm.components import connected_components
from rollbook.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from rollbook.llm.queries import NEAR_DUPLICATE_DOCUMENTS_SQL, near_duplicate_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    with_extra_columns,
    words,
)
from tests.support import assert_matches_sql, assert_same_rows, to_tuples


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(texts, shingle_size):
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in reference_connected_components(
            range(len(texts)), edges
        ).items()
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20], ids=["shuffled", "broadcast"])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("rollbook.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    chain = rng.sample(range(-50, 50), 100)
    edges = [*zip(chain, chain[1:]), *[(999, leaf) for leaf in range(500, 900)]]
    edges += [tuple(rng.sample(range(100, 300), 2)) for _ in range(130)]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (7000, 7000), (None, 1)], "id bigint, other bigint"
    )
    assert dict(
        to_tuples(connected_components(edges_df))
    ) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("small", [8, 1000], ids=["across blocks", "in one task"])
def test_clustering_many_edited_copies_matches_brute_force(
    spark, many_partitions, monkeypatch, small
):
    monkeypatch.setattr(linking, "MAX_BLOCK_MEMBERS", 16)
    monkeypatch.setattr(near_duplicates, "VERIFIED_BUCKET_MEMBERS", small)
    monkeypatch.setattr(set_links, "SMALL_FAMILY_MEMBERS", small)
    monkeypatch.setattr(set_links, "STRAYS_PER_BUCKET", 2)
    rng = random.Random(2)
    original = " ".join(words(rng, 120))
    passage = " ".join(words(rng, 60))
    variants = [
        replace_random_words(rng, original, rng.choice([0, 1, 2, 3, 4, 6]))
        for _ in range(150)
    ]
    edit_chain = [variants[-1]]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    near_copies = [replace_random_words(rng, text, 1) for text in variants[::5]]
    texts = (
        variants
        + edit_chain
        + near_copies
        + [" ".join([passage, *words(rng, size)]) for size in range(40)]
    )
    rng.shuffle(texts)
    expected = brute_force_clusters(texts, 5)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 150
    assert_same_rows(find_near_duplicate_groups(documents(spark, texts)), expected)


def test_comparisons_are_linear_when_all_members_match(spark, monkeypatch):
    monkeypatch.setattr(linking, "MAX_BLOCK_MEMBERS", 50)
    comparisons = spark.sparkContext.accumulator(0)

    def make_comparator(payloads):
        assert len(payloads) < 100

        def match_all(member, others):
            comparisons.add(len(others))
            return np.ones(len(others), bool)

        return match_all

    members_df = spark.range(3000).selectExpr(
        "id", "1L AS group", "array(0L) AS payload", "0 AS centrality"
    )
    edges = to_tuples(linking.find_spanning_links(members_df, make_comparator))
    assert (
        set(reference_connected_components(range(3000), edges).values()) == {0}
        and comparisons.value == 2999
    )


def test_template_variants_avoid_all_pairs_comparison(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def count_comparisons(compare):
        def wrapper(member, others):
            comparisons.add(len(others))
            return compare(member, others)

        return wrapper

    class CountingLinker(set_links.JaccardLinker):
        def overlaps(self, *sets):
            return count_comparisons(super().overlaps(*sets))

    class CountingMinHash(MinHash):
        def compare_signatures(self, signatures):
            return count_comparisons(super().compare_signatures(signatures))

        def set_linker(self):
            return CountingLinker(self.min_percent)

    rng, num_docs = random.Random(5), 50_000
    template = " ".join(words(rng, 200))
    texts = [replace_random_words(rng, template, 5) for _ in range(num_docs)]
    near_copies = [replace_random_words(rng, text, 2) for text in texts[:200]]
    groups_df = find_near_duplicate_groups(
        documents(spark, texts + near_copies), CountingMinHash()
    )
    component_by_doc = dict(to_tuples(groups_df.select("doc_id", "component_id")))
    assert all(
        component_by_doc[num_docs + doc_id] == component_by_doc[doc_id]
        for doc_id in range(200)
    )
    assert (
        len(set(component_by_doc.values())) > 0.9 * num_docs
        and comparisons.value < 100 * num_docs
    )


def test_exact_jaccard_threshold_and_edge_case_texts(spark):
    tokens = words(random.Random(3), 300)
    # The first pair shares 80 of 100 shingles (at the threshold), the second 79 of 100 (just below it).
    texts = [
        " ".join(part)
        for part in (tokens[:103], tokens[:83], tokens[150:253], tokens[150:232])
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "One\ttwo ",
        "É",
        "é",
        "a b c d",
        "a b c",
        "ab " * 9,
    ]
    expected = brute_force_clusters(texts, 4)
    assert [component_id for _, _, component_id, _ in expected[:4]] == [0, 0, 2, 3]
    docs_df = with_extra_columns(
        documents(spark, texts), "id group payload digest kept component"
    )
    assert_same_rows(
        find_near_duplicate_groups(docs_df, MinHash(shingle_words=4)), expected
    )


def test_signatures_estimate_jaccard_similarity():
    tokens = words(random.Random(4), 40_000)
    pairs = [
        (tokens[start : start + 304], tokens[start + 100 : start + 404])
        for start in range(0, 39_000, 500)
    ]
    sketches = MinHash().sketches(
        pa.array([" ".join(text) for pair in pairs for text in pair])
    )
    signatures = np.array(
        [list(signature) for signature in sketches.field("signature").to_pylist()]
    )
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.5, abs=0.015) and agreement.std() < 0.045


def test_duplicate_and_null_ids(spark):
    docs_df = with_extra_columns(
        documents(spark, ["a b"] * 5 + ["c"], [2, 2, 5, 5, None, None]), "kept"
    )
    assert_same_rows(
        drop_near_duplicates(docs_df),
        [(2, "a b", "extra")] * 2 + [(None, t, "extra") for t in ("a b", "c")],
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_sql_on_sample_documents(spark, sample_dir):
    assert_matches_sql(
        near_duplicate_documents(spark, sample_dir),
        NEAR_DUPLICATE_DOCUMENTS_SQL,
        sample_dir,
    )
