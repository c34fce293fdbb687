import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.llm import decontamination, seeds
from rollbook.llm.alignment import GAP, MATCH, MISMATCH, local_alignment
from rollbook.llm.decontamination import (
    ContaminationSearch,
    drop_contaminated,
    find_contamination,
)
from rollbook.llm.queries import contaminated_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
    with_extra_columns,
    words,
)
from tests.support import assert_same_rows, to_tuples

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment_score(item, passage):
    """Return the best local alignment score using the standard Smith-Waterman recurrence."""
    best, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for column, passage_word in enumerate(passage):
            diagonal = prev_row[column] + (
                MATCH if item_word == passage_word else -MISMATCH
            )
            row.append(max(0, diagonal, prev_row[column + 1] - GAP, row[-1] - GAP))
        best, prev_row = max(best, *row), row
    return best


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def paraphrase(rng, item, edit_rate):
    """Apply random word substitutions, deletions and insertions, leaving the first four words unchanged."""
    edits = [
        lambda word: words(rng, 1),
        lambda word: [],
        lambda word: [word, *words(rng, 1)],
    ]
    edited_tail = [
        rng.choice(edits)(word) if rng.random() < edit_rate else [word]
        for word in item[4:]
    ]
    return sum(edited_tail, item[:4])


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_local_alignment_matches_reference(item, passage):
    score, start, end = local_alignment(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )
    assert score == 0 or {passage[start], passage[end - 1]} <= set(item)


def test_seeded_search_matches_all_pairs_alignment(spark, many_partitions):
    rng = random.Random(1)
    items = [words(rng, size) for size in (12, 20, 30, 45)]
    texts = [
        words(rng, rng.randrange(40))
        + paraphrase(rng, rng.choice(items), rate)
        + words(rng, 20)
        for rate in [0, 0.1, 0.2, 0.3, 0.5, 0.8] * 12
    ]
    scores = [
        (d, i, reference_alignment_score(item, text))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    expected = [
        (d, i, score)
        for d, i, score in scores
        if score >= max(16, min(4 * len(items[i]) / 5, 26))
    ]
    assert 40 < len(expected) < 65
    matches_df = find_contamination(
        documents(spark, map(" ".join, texts)), benchmark(spark, map(" ".join, items))
    )
    assert_same_rows(matches_df.select("doc_id", "item_id", "score"), expected)


@pytest.mark.parametrize(("size", "replaced"), [(15, 4), (25, 8), (38, 15)])
def test_detects_thousands_of_edited_copies_of_one_item(spark, size, replaced):
    rng = random.Random(size)
    item = words(rng, size)
    texts = [
        words(rng, 3) + replace_random_words(rng, " ".join(item), replaced).split()
        for _ in range(3000)
    ]
    scores = [
        (doc_id, reference_alignment_score(item, text))
        for doc_id, text in enumerate(texts)
    ]
    expected = [
        (doc_id, score)
        for doc_id, score in scores
        if score >= max(16, min(4 * size / 5, 26))
    ]
    matches = find_contamination(
        documents(spark, map(" ".join, texts)), benchmark(spark, [" ".join(item)])
    )
    matches = sorted(to_tuples(matches.select("doc_id", "score")))
    assert len(matches) == len(expected) > 2990
    assert matches == expected


def test_shared_passage_matches_every_item_containing_it(spark):
    rng = random.Random(6)
    passage = words(rng, 14)
    items = [passage + words(rng, 40) for _ in range(20)]
    text = words(rng, 9) + passage
    matches_df = find_contamination(
        documents(spark, [" ".join(text)]), benchmark(spark, map(" ".join, items))
    )
    assert sorted(to_tuples(matches_df.select("item_id", "score"))) == [
        *enumerate(reference_alignment_score(item, text) for item in items)
    ]


def test_paraphrase_recall_against_all_pairs_alignment(spark, tmp_path):
    rng = random.Random(7)
    items = [words(rng, size) for size in (10, 15, 22, 30, 45, 70)]
    cases = [
        (item_id, rate)
        for item_id in range(len(items))
        for rate in (0.1, 0.2, 0.3, 0.4, 0.5)
    ] * 30
    texts = [
        paraphrase(rng, words(rng, 4) + items[item_id], rate) for item_id, rate in cases
    ]
    documents(spark, map(" ".join, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark(spark, map(" ".join, items)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    scores = {
        (d, i): reference_alignment_score(item, text)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = {
        pair
        for pair, score in scores.items()
        if score >= max(16, min(4 * len(items[pair[1]]) / 5, 26))
    }
    matches = to_tuples(contaminated_documents(spark, str(tmp_path)))
    for doc_id, item_id, score, similarity, start, end in matches:
        assert (doc_id, item_id) in expected and score == scores[
            doc_id, item_id
        ] == reference_alignment_score(items[item_id], texts[doc_id][start:end])
        assert similarity == score / (MATCH * len(items[item_id]))
    assert len(matches) >= 0.98 * len(expected) > 500


def test_detects_copy_with_no_shared_trigrams(spark):
    item = words(random.Random(8), 30)
    text = ["other" if i % 3 == 2 else word for i, word in enumerate(item)]
    matches_df = find_contamination(
        documents(spark, [" ".join(text)] * 500), benchmark(spark, [" ".join(item)])
    )
    assert to_tuples(matches_df.groupBy("score", "word_start", "word_end").count()) == [
        (31, 0, 29, 500)
    ]


@pytest.mark.parametrize("phrase_words", [4, 11])
def test_phrase_common_to_documents_and_items_generates_no_candidates(
    spark, phrase_words
):
    rng = random.Random(9)
    phrase = " ".join(words(rng, phrase_words))
    items = [
        f"{phrase} {' '.join(f'i{item_id}w{position}' for position in range(30))}"
        for item_id in range(1000)
    ]
    texts = [
        f"{generate_prose(rng, 20)} {passage} {generate_prose(rng, 20)}"
        for passage in items[:50] + [phrase] * 3950
    ]
    search = ContaminationSearch(documents(spark, texts), benchmark(spark, items))
    assert sorted(
        row.doc_id for row in search.candidates(search.hits, search.seeds).collect()
    ) == list(range(50))


def test_detects_edited_copies_of_shared_passage_via_its_class(spark):
    rng = random.Random(10)
    passage = words(rng, 30)
    items = [passage + words(rng, 20) for _ in range(20)]
    texts = [replace_random_words(rng, " ".join(passage), 6) for _ in range(400)]
    # Make every 5-gram of the passage a common phrase too. These fragments alone are not contamination.
    texts += [" ".join(passage[start : start + 5]) for start in range(26)] * 40
    docs_df = documents(spark, texts)
    benchmark_df = benchmark(spark, map(" ".join, items))
    search = ContaminationSearch(docs_df, benchmark_df)
    assert search.candidates(search.hits, search.seeds).count() == 400 * 20
    assert drop_contaminated(docs_df, benchmark_df).agg(
        F.min("doc_id"), F.count("*")
    ).first() == (400, 26 * 40)


def test_aligns_long_item_in_full_and_breaks_ties_by_first_occurrence(spark):
    rng = random.Random(11)
    item = words(rng, 2000)
    filler = [f"filler{i}" for i in range(300)]
    repeated_excerpt = (item[:20] + filler[:30]) * 2 + filler + item[:20]
    texts = [
        filler + item,
        item[:512],
        item[:1000] + filler + item[1000:],
        repeated_excerpt,
    ]
    matches_df = find_contamination(
        documents(spark, map(" ".join, texts)), benchmark(spark, [" ".join(item)])
    )
    expected = [
        (0, 4000, 1.0, 300, 2300),
        (1, 1024, 0.256, 0, 512),
        (2, 3700, 0.925, 0, 2300),
        (3, 40, 0.01, 0, 20),
    ]
    assert_same_rows(matches_df.drop("item_id"), expected)


def test_excerpt_of_long_item_matches_at_minimum_length(spark):
    item = words(random.Random(4), 500)
    excerpts_df = documents(
        spark, [" ".join(item[200 : 200 + size]) for size in (12, 13)]
    )
    assert to_tuples(
        find_contamination(excerpts_df, benchmark(spark, [" ".join(item)]))
    ) == [(1, 0, 26, 0.026, 0, 13)]


def test_long_and_repetitive_items_are_not_truncated(spark):
    long_item = words(random.Random(5), 5000)
    texts = [" ".join(long_item[-20:]), "ab " * 20_000]
    items = [" ".join(long_item), "ab " * 20_000]
    matches_df = find_contamination(documents(spark, texts), benchmark(spark, items))
    assert sorted(to_tuples(matches_df.select("doc_id", "item_id", "score"))) == [
        (0, 0, 40),
        (1, 1, 40_000),
    ]


def test_ignores_common_phrase_seeds_but_detects_frequently_copied_item(
    spark, monkeypatch
):
    monkeypatch.setattr(seeds, "RARE_CONTEXTS", 5)
    rng = random.Random(2)
    common_phrase = "which of the following"
    item = f"{common_phrase} {' '.join(words(rng, 20))}"
    texts = [
        f"{generate_prose(rng, 20)} {passage} {generate_prose(rng, 20)}"
        for passage in [item, common_phrase] * 100
    ]
    docs_df = documents(spark, texts)
    benchmark_df = benchmark(spark, [item])
    assert sorted(
        row.doc_id for row in find_contamination(docs_df, benchmark_df).collect()
    ) == list(range(0, 200, 2))
    permissive_config = decontamination.MatchConfig(min_similarity=0, min_words=0)
    assert find_contamination(docs_df, benchmark_df, permissive_config).count() == 100


def test_template_shared_by_all_items_is_not_used_as_seed(spark):
    rng = random.Random(3)
    template = "answer the question below in one word"
    items = [f"{template} {' '.join(words(rng, 15))}" for _ in range(30)]
    permissive_config = decontamination.MatchConfig(min_similarity=0, min_words=0)
    matches_df = find_contamination(
        documents(spark, [template, items[4]]),
        benchmark(spark, items),
        permissive_config,
    )
    assert to_tuples(matches_df.select("doc_id", "item_id")) == [(1, 4)]


def test_edge_case_rows(spark):
    item = "Où est l’été, 3 times over: the quick brown fox jumps"
    reformatted = "OÙ EST L'ÉTÉ — 3\ntimes over … The quick, brown fox (jumps)"
    texts = [
        *EDGE_CASE_TEXTS,
        "pad " * 50_000 + reformatted,
        item,
        item,
        "yes no maybe so",
        "yes no",
        item,
    ]
    docs_df = documents(
        spark, texts, [*range(len(EDGE_CASE_TEXTS)), 20, 21, 21, 22, 23, None]
    )
    docs_df = with_extra_columns(docs_df, "item ngram words score position")
    benchmark_df = benchmark(
        spark,
        [item, item, item, None, "", "yes no", "no maybe so"],
        [1, 1, None, 3, 4, 5, 6],
    )
    benchmark_df = with_extra_columns(benchmark_df, "item words")
    copies = [
        (doc_id, item_id, 24, 1.0, start, start + 12)
        for doc_id, start in ((20, 50_000), (21, 0), (None, 0))
        for item_id in (1, None)
    ]
    assert_same_rows(
        find_contamination(docs_df, benchmark_df), [*copies, (22, 6, 6, 1.0, 1, 4)]
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        to_tuples(docs_df.filter("doc_id < 20 OR doc_id = 23")),
    )


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, ["a b c"])
    ).isEmpty()
    assert (
        drop_contaminated(documents(spark, ["a b c"]), benchmark(spark, [])).count()
        == 1
    )
