import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.batches import slices, iter_sorted_groups, to_python_strings
from rollbook.llm.words import Words, hash_ngrams, count_unique_values

TEXTS = st.lists(
    st.none() | st.text("aAbÉé \t\n\x00 ", max_size=40) | st.text("ab ", max_size=60),
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, ngram_size):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    hashes, offsets = hash_ngrams(words.hashes(), words.bounds, ngram_size)
    words_by_doc = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    ngrams_by_doc = [
        [
            tuple(doc_words[i : i + ngram_size])
            for i in range(max(len(doc_words) - ngram_size + 1, bool(doc_words)))
        ]
        for doc_words in words_by_doc
    ]
    assert [end - start for start, end in pairwise(offsets)] == list(
        map(len, ngrams_by_doc)
    )
    all_ngrams = [ngram for doc_ngrams in ngrams_by_doc for ngram in doc_ngrams]
    assert len(set(zip(all_ngrams, hashes))) == len(set(all_ngrams)) == len(set(hashes))
    _, distinct_offsets, counts = count_unique_values(hashes, offsets)
    assert [sorted(counts[a:b]) for a, b in pairwise(distinct_offsets)] == [
        sorted(Counter(doc_ngrams).values()) for doc_ngrams in ngrams_by_doc
    ]


def test_slices_cover_all_rows_and_hold_at_most_one_long_text():
    texts = pa.array(
        ["x" * size if size else None for size in (10, 0, 5000, 5000, 10, 10)]
    )
    chunks = [texts[row_slice].to_pylist() for row_slice in slices(texts, 1000)]
    assert sum(chunks, []) == texts.to_pylist() and all(
        sum(len(t or "") for t in chunk) < 6000 for chunk in chunks
    )


def test_invalid_utf8_is_replaced():
    assert to_python_strings(pa.array([b"a\xffb", None])) == ["a�b", ""]


def test_groups_are_merged_across_batch_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [], [2], [2, 3], [4])
    ]
    assert [
        group["key"].to_pylist() for group in iter_sorted_groups(batches, ["key"])
    ] == [[1, 1], [2, 2, 2], [3], [4]]
