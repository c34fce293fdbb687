import random

import numpy as np
import pytest

from rollbook.llm.fingerprints import (
    Syncmers,
    _anchor_similarity,
    anchor_positions,
    likeness,
)
from rollbook.llm.words import GOLDEN_GAMMA
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
    with_extra_columns,
)
from tests.support import evaluate_expression, to_tuples


def interior_anchor_hashes(syncmers, text):
    """Map start position to hash for each anchor that lies entirely within the text."""
    (anchors,) = syncmers.anchors([text])
    ends = np.cumsum(anchors["step"]).tolist()
    return {
        end - syncmers.k + 1: anchor_hash
        for end, anchor_hash in zip(ends, anchors["hash"])
        if syncmers.k - 1 <= end < len(text)
    }


@pytest.mark.parametrize(
    "method", [Syncmers(), Syncmers(5, 2), Syncmers(9, 1), Syncmers(260, 5)]
)
@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh é🙂"])
def test_anchors_match_closed_syncmers(method, alphabet):
    def hash_smer(smer):
        value = 0
        for character in smer:
            value = (value + ord(character)) * int(GOLDEN_GAMMA) % 2**64
        return value >> 32

    text = "".join(random.Random(1).choices(alphabet, k=1500))
    k = method.k
    s = method.s
    hashes = [hash_smer(text[start : start + s]) for start in range(len(text) - s + 1)]
    expected_starts = [
        i
        for i in range(len(text) - k + 1)
        if min(hashes[i : i + k - s + 1]) in (hashes[i], hashes[i + k - s])
    ]
    actual = interior_anchor_hashes(method, text)
    assert list(actual) == expected_starts and max(np.diff(expected_starts)) <= k - s
    assert len(set(actual.values())) == len(
        {text[start : start + k] for start in expected_starts}
    )


def test_anchors_are_independent_of_context_and_batch():
    rng, syncmers = random.Random(2), Syncmers()
    passage, before, after = (generate_prose(rng, 60) for _ in range(3))
    shifted = {
        start + len(before): anchor_hash
        for start, anchor_hash in interior_anchor_hashes(syncmers, passage).items()
    }
    assert (
        shifted.items()
        <= interior_anchor_hashes(syncmers, before + passage + after).items()
    )
    texts = [before, "", "a", passage, ""]
    assert [anchors.tobytes() for anchors in syncmers.anchors(texts)] == [
        syncmers.anchors([t])[0].tobytes() for t in texts
    ]


def test_similarity_tracks_fraction_of_text_preserved_in_order(spark):
    rng = random.Random(3)
    text = generate_prose(rng, 900)
    unrelated = generate_prose(rng, 900)
    half = len(text) // 2
    variants = [
        text,
        replace_random_words(rng, text, 20),
        unrelated[:half] + text[half:],
        text[half:] + text[:half],
        unrelated,
    ]
    pairs_df = spark.createDataFrame(
        [(text, variant) for variant in variants], "a string, b string"
    ).coalesce(1)
    scores = [
        score
        for (score,) in to_tuples(
            pairs_df.select(Syncmers().compared("a", ["b"])["others"][0]["likeness"])
        )
    ]
    assert scores == pytest.approx([1, 0.88, 0.5, 0.5, 0], abs=0.05)
    assert to_tuples(pairs_df.select(likeness(*map(Syncmers().fingerprint, "ba")))) == [
        (score,) for score in scores
    ]


def test_similarity_stays_high_when_first_occurrence_of_repeated_line_is_removed():
    rng = random.Random(4)
    line = generate_prose(rng, 40)
    text = "".join(f"{generate_prose(rng, 40)}\n{line}\n" for _ in range(30))
    assert (
        _anchor_similarity(
            *Syncmers().anchors([text, text.replace(line, "", 1) + "The end."])
        )
        > 0.98
    )


@pytest.mark.parametrize("kinds", [2, 5, 40])
def test_similarity_matches_longest_common_subsequence_ratio(kinds, monkeypatch):
    monkeypatch.setattr("rollbook.llm.alignment._BLOCK_BITS", 7)
    rng = random.Random(kinds)
    for _ in range(100):
        left, right = (
            rng.choices(range(kinds), k=rng.randint(1, 70)) for _ in range(2)
        )
        row = [0] * (len(right) + 1)
        for left_hash in left:
            prev_row, row = row, [0]
            for column, right_hash in enumerate(right):
                row.append(
                    max(
                        prev_row[column] + (left_hash == right_hash),
                        prev_row[column + 1],
                        row[-1],
                    )
                )
        anchors = [np.array(hashes, [("hash", "<u4")]) for hashes in (left, right)]
        assert _anchor_similarity(*anchors) == 2 * row[-1] / (len(left) + len(right))


def test_edge_case_rows(spark):
    fingerprints = evaluate_expression(
        spark, Syncmers().fingerprint("v"), EDGE_CASE_TEXTS * 2
    )
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    assert (
        fingerprints[:2] == ["", ""]
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 1
    )
    assert anchor_positions(fingerprints[-1])[-1][0] >= len(EDGE_CASE_TEXTS[-1])
    docs_df = with_extra_columns(
        documents(spark, EDGE_CASE_TEXTS), "fingerprint others likeness"
    )
    similarity_df = docs_df.select(
        Syncmers().compared("text", ["text", "others"])["others"]["likeness"]
    )
    assert to_tuples(similarity_df) == [([1.0, 0.0],)] * len(EDGE_CASE_TEXTS)
    assert documents(spark, []).select(Syncmers().fingerprint("text")).isEmpty()
