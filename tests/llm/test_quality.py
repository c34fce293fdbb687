import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.label_model import LabelModel
from rollbook.llm.labellers import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELING_FUNCTIONS,
    STOP_WORDS,
    TextProfile,
)
from rollbook.llm.quality import drop_low_quality, fit_quality_model, score_quality
from rollbook.llm.queries import document_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_extra_columns,
    words,
)
from tests.support import read_table_rows, to_tuples


def junk(rng):
    """Generate synthetic, deliberately corrupted text."""
    tokens = words(rng, 80)
    return rng.choice(
        [
            " ".join(f"{word}@@" for word in tokens),
            " ".join(f"{word.upper()}?!" for word in tokens),
            " / ".join(tokens),
            " ".join(tokens[:2] * 40),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [generate_prose(rng, rng.randint(3, 200)) for _ in range(300)] + [
        junk(rng) for _ in range(100)
    ]
    return fit_quality_model(
        documents(spark, texts + EDGE_CASE_TEXTS), max_training_rows=250
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.9, 0.8, 0.95, 0.55])
    accuracy_on_bad = np.array([0.6, 0.85, 0.7, 0.4, 0.5])
    true_labels = np.where(rng.random((60_000, 1)) < 0.7, GOOD, BAD)
    is_correct = rng.random((60_000, 5)) < np.where(
        true_labels == GOOD, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random((60_000, 5)) < 0.2,
        ABSTAIN,
        np.where(is_correct, true_labels, -true_labels),
    )
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert label_model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    is_good = true_labels[:, 0] == GOOD
    assert np.mean((label_model.posterior(votes) > 0.5) == is_good) > np.mean(
        (votes.sum(axis=1) >= 0) == is_good
    )


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(2)
    texts = [generate_prose(rng, rng.randint(3, 400)) for _ in range(60)] + [
        junk(rng) for _ in range(60)
    ]
    assert sorted(
        row.doc_id for row in drop_low_quality(documents(spark, texts), model).collect()
    ) == list(range(60))


def test_classifier_agrees_with_held_out_labels(spark, sample_dir):
    kept_by_doc = dict(
        to_tuples(document_quality(spark, sample_dir).select("doc_id", "kept"))
    )
    assert len(kept_by_doc) == len(read_table_rows(sample_dir, "documents"))
    for quality, min_recall in ((1, 0.99), (0, 0.95)):
        predictions = [
            kept_by_doc[row["doc_id"]]
            for row in read_table_rows(sample_dir, "labels")
            if row["quality"] == quality
        ]
        assert predictions.count(bool(quality)) >= min_recall * len(predictions)


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(3)
    clean_df = documents(
        spark, [generate_prose(rng, rng.randint(1, 200)) for _ in range(150)]
    )
    assert drop_low_quality(clean_df, fit_quality_model(clean_df)).count() == 150


def test_model_is_independent_of_partitioning(spark):
    rng = random.Random(4)
    docs_df = documents(
        spark, [rng.choice([generate_prose(rng, 60), junk(rng)]) for _ in range(80)]
    )
    first, second = (
        fit_quality_model(docs_df.repartition(num_partitions), max_training_rows=40)
        for num_partitions in (1, 5)
    )
    assert np.array_equal(first.weights, second.weights)


def test_edge_case_rows(spark, model):
    text = generate_prose(random.Random(5), 50_000)
    docs_df = documents(
        spark, [None, "", " \n", text, text, "ab " * 30_000], [1, 2, 3, None, 4, 4]
    )
    scored_df = score_quality(
        with_extra_columns(docs_df, "kept quality_score votes lot"), model
    )
    actual = sorted(to_tuples(scored_df.select("quality_score", "kept", "votes")))
    assert [is_kept for _, is_kept, _ in actual] == [False] * 4 + [True] * 2
    assert actual[:3] == [(0.0, False, "extra")] * 3 and actual[-1] == actual[-2]
    assert drop_low_quality(with_extra_columns(docs_df, "kept"), model).columns == [
        "doc_id",
        "text",
        "kept",
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words(spark, texts):
    docs_df = documents(spark, texts)
    assert [
        row.kept for row in score_quality(docs_df, fit_quality_model(docs_df)).collect()
    ] == [False] * len(texts)


def reference_votes(text):
    """Yield each labeling function's vote, computed word by word in plain Python."""
    raw_words = text.encode().split()
    lower_words = text.encode().lower().split()
    lowercase_pattern = rb"[a-z\x80-\xff]"
    symbol_pattern = rb"""[^\x00-\x20A-Za-z0-9\x80-\xff.!?,;:'"()-]"""
    wordlike = [
        word for word in raw_words if re.search(lowercase_pattern + rb"|\d", word[-2:])
    ]
    counts = {
        "symbol_words": sum(
            bool(re.search(symbol_pattern, word)) for word in raw_words
        ),
        "shouted_words": sum(
            word.isupper() and word.isascii() and len(word) > 2 for word in raw_words
        ),
        "plain_words": sum(
            bool(re.search(lowercase_pattern, word))
            and not re.search(symbol_pattern + rb"|\d", word)
            for word in wordlike
        ),
        "stop_words": sum(word.decode() in STOP_WORDS for word in lower_words),
        "sentence_ends": sum(word[-1] in b".!?" for word in wordlike),
        "commonest_word": max(Counter(lower_words).values()),
        "echoed_words": sum(
            word == prev_word for prev_word, word in zip(lower_words, lower_words[1:])
        ),
        "recently_used_words": sum(
            word in lower_words[max(i - 4, 0) : i] for i, word in enumerate(lower_words)
        ),
        "distinct_pairs": len(set(zip(lower_words, lower_words[1:]))),
    }
    for name, rule in LABELING_FUNCTIONS.items():
        sign = 1 if rule.bad > rule.good else -1
        ratio, good_threshold, bad_threshold = (
            sign * value
            for value in (counts[name] / len(lower_words), rule.good, rule.bad)
        )
        yield (
            ABSTAIN
            if len(lower_words) < rule.min_words
            else (
                GOOD
                if ratio <= good_threshold
                else BAD if ratio >= bad_threshold else ABSTAIN
            )
        )


def reference_posteriors(all_votes):
    """Return P(GOOD | votes) for each text using unvectorized expectation-maximization."""
    accuracy_priors = {GOOD: 0.95, BAD: 0.5}
    class_probs = {GOOD: 0.5, BAD: 0.5}
    accuracy = {
        label: [prior] * len(LABELING_FUNCTIONS)
        for label, prior in accuracy_priors.items()
    }

    def joint_probability(votes, label):
        cast_votes = [
            (vote, p_correct)
            for vote, p_correct in zip(votes, accuracy[label])
            if vote != ABSTAIN
        ]
        return class_probs[label] * math.prod(
            p_correct if vote == label else 1 - p_correct
            for vote, p_correct in cast_votes
        )

    for _ in range(300):
        posteriors = [
            joint_probability(votes, GOOD)
            / (joint_probability(votes, GOOD) + joint_probability(votes, BAD))
            for votes in all_votes
        ]
        for label, weights in (
            (GOOD, posteriors),
            (BAD, [1 - weight for weight in posteriors]),
        ):
            class_probs[label] = (sum(weights) + 1) / (len(weights) + 2)
            for rule_index, votes in enumerate(zip(*all_votes)):
                correct_weight = sum(
                    weight for weight, vote in zip(weights, votes) if vote == label
                )
                total_weight = sum(
                    weight for weight, vote in zip(weights, votes) if vote != ABSTAIN
                )
                accuracy[label][rule_index] = (
                    correct_weight + 5 * accuracy_priors[label]
                ) / (total_weight + 5)
    return posteriors


def test_votes_posteriors_and_scores_match_reference(spark):
    rng = random.Random(8)
    texts = [generate_prose(rng, rng.randint(1, 120)) for _ in range(70)] + [
        junk(rng) for _ in range(20)
    ]
    texts += [
        f"{generate_prose(rng, rng.randint(20, 300))} {junk(rng)} x1 2."
        for _ in range(30)
    ]
    votes = [list(reference_votes(text)) for text in texts]
    assert TextProfile(pa.array(texts)).votes().tolist() == votes

    docs_df = documents(spark, texts)
    fitted_model = fit_quality_model(docs_df)
    assert fitted_model.labels.posterior(np.array(votes)) == pytest.approx(
        reference_posteriors(votes), abs=1e-6
    )
    for text, score in to_tuples(
        score_quality(docs_df, fitted_model).select("text", "quality_score")
    ):
        buckets, values, _ = TextProfile(pa.array([text])).features(
            len(fitted_model.weights)
        )
        word_counts = Counter(text.encode().lower().split())
        assert sorted(values[: len(word_counts)] ** 2) == pytest.approx(
            sorted(n / word_counts.total() for n in word_counts.values())
        )
        log_odds = fitted_model.bias + sum(
            fitted_model.weights[bucket] * value
            for bucket, value in zip(buckets, values)
        )
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))
