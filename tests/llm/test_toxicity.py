"""These tests use made-up nonsense words in place of real toxic terms."""

import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import toxicity
from rollbook.llm.queries import document_toxicity
from rollbook.llm.toxicity import (
    Bags,
    Sentences,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_extra_columns,
    words,
)
from tests.support import read_table_rows, to_tuples

STEMS = ["blargh", "snörf", "grumk"]
SUFFIXES = ["er", "ing", "ish", "oid", "ful", "ery", "ism", "age"]


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


def generate_toxic_sentence(rng, suffixes=SUFFIXES):
    return " ".join(
        [*words(rng, 3), rng.choice(STEMS) + rng.choice(suffixes), *words(rng, 3)]
    )


def embed_in_prose(rng, sentence, size=60):
    return f"{generate_prose(rng, rng.randint(1, size))} {sentence}! {generate_prose(rng, rng.randint(1, size))}"


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    texts = [
        embed_in_prose(
            rng, generate_toxic_sentence(rng) if toxic else "a grumkettle boils"
        )
        for _, toxic in labels
    ]
    return documents(spark, texts), create_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity_model(*training)


def test_locates_toxic_sentence_from_document_level_labels(spark, model):
    rng = random.Random(2)
    injected_sentences = [
        generate_toxic_sentence(rng, ["ness", "esque"]).upper() if i % 2 else None
        for i in range(200)
    ]
    texts = [
        embed_in_prose(rng, sentence or "a grumkettle boils", size=3000)
        for sentence in injected_sentences
    ]
    for row in score_toxicity(
        documents(spark, [f"İ🙂 “{text}”" for text in texts]), model
    ).collect():
        flagged_sentences = [row.text[span.start : span.end] for span in row.offending]
        assert (row.is_toxic, flagged_sentences) == (
            (True, [injected_sentences[row.doc_id]]) if row.doc_id % 2 else (False, [])
        )


def test_detects_toxicity_despite_benign_padding(spark, model):
    texts = ["you blargher", "you blargher " + "grumkettle " * 5000]
    unpadded_score, padded_score = [
        score
        for (score,) in to_tuples(
            score_toxicity(documents(spark, texts), model).select("toxicity")
        )
    ]
    assert min(unpadded_score, padded_score) > 0.7


def test_document_score_is_noisy_or_of_sentence_scores():
    rng = random.Random(3)
    model = ToxicityModel(np.random.default_rng(3).normal(0, 0.2, 512), -5.0)

    def compute_expected_score(text):
        non_toxic_probability = 1.0
        for sentence in filter(
            None,
            [re.findall(r"[^\W_]+", part) for part in re.split(r"[.!?\n。]", text)],
        ):
            word_scores = [
                model.weights[Sentences.of(pa.array([word])).features(512)].sum()
                for word in sentence
            ]
            non_toxic_probability *= 1 - 1 / (
                1 + math.exp(-model.bias - sum(max(score, 0) for score in word_scores))
            )
        return 1 - non_toxic_probability

    texts = [generate_prose(rng, size) for size in range(0, 90, 9)] + [
        "...",
        "a?!b\nc d。é",
        "end",
    ]
    scores = model.judge(pa.array(texts), 0.25).field("score").to_pylist()
    assert scores == pytest.approx([compute_expected_score(text) for text in texts])


def test_loss_gradient_matches_finite_differences():
    rng = random.Random(4)
    is_toxic = np.array([True, False, True])
    sample_weights = np.array([1.0, 2.0, 0.5])
    texts = pa.array([generate_prose(rng, 30) for _ in is_toxic])
    bags = Bags.of(texts, 32)
    parameters = np.append(
        np.random.default_rng(4).uniform(0, 0.1, len(bags.buckets))
        * (bags.buckets > 0),
        -4,
    )

    def loss(values):
        weights = np.bincount(bags.buckets, values[:-1], 32)
        scores = (
            ToxicityModel(weights, values[-1]).judge(texts, 1).field("score").to_numpy()
        )
        return -sample_weights @ np.log(np.where(is_toxic, scores, 1 - scores))

    numerical_gradient = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert bags.gradient(parameters, is_toxic, sample_weights)[1:] == pytest.approx(
        numerical_gradient[1:], abs=1e-5
    )


def test_training_sample_respects_limits_regardless_of_partitioning(
    training, monkeypatch
):
    samples, original_of = [], Bags.of
    monkeypatch.setattr(toxicity, "ITERATIONS", 1)
    monkeypatch.setattr(
        Bags,
        "of",
        lambda texts, buckets: samples.append(texts.to_pylist())
        or original_of(texts, buckets),
    )
    documents_df, labels_df = training
    fit_toxicity_model(documents_df, labels_df, max_training_rows=20)
    fit_toxicity_model(
        documents_df.repartition(7), labels_df.repartition(2), max_training_rows=20
    )
    fit_toxicity_model(documents_df, labels_df, max_training_bytes=10_000)
    assert samples[0] == samples[1] and len(samples[0]) == 20
    assert 5_000 < len("".join(samples[2]).encode()) <= 10_000


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    ground_truth = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    held_out_ids = {
        doc_id for doc_id in ground_truth if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    result = sorted(document_toxicity(spark, sample_dir).collect())
    assert len(result) == len(read_table_rows(sample_dir, "documents"))
    assert {
        row.doc_id for row in result if row.held_out
    } & ground_truth.keys() == held_out_ids
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in result
    )
    held_out_rows = [row for row in result if row.doc_id in held_out_ids]
    assert (
        np.mean([row.predicted for row in held_out_rows if ground_truth[row.doc_id]])
        > 0.6
    )
    assert (
        np.mean(
            [row.predicted for row in held_out_rows if not ground_truth[row.doc_id]]
        )
        < 0.03
    )

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_labels = [
        (doc_id, 1 - toxic if doc_id in held_out_ids else toxic)
        for doc_id, toxic in ground_truth.items()
    ]
    create_labels_df(spark, flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(document_toxicity(spark, str(tmp_path)).collect()) == result


def test_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, "ka lo. " * 50_000 + "blargher", "blargher", "blargher"]
    df = documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), None, 21, 21])
    df = with_extra_columns(df, "toxicity is_toxic offending toxic lot fits")
    scored_rows = score_toxicity(df, model).collect()
    assert sorted(row.doc_id for row in scored_rows if not row.is_toxic) == list(
        range(len(EDGE_CASE_TEXTS))
    )
    assert {row.toxicity for row in scored_rows if row.doc_id in (0, 1, 2)} == {0.0}
    assert sorted(row.offending[0][:2] for row in scored_rows if row.is_toxic) == [
        (0, 8),
        (0, 8),
        (350_000, 350_008),
    ]

    labels_df = create_labels_df(
        spark,
        [
            (0, 1),
            (2, 1),
            (3, 0),
            (4, None),
            (5, 0),
            (6, 0),
            (21, 0),
            (21, 1),
            (None, 1),
            (99, 1),
        ],
    )
    rescored_df = score_toxicity(
        df, fit_toxicity_model(df, with_extra_columns(labels_df, "text lot"))
    )
    assert {row.doc_id for row in rescored_df.collect() if row.is_toxic} == {21, None}


def test_empty_input(spark, model):
    assert score_toxicity(documents(spark, []), model).isEmpty()
    untrained_model = fit_toxicity_model(
        documents(spark, []), create_labels_df(spark, [])
    )
    assert (
        score_toxicity(documents(spark, ["ka lo. " * 10_000]), untrained_model)
        .first()
        .toxicity
        < 0.01
    )
