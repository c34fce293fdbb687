"""A weakly supervised document quality classifier that needs no manual labels.

Overlapping labeling functions vote on every document. A label model estimates their accuracies from the vote
pattern counts; n labeling functions produce at most 3**n patterns, regardless of corpus size. The posterior
labels of a bounded sample then train a logistic regression on hashed features, which scores the full corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import (
    counts_to_offsets,
    offsets_to_segment_ids,
    struct_array,
    make_text_udf,
)
from rollbook.llm.label_model import LabelModel, sigmoid
from rollbook.llm.labellers import LABELING_FUNCTIONS, TextProfile

EPOCHS, BATCH_ROWS, LEARNING_RATE = 12, 128, 0.5
_EXAMPLE_SCHEMA = "label double, buckets array<int>, values array<float>"


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and the logistic regression parameters: one weight per feature bucket, plus a bias."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        profile = TextProfile(texts)
        indices, values, offsets = profile.features(len(self.weights))
        log_odds = self.bias + np.bincount(
            offsets_to_segment_ids(offsets), self.weights[indices] * values, len(texts)
        )
        return pa.array(sigmoid(log_odds) * (profile.word_counts > 0))


def fit_quality_model(
    documents: DataFrame,
    *,
    max_training_rows: int = 10_000,
    buckets: int = 2**16,
    seed: int = 0,
) -> QualityModel:
    """Fit the label model on all documents and train the classifier on at most ``max_training_rows`` of them.

    Rows are sampled by a hash of ``doc_id``, so the model doesn't depend on partitioning. Null and blank texts
    are excluded from training; if no texts remain, the model scores every non-blank text 0.5.
    """
    texts = documents.select("doc_id", "text").filter(F.col("text").rlike(r"\S"))
    vote_counts = (
        texts.select(make_text_udf(_votes, "array<tinyint>")("text").alias("votes"))
        .groupBy("votes")
        .count()
    )
    vote_counts = sorted(vote_counts.collect())
    patterns = np.array([votes for votes, _ in vote_counts]).reshape(
        -1, len(LABELING_FUNCTIONS)
    )
    counts = np.array([count for _, count in vote_counts])
    label_model = LabelModel.fit(patterns, counts)

    def build_training_examples(batch: pa.Array) -> pa.Array:
        profile = TextProfile(batch)
        indices, values, offsets = profile.features(buckets)
        return struct_array(
            label=label_model.posterior(profile.votes()),
            buckets=pa.ListArray.from_arrays(offsets, indices),
            values=pa.ListArray.from_arrays(offsets, values),
        )

    sample_key = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id"), F.lit(max(int(counts.sum()), 1))
    )
    sampled_texts = texts.withColumn("lot", sample_key).filter(
        F.col("lot") < max_training_rows
    )
    examples = sampled_texts.select(
        "lot",
        "doc_id",
        make_text_udf(build_training_examples, _EXAMPLE_SCHEMA)("text").alias(
            "example"
        ),
    )
    training_data = (
        examples.orderBy("lot", "doc_id")
        .limit(max_training_rows)
        .select("example.*")
        .toArrow()
    )
    return QualityModel(label_model, *_train(training_data, buckets))


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` and a ``kept`` flag for scores at or above the threshold. Null and blank texts score 0.

    Identical texts get identical scores, and all rows are preserved.
    """
    scored = documents.withColumn(
        "quality_score", make_text_udf(model.scores, "double")("text")
    )
    return scored.withColumn("kept", F.col("quality_score") >= threshold)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the documents that score at or above the threshold, leaving their columns unchanged."""
    return documents.filter(make_text_udf(model.scores, "double")("text") >= threshold)


def _votes(texts: pa.Array) -> pa.Array:
    votes = TextProfile(texts).votes().astype(np.int8)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(LABELING_FUNCTIONS), votes.ravel()
    )


def _train(training_data: pa.Table, num_buckets: int) -> tuple[np.ndarray, float]:
    """Minimize cross-entropy against the soft labels using AdaGrad. The last parameter is the bias."""
    parameters = np.zeros(num_buckets + 1)
    squared_gradient_sum = np.ones(num_buckets + 1)
    batches = [
        training_data.slice(start, BATCH_ROWS)
        for start in range(0, len(training_data), BATCH_ROWS)
    ]
    for batch in batches * EPOCHS:
        index_lists, values = (
            batch[name].combine_chunks() for name in ("buckets", "values")
        )
        indices = index_lists.flatten().to_numpy()
        values = values.flatten().to_numpy()
        row_ids = offsets_to_segment_ids(
            counts_to_offsets(index_lists.value_lengths().to_numpy())
        )
        log_odds = parameters[-1] + np.bincount(
            row_ids, parameters[indices] * values, len(batch)
        )
        errors = sigmoid(log_odds) - batch["label"].to_numpy()
        gradient = np.append(
            np.bincount(indices, errors[row_ids] * values, num_buckets), errors.sum()
        )
        squared_gradient_sum += gradient**2
        parameters -= LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return parameters[:-1], float(parameters[-1])
