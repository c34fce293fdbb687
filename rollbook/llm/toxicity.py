"""A sentence-level toxicity classifier trained on document-level labels (multiple-instance learning).

A document is a bag of sentences and is toxic if any one of them is. Each sentence gets a logistic score from its
hashed word prefixes, and the scores are combined by noisy-or (Viola et al., 2005). Maximising the likelihood
of the document labels attributes toxicity to the sentences that differ from those in clean documents.

The model is fitted on a sample of bounded size. Scoring reads every sentence of every text and needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.batches import (
    counts_to_offsets,
    offsets_to_segment_ids,
    slices,
    struct_array,
    make_text_udf,
)
from rollbook.llm.label_model import sigmoid
from rollbook.llm.words import GOLDEN_GAMMA, Words, isin_bytes, mixed
from rollbook.operators.reshape import union_by_name

SENTENCE_ENDS = b".!?\n"
# Prefix lengths, in bytes, used as features alongside the whole word. They match a known stem with an unseen suffix.
STEM_BYTES = (4, 5, 6, 7, 8, 9, 10, 12)
ITERATIONS = 120
LEARNING_RATE = 0.15
DAMPING = 0.3
# L1 penalty on the log likelihood. It keeps the weights at zero for the many words that merely occur in toxic texts.
REGULARIZATION_STRENGTH = 0.15

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_OTHER_ENDS = "[。！？؟।]"
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]"
# Initial sentence log odds: the default, and the value used when there are no toxic training examples.
_INITIAL_BIAS, _NEVER = -6.0, -30.0
_TOXICITY_SCHEMA = (
    "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
)


@dataclass(frozen=True)
class Sentences:
    """The sentences of a batch of texts. Sentence ``i`` starts at word ``word_bounds[i]`` and is in text ``texts[i]``."""

    words: Words
    word_bounds: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Tokenise texts into lower-case words and group them into sentences, preserving code point offsets."""
        normalized = pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_ENDS, ".")
        words = Words.of(
            pc.replace_substring_regex(normalized, _OTHER_SEPARATORS, " "), _SEPARATORS
        )
        sentence_breaks = np.searchsorted(
            words.starts, np.flatnonzero(isin_bytes(words.data, SENTENCE_ENDS))
        )
        word_bounds = np.union1d(sentence_breaks, words.bounds)
        return cls(
            words,
            word_bounds,
            offsets_to_segment_ids(np.searchsorted(word_bounds, words.bounds)),
        )

    def features(self, buckets: int) -> np.ndarray:
        """Return the hash buckets of each word and its prefixes. Bucket 0 marks a prefix longer than the word."""
        data = self.words.data
        starts = self.words.starts
        ends = self.words.ends
        features = [self.words.hashes() % (buckets - 1) + 1]
        prefix_hash = np.zeros(len(starts), np.uint64)
        for size in range(1, max(STEM_BYTES) + 1):
            prefix_hash = (
                prefix_hash + data.take(starts + size - 1, mode="clip")
            ) * GOLDEN_GAMMA
            if size in STEM_BYTES:
                features.append(
                    (mixed(prefix_hash) % (buckets - 1) + 1) * (starts + size <= ends)
                )
        return np.column_stack(features).astype(np.int32)

    def spans(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each selected sentence's span within its text, from first word to last, in code points."""
        continuation_bytes = np.flatnonzero(self.words.data >> 6 == 2)
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuation_bytes, offsets)
            for offsets in (
                self.words.text_bounds[self.texts[indices]],
                self.words.starts[self.word_bounds[indices]],
                self.words.ends[self.word_bounds[indices + 1] - 1],
            )
        )
        return starts - text_starts, ends - text_starts


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence's log odds are the bias plus its word scores, each the sum of that word's feature weights.

    A negative weight can cancel out a prefix that a benign word shares with an insult. Word scores are clipped
    at zero, so padding a sentence with benign words can't offset an insult.
    """

    weights: np.ndarray
    bias: float

    def judge(self, texts: pa.Array, min_posterior: float) -> pa.Array:
        """Return each text's noisy-or ``score`` and its ``offending`` sentences.

        A sentence's probability of being toxic, given that its text is, must be at least ``min_posterior``.
        """
        sentences = Sentences.of(texts)
        word_scores = self.weights[sentences.features(len(self.weights))].sum(
            axis=1, dtype=np.float64
        )
        log_odds = self.bias + np.add.reduceat(
            np.maximum(word_scores, 0), sentences.word_bounds[:-1]
        )
        scores = -np.expm1(-_cumulative_hazards(log_odds, sentences.texts, len(texts)))
        flagged = np.flatnonzero(
            (sigmoid(log_odds) >= min_posterior * scores[sentences.texts])
            & (log_odds > self.bias)
        )
        starts, ends = sentences.spans(flagged)
        spans = struct_array(start=starts, end=ends, score=sigmoid(log_odds[flagged]))
        offsets = np.searchsorted(sentences.texts[flagged], np.arange(len(texts) + 1))
        return struct_array(
            score=scores, offending=pa.ListArray.from_arrays(offsets, spans)
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 10_000,
    max_training_bytes: int = 2**25,
    buckets: int = 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` label of 1 or 0. Features use only the text.

    The stratified sample has at most ``max_training_rows`` rows and ``max_training_bytes`` of untruncated texts,
    half of each per class, and is reweighted to the true class distribution. Sampling uses a hash of the id, so
    it is independent of partitioning. Label rows with a null are ignored, and an id with conflicting labels is
    toxic. Texts without words don't contribute; with no toxic examples, every text scores close to 0.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    doc_labels = doc_labels.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id"))
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    rows_per_class = max_training_rows // 2
    bytes_per_class = max_training_bytes // 2
    sampled_labels = union_by_name(
        doc_labels.filter(F.col("toxic") == label)
        .orderBy("lot", "doc_id")
        .limit(rows_per_class)
        for label in (0, 1)
    )

    running_window = (
        Window.partitionBy("toxic")
        .orderBy("lot", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sample = (
        documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.octet_length("text") <= bytes_per_class)
        .withColumn(
            "fits",
            (F.sum(F.octet_length("text")).over(running_window) <= bytes_per_class)
            & (F.count("*").over(running_window) <= rows_per_class),
        )
        .filter("fits")
        .select("lot", "text", "toxic")
        .toArrow()
        .sort_by([("lot", "ascending"), ("text", "ascending")])
    )
    toxic = sample["toxic"].to_numpy()
    class_weights = np.array(
        [class_counts.get(0, 0), class_counts.get(1, 0)]
    ) / np.maximum(np.bincount(toxic, minlength=2), 1)
    sample_weights = (
        class_weights[toxic] * len(toxic) / max(sum(class_counts.values()), 1)
    )
    return _train(
        Bags.of(sample["text"].combine_chunks(), buckets),
        toxic == 1,
        sample_weights,
        buckets,
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    min_posterior: float = 0.25,
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, an ``is_toxic`` flag based on the threshold, and ``offending`` sentences.

    ``offending`` lists, in reading order, the sentences of a toxic text whose ``score`` is at least ``min_posterior``
    times the text's. Each spans from the ``start`` of its first word to the ``end`` of its last, in code points.
    Null texts and texts without words score 0. Identical texts get identical scores, and no rows are dropped.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.weights, model.bias)
    )

    def toxicity(texts: pa.Array) -> pa.Array:
        return ToxicityModel(*broadcast_model.value).judge(texts, min_posterior)

    scored = documents.withColumn(
        "toxicity", make_text_udf(toxicity, _TOXICITY_SCHEMA)(F.make_valid_utf8("text"))
    )
    score = F.col("toxicity.score")
    offending = F.col("toxicity.offending")
    return scored.withColumns(
        {
            "toxicity": score,
            "is_toxic": score >= threshold,
            "offending": F.when(score >= threshold, offending).otherwise(F.array()),
        }
    )


@dataclass(frozen=True)
class Bags:
    """Featurised training texts. ``words`` indexes the rows of ``features``, which index the ``buckets`` in use."""

    words: np.ndarray
    features: np.ndarray
    buckets: np.ndarray
    word_bounds: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, buckets: int) -> "Bags":
        """Featurise the texts one slice at a time, storing features only once per distinct word."""
        hashes = []
        unique_hashes = []
        features = []
        sentence_lengths = []
        text_ids = []
        for text_slice in slices(texts):
            sentences = Sentences.of(texts[text_slice])
            hashes.append(sentences.words.hashes())
            slice_vocabulary, first_indices = np.unique(hashes[-1], return_index=True)
            unique_hashes.append(slice_vocabulary)
            features.append(sentences.features(buckets)[first_indices])
            sentence_lengths.append(np.diff(sentences.word_bounds))
            text_ids.append(text_slice.start + sentences.texts)
        vocabulary, first_indices = np.unique(
            np.concatenate(unique_hashes), return_index=True
        )
        used_buckets, bucket_indices = np.unique(
            np.concatenate(features)[first_indices], return_inverse=True
        )
        word_ids = np.searchsorted(vocabulary, np.concatenate(hashes))
        return cls(
            word_ids,
            bucket_indices,
            used_buckets,
            counts_to_offsets(np.concatenate(sentence_lengths)),
            np.concatenate(text_ids),
        )

    def gradient(
        self, parameters: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the labels' negative log likelihood. The bias is the last parameter."""
        word_scores = parameters.take(self.features).sum(axis=1)
        log_odds = parameters[-1] + np.add.reduceat(
            np.maximum(word_scores, 0).take(self.words), self.word_bounds[:-1]
        )
        scores = np.maximum(
            -np.expm1(-_cumulative_hazards(log_odds, self.texts, len(is_toxic))), 1e-12
        )
        sentence_grad = (
            sigmoid(log_odds) * (sample_weights * (1 - is_toxic / scores))[self.texts]
        )
        word_grad = np.bincount(
            self.words,
            np.repeat(sentence_grad, np.diff(self.word_bounds)),
            len(self.features),
        )
        # A word score that is clipped at zero needn't decrease further, but must still be able to increase.
        word_grad *= (word_scores > 0) | (word_grad < 0)
        bucket_grad = np.bincount(
            self.features.ravel(),
            np.repeat(word_grad, self.features.shape[1]),
            len(self.buckets),
        )
        return np.append(bucket_grad * (self.buckets > 0), sentence_grad.sum())


def _cumulative_hazards(
    log_odds: np.ndarray, texts: np.ndarray, count: int
) -> np.ndarray:
    """Return, for each text, the negative log probability that none of its sentences is toxic."""
    return np.bincount(texts, np.logaddexp(0, log_odds), count).astype(np.float64)


def _train(
    bags: Bags, is_toxic: np.ndarray, sample_weights: np.ndarray, buckets: int
) -> ToxicityModel:
    """Fit the model by proximal gradient descent with Adam step sizes."""
    parameters = np.append(
        np.zeros(len(bags.buckets)),
        _INITIAL_BIAS if is_toxic[bags.texts].any() else _NEVER,
    )
    momentum = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for _ in range(ITERATIONS):
        gradient = bags.gradient(parameters, is_toxic, sample_weights)
        momentum += 0.1 * (gradient - momentum)
        second_moment += 0.05 * (gradient**2 - second_moment)
        step_sizes = LEARNING_RATE / (np.sqrt(second_moment) + DAMPING)
        parameters -= step_sizes * momentum
        parameters[:-1] -= np.clip(
            parameters,
            -step_sizes * REGULARIZATION_STRENGTH,
            step_sizes * REGULARIZATION_STRENGTH,
        )[:-1]
    weights = np.zeros(buckets, np.float32)
    weights[bags.buckets] = parameters[:-1]
    return ToxicityModel(weights, float(parameters[-1]))
