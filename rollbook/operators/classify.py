"""Naive Bayes classification of short texts, and evaluation of predictions against ground truth.

The model is a table with one row per word, so the vocabulary may be of any size. Its weights are
fixed-point integers, so their sums and the resulting predictions don't depend on partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.expressions import aliased, record
from rollbook.functions.text import ascii_lower
from rollbook.operators.joins import join_skewed_lookup
from rollbook.workspace import checkpoint_df

# Capped because each label needs its own aggregate column.
MAX_LABELS = 1_000

# The empty token is appended to every text, so its weights are the label priors.
_PRIOR_TOKEN = ""
_WEIGHT_SCALE = 1_000_000


def train(
    examples: DataFrame, text_col: str, label_col: str, smoothing: float = 10.0
) -> DataFrame:
    """Train a model with one row per ``word``, holding its ``weights`` for each label it occurs with.

    ``smoothing`` is a pseudo-count added to every word and distributed according to the label priors, so a
    word seen only once or twice, such as a proper name, has little influence.
    """
    words = examples.select(
        F.col(label_col).alias("label"), F.explode(_words(text_col)).alias("word")
    )
    counts = checkpoint_df(
        words.groupBy("word", "label").agg(F.count("*").alias("seen"))
    )
    is_prior = F.col("word") == _PRIOR_TOKEN
    label_counts = counts.filter(is_prior)
    priors = label_counts.select(
        "label",
        (F.col("seen") / label_counts.agg(F.sum("seen")).scalar()).alias("prior"),
    )
    log_weight = F.when(is_prior, F.log("prior")).otherwise(
        F.log1p(F.col("seen") / (smoothing * F.col("prior")))
    )
    weight_entry = record(
        label=F.col("label"), weight=(log_weight * _WEIGHT_SCALE).cast("long")
    )
    weights = F.map_from_entries(F.sort_array(F.collect_list(weight_entry)))
    return (
        join_skewed_lookup(counts, priors, ["label"])
        .groupBy("word")
        .agg(weights.alias("weights"))
    )


def predict(
    model: DataFrame, df: DataFrame, text_col: str, output_col: str
) -> DataFrame:
    """Add the most likely label to distinct rows. Ties go to the lowest label, and an empty model predicts null."""
    labels_df = model.filter(F.col("word") == _PRIOR_TOKEN).select(
        F.explode(F.map_keys("weights"))
    )
    labels = sorted(label for (label,) in labels_df.take(MAX_LABELS + 1))
    if len(labels) > MAX_LABELS:
        raise ValueError(f"a classifier tells at most {MAX_LABELS} labels apart")
    if not labels:
        return df.withColumn(output_col, F.lit(None).cast("string"))

    weights = F.array(*[F.zeroifnull(F.col("weights")[label]) for label in labels])
    word_weights = join_skewed_lookup(
        df.withColumn("word", F.explode(_words(text_col))),
        model.withColumn("weights", weights),
        ["word"],
    )
    scores = F.array(*[F.sum(F.col("weights")[index]) for index in range(len(labels))])
    best_label = F.lit(labels)[F.array_position(scores, F.array_max(scores)) - 1]
    return word_weights.groupBy(*df.columns).agg(best_label.alias(output_col))


def compute_precision_recall(
    df: DataFrame, label_col: str, is_actual: Column, is_predicted: Column
) -> DataFrame:
    """Compute precision, recall and F1 per label.

    Each row is one label assignment, present in the ground truth, in the predictions or in both.
    """
    counts = {
        "true_pos": F.count_if(is_actual & is_predicted),
        "false_pos": F.count_if(~is_actual & is_predicted),
        "false_neg": F.count_if(is_actual & ~is_predicted),
    }
    true_pos, false_pos, false_neg = map(F.col, counts)
    scores = {
        "precision_score": F.try_divide(true_pos, true_pos + false_pos),
        "recall_score": F.try_divide(true_pos, true_pos + false_neg),
        "f1_score": F.try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg),
    }
    return df.groupBy(label_col).agg(*aliased(counts)).withColumns(scores)


def _words(text_col: str) -> Column:
    tokens = F.regexp_extract_all(
        ascii_lower(text_col, undefined=""), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.array_append(F.array_distinct(tokens), _PRIOR_TOKEN)
