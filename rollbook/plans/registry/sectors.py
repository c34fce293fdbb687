"""Text classification of businesses into sectors by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import first_matching_label
from rollbook.functions.json_text import object_tree, get_string_at
from rollbook.functions.text import captured
from rollbook.operators.classify import compute_precision_recall, predict, train
from rollbook.operators.reshape import with_pushdown_barrier
from rollbook.plans.catalog import job
from rollbook.sources.inputs import load
from rollbook.sources.tables import publish
from rollbook.workspace import checkpoint_df, resolve_output_folder


def label_business_names(records_df: DataFrame, holdout_every: int) -> DataFrame:
    """Label each non-null business name with its two-digit ``sector`` and ``role`` (train, holdout or unlabelled)."""
    parsed_body = F.col("tree")
    names_df = with_pushdown_barrier(records_df, tree=object_tree("body")).select(
        "record_no",
        get_string_at(parsed_body, "$.business_name").alias("business_name"),
        captured(
            F.try_variant_get(parsed_body, "$.naic_code", "string"), r"\A([0-9]{2})"
        ).alias("sector"),
    )
    split_conditions = {
        "unlabelled": F.col("sector").isNull(),
        "holdout": F.col("record_no") % holdout_every == 0,
    }
    return names_df.dropna(subset="business_name").withColumn(
        "role", first_matching_label(split_conditions, "train")
    )


def compute_sector_scores(predictions_df: DataFrame) -> DataFrame:
    """Compute precision and recall per sector."""
    label = F.col("label")
    actual = F.col("sector")
    predicted = F.col("predicted_sector")
    exploded_df = predictions_df.withColumn(
        "label",
        F.explode(F.array_distinct(F.array_compact(F.array(actual, predicted)))),
    )
    scores_df = compute_precision_recall(
        exploded_df, "label", label.eqNullSafe(actual), label.eqNullSafe(predicted)
    )
    return scores_df.withColumnRenamed("label", "sector")


@job
def text_category_classify(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_every: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Train a sector classifier on business names and predict a sector for every record with a name.

    Writes the ``model`` used for the predictions and its ``scores`` on the holdout set.
    """
    output = resolve_output_folder(spark, output)
    names_df = checkpoint_df(
        label_business_names(load(spark, data_dir, "registry_records"), holdout_every)
    )
    model_table = publish(
        train(names_df.filter(F.col("role") == "train"), "business_name", "sector"),
        f"{output}/model",
    )
    predictions_df = checkpoint_df(
        predict(model_table.read(), names_df, "business_name", "predicted_sector").drop(
            "business_name"
        )
    )
    publish(
        compute_sector_scores(predictions_df.filter(F.col("role") == "holdout")),
        f"{output}/scores",
    )
    return predictions_df
