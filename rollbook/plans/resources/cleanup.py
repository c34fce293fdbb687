"""Cleanup policies for stored versions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.expressions import first_matching_label
from rollbook.functions.predicates import compare_time
from rollbook.functions.times import DAY, Instant
from rollbook.plans import NOW
from rollbook.plans.catalog import job
from rollbook.plans.resources.inventory import load_current_resources
from rollbook.sources.tables import publish
from rollbook.workspace import checkpoint_df, resolve_output_folder


@job
def version_cleanup_policy(
    spark: SparkSession,
    data_dir: str,
    *,
    older_than_days: int = 30,
    keep_newest: int = 3,
    protecting_label: str = "env",
    protecting_value: str = "prod",
    now: Instant = NOW,
    dry_run: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Apply the retention policy and return the outcome for each version.

    Old versions are deleted unless they have the protecting label or are among their parent's newest.
    Writes the retained ``versions``, unless this is a dry run.
    """
    if keep_newest < 0 or older_than_days < 0:
        raise ValueError("the age and the number to keep must not be negative")
    current_versions = load_current_resources(
        spark, data_dir, ["versions"], "parent", "state", "create_time", "labels"
    )
    versions = checkpoint_df(current_versions)
    # Spark pushes the rank limit below the shuffle, so no single task receives all of a parent's versions.
    rank = F.row_number().over(
        Window.partitionBy("parent").orderBy(F.desc_nulls_last("create_time"), "name")
    )
    newest = versions.select("name", rank.alias("rank")).filter(
        F.col("rank") <= keep_newest
    )
    outcomes = {
        "keep_newest": F.col("rank").isNotNull(),
        "keep_labelled": F.col("labels")[protecting_label] == protecting_value,
        "delete": compare_time(
            "create_time", "<", now, plus_seconds=-older_than_days * DAY
        ),
    }
    classified = versions.join(newest, "name", "left").withColumn(
        "outcome", first_matching_label(outcomes, "keep")
    )
    if not dry_run:
        retained = classified.filter(F.col("outcome") != "delete").select(
            *versions.columns
        )
        publish(retained, f"{resolve_output_folder(spark, output)}/versions")
    return classified.select("name", "parent", "outcome")
