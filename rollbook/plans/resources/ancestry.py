"""Jobs that traverse the resource hierarchy of projects, folders and organizations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import sum_or_zero
from rollbook.functions.log_text import is_error
from rollbook.operators.hierarchy import (
    build_ancestor_chains,
    resolve_inherited_settings,
)
from rollbook.plans.catalog import job
from rollbook.plans.resources.inventory import load_current_resources
from rollbook.sources.inputs import load

NODE_KINDS = ("projects", "folders", "organizations")


def load_ancestor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every project, folder and organization with its ancestor ``chain``, starting with the node itself."""
    return build_ancestor_chains(
        load_current_resources(spark, data_dir, NODE_KINDS, "kind", "parent")
    )


@job
def project_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each project's ancestor chain and whether it reaches an organization."""
    projects_df = load_ancestor_chains(spark, data_dir).filter(
        F.col("kind") == "projects"
    )
    has_organization = F.array_contains("chain.kind", "organizations").alias("rooted")
    return projects_df.select(
        "name", has_organization, F.posexplode("chain").alias("depth", "link")
    ).select(
        F.col("name").alias("project"),
        "depth",
        F.col("link.name").alias("ancestor"),
        F.col("link.kind").alias("ancestor_kind"),
        "rooted",
    )


@job
def resource_effective_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each resource's effective labels, both direct and inherited, and report where each is set."""
    settings = F.col("labels").alias("settings")
    return resolve_inherited_settings(
        load_current_resources(spark, data_dir, [], "kind", "parent", settings)
    )


@job
def hierarchy_log_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up project, log entry and error counts to every folder and organization.

    The logs are pre-aggregated to one row per project before being joined to the hierarchy.
    """
    log_counts_df = (
        load(spark, data_dir, "log_entries")
        .select("entry_id", "project_id", is_error(F.col("severity")).alias("is_error"))
        .distinct()
        .groupBy(F.concat(F.lit("projects/"), "project_id").alias("name"))
        .agg(F.count("*").alias("entries"), F.count_if("is_error").alias("errors"))
    )
    is_project = F.col("kind") == "projects"
    # Each folder and organization emits a row for itself so that it appears even if it has no projects.
    rollup_nodes = F.when(is_project, F.col("chain")).otherwise(F.slice("chain", 1, 1))
    return (
        load_ancestor_chains(spark, data_dir)
        .join(log_counts_df, "name", "left")
        .select(
            is_project.alias("is_project"), "entries", "errors", F.inline(rollup_nodes)
        )
        .filter(F.col("kind") != "projects")
        .groupBy("name", "kind")
        .agg(
            F.count_if("is_project").alias("projects"),
            *[
                sum_or_zero(F.when(F.col("is_project"), F.col(metric))).alias(metric)
                for metric in ("entries", "errors")
            ],
        )
    )
