"""Reports that join or aggregate related inventory records."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import first_matching_label, floor_div, is_finite
from rollbook.functions.paths import basename, segments
from rollbook.functions.sizes import usage_text
from rollbook.functions.text import non_empty
from rollbook.operators.joins import attach_children, join_skewed_lookup
from rollbook.operators.ordering import numbered, row_number, apply_sliced_window
from rollbook.plans.catalog import job
from rollbook.plans.resources.inventory import (
    load_current_resources,
    load_resource_listings,
)
from rollbook.sources.tables import publish
from rollbook.workspace import (
    checkpoint_df,
    checkpoint_with_metrics,
    resolve_output_folder,
)

log = logging.getLogger(__name__)


@job
def instance_node_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the combined status of each instance and its accelerator node, numbered within its zone."""

    def get_latest_state(kind: str) -> Column:
        return F.max_by(
            F.struct("state"), F.when(F.col("kind") == kind, F.col("list_pos"))
        )

    instance, node = F.col("instance"), F.col("node")
    both_running = (instance["state"] == "RUNNING") & (node["state"] == "RUNNING")
    status = first_matching_label(
        {"Paused": node.isNull(), "Running": both_running}, "Unknown Status"
    )
    pairs = (
        load_current_resources(spark, data_dir, ["instances", "nodes"], "kind", "state")
        .groupBy(
            segments("name", 0, -2).alias("zone_path"),
            basename("name").alias("group_id"),
        )
        .agg(
            get_latest_state("instances").alias("instance"),
            get_latest_state("nodes").alias("node"),
        )
        .filter(instance.isNotNull())
        .select(
            "zone_path",
            "group_id",
            status.alias("status"),
            F.concat("group_id", status).alias("sort_key"),
        )
    )
    ranked = apply_sliced_window(
        pairs, ["zone_path"], ["sort_key"], sort_no=row_number()
    )
    return ranked.select(
        "zone_path", "group_id", "status", F.col("sort_no").cast("int")
    )


def load_services_and_versions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the current services and their version IDs, both with the join key ``service_name``."""
    resources = checkpoint_df(
        load_current_resources(
            spark, data_dir, ["services", "versions"], "kind", "parent"
        )
    )
    services = resources.filter(F.col("kind") == "services").select(
        F.col("name").alias("service_name")
    )
    versions = resources.filter(F.col("kind") == "versions").select(
        F.col("parent").alias("service_name"), basename("name").alias("version_id")
    )
    return services, versions


@job
def service_versions_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each service with its version count and version IDs.

    All of a service's IDs are collected into one row. If that row would be too large, use ``service_version_pages``.
    """
    services, versions = load_services_and_versions(spark, data_dir)
    joined = attach_children(
        services, versions, "service_name", F.col("version_id"), "version_ids"
    )
    return joined.select(
        "service_name",
        F.size("version_ids").cast("long").alias("num_versions"),
        "version_ids",
    )


@job
def service_version_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = 50
) -> DataFrame:
    """Paginate each service's sorted version IDs to keep the row size bounded."""
    if page_size < 1:
        raise ValueError("a page holds at least one id")
    services, versions = load_services_and_versions(spark, data_dir)
    matched_versions = join_skewed_lookup(
        versions, services, ["service_name"], "left_semi"
    )
    return (
        apply_sliced_window(
            matched_versions, ["service_name"], ["version_id"], position=row_number()
        )
        .groupBy(
            "service_name",
            (floor_div(F.col("position") - 1, page_size) + 1).alias("page_no"),
        )
        .agg(F.sort_array(F.collect_list("version_id")).alias("version_ids"))
    )


@job
def function_feeds_decorate(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the two function feeds, enriching the first row with the second row's environment and upgrade state.

    A name with more than two rows is a conflict: its merged columns are null and it is written to ``errors``.
    """
    values = F.struct("feed", "state", "display_name", "environment", "upgrade_info")
    sort_key = F.struct("feed", "list_pos")
    row_count = F.col("rows")
    first = F.col("first")
    last = F.col("last")
    functions, metrics = checkpoint_with_metrics(
        load_resource_listings(spark, data_dir, ["functions"])
        .groupBy("name")
        .agg(
            F.count("*").alias("rows"),
            F.min_by(values, sort_key).alias("first"),
            F.max_by(values, sort_key).alias("last"),
        ),
        conflicts=F.count_if(row_count > 2),
    )
    publish(
        functions.filter(row_count > 2).select("name", "rows"),
        f"{resolve_output_folder(spark, output)}/errors",
    )
    if metrics["conflicts"]:
        log.error("%(conflicts)d functions are listed more than twice", metrics)

    merged = {
        **{name: first[name] for name in ("feed", "state", "display_name")},
        "environment": F.coalesce(non_empty(last["environment"]), first["environment"]),
        "upgrade_state": F.coalesce(last["upgrade_info"], first["upgrade_info"])[
            "upgrade_state"
        ],
    }
    outcome = first_matching_label(
        {"single": row_count == 1, "decorated": row_count == 2}, "conflict"
    ).alias("outcome")
    return functions.select(
        "name",
        outcome,
        *[F.when(row_count <= 2, value).alias(name) for name, value in merged.items()],
    )


@job
def runtime_fold_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runtimes by name, collecting their environments and numbering them by first occurrence."""
    sorted_listings = F.sort_array(F.collect_list(F.struct("list_pos", "environment")))
    deduplicated = (
        load_resource_listings(spark, data_dir, ["runtimes"])
        .groupBy("name")
        .agg(
            F.min("list_pos").alias("first_pos"),
            F.min_by("state", "list_pos").alias("stage"),
            sorted_listings["environment"].alias("environments"),
        )
    )
    return numbered(deduplicated, ["first_pos"], "runtime_no").select(
        "name", "runtime_no", "stage", "environments"
    )


@job
def quota_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report used versus provisioned capacity per region and quota metric, summed across all projects."""
    locations = load_current_resources(spark, data_dir, ["locations"], "quotas")
    return (
        locations.select(basename("name").alias("region"), F.inline("quotas"))
        .filter(
            F.col("metric").isNotNull()
            & is_finite("quota_limit")
            & is_finite("quota_usage")
        )
        .groupBy("region", "metric")
        .agg(
            F.sum("quota_usage").alias("used"),
            F.sum("quota_limit").alias("provisioned"),
        )
        .withColumn("utilisation", F.try_divide("used", "provisioned"))
        .withColumn(
            "summary", usage_text("used", F.col("provisioned"), undefined="<n/a>")
        )
    )
