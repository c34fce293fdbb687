"""Jobs that apply users' edits to resources in request order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.arrays import or_empty, sorted_set
from rollbook.functions.expressions import record
from rollbook.functions.maps import entry_texts
from rollbook.functions.text import format_template
from rollbook.operators.edits import (
    CONNECTIONS_PER_ENDPOINT,
    edit_endpoints,
    edit_field,
    edit_labels,
    edit_members,
    endpoints_are_valid,
)
from rollbook.operators.joins import join_skewed_lookup
from rollbook.operators.removals import remove_once
from rollbook.operators.versions import get_latest_by_key
from rollbook.plans.catalog import job
from rollbook.plans.requests.commands import load_requests
from rollbook.plans.resources.inventory import (
    load_current_resources,
    load_resource_listings,
)
from rollbook.sources.tables import publish
from rollbook.workspace import checkpoint_df, run_concurrently, resolve_output_folder


@job
def resource_labels_edit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply label updates and removals, and set or clear descriptions, across all resources.

    Writes the updated ``resources``, and the requests that match no resource to ``unknown_targets``.
    """
    output = resolve_output_folder(spark, output)
    requests_df = load_requests(spark, data_dir, "update")
    # Compute the labels on a narrow projection of the targets so that the wide rows are shuffled only once.
    targets_df = load_current_resources(spark, data_dir, [], "labels").drop("list_pos")
    targets_df = checkpoint_df(
        targets_df.join(requests_df.select("name").distinct(), "name", "left_semi")
    )
    resources_df = (
        get_latest_by_key(
            load_resource_listings(spark, data_dir), ["name"], ["list_pos"]
        )
        .join(
            edit_labels(targets_df, requests_df).withColumnRenamed(
                "labels", "new_labels"
            ),
            "name",
            "left",
        )
        .withColumn("labels", F.coalesce("new_labels", "labels"))
    )
    updated_df = edit_field(resources_df.drop("new_labels"), requests_df, "description")
    unmatched_df = join_skewed_lookup(
        requests_df.select("request_id", "name"),
        targets_df.select("name"),
        ["name"],
        "left_anti",
    )
    resources_table, _ = run_concurrently(
        spark,
        lambda: publish(updated_df, f"{output}/resources"),
        lambda: publish(unmatched_df, f"{output}/unknown_targets"),
    )
    return resources_table.read().select(
        "name", or_empty(entry_texts("labels")).alias("labels"), "description", "edits"
    )


@job
def group_members_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and remove group members, keeping each member list sorted and deduplicated."""
    groups_df = load_current_resources(
        spark, data_dir, ["interconnectGroups"], "members"
    )
    requests_df = load_requests(spark, data_dir, "add_members", "remove_members")
    return edit_members(
        groups_df, requests_df, removes=F.col("verb") == "remove_members"
    ).drop("list_pos")


@job
def cluster_endpoints_edit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append valid endpoints to clusters and remove endpoints matched by their set of connections.

    Writes the ``rejected`` requests with the rejection reason.
    """
    clusters_df = checkpoint_df(
        load_current_resources(spark, data_dir, ["clusters"], "endpoints")
    )
    requests_df = load_requests(spark, data_dir, "add_endpoints", "remove_endpoints")
    is_valid = endpoints_are_valid(F.col("endpoints"))
    reason = F.lit(
        f"each endpoint needs exactly {CONNECTIONS_PER_ENDPOINT} connections"
    ).alias("reason")
    invalid_df = join_skewed_lookup(
        requests_df.filter(~is_valid), clusters_df.select("name"), ["name"], "left_semi"
    )
    rejected_table = publish(
        invalid_df.select("request_id", "name", "verb", reason),
        f"{resolve_output_folder(spark, output)}/rejected",
    )

    updated_df = edit_endpoints(
        clusters_df,
        requests_df.filter(is_valid),
        removes=F.col("verb") == "remove_endpoints",
    )
    endpoint_keys = F.transform(
        "endpoints",
        lambda endpoint: F.array_join(sorted_set(endpoint["connections"]), ","),
    )
    return _with_rejection_counts(
        updated_df.select("name", endpoint_keys.alias("endpoints")),
        rejected_table.read(),
    )


@job
def share_clients_remove_once(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Remove allowed clients from file shares, removing only the first match for each requested key.

    Writes the ``rejected`` requests with the keys that were not found.
    """

    def get_client_key(client: Column) -> Column:
        return record(network=client["network"], cidr=client["cidr"])

    def format_client(client: Column) -> Column:
        return format_template(
            "{0}|{1}|{2}", client["network"], client["cidr"], client["mount"]
        )

    shares_df = load_current_resources(
        spark, data_dir, ["nfsShares"], F.col("allowed_clients").alias("items")
    )
    requests_df = load_requests(spark, data_dir, "remove_clients").withColumnRenamed(
        "client_keys", "keys"
    )
    removal_result = remove_once(shares_df, requests_df, get_client_key)
    rejected_table = publish(
        removal_result.rejected, f"{resolve_output_folder(spark, output)}/rejected"
    )
    clients_df = removal_result.remaining.select(
        "name", F.transform("items", format_client).alias("clients")
    )
    return _with_rejection_counts(clients_df, rejected_table.read())


def _with_rejection_counts(resources_df: DataFrame, rejected: DataFrame) -> DataFrame:
    joined_df = resources_df.join(rejected.groupBy("name").count(), "name", "left")
    return joined_df.select(
        *resources_df.columns, F.zeroifnull("count").alias("rejected")
    )
