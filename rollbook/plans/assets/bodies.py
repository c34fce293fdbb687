"""Jobs that export, diff, flatten and validate the schemaless JSON bodies of assets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.arrays import sorted_set
from rollbook.functions.expressions import first_matching_label
from rollbook.functions.json_text import object_tree, get_values_at_path
from rollbook.functions.json_trees import canonical_json, leaf_text, leaf_type
from rollbook.operators.conformance import Shape, find_unknown_paths
from rollbook.operators.ordering import lag_value, apply_sliced_window
from rollbook.operators.reshape import with_pushdown_barrier, unpivot_columns
from rollbook.operators.trees import diff_leaves, leaves
from rollbook.plans.assets.history import load_assets_as_of
from rollbook.plans.catalog import job
from rollbook.sources.formats import TEXT
from rollbook.sources.inputs import VERSION_ORDER, load, spread
from rollbook.sources.tables import Table, publish
from rollbook.workspace import checkpoint_df, run_concurrently, resolve_output_folder

# Platform-managed fields, which would be rejected or overwritten if the configuration were deployed elsewhere.
VOLATILE_PATHS = (
    ("status",),
    ("metadata", "creationTimestamp"),
    ("metadata", "generation"),
    ("metadata", "resourceVersion"),
    ("metadata", "selfLink"),
    ("metadata", "uid"),
    ("metadata", "annotations", "apps.example/creator"),
    ("metadata", "annotations", "apps.example/lastModifier"),
    ("metadata", "annotations", "apps.example/client-name"),
    ("metadata", "annotations", "apps.example/operation-id"),
)

ASSET_SHAPE: Shape = {
    "kind": None,
    "metadata": dict.fromkeys(
        [
            "name",
            "uid",
            "generation",
            "creationTimestamp",
            "resourceVersion",
            "selfLink",
            "labels",
            "annotations",
        ]
    ),
    "spec": {
        "tier": None,
        "replicas": None,
        "cpuShare": None,
        "containers": [
            {"image": None, "ports": [{"containerPort": None}], "workingDir": None}
        ],
        "stages": None,
    },
    "status": None,
}


@job
def asset_config_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export each current asset's configuration as canonical JSON without status and volatile metadata.

    Writes ``configs`` as JSON Lines partitioned by asset type. Assets that cannot be parsed go to ``unreadable``.
    """
    output, config = resolve_output_folder(spark, output), F.col("config")
    canonical_config = canonical_json("body", VOLATILE_PATHS).alias("config")
    assets_df = checkpoint_df(
        load_assets_as_of(spark, data_dir).select(
            "asset_name", "asset_type", "version_id", canonical_config
        )
    )
    valid_df = assets_df.filter(config.isNotNull())

    # Concatenate the configuration verbatim so that it is written as nested JSON rather than an escaped string.
    json_prefix = F.regexp_replace(
        F.to_json(F.struct("asset_name")), r"\}\z", ',"config":'
    )
    lines_df = valid_df.withColumn("value", F.concat(json_prefix, config, F.lit("}")))
    run_concurrently(
        spark,
        lambda: Table(
            spark, f"{output}/configs", "value string", TEXT, ["asset_type"]
        ).replace(lines_df),
        lambda: publish(
            assets_df.filter(config.isNull()).drop("config"), f"{output}/unreadable"
        ),
    )
    return valid_df.select("asset_name", "config")


@job
def asset_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive versions of each asset, returning changed leaves as removed and added rows."""
    body = F.when(~F.col("deleted"), F.col("body")).alias("body")
    versions_df = load(spark, data_dir, "asset_versions").select(
        "asset_name", *VERSION_ORDER, body
    )
    pairs_df = apply_sliced_window(
        versions_df,
        ["asset_name"],
        VERSION_ORDER,
        from_files=True,
        earlier=lag_value("body"),
    )
    changed_df = pairs_df.filter(F.col("earlier") != F.col("body"))
    diff_df = diff_leaves(changed_df, ["version_id", "asset_name"], "earlier", "body")
    return diff_df.select("version_id", "path", "sign", "asset_name", "leaf_json")


@job
def asset_flatten_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each current asset's body into one row per path and value."""
    leaves_df = leaves(load_assets_as_of(spark, data_dir), ["asset_name"], "body")
    leaf = F.col("leaf_json")
    return leaves_df.select(
        "asset_name",
        "path",
        leaf_type(leaf).alias("leaf_type"),
        leaf_text(leaf).alias("leaf_text"),
    )


@job
def asset_path_collect(
    spark: SparkSession,
    data_dir: str,
    *,
    paths: Sequence[str] = (
        "spec.containers.ports.containerPort",
        "spec.stages.profiles",
    ),
) -> DataFrame:
    """Collect each current asset's distinct values at dotted paths, traversing nested arrays.

    The value "." represents the empty string. A path that descends into a scalar gets the status ``error``.
    """
    assets_df = with_pushdown_barrier(
        load_assets_as_of(spark, data_dir), tree=object_tree("body", as_written=True)
    )
    assets_df = assets_df.filter(F.col("tree").isNotNull())
    values_by_path = {
        path: get_values_at_path(F.col("tree"), path.split(".")) for path in paths
    }
    values = F.col("values")
    distinct_values = sorted_set(
        F.transform(values, lambda value: F.when(value == ".", "").otherwise(value))
    )
    return unpivot_columns(
        assets_df, ["asset_name"], "path", "values", values_by_path
    ).select(
        "asset_name",
        "path",
        first_matching_label({"ok": values.isNotNull()}, "error").alias("status"),
        F.when(values.isNotNull(), distinct_values).alias("found"),
    )


@job
def asset_unknown_fields(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """List each version's fields that are not in the schema, accepting both snake_case and camelCase names.

    Writes each version's validation result, partitioned by ``verdict``: accepted, rejected or unreadable.
    """
    versions_df = spread(load(spark, data_dir, "asset_versions")).filter(
        F.col("body").isNotNull() | ~F.col("deleted")
    )
    tree = F.col("tree")
    verdict = first_matching_label(
        {"unreadable": tree.isNull(), "rejected": F.size("unknown") > 0}, "accepted"
    )
    validated_df = (
        with_pushdown_barrier(versions_df, tree=object_tree("body"))
        .withColumn("unknown", sorted_set(find_unknown_paths(tree, ASSET_SHAPE)))
        .select("version_id", "asset_name", verdict.alias("verdict"), "unknown")
    )
    table = publish(
        validated_df, resolve_output_folder(spark, output), partition_by=["verdict"]
    )
    return table.read(verdict=["rejected"]).select(
        "version_id", F.explode("unknown").alias("path")
    )
