"""Jobs that query asset version history and restore deleted assets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import first_matching_label
from rollbook.functions.json_text import get_integer_at, object_tree, get_string_at
from rollbook.functions.paths import project_id
from rollbook.functions.sql_transforms import run_statement
from rollbook.functions.times import Instant
from rollbook.operators.versions import (
    get_versions_in_window,
    get_snapshot_as_of,
    get_latest_and_last_live,
)
from rollbook.plans.catalog import job
from rollbook.sources.inputs import VERSION_ORDER, load
from rollbook.sources.tables import publish
from rollbook.workspace import resolve_output_folder

REPLICAS_BY_TIER_SQL = """
    SELECT project_id, asset_type, tier, count(*) AS assets, coalesce(sum(replicas), 0) AS total_replicas
    FROM current_assets
    GROUP BY project_id, asset_type, tier
"""


def load_assets_as_of(
    spark: SparkSession, data_dir: str, as_of: Instant | None = None
) -> DataFrame:
    """Load a point-in-time snapshot of the assets that exist at ``as_of``, or the latest state by default."""
    versions_df = load(spark, data_dir, "asset_versions").drop("received_at")
    return get_snapshot_as_of(
        versions_df, ["asset_name"], VERSION_ORDER, F.col("deleted"), as_of
    ).drop("deleted")


@job
def asset_snapshot_as_of(
    spark: SparkSession, data_dir: str, *, snapshot_time: Instant = 1710460800000
) -> DataFrame:
    """List all assets as of a point in time, given as epoch milliseconds or an ISO 8601 string."""
    return load_assets_as_of(spark, data_dir, snapshot_time)


@job
def asset_history_window(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Instant = "2024-03-10T00:00:00Z",
    end: Instant = "2024-03-20T00:00:00Z",
) -> DataFrame:
    """List the versions, including deletions, whose validity interval overlaps a window. Intervals are not clipped."""
    versions_df = load(spark, data_dir, "asset_versions").select(
        "asset_name", *VERSION_ORDER, "deleted"
    )
    overlapping_df = get_versions_in_window(
        versions_df, ["asset_name"], VERSION_ORDER, start, end
    )
    return overlapping_df.select(
        "version_id", "asset_name", "valid_from", "valid_to", "deleted"
    )


@job
def asset_undelete(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Restore every deleted asset to its latest non-deleted version.

    Writes all assets, partitioned by ``outcome``: current, restored or nothing_to_restore.
    """
    versions_df = load(spark, data_dir, "asset_versions").drop("received_at")
    is_deleted = F.col("last.deleted")
    outcome = first_matching_label(
        {"current": ~is_deleted, "restored": F.col("kept").isNotNull()},
        "nothing_to_restore",
    )
    assets_df = get_latest_and_last_live(
        versions_df, ["asset_name"], VERSION_ORDER, F.col("deleted")
    ).select(
        "asset_name",
        F.when(is_deleted, F.col("last.update_time")).alias("deleted_at"),
        outcome.alias("outcome"),
        *[
            f"kept.{name}"
            for name in ("version_id", "asset_type", "update_time", "body")
        ],
    )
    table = publish(
        assets_df, resolve_output_folder(spark, output), partition_by=["outcome"]
    )
    return table.read(outcome=["restored", "nothing_to_restore"]).select(
        "asset_name",
        "deleted_at",
        "outcome",
        F.col("version_id").alias("restored_version_id"),
        "body",
    )


@job
def asset_sql_query(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = REPLICAS_BY_TIER_SQL,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a Spark SQL statement with ``:named`` parameters against the ``current_assets`` view.

    In addition to the version columns, the view exposes ``project_id``, ``tier``, ``replicas`` and the
    full body as the variant column ``resource``. The statement can call any registered SQL transform.
    """
    resource = F.col("resource")
    derived_cols = {
        "project_id": project_id("asset_name"),
        "tier": get_string_at(resource, "$.spec.tier"),
        "replicas": get_integer_at(resource, "$.spec.replicas"),
    }
    assets_df = (
        load_assets_as_of(spark, data_dir)
        .withColumn("resource", object_tree("body"))
        .withColumns(derived_cols)
    )
    return run_statement(statement, parameters, current_assets=assets_df)
