"""Batch operations on objects selected by manifest, glob pattern or prefix."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.arrays import or_empty
from rollbook.functions.csv_text import csv_fields
from rollbook.functions.expressions import first_matching_label, null_as_false
from rollbook.functions.maps import (
    drop_keys,
    entry_texts,
    overlaid,
    string_map_literal,
    to_pairs,
)
from rollbook.functions.paths import is_unsafe, joined_path
from rollbook.functions.predicates import exists, matches_glob, starts_with_any
from rollbook.plans.catalog import job
from rollbook.plans.objects.inventory import OBJECT_KEY, get_live_objects
from rollbook.sources.inputs import load
from rollbook.sources.tables import publish
from rollbook.workspace import checkpoint_df, run_concurrently, resolve_output_folder

INLINE_ENGLISH_HEADERS = {"Content-Disposition": "inline", "Content-Language": "en"}


def parse_manifest_lines(manifests_df: DataFrame) -> DataFrame:
    """Parse each non-empty line after a manifest's header into two CSV ``fields``, or null if malformed."""
    lines_df = manifests_df.select(
        *OBJECT_KEY,
        F.posexplode(F.split("content", r"\r?\n")).alias("position", "line"),
    )
    return lines_df.filter((F.col("position") > 0) & (F.col("line") != "")).select(
        *OBJECT_KEY,
        (F.col("position") + 1).alias("line_no"),
        "line",
        csv_fields("line", 2).alias("fields"),
    )


@job
def object_delete_by_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    manifest_prefix: str = "manifests/",
    output: str | None = None,
) -> DataFrame:
    """Delete the objects listed in CSV manifests and return a log of those deleted or not found.

    Writes the remaining objects to ``listing``, the outcomes to ``log`` and malformed lines to ``quarantine``.
    """
    output = resolve_output_folder(spark, output)
    listing_df = load(spark, data_dir, "storage_objects")
    manifests_df = get_live_objects(
        listing_df.filter(starts_with_any("object_path", [manifest_prefix])), "content"
    )
    lines_df = checkpoint_df(parse_manifest_lines(manifests_df))
    fields = F.col("fields")
    is_valid_line = null_as_false(~F.array_contains(fields, ""))
    delete_keys_df = lines_df.filter(is_valid_line).select(
        fields[0].alias("bucket_name"), fields[1].alias("object_path")
    )
    key_counts_df = delete_keys_df.groupBy(*OBJECT_KEY).agg(
        F.count("*").alias("mentions")
    )
    objects_df = checkpoint_df(
        get_live_objects(listing_df).join(key_counts_df, OBJECT_KEY, "full")
    )
    is_in_manifest = F.col("mentions").isNotNull()
    outcomes_df = objects_df.filter(is_in_manifest).select(
        *OBJECT_KEY,
        "mentions",
        first_matching_label(
            {"deleted": F.col("revision").isNotNull()}, "not_found"
        ).alias("outcome"),
        F.col("size_bytes").alias("freed_bytes"),
    )
    log_table, *_ = run_concurrently(
        spark,
        lambda: publish(outcomes_df, f"{output}/log"),
        lambda: publish(
            objects_df.filter(~is_in_manifest).drop("mentions"), f"{output}/listing"
        ),
        lambda: publish(
            lines_df.filter(~is_valid_line).drop("fields"), f"{output}/quarantine"
        ),
    )
    return log_table.read()


@job
def object_copy_matching(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = "**",
    destination: str = "archive/",
    output: str | None = None,
) -> DataFrame:
    """Build a plan to copy all objects matching a glob pattern to a folder in the same bucket.

    Writes one row per object, indicating whether the copy creates an object, overwrites one, or is
    rejected as unsafe because its path could escape the destination folder.
    """
    listing_df = load(spark, data_dir, "storage_objects")
    copies_df = get_live_objects(
        listing_df.filter(matches_glob("object_path", pattern)), "size_bytes"
    ).select(
        "bucket_name",
        F.col("object_path").alias("source_path"),
        joined_path(F.lit(destination), F.col("object_path")).alias("destination_path"),
        "size_bytes",
    )
    destination_df = listing_df.filter(
        starts_with_any("object_path", [destination.rstrip("/")])
    )
    existing_df = get_live_objects(destination_df, "site").withColumnRenamed(
        "object_path", "destination_path"
    )
    outcome = first_matching_label(
        {"unsafe": is_unsafe("destination_path"), "overwritten": exists("revision")},
        "created",
    )
    plan_df = copies_df.join(existing_df, ["bucket_name", "destination_path"], "left")
    return publish(
        plan_df.select(*copies_df.columns, outcome.alias("outcome")),
        resolve_output_folder(spark, output),
    ).read()


@job
def object_put_metadata(
    spark: SparkSession,
    data_dir: str,
    *,
    prefixes: Sequence[str] = ("images/", "images/2024/", "exports/2024/"),
    settings: Mapping[str, str] = INLINE_ENGLISH_HEADERS,
    removed_keys: Sequence[str] = ("Cache-Control",),
    removed_prefixes: Sequence[str] = ("x-meta-",),
    output: str | None = None,
) -> DataFrame:
    """Set and remove metadata keys on all objects under the given prefixes and return their new metadata.

    Writes the full live listing, with ``changed`` populated only for the selected objects.
    """
    is_selected = starts_with_any("object_path", prefixes)
    old_metadata = F.col("metadata")
    new_metadata = drop_keys(
        overlaid(old_metadata, string_map_literal(settings)),
        removed_keys,
        removed_prefixes,
    )
    column_updates = {
        "metadata": F.when(is_selected, new_metadata).otherwise(old_metadata),
        "changed": F.when(
            is_selected, to_pairs(new_metadata) != or_empty(to_pairs(old_metadata))
        ),
    }
    updated_df = get_live_objects(load(spark, data_dir, "storage_objects")).withColumns(
        column_updates
    )
    listing_df = publish(updated_df, resolve_output_folder(spark, output)).read()
    return listing_df.filter(is_selected).select(
        *OBJECT_KEY, entry_texts("metadata").alias("entries"), "changed"
    )
