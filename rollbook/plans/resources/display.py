"""Human-readable display columns derived from individual resources."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import names, paths
from rollbook.functions.arrays import first_where, list_text, or_empty, sorted_by
from rollbook.functions.certificates import extract_target_endpoints
from rollbook.functions.expressions import first_matching_label, null_as_false, record
from rollbook.functions.maps import to_pairs
from rollbook.functions.predicates import equals, exists, matches_include_list
from rollbook.functions.text import (
    first_of,
    non_empty,
    format_template,
    with_trailing_dot,
    yes_no,
)
from rollbook.operators.reshape import unpivot_columns
from rollbook.plans.catalog import job
from rollbook.plans.resources.inventory import (
    load_current_resources,
    load_resource_listings,
)
from rollbook.sources.tables import publish
from rollbook.workspace import checkpoint_with_metrics, resolve_output_folder

log = logging.getLogger(__name__)

# Placeholder shown when a resource name contains no location.
NO_LOCATION = "N/A-Misformated Value"
LABELLED_RACK_TYPES = ("BASE", "EXPANSION")


def get_route_status(route: Column) -> Column:
    """Return a status label showing which side accepted or rejected a route."""
    is_imported = null_as_false(route["imported"])
    is_incoming = equals(route["direction"], "INCOMING")
    cases = {
        "accepted": is_imported & is_incoming,
        "accepted by peer": is_imported,
        "rejected by config": is_incoming,
    }
    return first_matching_label(cases, "rejected by peer config")


def get_share_status(settings: Column) -> Column:
    """Return a node group's sharing scope: local, organization or specific projects."""
    share_type = settings["share_type"]
    projects = F.array_join(F.sort_array(F.map_keys(settings["project_map"])), ",")
    scope = first_matching_label(
        {
            "local": settings.isNull() | (share_type == "LOCAL"),
            "org": share_type == "ORGANIZATION",
        },
        "",
    )
    return F.when(
        share_type == "SPECIFIC_PROJECTS",
        format_template("specific_project:{0}", projects),
    ).otherwise(scope)


def get_backup_type(spec: Column) -> Column:
    """Return a schedule's backup type: ``FULL``, ``INCREMENTAL`` or ``UNSPECIFIED``."""
    cases = {
        "FULL": exists(spec["full_spec"]),
        "INCREMENTAL": exists(spec["incremental_spec"]),
    }
    return first_matching_label(cases, "UNSPECIFIED")


@job
def resource_path_parts(
    spark: SparkSession, data_dir: str, *, default_project: str = "velmora-prod"
) -> DataFrame:
    """Parse each resource name into the path components shown in listings."""
    return (
        load_resource_listings(spark, data_dir)
        .select("name")
        .distinct()
        .select(
            "name",
            paths.basename("name").alias("base_name"),
            paths.segment("name", -2).alias("collection"),
            paths.scope("name").alias("scoped_suffix"),
            paths.project_suffix("name").alias("project_suffix"),
            paths.scope("name", "locations").alias("location_scope"),
            paths.segments("name", 3).alias("tail_path"),
            paths.location("name", undefined=NO_LOCATION).alias("location"),
            paths.full_name("name", default_project).alias("full_name"),
            paths.regional_name("name").alias("regional_name"),
        )
    )


@job
def resource_status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the status labels and titles of routes, node groups and backup schedules."""
    labels = {
        "routes": get_route_status(F.col("route")),
        "nodeGroups": get_share_status(F.col("share_settings")),
        "backupSchedules": get_backup_type(F.col("backup_spec")),
    }
    kind = F.col("kind")
    state = non_empty(F.replace("state", F.lit("STATE_")), undefined="-")
    return (
        load_resource_listings(spark, data_dir, list(labels))
        .withColumn(
            "label",
            F.coalesce(
                *[F.when(kind == name, label) for name, label in labels.items()]
            ),
        )
        .select(
            "list_pos",
            "label",
            F.when(
                kind == "nodeGroups", yes_no(F.col("label") != "local", "true", "false")
            ).alias("shared"),
            format_template(
                "{0} ({1})", first_of("display_name", paths.basename("name")), state
            ).alias("title"),
        )
    )


@job
def collection_name_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resources in each collection and derive its singular, plural, human-readable and constant names."""
    return (
        load_resource_listings(spark, data_dir)
        .groupBy("kind")
        .agg(F.count_distinct("name").alias("resources"))
        .withColumn("singular", names.singular("kind"))
        .withColumns(
            {"plural": names.plural("singular"), "words": names.spoken("singular")}
        )
        .withColumns(
            {
                "article": names.article("words"),
                "constant_name": names.constant_name("kind"),
            }
        )
    )


@job
def region_zone_fan_out(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str | None = None,
    location_classes: Sequence[str] = (),
) -> DataFrame:
    """Explode regions into one row per zone, classifying each location and labelling its racks.

    Optionally filter by ``region`` or by ``location_classes``, such as zone or region.
    """

    def format_rack_label(rack: Column) -> Column:
        label_with_type = format_template("{0} ({1})", rack["key"], rack["value"])
        return F.when(
            rack["value"].isin(*LABELLED_RACK_TYPES), label_with_type
        ).otherwise(rack["key"])

    regions = load_current_resources(
        spark, data_dir, ["locations"], "zones"
    ).withColumn("region", paths.basename("name"))
    if region is not None:
        regions = regions.filter(equals("region", region))
    zones = regions.select(
        "name", "region", F.posexplode("zones").alias("position", "zone")
    )
    location_class = paths.location_class("zone.zone_id")
    return zones.filter(
        exists("zone.zone_id") & matches_include_list(location_class, location_classes)
    ).select(
        "name",
        (F.col("position") + 1).alias("zone_no"),
        "region",
        "zone.zone_id",
        location_class.alias("location_class"),
        paths.zone_region("zone.zone_id").alias("zone_region"),
        or_empty(F.transform(to_pairs("zone.rack_types"), format_rack_label)).alias(
            "racks"
        ),
    )


@job
def certificate_endpoints_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each certificate map's endpoints and each certificate's domains as newline-separated text."""
    resources = load_current_resources(
        spark,
        data_dir,
        ["certificateMaps", "certificates"],
        "kind",
        "lb_targets",
        "members",
    )
    domains = F.transform(
        "members", lambda domain: with_trailing_dot(non_empty(domain))
    )
    endpoints = F.when(F.col("kind") == "certificates", domains).otherwise(
        extract_target_endpoints(F.col("lb_targets"))
    )
    return resources.select(
        "name", "kind", list_text(endpoints, "\n", undefined="-").alias("served")
    )


@job
def image_package_versions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """List each image's package versions, sorted by package name, with the image's nearest base image.

    Images with no package versions are written to ``errors``.
    """

    def get_versions(package: Column) -> Column:
        versions = F.array_compact(or_empty(package["versions"]))
        return F.transform(
            versions, lambda version: record(package=package["name"], installed=version)
        )

    entries = sorted_by(
        F.flatten(F.transform(or_empty("packages"), get_versions)),
        lambda entry: entry["package"],
    )
    sorted_bases = sorted_by("base_images", lambda base: base["distance"])
    nearest_base = first_where(
        sorted_bases, lambda base: exists(base["distance"]) & exists(base["url"])
    )
    images = load_current_resources(
        spark, data_dir, ["images"], "packages", "base_images"
    ).select(
        F.col("name").alias("image"),
        entries.alias("lines"),
        paths.image_name(nearest_base["url"]).alias("base_image"),
    )
    has_no_versions = F.size("lines") == 0
    images, metrics = checkpoint_with_metrics(images, bare=F.count_if(has_no_versions))
    publish(
        images.filter(has_no_versions).select("image"),
        f"{resolve_output_folder(spark, output)}/errors",
    )
    if metrics["bare"]:
        log.error("%(bare)d images have no package version", metrics)
    return images.select(
        "image", "base_image", F.posexplode("lines").alias("position", "line")
    ).select(
        "image",
        (F.col("position") + 1).alias("line_no"),
        "line.package",
        "line.installed.*",
        "base_image",
    )


@job
def network_profile_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each network profile's upstream and downstream rules into rows with a common schema."""
    profiles = load_current_resources(
        spark, data_dir, ["networkProfiles"], "up_rule", "down_rule"
    )
    rules = unpivot_columns(
        profiles,
        ["name"],
        "direction",
        "rule",
        {"up": F.col("up_rule"), "down": F.col("down_rule")},
    )
    return rules.select(
        "name", "direction", paths.basename("name").alias("profile_id"), "rule.*"
    )
