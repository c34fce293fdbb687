"""Listing, filtering, searching and exporting resources."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import as_condition, record, sum_or_zero
from rollbook.functions.maps import STRING_MAP_TYPE, entry_texts, to_pairs
from rollbook.functions.paths import basename, segment
from rollbook.functions.predicates import (
    compare_time,
    in_time_range,
    equals,
    exists,
    field,
    has_element,
    has_key,
    has_word,
    is_empty,
    matches,
    matches_wildcard,
    one_of,
)
from rollbook.functions.registry import transform
from rollbook.functions.sizes import mib_as_gib
from rollbook.functions.times import DAY, Instant, from_epoch_micros, time_text
from rollbook.operators.joins import broadcast_if_small, join_skewed_lookup
from rollbook.operators.listing import (
    DisplayColumn,
    find_populated_columns,
    list_records,
    run_listing,
    search_words,
)
from rollbook.operators.reshape import union_by_name, route_rows
from rollbook.operators.versions import get_latest_by_key
from rollbook.plans import NOW
from rollbook.plans.catalog import job
from rollbook.plans.resources.inventory import load_resource_listings
from rollbook.sources.formats import (
    TEXT,
    CsvFormat,
    format_as_raw_values,
    format_as_field_list,
    json_lines,
)
from rollbook.sources.inputs import spread
from rollbook.sources.tables import publish
from rollbook.workspace import (
    checkpoint_with_metrics,
    run_concurrently,
    resolve_output_folder,
)

INSTANCE_VIEWS = {
    "basic": ("name", "instance_id", "zone"),
    "detailed": (
        "name",
        "instance_id",
        "zone",
        "cpus",
        "memory_gb",
        "deprecated_state",
    ),
}
LOGIN_KEY_FIELDS = (
    "list_pos",
    "name",
    "parent",
    "soft_deleted",
    "create_time",
    "expire_usec",
    "content",
)
LOGIN_KEY_COLUMNS = {
    "name": DisplayColumn("name"),
    "user_id": DisplayColumn("parent", [("segment", 1), "non_empty"], undefined="-"),
    "fingerprint": DisplayColumn("name", ["basename", "non_empty"], undefined="-"),
    "key_type": DisplayColumn("key_type"),
    "expiry": DisplayColumn(steps=["expiry"], undefined="-"),
}
# Lowercase aliases for filter keys.
KEY_ALIASES = {
    "lifecycle_state": "state",
    "lifecyclestate": "state",
    "createtime": "create_time",
}
REQUIRED_COLUMNS = ("list_pos", "name", "kind", "feed")


@job
def resource_list_report(
    spark: SparkSession,
    data_dir: str,
    *,
    where: Column | str | None = "state = 'RUNNING' OR machine.guest_cpus >= 4",
    sort_by: Sequence[str] = ("~machine.guest_cpus", "~machine.memory_mb"),
    limit: int | None = 100,
    view: str = "detailed",
    columns: Sequence[str] = (),
    show_deleted: bool = False,
) -> DataFrame:
    """List instances with a filter, sort keys (``~`` for descending), a limit and a view or explicit columns.

    Obsolete instances are always excluded. Ties are broken by name.
    """
    if view not in INSTANCE_VIEWS:
        raise ValueError(f"unknown view {view!r}; choose from {list(INSTANCE_VIEWS)}")
    derived = {
        "instance_id": basename("name"),
        "zone": segment("name", 3),
        "cpus": F.col("machine.guest_cpus"),
        "memory_gb": mib_as_gib("machine.memory_mb"),
        "deprecated_state": F.col("deprecated.state"),
    }
    projection = {
        name: derived[name] if name in derived else F.col(name)
        for name in columns or INSTANCE_VIEWS[view]
    }
    filters = [
        ~equals("deprecated.state", "OBSOLETE"),
        None if show_deleted else ~equals("soft_deleted", True),
        where,
    ]
    instances = load_resource_listings(spark, data_dir, ["instances"])
    report = list_records(
        instances,
        projection,
        [*sort_by, "name"],
        filters,
        limit,
        versions=("name", "list_pos"),
    )
    return report.withColumn("row_no", F.col("row_no").cast("int"))


@transform
def expiry(resource: Column) -> Column:
    """Format a resource struct's expiry time to the second; undefined if unset or outside the years 1 to 9999."""
    expires_at = from_epoch_micros(resource["expire_usec"])
    return F.when(
        in_time_range(expires_at, "0001-01-01T00:00:00", "9999-12-31T23:59:59.999999"),
        time_text(expires_at),
    )


@job
def login_keys_listing(
    spark: SparkSession, data_dir: str, *, columns: Mapping[str, Mapping] | None = None
) -> DataFrame:
    """List all users' public keys with their expiry, using response hooks and named transforms.

    ``columns`` defines extra columns by label, such as ``{"folder": {"field": "name", "steps": ["dirname"]}}``.
    """
    hooks = [
        lambda df: get_latest_by_key(df, ["name"], ["list_pos"]),
        lambda df: df.filter(~equals("soft_deleted", True)),
        lambda df: df.withColumn("key_type", F.regexp_substr("content", F.lit(r"\S+"))),
    ]
    extra_columns = {
        label: DisplayColumn(**spec) for label, spec in (columns or {}).items()
    }
    public_keys = load_resource_listings(spark, data_dir, ["sshPublicKeys"]).select(
        *LOGIN_KEY_FIELDS
    )
    return run_listing(public_keys, hooks, LOGIN_KEY_COLUMNS | extra_columns)


def get_saved_filters(now: Instant) -> dict[str, Column]:
    """Return the saved filter conditions, keyed by name."""
    is_prod_or_test = one_of(field("labels.env"), ["prod", "test"])
    return {
        "not_obsolete": ~equals("deprecated.state", "OBSOLETE"),
        "has_word": has_word("description", "cloud"),
        "has_member": has_element("members", "link-7") | has_key("labels", "temp"),
        "pattern": matches("name", "zones/[a-z]+-west"),
        "wildcard": matches_wildcard(basename("name"), "m*a-*5"),
        "absent": ~exists("display_name") & ~exists("description"),
        "described": ~is_empty("display_name") | ~is_empty("description"),
        "recent": compare_time("create_time", ">", now, plus_seconds=-14 * DAY),
        "any_of": is_prod_or_test,
        "none_of": ~is_prod_or_test,
        "aliased": equals(field("LIFECYCLE_STATE", KEY_ALIASES), "ACTIVE")
        & one_of("kind", ["projects", "folders"]),
    }


@job
def resource_filter_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    now: Instant = NOW,
    filters: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Evaluate named filters, by default the saved ones, against all listings in a single pass."""
    conditions = {
        name: as_condition(condition)
        for name, condition in (filters or get_saved_filters(now)).items()
    }
    return route_rows(
        load_resource_listings(spark, data_dir), conditions, "filter_name"
    ).select("filter_name", "list_pos")


@job
def resource_word_search(
    spark: SparkSession, data_dir: str, *, terms: Sequence[str] = ("HASK", "8443")
) -> DataFrame:
    """Search all fields of every listing, including nested fields, for the given terms."""
    return search_words(load_resource_listings(spark, data_dir), "list_pos", terms)


@job
def resource_optional_columns(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Find the optional columns that are populated for each resource kind.

    Writes the listings as JSON lines, partitioned by kind, without the unpopulated columns. All kinds are
    written in one pass: unpopulated columns are set to null, and the JSON writer omits null fields.
    """
    resources = load_resource_listings(spark, data_dir)
    optional_cols = [name for name in resources.columns if name not in REQUIRED_COLUMNS]
    flag_bytes = sum_or_zero(F.octet_length("kind") + 8 * len(resources.columns))
    usage, metrics = checkpoint_with_metrics(
        find_populated_columns(resources, ["kind"], optional_cols), size=flag_bytes
    )
    is_shown = record(
        **{name: F.array_contains("shown_columns", name) for name in optional_cols}
    )
    flags = broadcast_if_small(
        usage.select("kind", is_shown.alias("is_shown")), metrics["size"]
    )
    listings = join_skewed_lookup(spread(resources, "kind"), flags, ["kind"])
    projection = [
        F.when(F.col(f"is_shown.{name}"), F.col(name)).alias(name)
        for name in optional_cols
    ]
    publish(
        listings.select(*REQUIRED_COLUMNS, *projection),
        resolve_output_folder(spark, output),
        json_lines(),
        ["kind"],
    )
    return usage


@job
def resource_export_formats(
    spark: SparkSession,
    data_dir: str,
    *,
    separator: str = ";",
    null_marker: str = r"\N",
    header: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Export the listings as CSV, JSON lines and Parquet, and return the rows read back from each format.

    Also writes a human-readable ``list`` and unformatted ``names`` for shell scripts.
    """
    output = resolve_output_folder(spark, output)
    rows = load_resource_listings(spark, data_dir).select(
        "list_pos", "name", "display_name", "description", "labels"
    )

    def round_trip_csv() -> DataFrame:
        serialized = rows.withColumn("labels", F.to_json("labels"))
        exported = publish(
            serialized, f"{output}/csv", CsvFormat(separator, null_marker, header)
        )
        return exported.read().withColumn(
            "labels", F.from_json("labels", STRING_MAP_TYPE)
        )

    def round_trip_json() -> DataFrame:
        return publish(rows, f"{output}/json", json_lines()).read()

    def round_trip_parquet() -> DataFrame:
        exported = publish(
            rows.withColumn("labels", to_pairs("labels")), f"{output}/parquet"
        )
        return exported.read().withColumn("labels", F.map_from_entries("labels"))

    labels_text = F.array_join(entry_texts("labels"), ",")
    exporters = {
        "csv": round_trip_csv,
        "json": round_trip_json,
        "parquet": round_trip_parquet,
    }
    field_list = format_as_field_list(rows.withColumn("labels", labels_text))
    *reloaded_dfs, _, _ = run_concurrently(
        spark,
        *exporters.values(),
        lambda: publish(field_list, f"{output}/list", TEXT),
        lambda: publish(
            format_as_raw_values(rows.select("list_pos", "name")),
            f"{output}/names",
            TEXT,
        ),
    )
    combined = union_by_name(
        df.select(F.lit(name).alias("file_format"), "*")
        for name, df in zip(exporters, reloaded_dfs)
    )
    return combined.withColumn("labels_text", labels_text).drop("labels")
