"""Jobs that synchronize a replica with its source."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import any_of, first_matching_label, sum_or_zero
from rollbook.functions.paths import is_unsafe
from rollbook.functions.predicates import starts_with_match
from rollbook.functions.text import ascii_lower
from rollbook.operators.versions import get_latest_by_key
from rollbook.plans.catalog import job
from rollbook.plans.objects.inventory import OBJECT_KEY
from rollbook.sources import folders
from rollbook.sources.bucketed import BucketedTable
from rollbook.sources.inputs import load
from rollbook.sources.tables import Table, publish
from rollbook.workspace import checkpoint_df, run_concurrently, resolve_output_folder

# Each run appends a file to every bucket of the stored listing, so compact it once it exceeds this many commits.
MAX_KEPT_RUNS = 32

_SITES = ("source", "replica")
_COMPARED_COLUMNS = ("size_bytes", "md5_hex", "mtime", "posix")


def compare_sites(listing_df: DataFrame) -> DataFrame:
    """Return each object's latest ``source`` and ``replica`` versions (either may be null) and its sync ``action``.

    A single aggregation selects the latest revisions and pivots by site, so the listing is shuffled only once.
    """

    def get_latest_version(site: str) -> Column:
        version = F.struct(*_COMPARED_COLUMNS)
        return F.max_by(
            version, F.when(F.col("site") == site, F.col("revision"))
        ).alias(site)

    source = F.col("source")
    replica = F.col("replica")

    def is_outdated(attribute: str) -> Column:
        return source[attribute].isNotNull() & ~source[attribute].eqNullSafe(
            replica[attribute]
        )

    # A null size may hide a difference and counts as a mismatch, whereas a null hash just skips the hash comparison.
    sizes_differ = F.coalesce(
        source["size_bytes"] != replica["size_bytes"], F.lit(True)
    )
    action_conditions = {
        "remove": source.isNull(),
        "copy": sizes_differ
        | (ascii_lower(source["md5_hex"]) != ascii_lower(replica["md5_hex"])),
        "mtime_src_to_dst": is_outdated("mtime"),
        "posix_src_to_dst": is_outdated("posix"),
    }
    by_object = listing_df.filter(F.col("site").isin(*_SITES)).groupBy(*OBJECT_KEY)
    return by_object.agg(
        get_latest_version("source"), get_latest_version("replica")
    ).withColumn("action", first_matching_label(action_conditions))


def plan_sync_actions(listing_df: DataFrame) -> DataFrame:
    """Return the out-of-sync objects with their ``action`` and, for copies, the ``copy_size``."""
    copy_size = F.when(F.col("action") == "copy", F.col("source.size_bytes")).alias(
        "copy_size"
    )
    return (
        compare_sites(listing_df)
        .dropna(subset="action")
        .select(*OBJECT_KEY, "action", copy_size)
    )


def update_stored_listing(
    listing_df: DataFrame, folder: str, buckets: int | None = None
) -> DataFrame:
    """Append a listing's new revisions to a table bucketed by object key and return the table's contents.

    A revision is new if it exceeds its site's high-water mark in the table. Only new revisions are shuffled, once, and
    comparing the sites needs no further shuffle. The first run fixes the bucket count, which defaults to the number of
    shuffle partitions. After more than ``MAX_KEPT_RUNS`` commits, the table is compacted to drop superseded revisions.
    """
    spark = listing_df.sparkSession
    listing_df = listing_df.select("site", *OBJECT_KEY, "revision", *_COMPARED_COLUMNS)
    existing_paths = folders.matching(spark, f"{folders.literal(folder)}/*-buckets")
    path = (
        existing_paths[0]
        if existing_paths
        else f"{folder}/{buckets or spark.conf.get('spark.sql.shuffle.partitions')}-buckets"
    )
    table = Table(
        spark,
        path,
        listing_df.schema,
        BucketedTable(OBJECT_KEY, int(re.search(r"(\d+)-buckets$", path)[1])),
    )

    high_water_marks = table.read().groupBy("site").agg(F.max("revision")).collect()
    is_processed = any_of(
        (F.col("site") == site) & (F.col("revision") <= revision)
        for site, revision in high_water_marks
    )
    new_revisions_df = listing_df.filter(F.col("site").isin(*_SITES) & ~is_processed)
    if not new_revisions_df.isEmpty():
        table.append(new_revisions_df)
    if len(table.current_commits()) > MAX_KEPT_RUNS:
        table.replace(
            get_latest_by_key(table.read(), [*OBJECT_KEY, "site"], ["revision"])
        )
    return table.read()


@job
def object_sync_plan(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the per-object actions required to sync the replica with the source."""
    return publish(
        plan_sync_actions(load(spark, data_dir, "storage_objects")),
        resolve_output_folder(spark, output),
    ).read()


@job
def object_sync_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the ``plan`` for a scheduled sync and return pending object and byte counts per bucket and action.

    Runs with the same output share state in ``listings``, so each shuffles only the revisions added since the last run.
    """
    output = resolve_output_folder(spark, output)
    listing_df = update_stored_listing(
        load(spark, data_dir, "storage_objects"), f"{output}/listings", buckets
    )
    grouped_plan = (
        publish(plan_sync_actions(listing_df), f"{output}/plan")
        .read()
        .groupBy("bucket_name", "action")
    )
    return grouped_plan.agg(
        F.count("*").alias("objects"), sum_or_zero("copy_size").alias("copy_bytes")
    )


@job
def object_sync_apply(
    spark: SparkSession,
    data_dir: str,
    *,
    exclude: Sequence[str] = ("tmp/", r".*\.bak$"),
    output: str | None = None,
) -> DataFrame:
    """Write the replica's listing after a sync that skips excluded and unsafe paths.

    Exclusions are regular expressions matched at the start of the path. Writes ``replica``,
    ``removed`` and ``unsafe_paths``.
    """
    output = resolve_output_folder(spark, output)
    action = F.col("action")
    outcome = F.col("outcome")
    outcome_conditions = {
        "skipped": starts_with_match("object_path", exclude) | is_unsafe("object_path"),
        "removed": action == "remove",
        "copied": action == "copy",
        "touched": action == "mtime_src_to_dst",
    }
    synced_version = (
        F.when(outcome == "copied", F.col("source"))
        .when(
            outcome == "touched",
            F.col("replica").withField("mtime", F.col("source.mtime")),
        )
        .when(outcome != "removed", F.col("replica"))
    )
    comparison_df = compare_sites(load(spark, data_dir, "storage_objects"))
    comparison_df = comparison_df.withColumn(
        "outcome", first_matching_label(outcome_conditions, "kept")
    )
    synced_df = checkpoint_df(
        comparison_df.select(
            *OBJECT_KEY, synced_version.dropFields("posix").alias("after"), "outcome"
        )
    )
    listing_df = synced_df.filter(F.col("after").isNotNull()).select(
        *OBJECT_KEY, "after.*", "outcome"
    )
    replica_table, *_ = run_concurrently(
        spark,
        lambda: publish(listing_df, f"{output}/replica"),
        lambda: publish(
            synced_df.filter(outcome == "removed").select(*OBJECT_KEY),
            f"{output}/removed",
        ),
        lambda: publish(
            synced_df.filter(is_unsafe("object_path")).select(*OBJECT_KEY),
            f"{output}/unsafe_paths",
        ),
    )
    return replica_table.read()
