"""Jobs that look up a resource under a parent by an alternate key instead of its full name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import first_matching_label, record
from rollbook.functions.paths import basename
from rollbook.functions.predicates import exists, is_empty
from rollbook.operators.containment import first_containing
from rollbook.operators.joins import first_ending_with, join_skewed_lookup
from rollbook.plans.catalog import job
from rollbook.plans.requests.commands import load_requests
from rollbook.plans.resources.inventory import (
    load_current_resources,
    load_resource_listings,
)
from rollbook.workspace import checkpoint_df


@job
def resource_lookup_alt_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each lookup to the first listed resource that matches by name suffix or display name."""
    requests_df = load_requests(spark, data_dir, "find").select(
        "request_id",
        F.col("name").alias("scope"),
        F.col("argument").alias("fragment"),
        "display_name",
    )
    candidates_df = load_resource_listings(spark, data_dir).select(
        F.col("parent").alias("scope"),
        F.col("name").alias("text"),
        "display_name",
        F.struct("list_pos", "name").alias("match"),
    )
    by_display_name = candidates_df.filter(~is_empty("display_name")).groupBy(
        "scope", "display_name"
    )
    matches_df = first_ending_with(requests_df, candidates_df)
    matches_df = join_skewed_lookup(
        matches_df,
        by_display_name.agg(F.min("match").alias("namesake")),
        ["scope", "display_name"],
    )
    first_match_df = matches_df.select(
        "request_id", F.least("match", "namesake").alias("first")
    )
    return first_match_df.select(
        "request_id",
        first_matching_label({"found": exists("first")}, "not_found").alias("outcome"),
        "first.*",
    )


@job
def login_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each key argument to one of the user's public keys by fingerprint, falling back to the key content."""
    # Keys have the format "<type> <body> <comment>"; a single token is treated as the body.
    key_parts = F.regexp_extract_all("argument", F.lit(r"\S+"), 0)
    key_body = F.coalesce(F.get(key_parts, 1), F.get(key_parts, 0))
    requests_df = load_requests(spark, data_dir, "find_key").select(
        "request_id",
        F.col("name").alias("scope"),
        key_body.alias("fragment"),
        F.when(exists(key_body), F.col("argument")).alias("fingerprint"),
    )
    public_keys_df = load_current_resources(
        spark, data_dir, ["sshPublicKeys"], "parent", "content"
    ).select(
        F.col("parent").alias("scope"),
        F.col("content").alias("text"),
        record(list_pos=F.col("list_pos"), fingerprint=basename("name")).alias("match"),
    )
    fingerprints_df = (
        public_keys_df.select("scope", "match.fingerprint")
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    unmatched_fragment = F.when(~exists("is_known"), F.col("fragment"))
    requests_df = checkpoint_df(
        join_skewed_lookup(
            requests_df, fingerprints_df, ["scope", "fingerprint"]
        ).withColumn("fragment", unmatched_fragment)
    )
    matches_df = first_containing(requests_df, public_keys_df)
    return matches_df.select(
        "request_id",
        first_matching_label(
            {"fingerprint": exists("is_known"), "content": exists("match")}, "none"
        ).alias("matched_by"),
        F.when(exists("is_known"), F.col("fingerprint"))
        .otherwise(F.col("match.fingerprint"))
        .alias("fingerprint"),
    )
