"""Inventory reports for storage buckets."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import first_matching_label, record, sum_or_zero
from rollbook.functions.paths import enclosing_folders, folder
from rollbook.functions.predicates import matches_glob
from rollbook.functions.sizes import byte_range, size_text
from rollbook.functions.text import ascii_lower
from rollbook.operators.listing import plurality
from rollbook.operators.plurality import find_first_matches
from rollbook.operators.versions import get_latest_by_key
from rollbook.plans.catalog import job
from rollbook.sources.formats import PARQUET
from rollbook.sources.inputs import load
from rollbook.sources.tables import publish
from rollbook.workspace import resolve_output_folder

OBJECT_KEY = ["bucket_name", "object_path"]


def get_live_objects(listing_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest revision of each object at the source site, with the given columns (default: all)."""
    source_df = listing_df.filter(F.col("site") == "source")
    return get_latest_by_key(
        source_df.select(*OBJECT_KEY, "revision", *columns) if columns else source_df,
        OBJECT_KEY,
        ["revision"],
    )


@job
def object_checksum_verify(
    spark: SparkSession, data_dir: str, *, tail_bytes: int = 16
) -> DataFrame:
    """Verify stored text objects against their listed size and MD5, and report their trailing bytes in hex."""
    objects_df = load(spark, data_dir, "storage_objects").filter(
        F.col("content").isNotNull()
    )
    actual_columns = {
        "actual_bytes": F.octet_length("content").cast("long"),
        "actual_md5": F.md5("content"),
    }
    failure_conditions = {
        "size_mismatch": F.col("size_bytes") != F.col("actual_bytes"),
        "no_hash": F.col("md5_hex").isNull(),
        "hash_mismatch": ascii_lower("md5_hex") != F.col("actual_md5"),
    }
    tail_hex = ascii_lower(F.hex(byte_range("content", -tail_bytes)))
    return objects_df.withColumns(actual_columns).select(
        "revision",
        *actual_columns,
        first_matching_label(failure_conditions, "ok").alias("verdict"),
        tail_hex.alias("tail_hex"),
    )


@job
def object_glob_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    patterns: Sequence[str] = ("logs/**.gz", "images/202?/*/*.png", "**/tmp/*", "*"),
) -> DataFrame:
    """Expand glob patterns in every bucket and report whether each matches zero, one or many objects."""
    paths_df = (
        load(spark, data_dir, "storage_objects")
        .filter(F.col("site") == "source")
        .select(*OBJECT_KEY)
        .distinct()
    )
    matched_paths = {
        pattern: F.when(matches_glob("object_path", pattern), F.col("object_path"))
        for pattern in patterns
    }
    pattern_aggs = [
        record(pattern=F.lit(pattern), objects=F.count(path), first_path=F.min(path))
        for pattern, path in matched_paths.items()
    ]
    buckets_df = paths_df.groupBy("bucket_name").agg(
        F.array(*pattern_aggs).alias("patterns")
    )
    return buckets_df.select("bucket_name", F.inline("patterns")).select(
        "pattern",
        "bucket_name",
        "objects",
        plurality(F.col("objects")).alias("plurality"),
        "first_path",
    )


@job
def object_source_check(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: Sequence[str] = ("*/logs/**.gz", "*/manifests/*", "velmora-media/*.bak"),
) -> DataFrame:
    """Report whether each copy source, a glob over ``bucket/path``, matches zero, one or many objects.

    For a copy, no match is an error and multiple matches require a destination folder. A single match is returned in
    ``only_object``. The listing scan stops early once every source has two matches.
    """
    listing_df = load(spark, data_dir, "storage_objects")
    url = F.concat_ws("/", *OBJECT_KEY)

    def read_source_objects(files: Sequence[str]) -> DataFrame:
        return PARQUET.read(spark, [*map(unquote, files)], listing_df.schema).filter(
            F.col("site") == "source"
        )

    conditions = {source: matches_glob(url, source) for source in sources}
    urls_by_source = find_first_matches(
        sorted(listing_df.inputFiles()), read_source_objects, conditions, url
    )
    matches_df = spark.createDataFrame(
        urls_by_source.items(), "source string, urls array<string>"
    )
    match_count = F.size("urls")
    only_object = F.when(match_count == 1, F.get("urls", 0))
    return matches_df.select(
        "source",
        plurality(match_count).alias("plurality"),
        only_object.alias("only_object"),
    )


@job
def object_folder_usage(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the object count and total size of every folder in every bucket, including subfolders."""
    objects_df = get_live_objects(
        load(spark, data_dir, "storage_objects"), "size_bytes"
    )
    # Pre-aggregate by parent folder so that only the totals, not the objects, are exploded to each ancestor folder.
    folder_totals_df = objects_df.groupBy(
        "bucket_name", folder("object_path").alias("folder")
    ).agg(F.count("*").alias("objects"), sum_or_zero("size_bytes").alias("total_bytes"))
    usage_df = (
        folder_totals_df.withColumn("folder", F.explode(enclosing_folders("folder")))
        .groupBy("bucket_name", "folder")
        .agg(
            F.sum("objects").alias("objects"), F.sum("total_bytes").alias("total_bytes")
        )
        .withColumn("size_text", size_text("total_bytes", undefined="-"))
    )
    return publish(usage_df, resolve_output_folder(spark, output)).read()
