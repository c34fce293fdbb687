"""Jobs that extract, profile and count a sector's recently opened business locations."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import first_matching_label, sum_or_zero
from rollbook.functions.json_text import declared_fields, object_fields
from rollbook.functions.predicates import compare_time, starts_with_any
from rollbook.functions.times import Instant, parse_zoneless, utc_date
from rollbook.operators.reshape import with_pushdown_barrier
from rollbook.operators.statistics import describe_fields
from rollbook.plans.catalog import job
from rollbook.sources.formats import CsvFormat
from rollbook.sources.inputs import load
from rollbook.sources.tables import publish
from rollbook.workspace import (
    checkpoint_with_metrics,
    run_concurrently,
    resolve_output_folder,
)

log = logging.getLogger(__name__)

INFORMATION_SECTOR = "51"
OPENED_AFTER = "2018-01-01T00:00:00"

TEXT_KEYS = ("location_id", "business_name", "street_address", "naic_code")
DATE_KEYS = {"start_date": "location_start_date", "end_date": "location_end_date"}


def parse_locations(records_df: DataFrame, all_keys: bool = False) -> DataFrame:
    """Parse each JSON body into ``fields`` (null if malformed) and start and end dates (null if missing or invalid)."""
    fields = (
        object_fields("body")
        if all_keys
        else declared_fields("body", [*TEXT_KEYS, *DATE_KEYS.values()])
    )
    date_columns = {
        name: parse_zoneless(F.col("fields")[key]) for name, key in DATE_KEYS.items()
    }
    return with_pushdown_barrier(records_df, fields=fields).withColumns(date_columns)


def matches_location_filter(sector_prefix: str, opened_after: Instant) -> Column:
    """Check whether a parsed location is in the sector and opened strictly after ``opened_after``."""
    in_sector = starts_with_any(F.col("fields")["naic_code"], [sector_prefix])
    return in_sector & compare_time("start_date", ">", opened_after)


def has_invalid_date(date_column: str) -> Column:
    """Check whether a location's date is present in the raw record but failed to parse."""
    return (
        F.col("fields")[DATE_KEYS[date_column]].isNotNull()
        & F.col(date_column).isNull()
    )


@job
def registry_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    sector_prefix: str = INFORMATION_SECTOR,
    opened_after: Instant = OPENED_AFTER,
    output: str | None = None,
) -> DataFrame:
    """Write a sector's recently opened business locations as CSV and return the rows read back from it.

    Writes valid records to ``locations``, and those with malformed JSON or an invalid start date to ``quarantine``.
    """
    output = resolve_output_folder(spark, output)
    quarantine_rules = {
        "unreadable_body": F.col("fields").isNull(),
        "invalid_start_date": has_invalid_date("start_date"),
    }
    locations_df = parse_locations(
        load(spark, data_dir, "registry_records")
    ).withColumn("reason", first_matching_label(quarantine_rules))
    is_valid = F.col("reason").isNull()
    filtered_df = locations_df.filter(
        matches_location_filter(sector_prefix, opened_after) | ~is_valid
    )
    filtered_df, metrics = checkpoint_with_metrics(
        filtered_df.withColumn("body", F.when(~is_valid, F.col("body"))),
        kept=F.count_if(is_valid),
        quarantined=F.count("reason"),
    )
    valid_df = filtered_df.filter(is_valid).select(
        "record_no", *[f"fields.{key}" for key in TEXT_KEYS], *DATE_KEYS
    )
    locations_table, _ = run_concurrently(
        spark,
        lambda: publish(valid_df, f"{output}/locations", CsvFormat()),
        lambda: publish(
            filtered_df.filter(~is_valid).select("record_no", "reason", "body"),
            f"{output}/quarantine",
        ),
    )
    log.info("Retrieved %(kept)d records and quarantined %(quarantined)d", metrics)
    return locations_table.read()


@job
def registry_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    sector_prefix: str = INFORMATION_SECTOR,
    opened_after: Instant = OPENED_AFTER,
    output: str | None = None,
) -> DataFrame:
    """Profile every field of the extracted records: present, missing, distinct and most frequent values.

    Writes the fields that are missing from at least one record to ``missing_values``.
    """
    locations_df = parse_locations(
        load(spark, data_dir, "registry_records"), all_keys=True
    )
    profile_df = describe_fields(
        locations_df.filter(matches_location_filter(sector_prefix, opened_after)),
        F.col("fields"),
    )
    missing_counts_df = profile_df.filter(F.col("missing") > 0).select(
        "field", "missing"
    )
    publish(missing_counts_df, f"{resolve_output_folder(spark, output)}/missing_values")
    return profile_df


@job
def registry_starts_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    sector_prefix: str = INFORMATION_SECTOR,
    opened_after: Instant = OPENED_AFTER,
    output: str | None = None,
) -> DataFrame:
    """Count a sector's business locations by the year they opened.

    Writes ``starts_by_year`` as a single CSV file sorted by year and logs the number of invalid dates.
    """
    locations_df = parse_locations(load(spark, data_dir, "registry_records"))
    start_year = F.when(
        matches_location_filter(sector_prefix, opened_after),
        F.year(utc_date("start_date")),
    )
    invalid_date_count = F.count_if(has_invalid_date("start_date")) + F.count_if(
        has_invalid_date("end_date")
    )
    yearly_df = locations_df.groupBy(start_year.alias("start_year")).agg(
        F.count("*").alias("businesses"), invalid_date_count.alias("unconverted")
    )
    yearly_df, metrics = checkpoint_with_metrics(
        yearly_df, unconverted=sum_or_zero("unconverted")
    )
    log.info("%(unconverted)d dates could not be converted", metrics)
    # Four-digit years bound the row count, so it is safe to coalesce to a single file.
    counts_df = (
        yearly_df.dropna()
        .drop("unconverted")
        .coalesce(1)
        .sortWithinPartitions("start_year")
    )
    return publish(
        counts_df, f"{resolve_output_folder(spark, output)}/starts_by_year", CsvFormat()
    ).read()
