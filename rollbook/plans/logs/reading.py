"""Jobs that list, copy and delete logs and format their entries."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import as_condition
from rollbook.functions.log_text import format_log_line, log_type, sanitize_traceback
from rollbook.functions.predicates import (
    contains,
    in_time_range,
    equals,
    matches_include_list,
)
from rollbook.functions.text import format_template
from rollbook.functions.times import Instant
from rollbook.operators.listing import Pager
from rollbook.plans.catalog import job
from rollbook.sources.inputs import load
from rollbook.sources.tables import Table, publish
from rollbook.workspace import resolve_output_folder


def copy_entries(
    entries_df: DataFrame, destination: str, where: Column | str | None = None
) -> Table:
    """Append the entries matching an optional filter, with all columns, skipping those already in the destination."""
    table = Table(entries_df.sparkSession, destination, entries_df.schema)
    table.append_new(entries_df.filter(as_condition(where)), "entry_id")
    return table


@job
def log_copy_window(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Instant | None = "2024-03-10T00:00:00Z",
    end: Instant | None = "2024-03-16T23:59:59Z",
    severities: Sequence[str] = ("WARNING", "ERROR", "CRITICAL"),
    output: str | None = None,
) -> DataFrame:
    """Copy the entries with the given severities within a time range and return the destination table."""
    condition = in_time_range("logged_at", start, end) & matches_include_list(
        "severity", severities
    )
    destination_df = copy_entries(
        load(spark, data_dir, "log_entries"),
        resolve_output_folder(spark, output),
        condition,
    ).read()
    return destination_df.select(
        "entry_id",
        "project_id",
        "log_name",
        "logged_at",
        "severity",
        "http_request.status",
        "text_payload",
    )


@job
def log_delete(
    spark: SparkSession,
    data_dir: str,
    *,
    log_id: str = "apps.example/stdout",
    projects: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Write the entries with one log removed from the given projects (default: all) and count deletions per project."""
    entries_df = load(spark, data_dir, "log_entries")
    log_name = format_template(
        "projects/{0}/logs/{1}", "project_id", F.lit(quote(log_id, safe=""))
    )
    is_deleted = equals("log_name", log_name) & matches_include_list(
        "project_id", projects
    )
    publish(entries_df.filter(~is_deleted), resolve_output_folder(spark, output))
    return (
        entries_df.filter(is_deleted)
        .groupBy("project_id")
        .agg(F.count_distinct("entry_id").alias("deleted_entries"))
    )


@job
def log_names_list(
    spark: SparkSession, data_dir: str, *, view: Column | str | None = None
) -> DataFrame:
    """List each project's non-empty logs, optionally considering only entries that match a view's filter."""
    entries_df = load(spark, data_dir, "log_entries").filter(
        as_condition(view) & F.col("log_name").isNotNull()
    )
    return entries_df.groupBy("project_id", "log_name").agg(
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
    )


@job
def log_lines_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render request and console entries as single lines."""
    entries_df = load(spark, data_dir, "log_entries").withColumn(
        "log_type", log_type(F.col("log_name"))
    )
    line = format_log_line(
        F.col("log_type"),
        F.col("logged_at"),
        F.col("http_request"),
        F.col("text_payload"),
    )
    return entries_df.select("entry_id", "log_type", line.alias("line")).distinct()


@job
def traceback_scrub(
    spark: SparkSession, data_dir: str, *, product_folder: str = "vendor-sdk"
) -> DataFrame:
    """Redact private paths and exception messages from tracebacks, returning null for incomplete tracebacks."""
    entries_df = load(spark, data_dir, "log_entries").filter(
        contains("text_payload", "Traceback")
    )
    tracebacks_df = entries_df.select("entry_id", "text_payload").distinct()
    return tracebacks_df.select(
        "entry_id",
        sanitize_traceback(F.col("text_payload"), product_folder).alias("scrubbed"),
    )


@job
def log_rows_offset(
    spark: SparkSession, data_dir: str, *, start: int = 0, limit: int = 100
) -> DataFrame:
    """Return two pages of entries in time order: ``first`` from the start offset and ``middle`` from the midpoint."""
    output_cols = ["entry_id", "logged_at", "project_id", "severity"]
    pager = Pager(
        load(spark, data_dir, "log_entries").select(*output_cols),
        "logged_at",
        "entry_id",
    )
    return pager.pages(
        {"first": start, "middle": pager.row_count() // 2}, limit
    ).select("page", "row_index", *output_cols)
