"""Store maintenance jobs: bulk deletes, TTL purges, split points and subset views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.json_text import object_fields
from rollbook.functions.maps import keep_keys
from rollbook.functions.predicates import (
    compare_time,
    matches_include_list,
    starts_with_any,
)
from rollbook.functions.times import Instant
from rollbook.operators.ordering import group_sum, row_number, apply_sliced_window
from rollbook.operators.reshape import with_pushdown_barrier
from rollbook.plans import NOW
from rollbook.plans.catalog import job
from rollbook.plans.store.state import parse_expiry_time, get_live_rows
from rollbook.sources.inputs import ROW_KEY, load
from rollbook.sources.tables import publish
from rollbook.workspace import resolve_output_folder


@job
def store_bulk_delete(
    spark: SparkSession,
    data_dir: str,
    *,
    databases: Sequence[str] = ("sandbox", "shop_apac"),
    tables: Sequence[str] = ("sessions", "scratch"),
    output: str | None = None,
) -> DataFrame:
    """Delete entire tables from the selected databases and return each table's row counts before and after.

    Writes the remaining rows to ``store``. An empty list matches everything, but only one of the two may be empty.
    """
    if not databases and not tables:
        raise ValueError("name the databases or the tables to delete")
    changes = load(spark, data_dir, "row_changes")
    table_key = ["db_name", "table_name"]
    is_deleted = matches_include_list("db_name", databases) & matches_include_list(
        "table_name", tables
    )
    store = publish(
        get_live_rows(changes.filter(~is_deleted)),
        f"{resolve_output_folder(spark, output)}/store",
    )
    deleted_df = get_live_rows(changes.filter(is_deleted).drop("payload")).select(
        *table_key, F.lit(True).alias("deleted")
    )
    remaining_df = store.read().select(*table_key, F.lit(False).alias("deleted"))
    return (
        deleted_df.unionByName(remaining_df)
        .groupBy(*table_key)
        .agg(
            F.count("*").alias("rows_before"),
            F.count_if("deleted").alias("rows_deleted"),
            F.count_if(~F.col("deleted")).alias("rows_after"),
        )
    )


@job
def store_ttl_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "sessions",
    expiry_field: str = "expires_at",
    now: Instant = NOW,
    output: str | None = None,
) -> DataFrame:
    """Purge rows that expire at or before ``now``, then write and return the table's remaining rows."""
    live_rows = get_live_rows(
        load(spark, data_dir, "row_changes").filter(F.col("table_name") == table)
    )
    live_rows = with_pushdown_barrier(
        live_rows, expires_at=parse_expiry_time("payload", expiry_field)
    )
    retained_table = publish(
        live_rows.filter(~compare_time("expires_at", "<=", now)),
        resolve_output_folder(spark, output),
    )
    return retained_table.read().select(
        "db_name", "row_key", "change_seq", "expires_at"
    )


@job
def store_split_points(
    spark: SparkSession, data_dir: str, *, ranges: int = 4
) -> DataFrame:
    """Return the split keys that divide each table into equal-sized key ranges, with each range's row count."""
    if ranges < 1:
        raise ValueError("a table has at least one range")
    table_key = ["db_name", "table_name"]
    keys_df = get_live_rows(
        load(spark, data_dir, "row_changes").drop("payload")
    ).select(*ROW_KEY)
    ranked_df = apply_sliced_window(
        keys_df, table_key, ["row_key"], position=row_number(), size=group_sum(F.lit(1))
    )
    return (
        ranked_df.groupBy(
            *table_key,
            F.call_function("div", (F.col("position") - 1) * ranges, F.col("size")),
        )
        .agg(F.min("row_key").alias("split_key"), F.count("*").alias("row_count"))
        .select(*table_key, "split_key", "row_count")
    )


@job
def store_subset_view(
    spark: SparkSession,
    data_dir: str,
    *,
    row_prefixes: Sequence[str] = ("store1#", "store23#"),
    columns: Sequence[str] = ("address",),
    column_prefixes: Sequence[str] = ("tel",),
) -> DataFrame:
    """Return a subset of the store's cells, filtering rows by key prefix and columns by name or name prefix."""
    live_rows = get_live_rows(
        load(spark, data_dir, "row_changes").filter(
            starts_with_any("row_key", row_prefixes)
        )
    )
    cells = keep_keys(object_fields("payload"), columns, column_prefixes)
    return live_rows.select(*ROW_KEY, F.explode(cells).alias("column_name", "cell"))
