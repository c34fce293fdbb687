"""Point-in-time export and import of selected tables in the store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.predicates import matches_include_list
from rollbook.functions.times import Instant
from rollbook.plans.catalog import job
from rollbook.plans.store.state import get_live_rows
from rollbook.sources.inputs import ROW_KEY, load
from rollbook.sources.tables import KeyedTable, Table
from rollbook.workspace import run_concurrently, resolve_output_folder

SNAPSHOT_TIME = "2024-03-15T00:00:00Z"

_ROW_SCHEMA = "db_name string, table_name string, row_key string, change_seq bigint, source_ts timestamp, payload string"


def open_export(spark: SparkSession, prefix: str) -> Table:
    """Return the export table at ``prefix``, partitioned by database and table name."""
    return Table(spark, prefix, _ROW_SCHEMA, partition_by=["db_name", "table_name"])


def import_rows(
    store: KeyedTable,
    export: Table,
    databases: Sequence[str] = (),
    tables: Sequence[str] = (),
) -> None:
    """Upsert exported rows into the store, reading only the selected partitions of the export."""
    store.upsert(
        export.read(db_name=databases, table_name=tables).withColumn(
            "origin", F.lit("imported")
        )
    )


@job
def store_export_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_time: Instant = SNAPSHOT_TIME,
    databases: Sequence[str] = ("shop_eu", "shop_us"),
    tables: Sequence[str] = ("accounts", "shipments"),
    output: str | None = None,
) -> DataFrame:
    """Export tables as of ``snapshot_time`` and return the rows read back from the export.

    An empty selection exports everything. A partially written export is never visible to readers.
    """
    is_selected = matches_include_list("db_name", databases) & matches_include_list(
        "table_name", tables
    )
    changes = load(spark, data_dir, "row_changes").filter(is_selected)
    export = open_export(spark, resolve_output_folder(spark, output))
    export.replace(get_live_rows(changes, snapshot_time))
    return export.read()


@job
def store_import_restore(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_time: Instant = SNAPSHOT_TIME,
    databases: Sequence[str] = ("shop_eu", "shop_us"),
    tables: Sequence[str] = ("accounts",),
    output: str | None = None,
) -> DataFrame:
    """Restore selected tables in the current store from an earlier snapshot export.

    Writes ``export`` and ``store``. The store's ``origin`` column is either ``imported`` or ``kept``.
    """
    output = resolve_output_folder(spark, output)
    changes = load(spark, data_dir, "row_changes")
    export = open_export(spark, f"{output}/export")
    store = KeyedTable(
        spark, f"{output}/store", f"{_ROW_SCHEMA}, origin string", ROW_KEY
    )
    run_concurrently(
        spark,
        lambda: export.replace(get_live_rows(changes, snapshot_time)),
        lambda: store.replace(
            get_live_rows(changes).withColumn("origin", F.lit("kept"))
        ),
    )
    import_rows(store, export, databases, tables)
    return store.read().drop("source_ts")
