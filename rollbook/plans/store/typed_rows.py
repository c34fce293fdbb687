"""Jobs that parse JSON payloads into typed tables and apply mutations by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from rollbook.functions.expressions import first_matching_label, full_match
from rollbook.functions.json_text import declared_fields
from rollbook.operators.conformance import (
    DEFAULT_DECIMAL_TYPE,
    get_declared_schema,
    with_violations,
)
from rollbook.operators.mutations import DELETE, INSERT, UPDATE, apply_mutations
from rollbook.operators.reshape import with_pushdown_barrier
from rollbook.plans.catalog import job
from rollbook.plans.store.state import get_live_rows
from rollbook.sources.inputs import load
from rollbook.sources.tables import Table, publish
from rollbook.workspace import checkpoint_df, run_concurrently, resolve_output_folder

# String parser for each account column; invalid input yields null.
ACCOUNT_PARSERS = {
    "holder": lambda text: text,
    "tier": lambda text: text,
    "balance": lambda text: F.when(
        full_match(text, r"-?[0-9]{1,10}(\.[0-9]{1,2})?"), text
    ).cast("decimal(12,2)"),
    "active": lambda text: F.when(text.isin("true", "false"), text == "true"),
}


@job
def change_schema_conformance(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate each change message against its table's declared schema and return the violations.

    Writes ``violations``, and ``messages`` partitioned into conforming and quarantined.
    """
    output = resolve_output_folder(spark, output)
    changes = (
        load(spark, data_dir, "row_changes")
        .filter(F.col("change_type") != "DELETE")
        .distinct()
    )
    checked_df = with_violations(changes, load(spark, data_dir, "column_catalog")).drop(
        "fields"
    )
    status = first_matching_label(
        {"conforming": F.size("violations") == 0}, "quarantined"
    )
    messages = publish(
        checked_df.withColumn("verdict", status),
        f"{output}/messages",
        partition_by=["verdict"],
    )
    violations = messages.read(verdict=["quarantined"]).select(
        "change_seq", "table_name", F.inline("violations")
    )
    violations = violations.select("change_seq", "column_name", "table_name", "problem")
    return publish(violations, f"{output}/violations").read()


@job
def rows_append_json(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "shipments",
    output: str | None = None,
) -> DataFrame:
    """Create a typed table from its declared schema, load the initial snapshot and append the inserts.

    Writes ``rows``, and ``quarantine`` with the rejected records and their violations. A rerun appends only
    new records. The result casts all decimals to a single type, regardless of the declared precision and scale.
    """
    output = resolve_output_folder(spark, output)
    catalog = load(spark, data_dir, "column_catalog")
    changes = load(spark, data_dir, "row_changes")
    change_type = F.col("change_type")
    records = changes.filter(
        (F.col("table_name") == table) & change_type.isin("SNAPSHOT", "INSERT")
    )
    records = records.select(
        "change_seq", "db_name", "table_name", "change_type", "payload"
    ).distinct()
    checked_df = checkpoint_df(with_violations(records, catalog))
    is_valid = F.size("violations") == 0

    declared_schema = get_declared_schema(catalog, table)
    metadata_schema = changes.select("change_seq", "db_name").schema
    typed_columns = [
        F.col("fields")[field.name]["text"].cast(field.dataType).alias(field.name)
        for field in declared_schema
    ]
    target = Table(
        spark, f"{output}/rows", StructType([*metadata_schema, *declared_schema])
    )

    def append_snapshot_then_inserts() -> None:
        for phase in ("SNAPSHOT", "INSERT"):
            target.append_new(
                checked_df.filter(is_valid & (change_type == phase)).select(
                    *metadata_schema.names, *typed_columns
                ),
                "change_seq",
            )

    rejected_df = checked_df.filter(~is_valid).select(
        "change_seq", "db_name", "violations", "payload"
    )
    run_concurrently(
        spark,
        append_snapshot_then_inserts,
        lambda: publish(rejected_df, f"{output}/quarantine"),
    )
    decimal_columns = [
        field.name
        for field in declared_schema
        if isinstance(field.dataType, DecimalType)
    ]
    return target.read().withColumns(
        {name: F.col(name).cast(DEFAULT_DECIMAL_TYPE) for name in decimal_columns}
    )


@job
def rows_apply_mutations(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply user inserts, partial updates and deletes to the accounts table in request order.

    Writes the updated ``accounts``, and ``failed_requests`` with the reason for each failure.
    """
    output = resolve_output_folder(spark, output)
    keys = ["db_name", "row_key"]
    is_account = F.col("table_name") == "accounts"
    live_rows = get_live_rows(load(spark, data_dir, "row_changes").filter(is_account))
    accounts = with_pushdown_barrier(
        live_rows, fields=declared_fields("payload", list(ACCOUNT_PARSERS))
    ).select(
        *keys,
        *[
            parse(F.col("fields")[name]).alias(name)
            for name, parse in ACCOUNT_PARSERS.items()
        ],
    )
    requests = load(spark, data_dir, "api_requests").filter(
        F.col("verb").isin(INSERT, UPDATE, DELETE)
    )
    requests = (
        requests.select("request_id", "verb", "row_ref.*", "row_data")
        .filter(is_account)
        .dropna(subset=keys)
    )
    mutation_result = apply_mutations(accounts, requests, keys, ACCOUNT_PARSERS)
    accounts_table, _ = run_concurrently(
        spark,
        lambda: publish(mutation_result.table, f"{output}/accounts"),
        lambda: publish(mutation_result.failed, f"{output}/failed_requests"),
    )
    return accounts_table.read()
