"""Migration of a relational database to a target that enforces primary and foreign key constraints."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.constraints import (
    MIGRATED,
    Keys,
    check_constraints,
    sort_tables_topologically,
    get_rejected_rows,
    build_create_table_sql,
)
from rollbook.operators.reshape import union_by_name
from rollbook.plans.catalog import job
from rollbook.sources.folders import literal
from rollbook.sources.tables import publish
from rollbook.workspace import run_concurrently, resolve_output_folder

ORDER_BOOK_KEYS = {
    "region": {"primary": ["r_regionkey"]},
    "nation": {
        "primary": ["n_nationkey"],
        "foreign": [{"columns": ["n_regionkey"], "parent": "region"}],
    },
    "customer": {
        "primary": ["c_custkey"],
        "foreign": [{"columns": ["c_nationkey"], "parent": "nation"}],
    },
    "supplier": {
        "primary": ["s_suppkey"],
        "foreign": [{"columns": ["s_nationkey"], "parent": "nation"}],
    },
    "part": {"primary": ["p_partkey"]},
    "orders": {
        "primary": ["o_orderkey"],
        "foreign": [{"columns": ["o_custkey"], "parent": "customer"}],
    },
    "lineitem": {
        "primary": ["l_orderkey", "l_linenumber"],
        "foreign": [
            {"columns": ["l_orderkey"], "parent": "orders"},
            {"columns": ["l_partkey"], "parent": "part"},
            {"columns": ["l_suppkey"], "parent": "supplier"},
        ],
    },
}


def migrate(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, Keys],
    output: str,
    dry_run: bool = False,
) -> DataFrame:
    """Write deduplicated rows that satisfy their key constraints to ``output/target``, and report on all other rows.

    ``output/schema`` holds the target DDL in load order, and ``output/quarantine`` holds the rejected rows.
    ``output/report``, which is also returned, lists each table's primary keys as string arrays with their outcome.
    A dry run skips writing the target and schema.
    """
    checked_tables = check_constraints(tables, keys)

    def build_table_report(name: str) -> DataFrame:
        key = F.array(
            *[F.col("key")[column].cast("string") for column in keys[name].primary]
        ).alias("key")
        return checked_tables[name].select(
            F.lit(name).alias("table_name"),
            key,
            "source_rows",
            "outcome",
            "failed_column",
        )

    dfs_by_path = {"report": union_by_name(map(build_table_report, keys))}
    dfs_by_path |= {
        f"quarantine/{name}": get_rejected_rows(
            tables[name], checked_tables[name], keys[name]
        )
        for name in keys
    }
    spark = dfs_by_path["report"].sparkSession
    if not dry_run:
        statements = [
            build_create_table_sql(name, tables[name].schema, keys)
            for name in sort_tables_topologically(keys)
        ]
        dfs_by_path["schema"] = spark.range(1).select(
            F.posexplode(F.lit(statements)).alias("load_order", "statement")
        )
        for name, df in checked_tables.items():
            dfs_by_path[f"target/{name}"] = df.filter(
                F.col("outcome") == MIGRATED
            ).select("row.*")
    report, *_ = run_concurrently(
        spark,
        *[partial(publish, df, f"{output}/{path}") for path, df in dfs_by_path.items()],
    )
    return report.read()


@job
def database_migrate(
    spark: SparkSession,
    data_dir: str,
    *,
    declared_keys: Mapping[str, Mapping] = ORDER_BOOK_KEYS,
    skip_foreign_keys: bool = False,
    dry_run: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Migrate tables to a target that enforces primary and foreign keys, and report the outcome of every source row.

    Any Parquet table in ``data_dir`` can be declared. The result exposes the first two key columns, if they are
    integers, as ``row_id`` and ``line_no``; the written report contains the full keys, regardless of type.
    """
    keys = {name: Keys.from_json(key_spec) for name, key_spec in declared_keys.items()}
    if skip_foreign_keys:
        keys = {name: Keys(table_keys.primary) for name, table_keys in keys.items()}
    tables = {
        name: spark.read.parquet(literal(f"{data_dir.rstrip('/')}/{name}.parquet"))
        for name in keys
    }
    return migrate(tables, keys, resolve_output_folder(spark, output), dry_run).select(
        "table_name",
        F.get("key", 0).try_cast("long").alias("row_id"),
        F.get("key", 1).try_cast("int").alias("line_no"),
        "source_rows",
        "outcome",
        "failed_column",
    )
