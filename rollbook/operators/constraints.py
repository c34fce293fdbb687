"""Validate the rows of related tables against a target's primary and foreign key constraints.

Each table is shuffled once, by its primary key. Foreign keys are checked on their distinct values, and only the
values that reference no accepted row are joined back, so a parent with very many children does not cause skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.expressions import first_matching_label, quoted
from rollbook.operators.joins import join_skewed_lookup, measured
from rollbook.workspace import materialize

MIGRATED = "migrated"


@dataclass(frozen=True)
class ForeignKey:
    """Columns that reference the primary key of the ``parent`` table. An ``optional`` foreign key is nullable."""

    columns: Sequence[str]
    parent: str
    optional: bool = False


@dataclass(frozen=True)
class Keys:
    """A table's declared primary and foreign keys."""

    primary: Sequence[str]
    foreign: Sequence[ForeignKey] = ()

    @classmethod
    def from_json(cls, config: Mapping) -> "Keys":
        """Parse ``{"primary": ["id"], "foreign": [{"columns": ["owner_id"], "parent": "owners"}]}``."""
        return cls(
            config["primary"], [ForeignKey(**fk) for fk in config.get("foreign", ())]
        )

    def required(self) -> set[str]:
        """Return the non-nullable key columns."""
        return {
            *self.primary,
            *[
                column
                for fk in self.foreign
                if not fk.optional
                for column in fk.columns
            ],
        }


def check_constraints(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Keys]
) -> dict[str, DataFrame]:
    """Return one row per table and primary ``key``, with ``row``, ``source_rows``, ``outcome`` and ``failed_column``.

    Rows that are equal in every column, including nulls and NaN, are deduplicated. The outcome is the first that
    applies of ``conflict`` (different rows share the key), ``null_key``, ``orphan`` (a foreign key references no
    migrated row, so rejections cascade) and ``migrated``. The failed column is the first violating one in schema order.
    Self-references and circular references are supported, at one pass per link of the longest chain of rejections.
    """
    _validate_keys(tables, keys)
    order = sort_tables_topologically(keys)
    has_cycle = any(
        fk.parent in order[index:]
        for index, name in enumerate(order)
        for fk in keys[name].foreign
    )
    deduplicated = {
        name: materialize(_group_by_primary_key(tables[name], keys[name]))
        for name in order
    }
    results, rejected_count = dict(deduplicated), None
    while True:
        for name in order:
            results[name] = _flag_orphans(deduplicated[name], keys[name], results)
        if not has_cycle:
            return results
        previous_count = rejected_count
        rejected_count = sum(
            df.filter(F.col("outcome") != MIGRATED).count() for df in results.values()
        )
        if rejected_count == previous_count:
            return results


def get_rejected_rows(
    source_df: DataFrame, checked_df: DataFrame, keys: Keys
) -> DataFrame:
    """Return every rejected source ``row`` with the reason, including duplicates and all conflicting rows."""
    reasons_df = measured(
        checked_df.filter(F.col("outcome") != MIGRATED).select(
            "key", "outcome", "failed_column"
        )
    )
    keyed_df = source_df.select(
        F.struct(*map(quoted, keys.primary)).alias("key"), F.struct("*").alias("row")
    )
    return join_skewed_lookup(keyed_df, reasons_df, ["key"], "inner").drop("key")


def sort_tables_topologically(keys: Mapping[str, Keys]) -> list[str]:
    """Return the table names with parents before their children, as far as cycles allow."""
    order, visited = [], set()

    def visit(name: str) -> None:
        if name not in visited:
            visited.add(name)
            for fk in keys[name].foreign:
                visit(fk.parent)
            order.append(name)

    for table in keys:
        visit(table)
    return order


def build_create_table_sql(
    name: str, schema: StructType, keys: Mapping[str, Keys]
) -> str:
    """Build the ``CREATE TABLE`` statement for a table, including its key constraints."""

    def format_column_list(columns: Sequence[str]) -> str:
        return f"({', '.join(map(quoted, columns))})"

    table_keys = keys[name]
    required = keys[name].required()
    definitions = [
        f"{quoted(field.name)} {field.dataType.simpleString()}{' NOT NULL' * (field.name in required)}"
        for field in schema
    ]
    definitions.append(f"PRIMARY KEY {format_column_list(table_keys.primary)}")
    for fk in table_keys.foreign:
        reference = f"{quoted(fk.parent)} {format_column_list(keys[fk.parent].primary)}"
        definitions.append(
            f"FOREIGN KEY {format_column_list(fk.columns)} REFERENCES {reference}"
        )
    return f"CREATE TABLE {quoted(name)} ({', '.join(definitions)})"


def _validate_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, Keys]) -> None:
    for name, table_keys in keys.items():
        key_columns = {
            *table_keys.primary,
            *[column for fk in table_keys.foreign for column in fk.columns],
        }
        if not table_keys.primary or not key_columns <= set(tables[name].columns):
            raise ValueError(
                f"{name} needs a primary key, and keys among its columns {tables[name].columns}"
            )
        for fk in table_keys.foreign:
            if fk.parent not in keys or len(fk.columns) != len(keys[fk.parent].primary):
                raise ValueError(
                    f"{list(fk.columns)} of {name} don't match a primary key of {fk.parent}"
                )


def _group_by_primary_key(df: DataFrame, keys: Keys) -> DataFrame:
    """Deduplicate by primary key. Conflicts are detected by comparing min and max, which allows partial aggregation."""
    row = F.struct(*map(quoted, df.columns))
    grouped_df = df.groupBy(F.struct(*map(quoted, keys.primary)).alias("key")).agg(
        F.min(row).alias("row"),
        F.count("*").alias("source_rows"),
        (F.min(row) != F.max(row)).alias("differs"),
    )
    first_null = first_matching_label(
        {
            name: F.col("row")[name].isNull()
            for name in df.columns
            if name in keys.required()
        }
    )
    return grouped_df.withColumns(
        {
            "outcome": first_matching_label(
                {"conflict": F.col("differs"), "null_key": first_null.isNotNull()},
                MIGRATED,
            ),
            "failed_column": F.when(~F.col("differs"), first_null),
        }
    ).drop("differs")


def _flag_orphans(
    df: DataFrame, keys: Keys, results: Mapping[str, DataFrame]
) -> DataFrame:
    is_migrated = F.col("outcome") == MIGRATED
    column_index = df.schema["row"].dataType.names.index
    flagged_df, flag_columns = df, []
    for fk_index, fk in enumerate(
        sorted(keys.foreign, key=lambda fk: min(map(column_index, fk.columns)))
    ):
        join_keys = {
            f"_value_{i}": F.col("row")[column] for i, column in enumerate(fk.columns)
        }
        child_keys_df = (
            df.filter(is_migrated)
            .select(*join_keys.values())
            .toDF(*join_keys)
            .dropna()
            .distinct()
        )
        parent_keys_df = (
            results[fk.parent].filter(is_migrated).select("key.*").toDF(*join_keys)
        )
        unmatched_df = child_keys_df.join(parent_keys_df, list(join_keys), "left_anti")
        flag_column = f"_dangling_{fk_index}"
        unmatched_df = measured(
            unmatched_df.withColumn(
                flag_column, F.lit(min(fk.columns, key=column_index))
            )
        )
        # Skip empty joins: every consumer would recompute them, and they block predicate pushdown on the outcome.
        if not unmatched_df.isEmpty():
            flag_columns.append(flag_column)
            flagged_df = join_skewed_lookup(
                flagged_df.withColumns(join_keys), unmatched_df, list(join_keys)
            )
    if not flag_columns:
        return df
    first_violation = F.when(
        is_migrated, F.coalesce(*flag_columns, F.lit(None).cast("string"))
    )
    outcome = F.when(first_violation.isNotNull(), "orphan").otherwise(F.col("outcome"))
    results = flagged_df.withColumns(
        {
            "outcome": outcome,
            "failed_column": F.coalesce("failed_column", first_violation),
        }
    )
    return results.select(df.columns)
