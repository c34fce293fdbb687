"""Load CSV files with headers using schema inference."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.csv_text import csv_fields, without_final_cr
from rollbook.functions.expressions import first_matching_label
from rollbook.operators.inference import MISSING_MARKERS, infer_column_types, cast_field
from rollbook.operators.joins import join_skewed_lookup, measured
from rollbook.operators.reshape import with_pushdown_barrier
from rollbook.sources.tables import publish, read_published
from rollbook.workspace import run_concurrently, resolve_output_folder, materialize

# Columns that record the source file and line of each loaded row.
PROVENANCE_COLUMNS = ("_file_name", "_line_no")


class InferredLoadResult(NamedTuple):
    """The inference report for all ``columns``, the ``quarantine`` of malformed lines, and the typed tables' ``folder``."""

    columns: DataFrame
    quarantine: DataFrame
    folder: str

    def rows_of(self, file_name: str) -> DataFrame:
        """Return the typed rows loaded from the given file."""
        report_row = self.columns.filter(F.col("file_name") == file_name).first()
        if not report_row:
            raise FileNotFoundError(f"no file named {file_name!r} was loaded")
        df = read_published(
            self.columns.sparkSession, f"{self.folder}/{report_row.layout}"
        )
        return df.filter(F.col(PROVENANCE_COLUMNS[0]) == file_name)


def load_with_inferred_schema(
    records_df: DataFrame, output: str, missing_markers: Sequence[str] = MISSING_MARKERS
) -> InferredLoadResult:
    """Infer each file's column types from all of its rows, and write the rows cast to those types.

    Input records have a ``file_name``, a ``line_no`` and the raw ``line``; each file's first record is its header.
    Files with the same column names and types share a ``layout``, and each layout is one table under ``output/tables``.
    Empty lines are skipped. Lines with malformed quoting or too many fields go to ``output/quarantine`` and are
    excluded from inference. ``output/columns`` reports the inferred types and the reasons for them.
    """
    fields = F.col("fields")
    line = without_final_cr("line")
    parsed_df = with_pushdown_barrier(
        records_df.select("file_name", "line_no", "line"), fields=csv_fields(line)
    )
    first_lines_df = measured(
        records_df.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    )
    headers_df = join_skewed_lookup(
        records_df, first_lines_df, ["file_name", "line_no"], "left_semi"
    )
    headers_df = headers_df.select(
        "file_name",
        F.col("line_no").alias("header_no"),
        csv_fields(line).alias("names"),
    )
    headers_df = measured(headers_df)
    quarantine_rules = {
        "broken_quotes": fields.isNull(),
        "broken_header": F.col("names").isNull(),
        "too_many_fields": F.size(fields) > F.size("names"),
    }
    reason = F.col("reason")
    checked_df = materialize(
        join_skewed_lookup(parsed_df.filter(line != ""), headers_df, ["file_name"])
        .withColumn("reason", first_matching_label(quarantine_rules))
        .filter((F.col("line_no") > F.col("header_no")) | reason.isNotNull())
        .select(
            "file_name",
            "line_no",
            fields,
            reason,
            F.when(reason.isNotNull(), F.col("line")).alias("line"),
        )
    )
    valid_df = checked_df.filter(reason.isNull()).select("file_name", "line_no", fields)
    quarantine_df, report_df = run_concurrently(
        records_df.sparkSession,
        lambda: publish(
            checked_df.filter(reason.isNotNull()).drop("fields"), f"{output}/quarantine"
        ).read(),
        lambda: publish(
            _with_layouts(infer_column_types(headers_df, valid_df, missing_markers)),
            f"{output}/columns",
        ).read(),
    )
    _write_tables(valid_df, report_df, f"{output}/tables", missing_markers)
    return InferredLoadResult(report_df, quarantine_df, f"{output}/tables")


def deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Return unique column names: empty names become ``column_N``, and duplicates get their position as a suffix."""
    seen = {name.lower() for name in PROVENANCE_COLUMNS}
    unique_names = []
    for position, name in enumerate(names, 1):
        name = name or f"column_{position}"
        while name.lower() in seen:
            name += f"_{position}"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def _with_layouts(columns_df: DataFrame) -> DataFrame:
    file_columns = F.sort_array(
        F.collect_list(F.struct(*columns_df.drop("file_name").columns))
    )
    layout_hash = F.md5(
        F.to_json(F.array("columns.column_name", "columns.data_type"))
    ).alias("layout")
    return (
        columns_df.groupBy("file_name")
        .agg(file_columns.alias("columns"))
        .select("file_name", F.inline("columns"), layout_hash)
    )


def _write_tables(
    df: DataFrame, report_df: DataFrame, folder: str, missing_markers: Sequence[str]
) -> None:
    """Write one typed table per layout. Rows are first staged partitioned by layout to avoid a full scan per table."""
    spark = df.sparkSession
    layouts_df = measured(
        report_df.filter(F.col("column_no") == 1).select("file_name", "layout")
    )
    read_staged = publish(
        join_skewed_lookup(df, layouts_df, ["file_name"]),
        resolve_output_folder(spark, None),
        partition_by=["layout"],
    ).read

    def write_typed_table(layout: str, columns: list) -> None:
        names = deduplicate_column_names([column.column_name for column in columns])
        typed_cols = [
            cast_field(
                F.get("fields", column.column_no - 1), column.data_type, missing_markers
            )
            for column in columns
        ]
        typed_df = (
            read_staged(layout=[layout])
            .select("file_name", "line_no", *typed_cols)
            .toDF(*PROVENANCE_COLUMNS, *names)
        )
        publish(typed_df, f"{folder}/{layout}")

    column_spec = F.struct("column_no", "column_name", "data_type")
    schemas_df = report_df.groupBy("layout").agg(
        F.sort_array(F.collect_set(column_spec))
    )
    run_concurrently(
        spark, *[partial(write_typed_table, *schema) for schema in schemas_df.collect()]
    )
