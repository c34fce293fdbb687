"""Jobs that load indicator CSV files into typed tables using a declared or inferred schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.csv_text import csv_fields, without_final_cr
from rollbook.functions.expressions import (
    aliased,
    any_of,
    first_matching_label,
    full_match,
)
from rollbook.operators.inference import MISSING_MARKERS
from rollbook.operators.reshape import with_pushdown_barrier
from rollbook.plans.catalog import job
from rollbook.sources.csv_files import MAX_RECORD_LINES, read_records
from rollbook.sources.files import read_lines
from rollbook.sources.inferred import load_with_inferred_schema
from rollbook.sources.inputs import load
from rollbook.sources.tables import publish
from rollbook.workspace import checkpoint_df, run_concurrently, resolve_output_folder

NULL_MARKER = "NA"

_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
# Columns in file order, each with its data type and, for numeric columns, a validation regex.
SCHEMA = {
    "country": ("string", None),
    "continent": ("string", None),
    "year": ("int", r"[0-9]{1,4}"),
    "life_exp": ("double", _NUMBER_PATTERN),
    "pop": ("double", _NUMBER_PATTERN),
    "gdp_percap": ("double", _NUMBER_PATTERN),
}


def parse_lines(lines_df: DataFrame, null_marker: str = NULL_MARKER) -> DataFrame:
    """Parse each non-header line into typed columns and a ``status``: ok, bad_value or malformed.

    An invalid number nulls only that field. A line with the wrong field count has all values set to null.
    """
    fields_df = with_pushdown_barrier(
        lines_df.filter(F.col("line_no") > 1),
        fields=csv_fields(without_final_cr("line"), len(SCHEMA)),
    )
    typed_cols, invalid_flags = {}, []
    for index, (name, (data_type, pattern)) in enumerate(SCHEMA.items()):
        raw_value = F.col("fields")[index]
        is_present = ~raw_value.isin("", null_marker)
        is_valid = full_match(raw_value, pattern) if pattern else F.lit(True)
        typed_cols[name] = F.when(is_present & is_valid, raw_value).cast(data_type)
        invalid_flags.append(is_present & ~is_valid)
    status = first_matching_label(
        {"malformed": F.col("fields").isNull(), "bad_value": any_of(invalid_flags)},
        "ok",
    )
    return fields_df.select(
        "line_id",
        "file_name",
        "line",
        "fields",
        status.alias("status"),
        *aliased(typed_cols),
    )


def load_records(spark: SparkSession, data_dir: str, holding: str = "") -> DataFrame:
    """Load the parsed records with their ``line_id``, dropping malformed lines.

    ``holding`` is a substring prefilter: pass a value you will filter on to skip parsing lines that lack it.
    """
    # Quotes may be escaped by doubling in the raw line, so match only the text before the first quote.
    lines_df = load(spark, data_dir, "country_lines").filter(
        F.col("line").contains(holding.partition('"')[0])
    )
    return parse_lines(lines_df).dropna(subset="fields").select("line_id", *SCHEMA)


@job
def country_csv_load(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    null_marker: str = NULL_MARKER,
    output: str | None = None,
) -> DataFrame:
    """Load CSV files with headers into one typed table, quarantining invalid lines.

    Reads the files under ``csv_path`` (a directory or bucket URL), or the ``country_lines`` input by default.
    Writes ``indicators``, and ``quarantine`` with the raw text of every line whose status is not ok.
    """
    output = resolve_output_folder(spark, output)
    lines_df = (
        read_lines(spark, csv_path)
        if csv_path
        else load(spark, data_dir, "country_lines")
    )
    parsed_df = parse_lines(lines_df, null_marker).drop("fields")
    parsed_df = checkpoint_df(
        parsed_df.withColumn("line", F.when(F.col("status") != "ok", F.col("line")))
    )
    invalid_df = parsed_df.filter(F.col("status") != "ok").drop(*SCHEMA)
    table, _ = run_concurrently(
        spark,
        lambda: publish(parsed_df.drop("line"), f"{output}/indicators"),
        lambda: publish(invalid_df, f"{output}/quarantine"),
    )
    return table.read()


@job
def csv_inferred_load(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    missing_markers: Sequence[str] = MISSING_MARKERS,
    max_record_lines: int = MAX_RECORD_LINES,
    output: str | None = None,
) -> DataFrame:
    """Load CSV files with headers, infer their schema and report each column's type with the values that determined it.

    Reads the object, directory or glob at ``csv_path``, where quoted fields may span lines, or the
    ``country_lines`` input by default. Inference scans all rows, so even a value in the last row can
    change a column's type. Writes ``tables``, ``columns`` and ``quarantine``.
    """
    if csv_path:
        records_df = read_records(spark, csv_path, max_record_lines)
    else:
        records_df = load(spark, data_dir, "country_lines").withColumn(
            "line_no", F.col("line_id")
        )
    return load_with_inferred_schema(
        records_df, resolve_output_folder(spark, output), missing_markers
    ).columns.select(
        "file_name",
        "column_no",
        "column_name",
        "data_type",
        "present",
        "missing",
        "first_non_integer",
        "first_non_number",
    )
