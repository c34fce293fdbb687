"""Infer the data types of text columns from all of their values.

Each value has a bitmask of compatible types. A column's mask is the bitwise AND of its values' masks, so a single
fixed-size aggregation infers every column of every file, regardless of row order or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.expressions import (
    aliased,
    first_matching_label,
    null_as_false,
    full_match,
)
from rollbook.functions.predicates import one_of
from rollbook.operators.joins import join_skewed_lookup, measured

# Strings that export tools use to represent a missing value.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")
# Types in order of preference, each mapped to the column for its first incompatible value. String is the fallback.
COUNTEREXAMPLE_COLUMNS = {
    "bigint": "first_non_integer",
    "double": "first_non_number",
    "boolean": "first_non_boolean",
}

_TYPE_BITS = {
    data_type: 1 << position
    for position, data_type in enumerate(COUNTEREXAMPLE_COLUMNS)
}
_INTEGER_PATTERN = r" *+[+-]?[0-9]++ *+"
_NUMBER_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"


def get_compatible_type_mask(value: Column) -> Column:
    """Return the bitmask of types that can represent a value. Numbers may have surrounding spaces."""
    return (
        F.when(
            full_match(value, _INTEGER_PATTERN) & value.try_cast("long").isNotNull(),
            _TYPE_BITS["bigint"] | _TYPE_BITS["double"],
        )
        .when(full_match(value, _NUMBER_PATTERN), _TYPE_BITS["double"])
        .when(full_match(value, "(?i)true|false"), _TYPE_BITS["boolean"])
        .when(value.isNotNull(), 0)
    )


def cast_field(
    field: Column, data_type: str, missing_markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Cast a field to a compatible type, converting missing-value markers to null."""
    return F.when(~one_of(field, missing_markers), field).cast(data_type)


def infer_column_types(
    headers_df: DataFrame,
    rows_df: DataFrame,
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Return one row per ``file_name`` and column, with its 1-based ``column_no``, ``column_name`` and ``data_type``.

    ``headers_df`` has each file's column ``names``. ``rows_df`` has ``line_no`` and ``fields``, and is scanned twice.
    ``present`` and ``missing`` count a column's fields; fields absent from a short row count as missing. For each
    type, the first incompatible value is reported with its line number. A column with no values defaults to string.
    """
    column_key = ["file_name", "column_no"]
    # Prepend a placeholder field at position 0, which is used to count each file's rows.
    padded_fields = F.array_prepend("fields", None)
    cells_df = rows_df.select(
        "file_name", "line_no", F.posexplode(padded_fields).alias("column_no", "text")
    )
    cells_df = cells_df.withColumn(
        "types",
        get_compatible_type_mask(cast_field(F.col("text"), "string", missing_markers)),
    )

    def is_compatible(data_type: str) -> Column:
        return F.col("types").bitwiseAND(_TYPE_BITS[data_type]) > 0

    line_aggs = {
        f"{name}_line": F.min(F.when(~is_compatible(dtype), F.col("line_no")))
        for dtype, name in COUNTEREXAMPLE_COLUMNS.items()
    }
    stats_aggs = {
        "fields": F.count("*"),
        "present": F.count("types"),
        "types": F.bit_and("types"),
        **line_aggs,
    }
    stats_df = measured(cells_df.groupBy(*column_key).agg(*aliased(stats_aggs)))

    counterexample_lines_df = stats_df.select(
        *column_key,
        *line_aggs,
        F.explode(F.array_distinct(F.array(*line_aggs))).alias("line_no"),
    )
    field_value = F.get("fields", F.col("column_no") - 1)
    value_aggs = {
        name: F.max(F.when(F.col("line_no") == F.col(f"{name}_line"), field_value))
        for name in COUNTEREXAMPLE_COLUMNS.values()
    }
    counterexamples_df = (
        join_skewed_lookup(
            rows_df, counterexample_lines_df, ["file_name", "line_no"], "inner"
        )
        .groupBy(*column_key)
        .agg(*aliased(value_aggs))
    )

    row_counts_df = stats_df.filter(F.col("column_no") == 0).select(
        "file_name", F.col("fields").alias("rows")
    )
    columns_df = headers_df.select(
        "file_name", F.posexplode("names").alias("column_no", "column_name")
    )
    columns_df = join_skewed_lookup(
        columns_df.withColumn("column_no", F.col("column_no") + 1),
        row_counts_df,
        ["file_name"],
    )
    return join_skewed_lookup(
        join_skewed_lookup(columns_df, stats_df, column_key),
        counterexamples_df,
        column_key,
    ).select(
        *column_key,
        "column_name",
        first_matching_label(
            {
                dtype: null_as_false(is_compatible(dtype))
                for dtype in COUNTEREXAMPLE_COLUMNS
            },
            "string",
        ).alias("data_type"),
        F.zeroifnull("present").alias("present"),
        (F.zeroifnull("rows") - F.zeroifnull("present")).alias("missing"),
        *value_aggs,
        *line_aggs,
    )
