"""Row-level reshaping. These transformations never shuffle and also work on streaming DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.expressions import record, all_matching_labels


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that downstream filters don't re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expression, so a record
    would be parsed again for every predicate. It can't do that with a generator's output.
    """
    return df.select("*", F.inline(F.array(record(**columns))))


def unpivot_columns(
    df: DataFrame,
    id_cols: Iterable[str],
    label_col: str,
    value_col: str,
    columns: Mapping[str, Column],
) -> DataFrame:
    """Unpivot ``columns`` into one row per input row and entry, with the entry's name and value. Nulls are kept."""
    pairs = [
        record(**{label_col: F.lit(name), value_col: column})
        for name, column in columns.items()
    ]
    return df.select(*id_cols, F.inline(F.array(*pairs)))


def route_rows(
    df: DataFrame, filters: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Emit a labelled copy of each row for every named filter it matches, in a single pass."""
    return df.select(F.explode(all_matching_labels(filters)).alias(label_col), "*")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
