"""Flatten JSON records into path/value rows and compute leaf-level diffs between two records.

Trees are expanded level by level: each pass matches the children of both sides by key or array index, like a full
outer join within the row, and drops equal pairs. This needs no shuffle, and subtrees shared by both versions are
never expanded. Paths have the form ``spec.containers[0].image`` or ``labels['cost-center']``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.expressions import (
    ColumnOrName,
    all_of,
    as_column,
    bind,
    built_once,
    record,
)
from rollbook.functions.json_marks import (
    MARKER,
    as_json,
    with_marked_half_pairs,
    restore_placeholders,
)
from rollbook.functions.json_text import add_record_markers
from rollbook.functions.json_trees import (
    parse_array_values,
    is_non_empty_container,
    key_path_segment,
    flatten_leaves,
    parse_object_values,
    index_path_segment,
)

# Number of levels expanded one at a time. Deeper subtrees are flattened in one step, which yields the same rows.
OPENED_LEVELS = 6

_SIDE_COLUMNS = {"-": "_before", "+": "_after"}
_PATH_END = f"{MARKER}="


def leaves(df: DataFrame, keep_cols: Sequence[str], text: ColumnOrName) -> DataFrame:
    """Return one row per leaf (scalar, null or empty container) with its ``path`` and compact ``leaf_json``.

    Text that is not a single, complete JSON object produces no rows.
    """
    roots_df = df.select(
        *keep_cols,
        F.lit(None).cast("string").alias("_before"),
        _explode_valid_record(text).alias("_after"),
    )
    return _find_differing_leaves(roots_df, keep_cols).drop("sign")


def diff_leaves(
    df: DataFrame, keep_cols: Sequence[str], before: ColumnOrName, after: ColumnOrName
) -> DataFrame:
    """Return the :func:`leaves` that differ between two records, with ``sign`` "-" for old and "+" for new values.

    Key order, whitespace and escaping are ignored. A row produces no output unless both records can be parsed.
    """
    roots_df = df.withColumn("_before", _explode_valid_record(before)).select(
        *keep_cols, "_before", _explode_valid_record(after).alias("_after")
    )
    return _find_differing_leaves(roots_df, keep_cols)


@built_once
def _explode_valid_record(text: ColumnOrName) -> Column:
    """Return a generator expression that emits the record with markers added, or no row if it cannot be parsed."""
    return F.explode(F.array_compact(F.array(add_record_markers(as_column(text)))))


def _find_differing_leaves(roots_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    nodes_df = roots_df.withColumn("path", F.lit(""))
    children = F.inline(_get_differing_children())
    for _ in range(OPENED_LEVELS):
        nodes_df = nodes_df.select(*keep_cols, children)
    path = restore_placeholders(F.ltrim("path", F.lit("."))).alias("path")
    return nodes_df.select(*keep_cols, F.inline(_get_signed_leaves())).select(
        *keep_cols, path, "sign", "leaf_json"
    )


@built_once
def _get_differing_children() -> Column:
    """Return the differing child pairs if all non-null sides are containers of the same type, else the pair itself."""
    path = F.col("path")
    before = F.col("_before")
    after = F.col("_after")

    def pair_if_changed(segment: Column, old: Column, new: Column) -> Column:
        return F.when(
            ~old.eqNullSafe(new),
            record(path=F.concat(path, segment), _before=old, _after=new),
        )

    def are_containers(bracket: str) -> Column:
        return all_of(
            side.isNull() | is_non_empty_container(side, bracket)
            for side in (before, after)
        )

    pairs_by_key = F.map_zip_with(
        parse_object_values(before),
        parse_object_values(after),
        lambda key, old, new: pair_if_changed(key_path_segment(key), old, new),
    )
    pairs_by_index = F.transform(
        F.zip_with(
            parse_array_values(before),
            parse_array_values(after),
            lambda old, new: F.array(old, new),
        ),
        lambda sides, index: pair_if_changed(
            index_path_segment(index), sides[0], sides[1]
        ),
    )
    return F.array_compact(
        F.when((path == "") | are_containers("{"), F.map_values(pairs_by_key))
        .when(are_containers("["), pairs_by_index)
        .otherwise(F.array(F.struct(path, before, after)))
    )


@built_once
def _get_signed_leaves() -> Column:
    """Return the leaves found on only one side of a pair. Leaves are compared as strings so Spark can hash them."""

    def serialize_leaves(side: Column) -> Column:
        nested_leaves = flatten_leaves(bind(as_json(side), with_marked_half_pairs))
        side_leaves = F.when(is_non_empty_container(side), nested_leaves).otherwise(
            F.array(record(path=F.lit(""), value=side))
        )
        serialized = F.transform(
            side_leaves,
            lambda leaf: F.concat(
                "path", leaf["path"], F.lit(_PATH_END), as_json(leaf["value"])
            ),
        )
        return F.when(side.isNotNull(), serialized).otherwise(F.array())

    def symmetric_difference(sides: Column) -> Column:
        def diff_side(side_leaves: Column, index: Column) -> Column:
            def to_diff_record(leaf: Column) -> Column:
                path, leaf_json = (
                    F.substring_index(leaf, _PATH_END, count) for count in (1, -1)
                )
                return record(
                    path=path,
                    sign=F.lit(list(_SIDE_COLUMNS))[index],
                    leaf_json=leaf_json,
                )

            return F.transform(
                F.array_except(side_leaves, sides[1 - index]), to_diff_record
            )

        return F.flatten(F.transform(sides, diff_side))

    return bind(
        F.transform(F.array(*_SIDE_COLUMNS.values()), serialize_leaves),
        symmetric_difference,
    )
