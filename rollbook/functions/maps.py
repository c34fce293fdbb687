"""Column functions for labels and other string-to-string maps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import any_of
from rollbook.functions.registry import transform

STRING_MAP_TYPE = "map<string,string>"


def string_map_literal(entries: Mapping[str, str]) -> Column:
    """Build a literal string map column."""
    return F.create_map(
        *[F.lit(part) for entry in entries.items() for part in entry]
    ).cast(STRING_MAP_TYPE)


@transform
def to_pairs(labels: Column) -> Column:
    """Convert a map to an array of key-value structs, sorted by key."""
    return F.sort_array(F.map_entries(labels))


@transform
def entry_texts(labels: Column) -> Column:
    """Format the entries as ``key=value`` strings, sorted by key. Null values are rendered as empty strings."""
    return F.transform(
        to_pairs(labels),
        lambda pair: F.concat_ws("", pair["key"], F.lit("="), pair["value"]),
    )


@transform
def overlaid(labels: Column, updates: Column) -> Column:
    """Merge ``updates`` into ``labels``, overwriting existing keys. Null maps are treated as empty."""
    labels, updates = (
        F.coalesce(map_col, string_map_literal({})) for map_col in (labels, updates)
    )
    return F.map_concat(
        F.map_filter(labels, lambda key, _: ~F.map_contains_key(updates, key)), updates
    )


@transform
def keep_keys(
    labels: Column, keys: Sequence[str] = (), prefixes: Sequence[str] = ()
) -> Column:
    """Keep only the entries whose key is in ``keys`` or starts with one of ``prefixes``."""
    return F.map_filter(labels, lambda key, _: _is_selected(key, keys, prefixes))


@transform
def drop_keys(
    labels: Column, keys: Sequence[str] = (), prefixes: Sequence[str] = ()
) -> Column:
    """Drop the entries whose key is in ``keys`` or starts with one of ``prefixes``."""
    return F.map_filter(labels, lambda key, _: ~_is_selected(key, keys, prefixes))


def _is_selected(key: Column, keys: Sequence[str], prefixes: Sequence[str]) -> Column:
    return any_of([key.isin(*keys), *[key.startswith(prefix) for prefix in prefixes]])
