"""Operations on arbitrarily nested JSON trees that use Spark's built-in parsers and preserve number formatting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import (
    ColumnOrName,
    bind,
    built_once,
    first_matching_label,
    null_as_false,
    full_match,
    record,
)
from rollbook.functions.json_marks import (
    STRING,
    split_at_brackets,
    marked,
    strip_markers,
    rewrite_collapsed_branches,
)
from rollbook.functions.json_text import (
    STRING_MAP_TYPE,
    json_members,
    members,
    object_tree,
)

# Variants sort keys by UTF-16 code unit, which puts U+E000-U+FFFF after surrogate pairs. U+D7FF sorts just before
# the surrogates, so it is used as an escape prefix to restore code point order.
_LAST_BEFORE_SURROGATES = "\ud7ff"
_UTF16_MISORDERED_CHARS = r"[\uD7FF\uE000-\uFFFF]"


@built_once
def canonical_json(text: ColumnOrName, without: Sequence[Sequence[str]] = ()) -> Column:
    """Serialize a record as compact JSON with keys sorted by code point, excluding the key paths in ``without``.

    Missing paths are ignored. The result is null unless the text is one complete JSON object.
    """
    upper_levels = _to_sorted_json(
        _drop_paths(object_tree(text, as_written=True), without)
    )
    return strip_markers(
        rewrite_collapsed_branches(
            upper_levels, lambda branch: _to_sorted_json(F.try_parse_json(branch))
        )
    )


def extract_strings_by_key(text: ColumnOrName) -> Column:
    """Extract a record's strings at any depth, each as its ``text`` and top-level ``key``; null if malformed."""

    def extract_member_strings(member: Column) -> Column:
        return F.transform(
            extract_string_values(member["json"]),
            lambda value: record(key=member["key"], text=value),
        )

    return F.flatten(F.transform(json_members(text), extract_member_strings))


def extract_string_values(json: Column) -> Column:
    """Extract the decoded string values from compact JSON in document order, excluding keys."""
    joined_strings = F.array_join(F.filter(pieces(json), is_string_piece), ",")
    return F.from_json(
        F.concat(F.lit("["), joined_strings, F.lit("]")), "array<string>"
    )


def pieces(json: Column) -> Column:
    """Tokenize compact JSON into keys, string values and the text between them."""
    return F.regexp_extract_all(json, F.lit(f'{STRING}:?+|[^"]++'), 0)


def is_string_piece(piece: Column) -> Column:
    """Check whether a token from :func:`pieces` is a string value."""
    return piece.endswith('"')


def is_non_empty_container(value: Column, brackets: str = "[{") -> Column:
    """Check whether compact JSON, or a value parsed from marked JSON, is a non-empty array or object."""
    return null_as_false(
        F.substring(value, 1, 1).isin(*brackets) & (F.octet_length(value) > 2)
    )


def parse_object_values(branch: Column) -> Column:
    """Parse a marked JSON object into a map. JSON null becomes the string ``null``; null input gives an empty map."""
    parsed = F.from_json(F.coalesce(branch, F.lit("{}")), STRING_MAP_TYPE)
    return F.transform_values(parsed, lambda _, value: F.coalesce(value, F.lit("null")))


def parse_array_values(branch: Column) -> Column:
    """Parse a marked JSON array. JSON null becomes the string ``null``; null input gives an empty array."""
    parsed = F.from_json(F.coalesce(branch, F.lit("[]")), "array<string>")
    return F.transform(parsed, lambda value: F.coalesce(value, F.lit("null")))


def key_path_segment(key: Column) -> Column:
    """Format a key as a path segment: ``.image``, or ``['cost-center']`` if it is not a simple identifier."""
    bracketed = F.concat(F.lit("['"), key, F.lit("']"))
    return F.when(
        full_match(key, "[A-Za-z0-9_]+"), F.concat(F.lit("."), key)
    ).otherwise(bracketed)


def index_path_segment(index: Column) -> Column:
    """Format an array index as a path segment, such as ``[0]``."""
    return F.concat(F.lit("["), index.cast("string"), F.lit("]"))


def flatten_leaves(branch: Column) -> Column:
    """Return the ``path`` and marked ``value`` of each leaf in a valid, non-empty JSON container of any depth.

    Sorting the fragments between brackets by depth lists the containers breadth-first. Replacing each nested
    container with a placeholder makes them all flat, so they can be parsed in one pass. The n-th placeholder
    refers to the n-th container after the root.
    """

    def render_fragment(fragment: Column) -> Column:
        return F.concat(
            first_matching_label(
                {"[": fragment["place"] == 0, ",": fragment["opens"]}, "[0]"
            ),
            fragment["text"],
        )

    def get_children(container: Column, parent_index: Column) -> Column:
        def build_node(path_segment: Column, value: Column) -> Column:
            return record(
                path=path_segment,
                value=value,
                owner=parent_index,
                depth=container["depth"],
            )

        json = container["json"]
        entries = F.map_entries(parse_object_values(json))
        object_children = F.transform(
            entries,
            lambda member: build_node(key_path_segment(member["key"]), member["value"]),
        )
        array_children = F.transform(
            parse_array_values(json),
            lambda value, index: build_node(index_path_segment(index), value),
        )
        return F.when(json.startswith("{"), object_children).otherwise(array_children)

    def parse_nodes(fragments: Column) -> Column:
        flat_json = marked(
            F.concat(
                F.array_join(F.transform(fragments, render_fragment), ""), F.lit("]")
            )
        )
        depths = F.filter(fragments, lambda fragment: fragment["opens"])["depth"]
        containers = F.zip_with(
            F.from_json(flat_json, "array<string>"),
            depths,
            lambda json, depth: record(json=json, depth=depth),
        )
        return F.flatten(F.transform(containers, get_children))

    def split_nodes(nodes: Column) -> Column:
        return record(
            placeholders=F.filter(
                nodes, lambda node: is_non_empty_container(node["value"])
            ),
            leaves=F.filter(nodes, lambda node: ~is_non_empty_container(node["value"])),
        )

    def resolve_leaf_paths(tree: Column) -> Column:
        def prepend_parent_path(node: Column, _: Column) -> Column:
            parent = tree["placeholders"][node["owner"] - 1]
            return parent.withField("path", F.concat(parent["path"], node["path"]))

        def with_full_path(leaf: Column) -> Column:
            resolved = F.aggregate(
                F.array_repeat(F.lit(0), leaf["depth"] - 1), leaf, prepend_parent_path
            )
            return record(path=resolved["path"], value=leaf["value"])

        return F.transform(tree["leaves"], with_full_path)

    return bind(
        bind(bind(F.sort_array(split_at_brackets(branch)), parse_nodes), split_nodes),
        resolve_leaf_paths,
    )


def leaf_type(leaf_json: Column) -> Column:
    """Return the JSON type of a leaf: string, number, boolean, null, array or object."""
    first_char = F.substring(leaf_json, 1, 1)
    first_chars_by_type = {
        "string": '"',
        "boolean": "tf",
        "null": "n",
        "array": "[",
        "object": "{",
    }
    return first_matching_label(
        {
            json_type: first_char.isin(*chars)
            for json_type, chars in first_chars_by_type.items()
        },
        "number",
    )


def leaf_text(leaf_json: Column) -> Column:
    """Convert compact JSON to display text: strings are decoded, JSON null becomes null, and the rest is unchanged."""
    is_string = leaf_json.startswith('"')
    return (
        F.when(
            is_string & leaf_json.contains("\\"), extract_string_values(leaf_json)[0]
        )
        .when(is_string, F.substring(leaf_json, 2, F.length(leaf_json) - 2))
        .when(leaf_json != "null", leaf_json)
    )


def _drop_paths(tree: Column, paths: Sequence[Sequence[str]]) -> Column:
    """Remove the given key paths from a variant. Only the objects along those paths are rebuilt."""
    keys_to_drop = [key for key, *subpath in paths if not subpath]

    def prune_member(key: Column, value: Column) -> Column:
        pruned = value
        for parent in dict.fromkeys(parent for parent, *subpath in paths if subpath):
            subpaths = [
                subpath for head, *subpath in paths if head == parent and subpath
            ]
            pruned = F.when(key == parent, _drop_paths(value, subpaths)).otherwise(
                pruned
            )
        return pruned

    def rebuild_object(node: Column) -> Column:
        remaining_fields = F.map_filter(
            members(node), lambda key, _: ~key.isin(keys_to_drop)
        )
        return F.coalesce(
            F.to_variant_object(F.transform_values(remaining_fields, prune_member)),
            node,
        )

    return bind(tree, rebuild_object) if paths else tree


def _to_sorted_json(tree: Column) -> Column:
    def sort_by_code_point(json: Column) -> Column:
        escaped = F.regexp_replace(
            json, _UTF16_MISORDERED_CHARS, f"{_LAST_BEFORE_SURROGATES}$0"
        )
        sorted_json = F.regexp_replace(
            F.to_json(F.try_parse_json(escaped)), f"{_LAST_BEFORE_SURROGATES}(.)", "$1"
        )
        return F.when(json.rlike(_UTF16_MISORDERED_CHARS), sorted_json).otherwise(json)

    return bind(F.to_json(tree), sort_by_code_point)
