"""Strict parsing of arbitrarily nested JSON records with Spark's built-in parsers.

A record is valid only if it is exactly one complete JSON object. Spark's parsers stop after the first
value and so would accept ``{"a":1} junk``. The text is therefore parsed as the first element of an
array that ends in a sentinel: the sentinel is the second element only if there is no trailing content.

Most records are parsed once, unmodified. Records with a value that the parser may have normalized, or that are
large enough to exceed its depth limit, are parsed with the markers from ``json_marks``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import (
    ColumnOrName,
    as_column,
    bind,
    built_once,
    quoted,
    record,
)
from rollbook.functions.json_marks import (
    MARKER,
    MAX_PARSER_DEPTH,
    as_json,
    as_text,
    collapse_deep_branches,
    quote_json_string,
    marked,
    strip_markers,
    is_marked_string,
    with_marked_half_pairs,
    restore_placeholders,
)

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
STRING_MAP_TYPE = "map<string,string>"

_END_MARKER = f"{MARKER}."
# Matches parser output that could be a container, or a number whose original formatting may have been lost.
_NEEDS_MARKERS_PATTERN = r'\A(?:[\[{"]|0\z|-?\d++\.)'


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is one complete JSON object. No values are materialized, so there is no depth limit."""
    return _parse_object(as_column(text), _build_struct_schema([])).isNotNull()


@built_once
def object_fields(text: ColumnOrName) -> Column:
    """Parse a record's top-level fields into a string map, or return null if the record is malformed.

    Strings are unquoted, JSON null becomes null, and other values are compact JSON with number formatting preserved.
    """

    def restore_values(parsed: Column) -> Column:
        return F.transform_values(parsed, lambda _, value: as_text(value))

    return _parse_losslessly(
        as_column(text), STRING_MAP_TYPE, F.map_values, restore_values
    )


@built_once
def declared_fields(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Like :func:`object_fields`, but return a struct of only the given keys; other fields are not decoded."""

    def get_values(parsed: Column) -> Column:
        return F.array(*[parsed[key] for key in keys])

    def to_struct(values: Column) -> Column:
        return F.when(
            values.isNotNull(),
            record(**{key: values[index] for index, key in enumerate(keys)}),
        )

    def restore_values(parsed: Column) -> Column:
        return F.transform(get_values(parsed), as_text)

    return bind(
        _parse_losslessly(
            as_column(text),
            _build_struct_schema(keys),
            get_values,
            restore_values,
            get_values,
        ),
        to_struct,
    )


@built_once
def typed_fields(text: ColumnOrName) -> Column:
    """Like :func:`object_fields`, but each value is a struct of its ``text`` and a ``quoted`` flag."""
    parsed = _parse_object(
        marked(_limit_nesting_depth(as_column(text))), STRING_MAP_TYPE
    )
    return F.transform_values(
        parsed,
        lambda _, value: record(text=as_text(value), quoted=is_marked_string(value)),
    )


def add_record_markers(text: Column) -> Column:
    """Add the markers needed to parse and re-serialize a record losslessly; return null if it is malformed."""
    return F.when(is_json_object(text), _prepare_for_parsing(text))


@built_once
def json_members(text: ColumnOrName) -> Column:
    """Return a record's members in order, each as ``key`` plus compact ``key_json`` and ``json``; null if malformed."""

    def restore_member(member: Column) -> Column:
        key = member["key"]
        json = F.coalesce(as_json(member["value"]), F.lit("null"))
        return record(
            key=restore_placeholders(key),
            key_json=strip_markers(quote_json_string(key)),
            json=json,
        )

    return F.transform(
        F.map_entries(
            _parse_object(_prepare_for_parsing(as_column(text)), STRING_MAP_TYPE)
        ),
        restore_member,
    )


@built_once
def object_tree(text: ColumnOrName, as_written: bool = False) -> Column:
    """Parse a record into a variant for nested access, or return null if it is malformed.

    Subtrees deeper than ``MAX_PARSER_DEPTH`` are stored as strings. With ``as_written``, values carry markers,
    and the tree is intended for :func:`get_values_at_path` and for re-serialization.
    """

    def extract_first_element(parsed: Column) -> Column:
        is_complete = F.try_variant_get(
            parsed, f'$[1]["{_END_MARKER}"]', "int"
        ).isNotNull()
        return F.when(is_complete, F.try_variant_get(parsed, "$[0]", "variant"))

    text = as_column(text)
    prepared = _prepare_for_parsing(text) if as_written else _limit_nesting_depth(text)
    wrapped = F.concat(F.lit("["), prepared, F.lit(f',{{"{_END_MARKER}":0}}]'))
    return F.when(
        text.rlike(r"\A\s*\{"), bind(F.try_parse_json(wrapped), extract_first_element)
    )


def members(node: Column, path: str = "$") -> Column:
    """Return the object at a variant path as a map of variants, or null if it is not an object."""
    return F.try_variant_get(node, path, "map<string,variant>")


def elements(node: Column, path: str = "$") -> Column:
    """Return the array at a variant path as an array of variants, or null if it is not an array."""
    return F.try_variant_get(node, path, "array<variant>")


def is_string(node: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return F.schema_of_variant(node) == "STRING"


def get_string_at(tree: Column, path: str) -> Column:
    """Return the JSON string at a path, or null for any other type."""
    node = F.try_variant_get(tree, path, "variant")
    return F.when(is_string(node), node.cast("string"))


def get_integer_at(tree: Column, path: str) -> Column:
    """Return the JSON integer at a path, or null for any other type, including a quoted number."""
    node = F.try_variant_get(tree, path, "variant")
    return F.when(F.schema_of_variant(node) == "BIGINT", node.cast("long"))


def get_values_at_path(tree: Column, keys: Sequence[str]) -> Column:
    """Return the values at a key path as strings, flattening any arrays along the path.

    A missing key yields no values. The result is null if a non-object is reached
    before the end of the path.
    """

    def get_children(node: Column, key: str) -> Column:
        def to_array(child: Column) -> Column:
            return F.coalesce(elements(child), F.array_compact(F.array(child)))

        return bind(
            members(node),
            lambda fields: F.when(fields.isNotNull(), to_array(fields[key])),
        )

    def descend(nodes: Column, key: str) -> Column:
        # flatten returns null if any inner array is null, that is, if any node is not an object.
        return F.flatten(F.transform(nodes, lambda node: get_children(node, key)))

    current_nodes = F.array(tree)
    for key in keys:
        current_nodes = descend(current_nodes, key)
    return F.transform(current_nodes.cast("array<string>"), as_text)


def drop_json_keys(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Return a record's JSON without the given top-level keys, or null if it is malformed."""
    remaining_fields = F.map_filter(
        members(object_tree(text, as_written=True)), lambda key, _: ~key.isin(*keys)
    )
    return strip_markers(F.to_json(remaining_fields))


def _parse_losslessly(
    text: Column,
    schema: str,
    get_values: Callable[[Column], Column],
    convert_marked: Callable[[Column], Column],
    convert_plain: Callable[[Column], Column] = as_column,
) -> Column:
    """Parse a record directly, falling back to parsing with markers if its size or values require it."""

    def convert_if_lossless(parsed: Column) -> Column:
        needs_markers = F.exists(
            get_values(parsed), lambda value: value.rlike(_NEEDS_MARKERS_PATTERN)
        )
        return F.when(needs_markers, None).otherwise(convert_plain(parsed))

    fast_path = F.when(
        ~_may_exceed_parser_depth(text),
        _parse_object(text, schema, convert_if_lossless),
    )
    return F.coalesce(
        fast_path,
        _parse_object(marked(_limit_nesting_depth(text)), schema, convert_marked),
    )


def _may_exceed_parser_depth(text: Column) -> Column:
    return (F.octet_length(text) > 2 * MAX_PARSER_DEPTH) & (
        F.regexp_count(text, F.lit(r"[\[{]")) > MAX_PARSER_DEPTH
    )


def _limit_nesting_depth(text: Column) -> Column:
    return F.when(
        _may_exceed_parser_depth(text),
        F.when(is_json_object(text), collapse_deep_branches(text)),
    ).otherwise(text)


def _prepare_for_parsing(text: Column) -> Column:
    return marked(bind(_limit_nesting_depth(text), with_marked_half_pairs))


def _build_struct_schema(keys: Sequence[str]) -> str:
    return (
        f"struct<{', '.join(f'{quoted(key)}: string' for key in (*keys, _END_MARKER))}>"
    )


def _parse_object(
    text: Column, schema: str, convert: Callable[[Column], Column] = as_column
) -> Column:
    """Parse one complete JSON object and apply ``convert`` to it; return null if it is malformed.

    The wrapper array is nested in a struct because the parser only reports recovered errors for structs.
    """

    def convert_if_complete(parsed: Column) -> Column:
        payload = F.get(parsed[_END_MARKER], 0)
        sentinel = F.get(parsed[_END_MARKER], 1)
        return F.when(
            parsed["corrupt"].isNull()
            & payload.isNotNull()
            & sentinel[_END_MARKER].isNotNull(),
            convert(payload),
        )

    wrapped = F.concat(
        F.lit(f'{{"{_END_MARKER}":['), text, F.lit(f',{{"{_END_MARKER}":0}}]}}')
    )
    options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "corrupt"}
    return bind(
        F.from_json(
            wrapped, f"{quoted(_END_MARKER)} array<{schema}>, corrupt string", options
        ),
        convert_if_complete,
    )
