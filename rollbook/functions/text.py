"""String column functions for formatting report output."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import (
    ColumnOrName,
    as_column,
    bind,
    null_as_false,
    full_match,
)
from rollbook.functions.registry import transform


@transform
def non_empty(text: Column) -> Column:
    """Return the string, or null if it is empty."""
    return F.nullif(text, F.lit(""))


@transform
def first_of(text: Column, *others: ColumnOrName) -> Column:
    """Return the first string that is neither null nor empty."""
    return F.coalesce(*[non_empty(candidate) for candidate in (text, *others)])


@transform
def is_truthy(value: Column) -> Column:
    """Return false for null, false, zero, or an empty string, array, map or struct, and true for any other value."""
    type_name = F.typeof(value)
    text = value.cast("string")
    is_falsy = full_match(
        F.to_json(F.array(value)),
        r'\[(?:null|""|\[\]|\{\}|-?0(?:\.0+)?(?:E-[0-9]+)?)\]',
    )
    return null_as_false(
        F.when(type_name == "boolean", text == "true")
        .when(type_name == "string", text != "")
        .otherwise(~is_falsy)
    )


@transform
def yes_no(value: Column, yes: Column | str = "yes", no: Column | str = "no") -> Column:
    """Return ``yes`` if the value is truthy, otherwise ``no``."""
    return F.when(is_truthy(value), yes).otherwise(no)


@transform
def truncated(text: Column, length: int, marker: str = "..") -> Column:
    """Truncate the string to ``length`` code points, appending ``marker`` if it was longer."""
    return F.when(
        F.length(text) > length, F.concat(F.substring(text, 1, length), F.lit(marker))
    ).otherwise(text)


@transform
def captured(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first regex match, or return null if there is no match."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


@transform
def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


@transform
def with_trailing_dot(domain: Column) -> Column:
    """Append a trailing dot to a domain name if it is missing. Empty strings are unchanged."""
    return F.when((domain == "") | domain.endswith("."), domain).otherwise(
        F.concat(domain, F.lit("."))
    )


@transform
def tokens(text: Column, separators: str = ":,") -> Column:
    """Split on separator characters, keeping them as tokens: literal, separator, literal, ..., literal.

    A backslash escapes the next character and is removed. Returns null if the string ends in a
    dangling backslash.
    """
    if not separators or "\\" in separators:
        raise ValueError("give at least one separator other than the backslash")
    escaped_separators = "".join(
        rf"\x{{{ord(character):x}}}" for character in separators
    )

    def split_segment(segment: Column) -> Column:
        literal = F.regexp_replace(
            F.left(segment, F.length(segment) - 1), r"(?s)\\(.)", "$1"
        )
        return F.array(literal, F.substring(segment, -1, 1))

    # Append a sentinel separator so that every literal is followed by exactly one.
    terminated = F.concat(text, F.lit(separators[0]))
    segments = F.regexp_extract_all(
        terminated,
        F.lit(rf"(?s)(?:[^\\{escaped_separators}]++|\\.)*+[{escaped_separators}]"),
        0,
    )
    tokens_with_sentinel = F.flatten(F.transform(segments, split_segment))
    has_valid_escapes = full_match(text, r"(?s)(?:[^\\]++|\\.)*+")
    return F.when(
        has_valid_escapes,
        bind(tokens_with_sentinel, lambda arr: F.slice(arr, 1, F.size(arr) - 1)),
    )


def format_template(template: str, *values: ColumnOrName) -> Column:
    """Substitute columns into a template such as ``"{0} ({1})"``. Nulls render as empty strings."""
    parts = []
    for literal, position, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal))
        if position is not None:
            parts.append(as_column(values[int(position)]).cast("string"))
    return F.concat_ws("", *parts)
