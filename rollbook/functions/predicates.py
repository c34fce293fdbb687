"""Null-safe filter predicates for listings.

Every predicate returns true or false, never null: a test on a null value is false, so its negation is
true. ``~equals("deprecated.state", "OBSOLETE")`` therefore keeps records without the field, which plain
SQL would drop. Predicates accept any nested or derived column and combine with ``&``, ``|`` and ``~``.
"""

import operator
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from rollbook.functions.expressions import (
    ColumnOrName,
    all_of,
    any_of,
    as_column,
    null_as_false,
)
from rollbook.functions.registry import transform
from rollbook.functions.times import Instant, timestamp_literal

_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    ":": operator.eq,
    ">=": operator.ge,
    ">": operator.gt,
}
_NAME_WILDCARDS = {"**": ".*", "*": ".*", "?": "."}
_PATH_WILDCARDS = {"**": ".*", "*": "[^/]*", "?": "[^/]"}


def field(key: str, aliases: Mapping[str, str] | None = None) -> Column:
    """Resolve a filter key to a column.

    Keys are case-insensitive and may be aliases. In ``labels.NAME``, the label name is case-sensitive and
    may contain any character.
    """
    if key.startswith("labels."):
        return F.col("labels")[key.removeprefix("labels.")]
    return F.col((aliases or {}).get(key.lower(), key.lower()))


def equals(value: ColumnOrName, operand) -> Column:
    """Check whether the value equals the operand."""
    return compares(value, "=", operand)


def compares(value: ColumnOrName, comparison: str, operand) -> Column:
    """Compare the value to the operand using one of ``< <= = : != >= >``; ``:`` is an alias for ``=``."""
    if comparison == "!=":
        return ~equals(value, operand)
    if comparison not in _COMPARISONS:
        raise ValueError(f"unsupported comparison {comparison!r}")
    value = as_column(value)
    return value.isNotNull() & _COMPARISONS[comparison](value, operand)


def compare_time(
    timestamp: ColumnOrName, comparison: str, instant: Instant, plus_seconds: int = 0
) -> Column:
    """Compare a timestamp to an instant in any UTC offset, shifted by ``plus_seconds`` (e.g. now minus 14 days)."""
    return compares(timestamp, comparison, timestamp_literal(instant, plus_seconds))


def in_time_range(
    timestamp: ColumnOrName,
    start: Instant | None,
    end: Instant | None,
    include_end: bool = True,
) -> Column:
    """Check whether a timestamp is in a range with an inclusive start. A bound of ``None`` means unbounded."""
    bounds = {">=": start, "<=" if include_end else "<": end}
    return all_of(
        compare_time(timestamp, comparison, bound)
        for comparison, bound in bounds.items()
        if bound is not None
    )


def overlaps(
    valid_from: ColumnOrName, valid_to: ColumnOrName, start: Instant, end: Instant
) -> Column:
    """Check whether a validity period, open-ended if ``valid_to`` is null, overlaps the closed interval."""
    return compare_time(valid_from, "<=", end) & ~compare_time(valid_to, "<", start)


def one_of(value: ColumnOrName, operands: Iterable) -> Column:
    """Check whether the value equals one of the operands."""
    value = as_column(value)
    return value.isNotNull() & value.isin(*operands)


@transform
def lacks_any(items: Column, *operands: object) -> Column:
    """Check whether at least one operand is missing from the array. A null array is treated as empty.

    A single-element array always passes for two distinct operands. To exclude all operands, negate :func:`one_of`.
    """
    return any_of(~has_element(items, operand) for operand in operands)


def matches_include_list(value: ColumnOrName, allowed_values: Sequence) -> Column:
    """Like :func:`one_of`, but an empty include list matches everything."""
    return one_of(value, allowed_values) if allowed_values else F.lit(True)


def exists(value: ColumnOrName) -> Column:
    """Check whether the value is not null."""
    return as_column(value).isNotNull()


def is_empty(text: ColumnOrName) -> Column:
    """Check whether the string is null or empty."""
    return ~exists(text) | equals(text, "")


def contains(text: ColumnOrName, part: str) -> Column:
    """Check whether the string contains the literal substring ``part``."""
    return exists(text) & as_column(text).contains(part)


def starts_with_any(text: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """Check whether the string starts with one of the literal prefixes."""
    return exists(text) & any_of(
        as_column(text).startswith(prefix) for prefix in prefixes
    )


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the regex matches anywhere in the string. Only LF counts as a line terminator."""
    return exists(text) & as_column(text).rlike(f"(?d){pattern}")


def starts_with_match(
    text: ColumnOrName, patterns: Iterable[str], skip: int = 0
) -> Column:
    """Check whether any of the regexes matches immediately after the first ``skip`` characters."""
    remainder = F.substr(as_column(text), F.lit(skip + 1)) if skip else text
    return any_of(matches(remainder, rf"\A(?:{pattern})") for pattern in patterns)


def matches_wildcard(text: ColumnOrName, pattern: str) -> Column:
    """Match the whole string against a wildcard pattern; ``*`` matches any text and ``?`` any single character."""
    return _matches_glob(text, pattern, _NAME_WILDCARDS)


def matches_glob(path: ColumnOrName, pattern: str) -> Column:
    """Match the whole path against a glob; ``*`` and ``?`` match within a segment, and ``**`` across segments."""
    return _matches_glob(path, pattern, _PATH_WILDCARDS)


def has_word(text: ColumnOrName, prefix: str) -> Column:
    """Check whether any word (a maximal run of ASCII letters and digits) starts with the prefix, ignoring case."""
    return matches(text, rf"(?i)(?<![a-z0-9]){re.escape(prefix)}")


def has_element(items: ColumnOrName, element) -> Column:
    """Check whether the array contains the element."""
    return null_as_false(F.array_contains(items, element))


def has_key(labels: ColumnOrName, key: str) -> Column:
    """Check whether the map contains the key, regardless of its value."""
    return null_as_false(F.map_contains_key(labels, key))


def has_value(value: ColumnOrName, data_type: DataType) -> Column:
    """Check whether the value is neither null nor an empty string, array or map."""
    if isinstance(data_type, StringType):
        return ~is_empty(value)
    if isinstance(data_type, ArrayType | MapType):
        return exists(value) & (F.size(value) > 0)
    return exists(value)


def mentions(value: ColumnOrName, data_type: DataType, term: str) -> Column:
    """Check whether any string or integer nested in the value contains the term, ignoring ASCII case."""
    searchable_types = (
        (StringType, IntegralType) if re.fullmatch(r"-?[0-9]*", term) else (StringType,)
    )

    def is_searchable(dtype: DataType) -> bool:
        return isinstance(dtype, searchable_types) or any(
            map(is_searchable, _get_child_types(dtype))
        )

    def search(node: Column, dtype: DataType) -> Column:
        if isinstance(dtype, StructType):
            return any_of(
                search(node[child.name], child.dataType)
                for child in dtype
                if is_searchable(child.dataType)
            )
        if isinstance(dtype, ArrayType):
            return F.exists(node, lambda element: search(element, dtype.elementType))
        if isinstance(dtype, MapType):
            return search(F.map_values(node), ArrayType(dtype.valueType))
        return _contains_ignore_case(node.cast("string"), term)

    return (
        null_as_false(search(as_column(value), data_type))
        if is_searchable(data_type)
        else F.lit(False)
    )


def _contains_ignore_case(text: Column, term: str) -> Column:
    if not re.search("[A-Za-z]", term):
        return text.contains(term)
    regex_match = text.rlike(f"(?i){re.escape(term)}")
    # Lowercasing is far cheaper than the regex, but maps some non-ASCII letters to ASCII, so it is only a prefilter.
    return (
        F.lower(text).contains(term.lower()) & regex_match
        if term.isascii()
        else regex_match
    )


def _get_child_types(data_type: DataType) -> list[DataType]:
    if isinstance(data_type, StructType):
        return [child.dataType for child in data_type]
    if isinstance(data_type, ArrayType):
        return [data_type.elementType]
    return [data_type.valueType] if isinstance(data_type, MapType) else []


def _matches_glob(
    text: ColumnOrName, pattern: str, wildcards: Mapping[str, str]
) -> Column:
    tokens = re.split(r"(\*\*|\*|\?)", pattern)
    regex = "".join(wildcards.get(token) or re.escape(token) for token in tokens)
    # Test the literal prefix separately so that it can be pushed down to the file scan for data skipping.
    return starts_with_any(text, tokens[:1]) & matches(text, rf"(?s)\A{regex}\z")
