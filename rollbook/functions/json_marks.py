"""Sentinel markers that let JSON round-trip through Spark's parsers unchanged.

The parsers reformat numbers (``1.50`` becomes ``1.5``), conflate the string ``"[]"`` with the array ``[]``, lose lone
surrogates, and limit nesting to 1000 levels. Such values are encoded as marked strings, and the markers are
stripped from the results. Markers are randomly generated per process so that input records cannot forge them.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import bind, null_as_false, record

# Spark parses up to 1000 levels. Reserve one for the array wrapping a record and one for innermost empty containers.
MAX_PARSER_DEPTH = 998
MARKER = f"~{uuid.uuid4().hex[:12]}"
STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
STRING = f'"{STRING_CONTENT}"'

_OPEN, _CLOSE, _FOLD, _QUOTE, _BACKSLASH = (f"{MARKER}{kind}" for kind in "<>#qb")
_PLACEHOLDER_REPLACEMENTS = {
    f'"{_FOLD}': "",
    f'{_FOLD}"': "",
    _QUOTE: '"',
    _BACKSLASH: "\\",
}

# Captures keys, plain integers and other text since the last match, then the next non-key string or other number.
_NEXT_VALUE_PATTERN = (
    rf'\G((?:[^"\d-]++|{STRING}\s*+:|(?:0|-?[1-9]\d{{0,17}}+)(?![\d.eE]))*+)'
    rf'(?:"({STRING_CONTENT})"|(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?!\s*+:))'
)
_SURROGATE_PAIR = r"(?i:\\ud[89ab][0-9a-f]{2}\\ud[c-f][0-9a-f]{2})"
_LONE_SURROGATE = r"u(?i:d[89a-f][0-9a-f]{2})"
_NEXT_LONE_SURROGATE_PATTERN = (
    rf"\G((?:[^\\]++|{_SURROGATE_PAIR}|\\(?!{_LONE_SURROGATE}).)*+)\\"
)
_ESCAPE_OR_LITERAL = rf"{_SURROGATE_PAIR}|\\u....|\\.|[^\\]++"
# Lone surrogates, and control characters that have no short escape sequence.
_REQUIRED_UNICODE_ESCAPE = rf"\A\\(?:{_LONE_SURROGATE}|u00(?i:0[0-7bef]|1.))\z"
# A segment starts at an opening bracket or after a closing one, and ends before the next opening or at the next closing.
_SEGMENT_PATTERN = (
    rf'(?!\z)(?:[\[{{](?![\]}}]))?+(?:[^"\[\]{{}}]++|{STRING}|\[\]|\{{\}})*+[\]}}]?+'
)


def marked(text: Column) -> Column:
    """Add a marker to each JSON string value, and wrap each number that Spark could reformat in a marked string."""
    return F.regexp_replace(text, _NEXT_VALUE_PATTERN, f'$1"{_OPEN}$3{_CLOSE}$2"')


def with_marked_half_pairs(text: Column) -> Column:
    """Replace the backslash of each lone surrogate escape with a placeholder, since UTF-8 can't encode them."""
    return F.when(
        text.contains("\\u"),
        F.regexp_replace(text, _NEXT_LONE_SURROGATE_PATTERN, f"$1{_BACKSLASH}"),
    ).otherwise(text)


def is_marked_string(value: Column) -> Column:
    """Return whether a value parsed from marked JSON was originally a JSON string."""
    return null_as_false(value.startswith(_OPEN + _CLOSE))


def as_text(value: Column) -> Column:
    """Decode a value parsed from marked JSON: strings are unquoted, null stays null, and the rest is compact JSON."""
    return F.when(
        is_marked_string(value), F.substr(value, F.lit(len(_OPEN + _CLOSE) + 1))
    ).otherwise(strip_markers(value))


def as_json(value: Column) -> Column:
    """Like :func:`as_text`, but strings are quoted."""
    return strip_markers(
        F.when(is_marked_string(value), quote_json_string(value)).otherwise(value)
    )


def quote_json_string(text: Column) -> Column:
    """Quote and escape text as a JSON string literal."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def strip_markers(json: Column) -> Column:
    """Remove markers from JSON and normalize it to use only the required escapes, with lowercase hex digits."""

    def normalize_token(token: Column) -> Column:
        decoded = F.from_json(
            F.concat(F.lit('["'), token, F.lit('"]')), "array<string>"
        )
        reencoded = F.regexp_replace(F.to_json(decoded), r'\A\["|"\]\z', "")
        escape = F.when(
            token.rlike(_REQUIRED_UNICODE_ESCAPE), F.lower(token)
        ).otherwise(reencoded)
        return F.when(token.startswith("\\"), escape).otherwise(token)

    def normalize_escapes(text: Column) -> Column:
        tokens = F.regexp_extract_all(text, F.lit(_ESCAPE_OR_LITERAL), 0)
        return F.when(
            text.contains("\\"), F.array_join(F.transform(tokens, normalize_token), "")
        ).otherwise(text)

    return bind(restore_placeholders(_strip_value_markers(json)), normalize_escapes)


def restore_placeholders(text: Column) -> Column:
    """Restore collapsed branches and lone surrogate escapes to their original text."""
    for placeholder, original in _PLACEHOLDER_REPLACEMENTS.items():
        text = F.replace(text, F.lit(placeholder), F.lit(original))
    return text


def split_at_brackets(json: Column) -> Column:
    """Split valid JSON at the brackets of non-empty containers into unordered segments, dropping whitespace.

    Each segment has its container's one-based ``depth``, its index (``place``), whether it ``opens`` the container,
    and its ``text``. Depth is derived from its rank among the opening or non-opening segments, so no stack is needed.
    """

    def add_depths(segments: Column) -> Column:
        def assign_depth(predicate: Callable[[Column], Column], sign: int) -> Column:
            return F.transform(
                F.filter(segments, predicate),
                lambda s, rank: s.withField(
                    "depth", sign * (2 * rank + 1 - s["place"])
                ),
            )

        return F.concat(
            assign_depth(lambda s: s["opens"], 1),
            assign_depth(lambda s: ~s["opens"], -1),
        )

    def build_segment(text: Column, index: Column) -> Column:
        return record(
            depth=F.lit(0),
            place=index,
            opens=F.substring(text, 1, 1).isin("[", "{"),
            text=text,
        )

    raw_segments = F.regexp_extract_all(
        F.regexp_replace(json, rf"({STRING})|\s++", "$1"), F.lit(_SEGMENT_PATTERN), 0
    )
    return bind(F.transform(raw_segments, build_segment), add_depths)


def collapse_deep_branches(json: Column) -> Column:
    """Collapse each branch of valid JSON nested deeper than ``MAX_PARSER_DEPTH`` into a marked string."""

    def encode_segment(segment: Column) -> Column:
        text = segment["text"]
        is_branch_root = segment["depth"] == MAX_PARSER_DEPTH + 1
        escaped = F.replace(
            F.replace(text, F.lit('"'), F.lit(_QUOTE)), F.lit("\\"), F.lit(_BACKSLASH)
        )
        prefix = F.when(is_branch_root & segment["opens"], f'"{_FOLD}')
        suffix = F.when(is_branch_root & text.rlike(r"[\]}]\z"), f'{_FOLD}"')
        encoded = F.when(
            segment["depth"] > MAX_PARSER_DEPTH,
            F.concat_ws("", prefix, escaped, suffix),
        ).otherwise(text)
        return record(place=segment["place"], text=encoded)

    return F.array_join(
        F.sort_array(F.transform(split_at_brackets(json), encode_segment))["text"], ""
    )


def rewrite_collapsed_branches(
    json: Column, rewrite: Callable[[Column], Column]
) -> Column:
    """Expand collapsed branches via ``rewrite``, which receives each one marked and with deeper branches collapsed."""

    def rewrite_branch(part: Column, index: Column) -> Column:
        branch = marked(with_marked_half_pairs(part))
        return F.when(index % 2 == 1, rewrite(branch)).otherwise(part)

    def recollapse_branch(part: Column, index: Column) -> Column:
        return F.when(
            index % 2 == 1, collapse_deep_branches(restore_placeholders(part))
        ).otherwise(part)

    def expand_once(text: Column, _: Column) -> Column:
        parts = F.transform(
            F.split(_strip_value_markers(text), f'"{_FOLD}|{_FOLD}"'), recollapse_branch
        )
        return F.when(
            text.contains(_FOLD), F.array_join(F.transform(parts, rewrite_branch), "")
        ).otherwise(text)

    def expand_all(text: Column) -> Column:
        max_passes = (F.regexp_count(text, F.lit(r"[\[{]")) / MAX_PARSER_DEPTH).cast(
            "int"
        )
        rewritten = F.aggregate(F.array_repeat(F.lit(0), max_passes), text, expand_once)
        return F.when(text.contains(_FOLD), rewritten).otherwise(text)

    return bind(json, expand_all)


def _strip_value_markers(json: Column) -> Column:
    return F.regexp_replace(json, f'{_OPEN}{_CLOSE}|"?{_OPEN}([^~]++){_CLOSE}"?', "$1")
