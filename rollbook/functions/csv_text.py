"""Strict parsing of individual CSV lines.

``from_csv`` is permissive: it closes unterminated quotes and pads short lines. These functions detect
such malformed lines so that they can be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import bind, full_match
from rollbook.functions.registry import transform

# A field is either enclosed in quotes, with inner quotes doubled, or doesn't start with a quote.
_QUOTED_FIELD_PREFIX = '"(?:[^"]++|"")*+'
_FIELD = f'(?:{_QUOTED_FIELD_PREFIX}"|(?!")[^,]*+)'


@transform
def csv_fields(line: Column, count: int | None = None) -> Column:
    """Split a line into unquoted, untrimmed fields. Returns null on bad quoting or if there aren't ``count`` fields."""

    def unquote(field: Column) -> Column:
        content = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), content).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        full_match(line, f"{_FIELD}(?:,{_FIELD})*+"), F.transform(raw_fields, unquote)
    )
    return (
        fields
        if count is None
        else bind(fields, lambda parsed: F.when(F.size(parsed) == count, parsed))
    )


@transform
def ends_inside_quotes(line: Column) -> Column:
    """Return whether the last field of a line has an unterminated quote."""
    return full_match(
        line, f'(?:(?:{_QUOTED_FIELD_PREFIX}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PREFIX}'
    )


@transform
def without_final_cr(line: Column) -> Column:
    """Strip the trailing carriage return from a line of a CRLF file."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
