"""Column functions for parsing, formatting and sanitizing log entries."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import bind
from rollbook.functions.predicates import matches, one_of
from rollbook.functions.text import format_template
from rollbook.functions.times import time_text

ERROR_SEVERITIES = ("ERROR", "CRITICAL")

# Matches a Python traceback: the header, one or more two-line frames, and the exception.
TRACEBACK_PATTERN = r'Traceback \(most recent call last\):\n(?: {2}File ".*", line \d+, in .+\n {4}.+\n)++\S.+'
# Matches a frame inside the product folder; the group captures the private path prefix before that folder.
PRODUCT_FRAME_PATTERN = r'(?d)\A {{2}}File "(.*){folder}.*", line \d+, in .+'


def is_error(severity: Column) -> Column:
    """Check whether a severity is one of ``ERROR_SEVERITIES``."""
    return one_of(severity, ERROR_SEVERITIES)


def log_type(log_name: Column) -> Column:
    """Extract the log type, which follows the URL-encoded slash in a name like ``apps.example%2Frequests``."""
    return F.get(F.split(log_name, "%2F"), 1)


def format_log_line(
    entry_type: Column, time: Column, request: Column, text: Column
) -> Column:
    """Format a request or console entry as a line prefixed with its UTC time; other types give an empty string."""
    timestamp = time_text(time, "%Y-%m-%d %H:%M:%S")
    request_fields = [
        request[field] for field in ("request_method", "status", "request_url")
    ]
    return (
        F.when(
            entry_type == "requests",
            format_template("{0} {1} {2} {3}", timestamp, *request_fields),
        )
        .when(
            entry_type.isin("stdout", "stderr"),
            format_template("{0} {1}", timestamp, text),
        )
        .otherwise("")
    )


def sanitize_traceback(text: Column, product_folder: str) -> Column:
    """Redact a traceback for reporting, or return null if the text contains no complete traceback.

    The path prefix before the product folder is stripped from product frames. The two lines after each such
    frame stay separate; any further lines are joined to the previous one, so that truncating the last line
    at its first colon also removes a multiline exception message.
    """
    frame_pattern = PRODUCT_FRAME_PATTERN.format(folder=re.escape(product_folder))

    def join_lines(lines: Column, is_frame: Column) -> Column:
        def format_line(line: Column, i: Column) -> Column:
            is_continuation = (i >= 2) & ~(
                F.get(is_frame, i) | F.get(is_frame, i - 1) | F.get(is_frame, i - 2)
            )
            redacted = F.when(
                F.get(is_frame, i),
                F.replace(line, F.regexp_extract(line, frame_pattern, 1)),
            ).otherwise(line)
            return F.when((i == 0) | is_continuation, redacted).otherwise(
                F.concat(F.lit("\n"), redacted)
            )

        return F.array_join(F.transform(lines, format_line), "")

    def redact_paths(lines: Column) -> Column:
        return bind(
            F.transform(lines, lambda line: line.rlike(frame_pattern)),
            lambda flags: join_lines(lines, flags),
        )

    def strip_exception_message(traceback: Column) -> Column:
        last_line = F.substring_index(traceback, "\n", -1)
        preceding_text = F.left(traceback, F.length(traceback) - F.length(last_line))
        return F.concat(
            preceding_text, F.substring_index(last_line, ":", 1), F.lit("\n")
        )

    all_lines = F.split(F.regexp_replace(text, r"\n\z", ""), "\n")
    return F.when(
        matches(text, TRACEBACK_PATTERN),
        bind(bind(all_lines, redact_paths), strip_exception_message),
    )
