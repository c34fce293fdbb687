"""Parallel reader for CSV files of any size that have a header and may contain line breaks in quoted fields.

Spark's reader either splits a file at every line break or reads the whole file in one task. This module splits files
into lines and computes each line's effect on the quote state (open or closed), which most lines leave unchanged.
A running parity over the few remaining lines identifies continuation lines, even across input splits. Only the lines
of multiline records are grouped and reassembled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.csv_text import csv_fields, ends_inside_quotes, without_final_cr
from rollbook.functions.expressions import null_as_false, record
from rollbook.operators.joins import join_skewed_lookup, measured
from rollbook.operators.ordering import (
    lead_value,
    preceding_max,
    running_sum,
    apply_sliced_window,
)
from rollbook.operators.reshape import with_pushdown_barrier
from rollbook.sources.files import CORRUPT_RECORD_COLUMN, read_lines
from rollbook.sources.formats import NO_NULL_MARKER
from rollbook.workspace import checkpoint_with_metrics

# A quote left open for more lines than this is treated as unmatched, so it can't pull a whole file into one task.
MAX_RECORD_LINES = 1_000_000

_FILE, _LINE = ["file_name"], ["line_no"]


def read_records(
    spark: SparkSession, path: str, max_record_lines: int = MAX_RECORD_LINES
) -> DataFrame:
    """Read raw CSV records, including headers, as ``file_name``, starting ``line_no`` and unparsed ``line``.

    If a quote is not closed within ``max_record_lines``, or at all, each of its lines remains a separate record, so
    no subsequent data is lost. With a limit of 1, a malformed line never affects another line.
    """
    lines = read_lines(spark, path).drop("line_id")
    spans = _find_multiline_spans(lines) if max_record_lines > 1 else None
    if spans is None:
        return lines
    first_line = F.col("first")
    last_line = F.col("last")
    spans = spans.filter(last_line - first_line < max_record_lines)
    span_lines = spans.select(
        *_FILE,
        first_line,
        F.explode(F.sequence(first_line, last_line)).alias("line_no"),
    )
    joined_df = join_skewed_lookup(lines, measured(span_lines), _FILE + _LINE)
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    )
    multiline_records = (
        joined_df.filter(first_line.isNotNull())
        .groupBy(*_FILE, first_line)
        .agg(record_text)
    )
    return joined_df.filter(first_line.isNull()).drop("first").union(multiline_records)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    null_marker: str = "",
    max_record_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Read CSV files with a declared schema, which each file's header must match case-insensitively.

    An unquoted empty field is null and a quoted one is an empty string. A malformed record keeps the fields that
    parse, and its raw text is stored in the ``unreadable`` column. Empty lines are skipped.
    """
    records = read_records(spark, path, max_record_lines).withColumn(
        "line", without_final_cr("line")
    )
    line = F.col("line")
    is_header = F.col("line_no") == 1
    column_names = StructType.fromDDL(schema).names
    matches_schema = null_as_false(
        csv_fields(F.lower(line)) == F.lit([name.lower() for name in column_names])
    )
    if invalid_header := records.filter(is_header & ~matches_schema).first():
        raise ValueError(
            f"the header of {invalid_header.file_name} is {invalid_header.line!r}, but the columns are {column_names}"
        )

    options = {
        "escape": '"',
        "nullValue": null_marker or NO_NULL_MARKER,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    parsed_row = F.from_csv(
        line, F.lit(f"{schema}, {CORRUPT_RECORD_COLUMN} string"), options
    )
    parsed_df = with_pushdown_barrier(
        records.filter(~is_header & (line != "")), row=parsed_row
    )
    # Spark's parser silently accepts an unclosed quote, so flag those records as corrupt explicitly.
    corrupt_record = F.when(ends_inside_quotes(line), line).otherwise(
        F.col("row")[CORRUPT_RECORD_COLUMN]
    )
    return parsed_df.select(
        F.col("row").withField(CORRUPT_RECORD_COLUMN, corrupt_record).alias("row")
    ).select("row.*")


def _find_multiline_spans(lines: DataFrame) -> DataFrame | None:
    """Return the ``first`` and ``last`` line number of each multiline record, or None if no line leaves a quote open."""
    line = F.col("line")
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    quote_flags = {
        "opens": ends_inside_quotes(line),
        "stays_open": ends_inside_quotes(F.concat(F.lit('"'), line)),
    }
    transitions = (
        with_pushdown_barrier(lines.filter(line.contains('"')), **quote_flags)
        .filter(opens | ~stays_open)
        .drop("line")
    )
    transitions, metrics = checkpoint_with_metrics(
        transitions, opening=F.count_if(opens)
    )
    if not metrics["opening"]:
        return None

    def apply_flips(state: Column, num_flips: Column) -> Column:
        return state != (num_flips % 2 == 1)

    # A transition line either flips the quote state or resets it to a fixed value (e.g. a quote in an unquoted field).
    flip = (opens != stays_open).cast("int")
    flip_count = F.col("flips")
    flip_counts_df = apply_sliced_window(
        transitions, _FILE, _LINE, from_files=True, flips=running_sum(flip)
    )
    state_reset = F.when(
        opens == stays_open,
        record(line_no=F.col("line_no"), state=apply_flips(opens, flip_count)),
    )
    was_open = apply_flips(null_as_false(F.col("settled.state")), flip_count - flip)
    states = apply_sliced_window(
        flip_counts_df, _FILE, _LINE, settled=preceding_max(state_reset)
    ).withColumn("was_open", was_open)
    boundaries = states.filter(
        F.when(F.col("was_open"), ~stays_open).otherwise(opens)
    ).select(*_FILE, *_LINE, "was_open")
    boundary_pairs = apply_sliced_window(
        boundaries, _FILE, _LINE, last=lead_value("line_no")
    )
    return boundary_pairs.filter(~F.col("was_open")).select(
        *_FILE, F.col("line_no").alias("first"), "last"
    )
