"""Parallel, record-by-record reader for files that each contain one arbitrarily large JSON array of objects.

Spark's JSON reader loads the whole array in one task. This reader instead splits files into chunks after every closing
brace. For each chunk it computes the quote count and the change in nesting depth, both for starting outside a string
and for starting inside one. Running sums of these values identify the chunks that end a record, even across input
splits. Chunks are only ever reassembled one record at a time.
"""

import codecs
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import null_as_false, full_match
from rollbook.functions.json_text import object_fields
from rollbook.operators.joins import join_skewed_lookup, measured
from rollbook.operators.ordering import (
    lag_value,
    row_number,
    running_sum,
    apply_sliced_window,
)
from rollbook.operators.reshape import with_pushdown_barrier
from rollbook.sources.files import read_lines
from rollbook.workspace import materialize

_FILE, _PIECE = ["file_name"], ["line_no"]
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"


class JsonArrayResult(NamedTuple):
    """The parsed ``records`` (``file_name``, 1-based ``record_pos``, ``fields``) and the names of ``unreadable`` files."""

    records: DataFrame
    unreadable: DataFrame


def read_json_arrays(spark: SparkSession, path: str) -> JsonArrayResult:
    """Read the files under a path. A file that isn't a complete UTF-8 JSON array of objects yields no records.

    ``fields`` maps a record's top-level keys to string values, as returned by ``object_fields``.
    """
    chunks_df = read_lines(spark, path, line_end="}").drop("line_id")
    first_chunk = F.col("first")
    last_chunk = F.col("last")
    chunk_to_record_df = _find_record_spans(chunks_df).withColumn(
        "line_no", F.explode(F.sequence(first_chunk, last_chunk))
    )
    record_chunks_df = join_skewed_lookup(
        chunks_df, measured(chunk_to_record_df), _FILE + _PIECE, "inner"
    )
    record_keys = [*_FILE, "record_pos", "last"]
    reassembled_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "}"
    )
    multi_chunk_df = (
        record_chunks_df.filter(first_chunk < last_chunk)
        .groupBy(record_keys)
        .agg(reassembled_text)
    )
    raw_records_df = (
        record_chunks_df.filter(first_chunk == last_chunk)
        .select(*record_keys, "line")
        .union(multi_chunk_df)
    )

    trimmed_text = F.ltrim("line", F.lit(" \t\r\n"))
    is_valid_element = trimmed_text.startswith(
        F.when(F.col("record_pos") == 1, "[").otherwise(",")
    ) & F.is_valid_utf8("line")
    bodies_df = with_pushdown_barrier(
        raw_records_df,
        body=F.when(
            is_valid_element, F.concat(F.substr(trimmed_text, F.lit(2)), F.lit("}"))
        ),
    )
    records_df = materialize(
        bodies_df.select(*record_keys, object_fields("body").alias("fields"))
    )
    unreadable_df = measured(_find_unreadable_files(spark, path, chunks_df, records_df))
    return JsonArrayResult(
        join_skewed_lookup(records_df, unreadable_df, _FILE, "left_anti").drop("last"),
        unreadable_df,
    )


def _find_record_spans(chunks_df: DataFrame) -> DataFrame:
    """Find each record's ``first`` and ``last`` chunk. A record ends where a closing brace returns the depth to 1."""

    def compute_depth_delta(tokens: Column) -> Column:
        unquoted_brackets = F.regexp_replace(tokens, '"[^"]*+"?', "")
        return 2 * F.length(F.translate(unquoted_brackets, "]}", "")) - F.length(
            unquoted_brackets
        )

    tokens = F.col("signs")
    quote_count = F.col("quotes")
    depth_deltas = F.col("change")
    chunk_stats_df = with_pushdown_barrier(
        chunks_df,
        signs=F.regexp_replace(
            F.concat("line", F.lit("}")), r'(?s)\\.|[^"\\\[\]{}]++', ""
        ),
    )
    chunk_stats_df = chunk_stats_df.select(
        *_FILE,
        *_PIECE,
        F.regexp_count(tokens, F.lit('"')).alias("quotes"),
        F.array(
            compute_depth_delta(tokens),
            compute_depth_delta(F.concat(F.lit('"'), tokens)),
        ).alias("change"),
    )
    quote_totals_df = apply_sliced_window(
        chunk_stats_df, _FILE, _PIECE, all_quotes=running_sum(quote_count)
    )
    depths_df = apply_sliced_window(
        quote_totals_df,
        _FILE,
        _PIECE,
        depth=running_sum(
            depth_deltas[((F.col("all_quotes") - quote_count) % 2).cast("int")]
        ),
    )
    record_ends_df = depths_df.filter(
        (F.col("all_quotes") % 2 == 0) & (F.col("depth") == 1)
    ).select(*_FILE, *_PIECE)
    spans_df = apply_sliced_window(
        record_ends_df,
        _FILE,
        _PIECE,
        record_pos=row_number(),
        before=lag_value("line_no"),
    )
    first_chunk = F.zeroifnull("before") + 1
    return spans_df.select(
        *_FILE, "record_pos", first_chunk.alias("first"), F.col("line_no").alias("last")
    )


def _find_unreadable_files(
    spark: SparkSession, path: str, chunks_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Find files with a malformed record, or whose last record isn't followed by just the array's closing bracket."""
    line = F.col("line")
    is_array_end = F.when(
        F.col("line_no") == 1,
        full_match(
            line,
            rf"{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}\]{_WHITESPACE_PATTERN}",
        ),
    ).otherwise(full_match(line, rf"{_WHITESPACE_PATTERN}\]{_WHITESPACE_PATTERN}"))
    file_stats_df = chunks_df.groupBy(_FILE).agg(
        F.count("*").alias("pieces"),
        F.sum(F.octet_length(line) + 1).alias("bytes_with_braces"),
        F.max(F.when(is_array_end, F.col("line_no"))).alias("list_end"),
    )
    parse_status_df = records_df.groupBy(_FILE).agg(
        F.max("last").alias("last"), F.every(F.isnotnull("fields")).alias("is_sound")
    )
    file_sizes_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    file_sizes_df = file_sizes_df.select(
        F.col("_metadata.file_path").alias("file_name"), "length"
    )
    # The last chunk is the same with or without a trailing brace, so one can only be detected from the file size.
    has_trailing_brace = (F.col("length") - F.col("bytes_with_braces")).isin(
        0, len(codecs.BOM_UTF8)
    )
    is_array_closed = (F.col("list_end") == F.col("pieces")) & (
        F.col("list_end") == F.zeroifnull("last") + 1
    )
    is_readable = (
        is_array_closed & ~has_trailing_brace & F.coalesce("is_sound", F.lit(True))
    )
    return (
        file_sizes_df.join(file_stats_df, _FILE, "left")
        .join(parse_status_df, _FILE, "left")
        .filter(~null_as_false(is_readable))
        .select(_FILE)
    )
