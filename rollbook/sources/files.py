"""Readers for files delivered by upstream systems. A path may be a folder, a glob or a bucket URL."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.expressions import as_condition
from rollbook.functions.json_text import STRICT_JSON_OPTIONS
from rollbook.operators.joins import join_skewed_lookup, measured
from rollbook.operators.ordering import running_sum, apply_sliced_window
from rollbook.workspace import materialize

CORRUPT_RECORD_COLUMN = "unreadable"
# Limits how much data a stream reprocesses after a failure, regardless of its backlog.
MAX_BATCH_BYTES = 64 * 2**30


def read_json_records(
    spark: SparkSession,
    path: str | list[str],
    schema: str,
    where: Column | str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Read JSON Lines with a declared schema, applying the filter during parsing. Missing keys are null.

    Lines that don't match the schema keep their raw text in the ``unreadable`` column. The limit is
    applied after the filter.
    """
    reader = spark.read.schema(f"{schema}, {CORRUPT_RECORD_COLUMN} string").options(
        **STRICT_JSON_OPTIONS
    )
    records_df = reader.json(
        path, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
    ).filter(as_condition(where))
    return records_df if limit is None else records_df.limit(limit)


def read_lines(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """Read text files as ``line_id``, ``file_name``, ``line_no`` and ``line``, numbered in file name order.

    Files are read in splits, so no file has to fit in one task. Line numbers are derived from per-split row counts,
    which avoids sorting the lines. The lines are materialized first because Spark may split a file differently on each read.
    """
    split_keys = ["file_name", "split_start"]
    lines_df = materialize(
        spark.read.text(path, lineSep=line_end, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("read_order"),
            F.col("value").alias("line"),
        )
    )
    split_sizes_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("size"), F.max("read_order").alias("last_read")
    )
    split_ends_df = apply_sliced_window(
        split_sizes_df, [], split_keys, last_id=running_sum("size")
    )
    split_ends_df = split_ends_df.withColumn(
        "last_no",
        F.sum("size").over(Window.partitionBy("file_name").orderBy("split_start")),
    )
    offset_from_end = F.col("last_read") - F.col("read_order")
    line_number_cols = {
        "line_id": F.col("last_id") - offset_from_end,
        "line_no": F.col("last_no") - offset_from_end,
    }
    return (
        join_skewed_lookup(lines_df, measured(split_ends_df), split_keys)
        .withColumns(line_number_cols)
        .select("line_id", "file_name", "line_no", "line")
    )


def read_stream(
    spark: SparkSession, path: str, schema, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files in arrival order. Only a single-file micro-batch can exceed ``max_batch_bytes``."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )
