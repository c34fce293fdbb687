"""Count the tokens of each document in flat, unindexed token files.

A token file contains only little-endian token ids, with a separator id after each document. Its blocks are
scanned for separators in parallel. A prefix scan over the per-block summaries then gives each block the
number of preceding documents and the offset at which the last of them ended.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.batches import slices
from rollbook.llm.storage import (
    create_file,
    make_temp_file_name,
    list_files,
    create_directory,
    open_file,
    commit_temp_files,
)
from rollbook.llm.tokens import ENCODE_SLICE_BYTES, BroadcastEncoder
from rollbook.operators.joins import measured
from rollbook.operators.ordering import preceding_max, running_sum, apply_sliced_window
from rollbook.workspace import checkpoint_with_metrics, materialize

_BLOCKS_PER_TASK = 16
_DOCUMENT_ENDS_SCHEMA = (
    "path string, block bigint, file_tokens bigint, ends array<bigint>"
)


def count_document_tokens(
    spark: SparkSession,
    directory: str,
    separator_id: int,
    *,
    id_bytes: int = 2,
    block_tokens: int = 2**22,
) -> DataFrame:
    """Return ``path``, ``ordinal``, ``start``, ``n_tokens`` and ``terminated`` for each document under a directory.

    ``ordinal`` and ``start`` are the zero-based document index and token offset within the file. Separators aren't
    counted, so two consecutive separators delimit an empty document. Tokens after a file's last separator form a
    document with ``terminated`` set to false; trailing bytes that don't form a complete id are ignored. A document
    may span any number of blocks. Empty files and directories produce no rows.
    """
    blocks = _split_into_blocks(spark, directory, id_bytes, block_tokens)

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                block_start = block["block"] * block_tokens
                num_tokens = min(block_tokens, block["file_tokens"] - block_start)
                with open_file(block["path"]) as file:
                    ids = np.frombuffer(
                        file.read_at(num_tokens * id_bytes, block_start * id_bytes),
                        f"<u{id_bytes}",
                    )
                ends = block_start + np.flatnonzero(ids == separator_id)
                if (
                    block_start + num_tokens == block["file_tokens"]
                    and ids[-1] != separator_id
                ):
                    ends = np.append(ends, block_start + num_tokens)
                if len(ends):
                    yield batch.slice(row_index, 1).append_column(
                        "ends", pa.array([ends])
                    )

    document_ends = materialize(
        blocks.mapInArrow(find_document_ends, _DOCUMENT_ENDS_SCHEMA)
    )
    summaries = document_ends.select(
        "path",
        "block",
        F.size("ends").alias("count"),
        F.array_max("ends").alias("last_end"),
    )
    block_offsets = apply_sliced_window(
        summaries,
        ["path"],
        ["block"],
        through=running_sum("count"),
        end_before=preceding_max("last_end"),
    )
    start = F.coalesce(F.get("ends", F.col("index") - 1), "end_before", F.lit(-1)) + 1
    return (
        document_ends.join(measured(block_offsets), ["path", "block"])
        .select("*", F.posexplode("ends").alias("index", "end"))
        .select(
            "path",
            (F.col("through") - F.col("count") + F.col("index")).alias("ordinal"),
            start.alias("start"),
            (F.col("end") - start).alias("n_tokens"),
            (F.col("end") < F.col("file_tokens")).alias("terminated"),
        )
    )


def write_token_files(
    documents: DataFrame,
    directory: str,
    tokenizer_path: str,
    separator_id: int,
    *,
    id_bytes: int = 2,
) -> DataFrame:
    """Write one flat token file per partition to a new directory; return each ``doc_id``'s ``file`` and ``ordinal``.

    Each row is one document, and null text is written as an empty document. Special token strings in the text are
    encoded as ordinary text. The job fails if a text still yields the separator, or an id that overflows ``id_bytes``.
    """
    spark = documents.sparkSession
    encoder = BroadcastEncoder(spark, tokenizer_path, special_strings_as_text=True)
    directory = create_directory(spark, directory)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_name = make_temp_file_name(
            f"tokens-{TaskContext.get().partitionId():06d}.bin"
        )
        docs_written = 0
        with create_file(f"{directory}/{temp_name}") as file:
            for batch in batches:
                for row_slice in slices(batch["text"], ENCODE_SLICE_BYTES):
                    ids, offsets = encoder.encode(batch["text"][row_slice])
                    if (ids == separator_id).any() or ids.max(
                        initial=separator_id
                    ) >= 256**id_bytes:
                        raise ValueError(
                            f"ids must differ from the separator and fit in {id_bytes} bytes"
                        )
                    file.write(
                        np.insert(
                            ids.astype(f"<u{id_bytes}"), offsets[1:], separator_id
                        ).tobytes()
                    )
                locations = {
                    "draft": pa.repeat(temp_name, len(batch)),
                    "ordinal": docs_written + np.arange(len(batch)),
                }
                yield pa.record_batch({"doc_id": batch["doc_id"], **locations})
                docs_written += len(batch)

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return commit_temp_files(
        texts.mapInArrow(
            write_partition, "doc_id bigint, draft string, ordinal bigint"
        ),
        directory,
    )


def _split_into_blocks(
    spark: SparkSession, directory: str, id_bytes: int, block_tokens: int
) -> DataFrame:
    """Return one row per block of each file, partitioned evenly regardless of skew in file sizes."""
    file_tokens = F.col("file_tokens")
    files = list_files(spark, directory).select(
        "path", F.floor(F.col("size") / id_bytes).alias("file_tokens")
    )
    block_index = F.explode(
        F.sequence(F.lit(0), F.floor((file_tokens - 1) / block_tokens))
    )
    blocks = files.filter(file_tokens > 0).select(
        "path", block_index.alias("block"), file_tokens
    )
    blocks, metrics = checkpoint_with_metrics(blocks, count=F.count("*"))
    return blocks.repartition(
        max(spark.sparkContext.defaultParallelism, metrics["count"] // _BLOCKS_PER_TASK)
    )
