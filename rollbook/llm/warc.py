"""Write pages to WARC archives with deduplicated payloads, and read archives that may be corrupt."""

import io
import itertools
import logging
import string
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.batches import BATCH_BYTES, slices
from rollbook.llm.storage import (
    create_file,
    make_temp_file_name,
    list_files,
    create_directory,
    open_file,
    commit_temp_files,
)
from rollbook.llm.warc_records import (
    RecordLimits,
    FileSegment,
    compress_record,
    encode_record,
    scan_warc_file,
    sha1_base32,
)
from rollbook.operators.joins import join_skewed_lookup, measured
from rollbook.sources.tables import publish
from rollbook.workspace import checkpoint_with_metrics

PAGE_URN = "urn:page:"
_SEGMENT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "problem": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "payload_sha1": pa.string(),
    }
)

log = logging.getLogger(__name__)


def write_archives(
    pages: DataFrame,
    directory: str,
    captured_at: str,
    *,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 2**30,
    compression_level: int | None = 4,
) -> DataFrame:
    """Write one record per ``page_id``, ``url`` and ``html`` row to a new directory; return each ``file`` and its size.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id becomes a
    response record. The others become revisit records that refer to it and keep only their HTTP headers. Null html
    is written as an empty payload, and a null URL as ``about:blank``. Duplicate rows are all written, and a null
    id ranks lowest. A task rolls over to a new file once it reaches ``max_file_bytes``. Empty input writes no files.
    Pages and URLs may have any length: use each file's ``largest_record`` to choose the reader's limits.
    """
    directory = create_directory(pages.sparkSession, directory)
    extension = ".warc" if compression_level is None else ".warc.gz"
    payload = F.coalesce("html", F.lit("")).cast("binary")
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    content_hash = F.unhex(F.sha2(payload, 256)).alias("content")
    captures = pages.select(
        "page_id", F.col("url").cast("binary"), payload.alias("payload"), content_hash
    )
    dedup_candidates = captures.where(F.length("payload") >= min_revisit_bytes)
    payload_groups = dedup_candidates.groupBy("content").agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("copies")
    )
    captures = join_skewed_lookup(
        captures, measured(payload_groups.where(F.col("copies") > 1)), ["content"]
    )

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row_slice in slices(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        records = (encode_record(*_build_page_record(row, captured_at)) for row in rows)
        for file_index, first_record in enumerate(records):
            temp_name = make_temp_file_name(
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:03d}{extension}"
            )
            size = 0
            max_record_size = 0
            with create_file(f"{directory}/{temp_name}") as file:
                for record in itertools.chain([first_record], records):
                    size += file.write(compress_record(record, compression_level))
                    max_record_size = max(max_record_size, len(record))
                    if size >= max_file_bytes:
                        break
            yield pa.record_batch(
                {
                    "draft": [temp_name],
                    "size": [size],
                    "largest_record": [max_record_size],
                }
            )

    captures = captures.select("page_id", "url", "payload", "response_id")
    temp_files = captures.mapInArrow(
        write_records, "draft string, size bigint, largest_record bigint"
    )
    return commit_temp_files(temp_files, directory)


def read_archives(
    spark: SparkSession, directory: str, limits: RecordLimits = RecordLimits()
) -> DataFrame:
    """Read the files under a directory as valid records and unreadable gaps, each with ``path``, ``start`` and ``end``.

    A record has its header ``fields`` keyed by lower-case name, ``http_headers``, the ``payload`` and its
    base32 ``payload_sha1``. A gap has only its first ``problem``. Validation covers gzip framing and
    checksums, the header, the content length and the block digest; a record that exceeds the ``limits``
    is reported as a gap. Each file is streamed by a single task.
    """

    def recover_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (row for batch in batches for row in batch.to_pylist()):
            with io.BufferedReader(open_file(archive["path"]), 2**20) as file:
                yield from _to_record_batches(
                    archive["path"], scan_warc_file(file, archive["size"], limits)
                )

    return list_files(spark, directory).mapInArrow(
        recover_records, from_arrow_schema(_SEGMENT_SCHEMA)
    )


def quarantine_gaps(segments: DataFrame, table: str) -> DataFrame:
    """Log the gaps, publish them to a quarantine table, and return the valid records.

    Drop unneeded columns first, because all columns are checkpointed.
    """
    is_gap = F.col("problem").isNotNull()
    lost_bytes = F.sum(F.when(is_gap, F.col("end") - F.col("start")))
    segments, metrics = checkpoint_with_metrics(
        segments, gaps=F.count_if(is_gap), lost=lost_bytes
    )
    publish(segments.where(is_gap).select("path", "start", "end", "problem"), table)
    if metrics["gaps"]:
        log.warning(
            "%d bytes in %d gaps could not be read, see %s",
            metrics["lost"],
            metrics["gaps"],
            table,
        )
    return segments.where(~is_gap).drop("problem")


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by :func:`write_archives`, or return null if it has none."""
    return F.regexp_extract(record_id, rf"^<{PAGE_URN}(-?\d+)>$", 1).try_cast("bigint")


def _build_page_record(page: dict, captured_at: str) -> tuple[dict[str, str], bytes]:
    payload = page["payload"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{PAGE_URN}{'unknown' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["response_id"] in (None, page["page_id"]):
        return fields, http_headers.encode() + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": f"<{PAGE_URN}{page['response_id']}>",
    }
    return fields | revisit_fields, http_headers.encode()


def _to_record_batches(
    path: str, segments: Iterable[FileSegment]
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for segment in segments:
        row = {
            "path": path,
            "start": segment.start,
            "end": segment.end,
            "problem": segment.problem,
        }
        if record := segment.record:
            row |= {
                "fields": record.fields,
                "http_headers": record.http_headers.decode("latin-1"),
            }
            row |= {
                "payload": record.payload,
                "payload_sha1": sha1_base32(record.payload),
            }
        rows.append(row)
        size += len(row.get("payload", b"")) + 1024
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)
