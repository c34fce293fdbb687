"""Append-only streaming sinks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.expressions import floor_div
from rollbook.functions.times import time_text
from rollbook.operators.ordering import running_sum, apply_sliced_window
from rollbook.sources.formats import TIMESTAMP_OPTIONS, json_lines
from rollbook.sources.tables import Table
from rollbook.streaming.batches import (
    CONTINUOUS_TRIGGER,
    Trigger,
    every,
    start_foreach_batch,
)

# Allowed range for the file rotation interval.
MIN_ROTATION_SECONDS = 15
MAX_ROTATION_SECONDS = 60


def start_deduplicated_append(
    stream: DataFrame,
    table: Table,
    id_column: str,
    trigger: Trigger = CONTINUOUS_TRIGGER,
) -> StreamingQuery:
    """Append each message exactly once, even if it is redelivered or arrives late.

    Messages are deduplicated against the target table, so there is no growing streaming state and no
    watermark that could drop late rows.
    """
    return start_foreach_batch(
        stream,
        lambda batch_df, tag: table.append_new(batch_df, id_column, tag),
        table.path,
        trigger,
    )


class RotatingFileSink:
    """Writes JSON Lines files partitioned by key and UTC day, rotating them by time or size.

    Rows are not deduplicated. The size limit applies before compression, and only a file containing
    a single line can exceed it.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        keys: Sequence[str],
        time_column: str,
        rotation_seconds: int = MAX_ROTATION_SECONDS,
        rotation_mb: float = 50,
        compression: str = "gzip",
    ):
        if not MIN_ROTATION_SECONDS <= rotation_seconds <= MAX_ROTATION_SECONDS:
            raise ValueError(
                f"files rotate every {MIN_ROTATION_SECONDS} to {MAX_ROTATION_SECONDS} seconds"
            )
        self._stream = stream
        self._keys = keys
        self._day = time_text(time_column, "%Y-%m-%d")
        self._interval = every(rotation_seconds)
        self._max_bytes = max(1, int(rotation_mb * 2**20))
        self._files = Table(
            stream.sparkSession,
            folder,
            stream.schema,
            json_lines(compression),
            [*keys, "day"],
        )

    def start(self, trigger: Trigger | None = None) -> StreamingQuery:
        """Start writing one micro-batch per rotation interval, or on ``trigger`` if given."""
        return start_foreach_batch(
            self._stream, self._land, self._files.path, trigger or self._interval
        )

    def read(self) -> DataFrame:
        """Return the rows of all committed batches, with a ``folder`` column identifying each row's partition."""
        return self._files.read().withColumn(
            "folder", F.concat_ws("/", *self._keys, self._day)
        )

    def _land(self, batch_df: DataFrame, tag: str) -> None:
        """Write a micro-batch, splitting files by cumulative size, with at most one file per folder in each task."""
        line_bytes = F.col("_bytes")
        end_offset = F.col("_end")
        lines_df = batch_df.withColumns(
            {
                "day": self._day,
                "_folder": F.xxhash64(
                    *[
                        F.coalesce(F.col(key).cast("string"), F.lit(""))
                        for key in self._keys
                    ],
                    self._day,
                ),
                "_bytes": F.octet_length(
                    F.to_json(F.struct(*batch_df.columns), TIMESTAMP_OPTIONS)
                )
                + 1,
                "_line": F.monotonically_increasing_id(),
            }
        )
        # Bucket lines by start offset, leaving headroom below the size limit for each bucket's last line.
        # A line that overflows the headroom gets the odd file index, so it is written to its own file.
        bucket_bytes = self._max_bytes - self._max_bytes // 8
        bucket_index = floor_div(end_offset - line_bytes, bucket_bytes)
        file_index = 2 * bucket_index + (
            end_offset > bucket_index * bucket_bytes + self._max_bytes
        ).cast("int")
        (max_folder_bytes,) = (
            lines_df.groupBy("_folder")
            .agg(F.sum(line_bytes).alias("bytes"))
            .agg(F.max("bytes"))
            .first()
        )
        num_partitions = batch_df.sparkSession.sparkContext.defaultParallelism
        if (max_folder_bytes or 0) > self._max_bytes:
            lines_df = apply_sliced_window(
                lines_df, ["_folder"], ["_line"], _end=running_sum(line_bytes)
            )
            num_partitions = max(
                num_partitions, 2 * (max_folder_bytes // bucket_bytes + 1)
            )
        else:
            file_index = F.lit(0)
        partition_id = (F.pmod("_folder", F.lit(num_partitions)) + file_index).cast(
            "int"
        )
        self._files.append(lines_df.repartitionById(num_partitions, partition_id), tag)
