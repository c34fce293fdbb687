"""Adaptive micro-batch sizing to keep a stream's latency within a freshness bound.

A batch's delay is the time from the arrival of its oldest file until the batch is written to the target. A file that
just misses a batch waits for that batch and then for its own, so a batch may take at most half the bound. Unnecessarily
small batches only add overhead, and a stream that already has a backlog catches up fastest with large batches.
"""

import json
import logging
from collections.abc import Callable
from concurrent.futures import Future
from datetime import datetime
from threading import Event
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from rollbook.sources import folders
from rollbook.sources.files import (
    MAX_BATCH_BYTES,
    CORRUPT_RECORD_COLUMN,
    read_json_records,
    read_stream,
)
from rollbook.sources.replay import Source
from rollbook.streaming.batches import CONTINUOUS_TRIGGER, Trigger, play

log = logging.getLogger(__name__)

FRESHNESS_SECONDS = 900
MIN_BATCH_BYTES, FIRST_BATCH_BYTES = 2**20, 2**30
# Target batch duration as a fraction of the bound, and the maximum scale factor for a single adjustment.
TARGET_SHARE, MAX_STEP = 0.25, 4

_BATCH_METRICS_SCHEMA = "batch_id bigint, size bigint, seconds double, delay_seconds double, is_missed boolean, next_limit bigint"

QueryStarter = Callable[[DataFrame, Trigger], StreamingQuery]


class Batch(NamedTuple):
    """Metrics for a completed micro-batch. ``size`` is in bytes."""

    batch_id: int
    size: int
    seconds: float
    delay_seconds: float


def next_limit(limit: int, batch: Batch, bound_seconds: float) -> int:
    """Return the byte limit for subsequent batches, ignoring adjustments smaller than a factor of two."""
    has_backlog = batch.delay_seconds - batch.seconds > bound_seconds
    scale_factor = (
        MAX_STEP
        if has_backlog
        else TARGET_SHARE * bound_seconds / max(batch.seconds, 0.001)
    )
    target_bytes = int(batch.size * min(max(scale_factor, 1 / MAX_STEP), MAX_STEP))
    if scale_factor <= 0.5 or target_bytes >= 2 * limit:
        return min(max(target_bytes, MIN_BATCH_BYTES), MAX_BATCH_BYTES)
    return limit


class BatchSizeController:
    """Runs a single stream that writes under ``output`` and records each batch's delay in ``output/pace``.

    Spark fixes the batch size when a query starts, so resizing requires a restart from the checkpoint. The new size
    applies from the first batch that Spark has not yet planned, and later runs resume with the last recorded size.
    """

    def __init__(
        self, spark: SparkSession, output: str, bound_seconds: float = FRESHNESS_SECONDS
    ):
        if bound_seconds < 0:
            raise ValueError("the freshness bound must not be negative")
        self._spark = spark
        self._output = output
        self._bound = bound_seconds
        last_batch = (
            folders.exists(spark, f"{output}/pace")
            and self.batches().orderBy(F.desc("batch_id")).first()
        )
        self.limit = last_batch.next_limit if last_batch else FIRST_BATCH_BYTES
        self._reviewed = -1

    def play(self, source: Source, start: QueryStarter) -> None:
        """Start a query on the source's stream and run it until it has caught up."""
        while not self._play_at_one_size(source, start):
            log.info("Batches now hold up to %d bytes", self.limit)

    def batches(self) -> DataFrame:
        """Return each batch's size, duration, delay, whether it missed the bound, and the resulting size limit."""
        metrics_paths = folders.matching(
            self._spark, f"{folders.literal(self._output)}/pace/*"
        )
        metrics_df = read_json_records(
            self._spark,
            [*map(folders.literal, metrics_paths)],
            _BATCH_METRICS_SCHEMA,
            F.col(CORRUPT_RECORD_COLUMN).isNull(),
        )
        return metrics_df.drop(CORRUPT_RECORD_COLUMN)

    def _play_at_one_size(self, source: Source, start: QueryStarter) -> bool:
        """Run the query at the current size limit and return whether it caught up before a resize was needed."""
        initial_limit = self.limit
        query_future = Future()
        resize_requested = Event()

        def before_batch() -> None:
            self._review(query_future.result())
            if self.limit != initial_limit:
                resize_requested.set()
                raise InterruptedError(
                    "stopping between two batches, to restart with another batch size"
                )

        query_future.set_result(
            query := start(
                source.stream(self._read),
                CONTINUOUS_TRIGGER._replace(before_batch=before_batch),
            )
        )
        try:
            play(source, query)
        except StreamingQueryException:
            if not resize_requested.is_set():
                raise
        self._review(query)
        return not resize_requested.is_set()

    def _read(self, spark: SparkSession, path: str, schema) -> DataFrame:
        file_metadata = F.col("_metadata")
        total_bytes = F.sum(
            F.when(file_metadata["row_index"] == 0, file_metadata["file_size"])
        ).alias("size")
        earliest_arrival = (
            F.min(file_metadata["file_modification_time"])
            .cast("double")
            .alias("landed")
        )
        stream_df = read_stream(spark, path, schema, self.limit)
        return (
            stream_df.select("*", file_metadata)
            .observe("intake", total_bytes, earliest_arrival)
            .drop("_metadata")
        )

    def _review(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            if progress.numInputRows and progress.batchId > self._reviewed:
                self._reviewed = progress.batchId
                self._measure(progress)

    def _measure(self, progress: StreamingQueryProgress) -> None:
        input_metrics = progress.observedMetrics["intake"]
        batch_seconds = progress.batchDuration / 1000
        delay_seconds = (
            datetime.fromisoformat(progress.timestamp).timestamp()
            + batch_seconds
            - input_metrics["landed"]
        )
        batch = Batch(
            progress.batchId, input_metrics["size"], batch_seconds, delay_seconds
        )
        is_missed = delay_seconds > self._bound
        self.limit = next_limit(self.limit, batch, self._bound)
        if is_missed:
            log.warning(
                "Batch %d had a delay of %.0f seconds, but the bound is %s",
                batch.batch_id,
                delay_seconds,
                self._bound,
            )
        metrics_json = json.dumps(
            batch._asdict() | {"is_missed": is_missed, "next_limit": self.limit}
        )
        metrics_path = f"{self._output}/pace/{'missed' if is_missed else 'kept'}/batch-{batch.batch_id}.json"
        folders.write_text(self._spark, metrics_path, metrics_json)
