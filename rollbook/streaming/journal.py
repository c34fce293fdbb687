"""An event journal for streaming jobs that lets other processes monitor their status.

Each run logs its start, every micro-batch of its streams, and its end as small files alongside its output. It also
writes periodic heartbeats, even during a long batch. A killed run cannot log its end, but its heartbeats stop.
"""

import itertools
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from threading import Event, Thread

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from rollbook.functions.expressions import first_matching_label, sum_or_zero
from rollbook.functions.times import Instant, timestamp_literal, shifted
from rollbook.sources import folders
from rollbook.sources.files import CORRUPT_RECORD_COLUMN, read_json_records
from rollbook.streaming.batches import watching

HEARTBEAT_SECONDS = 10
# A run is considered failed after this many heartbeat intervals without an event.
MAX_MISSED_HEARTBEATS = 3

_RUN_KEY = ("job", "output", "run_id")
_BATCH_COLUMNS = ("stream", "batch_id", "input_rows", "batch_seconds", "state_rows")
_JOURNAL_SCHEMA = """
    job string, output string, run_id string, noted_at timestamp, heartbeat_seconds int, event string, error string,
    stream string, batch_id bigint, input_rows bigint, batch_seconds double, state_rows bigint
"""


@contextmanager
def journalled(spark: SparkSession, job: str, output: str) -> Iterator[None]:
    """Log a ``with`` block as one run in ``output/journal``, covering all streams that write under ``output``."""
    run_metadata = dict(
        zip(_RUN_KEY, (job, output, uuid.uuid4().hex)),
        heartbeat_seconds=HEARTBEAT_SECONDS,
    )
    event_counter = itertools.count()
    stop_event = Event()

    def log_event(event: str, **details) -> None:
        record = (
            run_metadata
            | details
            | {"event": event, "noted_at": datetime.now(timezone.utc).isoformat()}
        )
        folders.write_text(
            spark,
            f"{output}/journal/{run_metadata['run_id']}-{next(event_counter)}.json",
            json.dumps(record),
        )

    def log_batch(progress: StreamingQueryProgress) -> None:
        state_rows = sum(operator.numRowsTotal for operator in progress.stateOperators)
        stream_name = progress.name.removeprefix(f"{output}/")
        batch_seconds = progress.batchDuration / 1000
        log_event(
            "batch",
            **dict(
                zip(
                    _BATCH_COLUMNS,
                    (
                        stream_name,
                        progress.batchId,
                        progress.numInputRows,
                        batch_seconds,
                        state_rows,
                    ),
                )
            ),
        )

    def emit_heartbeats() -> None:
        while not stop_event.wait(run_metadata["heartbeat_seconds"]):
            log_event("heartbeat")

    log_event("start")
    Thread(target=emit_heartbeats, daemon=True).start()
    try:
        with watching(spark, output, log_batch):
            yield
    except BaseException as exc:
        log_event("fail", error=str(exc) or type(exc).__name__)
        raise
    else:
        log_event("pause")
    finally:
        stop_event.set()


def read_journals(spark: SparkSession, outputs: Sequence[str]) -> DataFrame:
    """Read the journal events of all output directories matching the given globs, skipping partially written records."""
    journal_paths = {
        path
        for output in outputs
        for path in folders.matching(spark, f"{output.rstrip('/')}/journal")
    }
    return read_json_records(
        spark,
        [*map(folders.literal, journal_paths)],
        _JOURNAL_SCHEMA,
        F.col(CORRUPT_RECORD_COLUMN).isNull(),
    )


def get_batch_progress(notes: DataFrame) -> DataFrame:
    """Return one row per completed batch with its input rows, duration, state rows and the stream's cumulative rows."""
    cumulative_rows = F.sum("input_rows").over(
        Window.partitionBy("output", "stream").orderBy("batch_id")
    )
    batches_df = notes.filter(F.col("event") == "batch")
    return batches_df.select(
        *_RUN_KEY,
        *_BATCH_COLUMNS,
        cumulative_rows.alias("rows_so_far"),
        F.col("noted_at").alias("finished_at"),
    )


def get_run_states(notes: DataFrame, checked_at: Instant | None = None) -> DataFrame:
    """Return one row per run with its state: RUNNING, PAUSED (caught up and stopped), or FAILED with an ``error``.

    A run with no end event is considered failed if its heartbeat timed out before ``checked_at`` (default: now),
    or if a later run has started on the same output.
    """
    event = F.col("event")
    runs_df = notes.groupBy(*_RUN_KEY).agg(
        F.min("noted_at").alias("started_at"),
        F.max("noted_at").alias("last_heard"),
        F.count("batch_id").alias("batches"),
        sum_or_zero("input_rows").alias("input_rows"),
        F.max("error").alias("error"),
        F.bool_or(event.isin("pause", "fail")).alias("has_ended"),
        (F.max("heartbeat_seconds") * MAX_MISSED_HEARTBEATS).alias("patience"),
    )
    is_timed_out = shifted("last_heard", F.col("patience")) < timestamp_literal(
        checked_at or datetime.now(timezone.utc)
    )
    is_superseded = F.col("started_at") < F.max("started_at").over(
        Window.partitionBy("output")
    )
    error = F.when(
        ~F.col("has_ended") & (is_timed_out | is_superseded), "its heartbeat stopped"
    ).otherwise(F.col("error"))
    state = first_matching_label(
        {"FAILED": F.col("error").isNotNull(), "PAUSED": F.col("has_ended")}, "RUNNING"
    )
    return (
        runs_df.withColumn("error", error)
        .withColumn("state", state)
        .drop("has_ended", "patience")
    )
