"""Helpers for starting, replaying, draining and monitoring streaming queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Event, Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from rollbook.sources.replay import Source


class Trigger(NamedTuple):
    """Spark trigger options, plus a hook that runs on the stream's thread before each micro-batch."""

    timing: Mapping[str, str | bool]
    before_batch: Callable[[], None] = lambda: None


def every(seconds: int) -> Trigger:
    """Return a processing-time trigger. The interval bounds target staleness; 0 runs batches back to back."""
    if seconds < 0:
        raise ValueError("the time between batches must not be negative")
    return Trigger({"processingTime": f"{seconds} seconds"})


CONTINUOUS_TRIGGER = every(0)
# Process all currently available data, then stop.
AVAILABLE_NOW_TRIGGER = Trigger({"availableNow": True})
# Spark drops events when listeners fall far behind, so the wait for a query's termination event needs a timeout.
_LAST_EVENT_TIMEOUT_SECONDS = 30

_listeners: dict[SparkSession, "_SharedListener"] = {}
_listeners_lock = Lock()


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    folder: str,
    trigger: Trigger = CONTINUOUS_TRIGGER,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and a tag that is stable across retries.

    ``folder`` is also used as the query name.
    """

    def process_tagged_batch(batch_df: DataFrame, batch_id: int) -> None:
        trigger.before_batch()
        process_batch(batch_df, f"batch-{batch_id}")

    writer = (
        stream_df.writeStream.queryName(folder)
        .outputMode(output_mode)
        .foreachBatch(process_tagged_batch)
    )
    return (
        writer.option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(**trigger.timing)
        .start()
    )


def play(source: Source, *queries: StreamingQuery) -> None:
    """Replay each of the source's deliveries as its own micro-batch, process all available data, then stop the queries."""
    try:
        while True:
            for query in queries:
                query.processAllAvailable()
            if not source.deliver():
                return
    finally:
        for query in queries:
            query.stop()


@contextmanager
def watching(
    spark: SparkSession, folder: str, on_batch: Callable[[StreamingQueryProgress], None]
) -> Iterator[None]:
    """Call ``on_batch`` after each micro-batch of the queries under ``folder`` that the ``with`` block starts and stops.

    Callbacks run on another thread, and the block waits for the last one before exiting.
    """
    subscription = _WatchedFolder(folder, on_batch, {})
    with _listeners_lock:
        if (listener := _listeners.get(spark)) is None:
            listener = _SharedListener()
            spark.streams.addListener(listener)
            _listeners[spark] = listener
        listener.watches += (subscription,)
    try:
        yield
    finally:
        for termination_event in list(subscription.runs.values()):
            termination_event.wait(_LAST_EVENT_TIMEOUT_SECONDS)
        with _listeners_lock:
            listener.watches = tuple(
                other for other in listener.watches if other is not subscription
            )
            if not listener.watches:
                spark.streams.removeListener(_listeners.pop(spark))


class _WatchedFolder(NamedTuple):
    """A subscription to the queries under a folder, with an event per run that is set when the run terminates."""

    folder: str
    on_batch: Callable[[StreamingQueryProgress], None]
    runs: dict[object, Event]


class _SharedListener(StreamingQueryListener):
    """Dispatches query events to all subscriptions in a session.

    Spark copies every query's events to each Python listener field by field on a single thread. With one listener per
    subscription, that cost is quadratic in the number of running jobs, and events arrive too late to be recorded.
    """

    def __init__(self):
        self.watches: tuple[_WatchedFolder, ...] = ()

    def onQueryStarted(self, event) -> None:
        for subscription in self.watches:
            if f"{event.name}/".startswith(f"{subscription.folder}/"):
                subscription.runs[event.runId] = Event()

    def onQueryProgress(self, event) -> None:
        for subscription in self.watches:
            if (
                event.progress.runId in subscription.runs
                and "addBatch" in event.progress.durationMs
            ):
                subscription.on_batch(event.progress)

    def onQueryTerminated(self, event) -> None:
        for subscription in self.watches:
            if event.runId in subscription.runs:
                subscription.runs[event.runId].set()
