"""Replay a stored table as a stream, to backfill a target from history or to test a job."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.times import Instant, to_epoch_micros
from rollbook.sources import folders
from rollbook.sources.files import read_stream
from rollbook.sources.formats import PARQUET
from rollbook.sources.tables import Table
from rollbook.workspace import checkpoint_df

DEFAULT_DELIVERIES = 3

# Takes a session, a path and a schema, and returns a streaming DataFrame of the Parquet files at that path.
StreamReader = Callable[..., DataFrame]
# Files within a delivery are unordered, so by default a delivery isn't split across micro-batches.
_UNTHROTTLED_READER = partial(read_stream, max_batch_bytes=2**62)


class ReplaySource:
    """Feeds rows to a file stream in their original arrival order, one delivery at a time.

    The rows are staged once, without a shuffle, in one folder per delivery. Deliveries are either
    roughly equal in size or start at the given ``boundaries``. Each delivery renames a folder into
    the stream's inbox, so the filesystem must support atomic renames, as stream checkpoints also
    require. A new replay on the same folder resumes where the previous one stopped, and then
    delivers any rows added since.
    """

    def __init__(
        self,
        df: DataFrame,
        folder: str,
        num_deliveries: int = DEFAULT_DELIVERIES,
        boundaries: Sequence[Instant] = (),
        arrival_col: str = "received_at",
    ):
        self._spark = df.sparkSession
        self._inbox = f"{folder}/inbox"
        self._delivered = f"{folders.literal(self._inbox)}/*"
        self._waiting = Table(
            self._spark, f"{folder}/waiting", df.schema, partition_by=["delivery"]
        )
        if self._waiting.commits():
            df = checkpoint_df(df.exceptAll(self._staged()))
            if df.isEmpty():
                return
        arrivals_df = df.withColumn("_arrival", F.unix_micros(arrival_col))
        start_times = [
            to_epoch_micros(boundary) for boundary in boundaries
        ] or _compute_delivery_boundaries(arrivals_df, num_deliveries)
        delivery_index = sum(
            ((F.col("_arrival") >= start).cast("int") for start in start_times),
            F.lit(0),
        )
        self._waiting.append(arrivals_df.withColumn("delivery", delivery_index))

    def stream(self, reader: StreamReader = _UNTHROTTLED_READER) -> DataFrame:
        """Return a streaming DataFrame of all past and future deliveries."""
        return reader(self._spark, self._delivered, self._waiting.schema)

    def deliver(self) -> bool:
        """Move the next pending delivery into the inbox. Return False if none remain."""
        for commit in self._waiting.commits():
            paths = folders.matching(
                self._spark, f"{folders.literal(commit.folder)}/by_delivery=*"
            )
            if pending_paths := {int(path.rpartition("=")[2]): path for path in paths}:
                folders.move(
                    self._spark,
                    pending_paths[min(pending_paths)],
                    f"{self._inbox}/{commit.number}-{min(pending_paths)}",
                )
                return True
        return False

    def _staged(self) -> DataFrame:
        """Return all rows staged by previous replays, whether pending or delivered."""
        delivered_paths = folders.matching(self._spark, self._delivered)
        return self._waiting.read().unionByName(
            PARQUET.read(self._spark, delivered_paths, self._waiting.schema)
        )


class LiveSource:
    """A folder written by an upstream system, interchangeable with a replay. ``prepare`` must be a row-wise transform."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        prepare: Callable[[DataFrame], DataFrame],
    ):
        self._files = (spark, path, schema)
        self._prepare = prepare

    def stream(self, reader: StreamReader = read_stream) -> DataFrame:
        """Return a streaming DataFrame of the folder's rows with ``prepare`` applied."""
        return self._prepare(reader(*self._files))

    def deliver(self) -> bool:
        """Always return False, since a live source has no pending deliveries."""
        return False


Source = ReplaySource | LiveSource


def _compute_delivery_boundaries(
    arrivals_df: DataFrame, num_deliveries: int
) -> list[int]:
    if num_deliveries < 1:
        raise ValueError("a replay needs at least one delivery")
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    return (
        [
            int(start)
            for start in arrivals_df.approxQuantile("_arrival", probabilities, 0.01)
        ]
        if probabilities
        else []
    )
