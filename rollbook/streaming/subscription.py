"""A message stream subscription that supports replay from a timestamp or a saved snapshot."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.expressions import null_as_false
from rollbook.functions.times import Instant, to_epoch_micros, timestamp_literal
from rollbook.operators.reshape import union_by_name
from rollbook.sources.tables import Table
from rollbook.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    CONTINUOUS_TRIGGER,
    Trigger,
    start_foreach_batch,
)
from rollbook.streaming.sinks import start_deduplicated_append


class Subscription:
    """A consumer of a topic whose messages arrive in publish order.

    Its position consists of a high-water mark (the latest publish time delivered) and the unacknowledged IDs up
    to it, so it grows with the backlog rather than the topic. The high-water mark is stored as a row with a null ID.
    """

    def __init__(
        self,
        topic: DataFrame,
        folder: str,
        id_column: str,
        publish_time_column: str = "received_at",
    ):
        self._topic = topic
        self._folder = folder
        self._id = id_column
        self._published = publish_time_column
        self._position = self._position_table("position")

    def start(
        self, acknowledged: Column, trigger: Trigger = CONTINUOUS_TRIGGER
    ) -> StreamingQuery:
        """Start consuming messages, acknowledging those that match the ``acknowledged`` condition."""

        def record_position(batch_df: DataFrame, tag: str) -> None:
            unacknowledged_df = batch_df.filter(~null_as_false(acknowledged)).select(
                self._id, self._published
            )
            high_water_mark_df = batch_df.agg(
                F.max(self._published).alias(self._published)
            )
            self._position.append(
                union_by_name([unacknowledged_df, high_water_mark_df]), tag
            )

        return start_foreach_batch(
            self._topic, record_position, self._position.path, trigger
        )

    def save_snapshot(self, name: str, before: Instant | None = None) -> bool:
        """Save the current position, or the one just prior to ``before``, as a snapshot unless ``name`` already exists."""
        position_df = self._position.read()
        if before is not None:
            publish_time = F.col(self._published)
            cutoff = F.timestamp_micros(F.lit(to_epoch_micros(before) - 1))
            position_df = position_df.filter(
                publish_time.isNotNull()
                & (F.col(self._id).isNull() | (publish_time <= cutoff))
            )
            position_df = position_df.withColumn(
                self._published, F.least(publish_time, cutoff)
            )
        return self._snapshot(name).replace(position_df, tag="saved")

    def seek(
        self, output: Table, *, time: Instant | None = None, snapshot: str | None = None
    ) -> StreamingQuery:
        """Replay deduplicated messages into ``output``, up to the current end of the topic.

        With ``time``, replay messages published at or after that time. With ``snapshot``, replay the
        snapshot's unacknowledged messages and everything published after its high-water mark.
        """
        if (time is None) == (snapshot is None):
            raise ValueError("seek to exactly one of a time and a snapshot")
        publish_time = F.col(self._published)
        if time is not None:
            return start_deduplicated_append(
                self._topic.filter(publish_time >= timestamp_literal(time)),
                output,
                self._id,
                AVAILABLE_NOW_TRIGGER,
            )

        snapshot_table = self._snapshot(snapshot)
        if not snapshot_table.commits():
            raise ValueError(f"there is no snapshot named {snapshot!r}")
        position_df = snapshot_table.read()
        (high_water_mark_micros,) = position_df.agg(
            F.max(F.unix_micros(publish_time))
        ).first()
        was_delivered = null_as_false(
            publish_time
            <= F.timestamp_micros(F.lit(high_water_mark_micros).cast("long"))
        )

        def replay_batch(batch_df: DataFrame, tag: str) -> None:
            unacknowledged_df = batch_df.filter(was_delivered).join(
                position_df.select(self._id), self._id, "left_semi"
            )
            output.append_new(
                union_by_name([unacknowledged_df, batch_df.filter(~was_delivered)]),
                self._id,
                tag,
            )

        return start_foreach_batch(
            self._topic, replay_batch, output.path, AVAILABLE_NOW_TRIGGER
        )

    def _snapshot(self, name: str) -> Table:
        if not re.fullmatch(r"[\w-]+", name):
            raise ValueError(
                f"a snapshot's name holds letters, digits, hyphens and underscores, not {name!r}"
            )
        return self._position_table(f"snapshots/{name}")

    def _position_table(self, name: str) -> Table:
        schema = self._topic.select(self._id, self._published).schema
        return Table(self._topic.sparkSession, f"{self._folder}/{name}", schema)
