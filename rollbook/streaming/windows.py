"""Tumbling event-time window aggregations that count each event exactly once, including late events."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.expressions import aliased
from rollbook.functions.times import period_start
from rollbook.sources.tables import KeyedTable
from rollbook.streaming.batches import CONTINUOUS_TRIGGER, Trigger
from rollbook.streaming.state import start_stateful_updates


class WindowedAggregator:
    """Maintains a table of aggregates per key and ``period_start``, upserting the windows each micro-batch changes.

    No watermark is set because it would drop late events. State therefore grows by one ID per event and
    one row per window; on a cluster it is stored in RocksDB rather than on the heap.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        *,
        id_column: str,
        keys: Sequence[str],
        event_time: str,
        period_seconds: int,
        totals: Mapping[str, Column],
    ):
        self._folder = folder
        window_start = period_start(event_time, period_seconds).alias("period_start")
        self._totals = (
            stream.dropDuplicates([id_column])
            .groupBy(*keys, window_start)
            .agg(*aliased(totals))
        )
        self._periods = KeyedTable(
            stream.sparkSession,
            f"{folder}/rows",
            self._totals.schema,
            [*keys, "period_start"],
        )

    def start(self, trigger: Trigger = CONTINUOUS_TRIGGER) -> StreamingQuery:
        """Start the streaming aggregation."""
        return start_stateful_updates(
            self._totals, self._periods.upsert, self._folder, trigger
        )

    def read(self) -> DataFrame:
        """Return the current aggregates for all windows, including those still open."""
        return self._periods.read()
