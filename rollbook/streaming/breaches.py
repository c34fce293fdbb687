"""Tracking of the intervals in which replicated tables breached their freshness bound."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.expressions import floor_div
from rollbook.functions.times import micros_until, shifted
from rollbook.operators.intervals import merged
from rollbook.operators.reshape import union_by_name
from rollbook.sources.tables import KeyedTable
from rollbook.streaming.batches import CONTINUOUS_TRIGGER, Trigger
from rollbook.streaming.state import start_stateful_updates
from rollbook.workspace import checkpoint_df

_TABLE_KEY = ("db_name", "table_name")
_BREACH_KEY = (*_TABLE_KEY, "start", "end")
_BREACH_SCHEMA = "db_name string, table_name string, start timestamp, end timestamp, changes bigint, worst_lag_ms bigint"


class FreshnessBreachTracker:
    """Maintains a table of freshness breaches. A change is overdue from ``source_ts`` plus the bound until it arrives.

    A breach is a maximal interval in which at least one of a table's changes is overdue. The deduplication state holds
    only the IDs of overdue changes and has no watermark, because the most delayed changes matter most. Each batch reads
    only the breaches that end at or after its earliest overdue time, and upserts only those that changed.
    """

    def __init__(self, spark: SparkSession, folder: str, bound_seconds: int):
        self._folder, self._bound = folder, bound_seconds
        self._breaches = KeyedTable(
            spark, f"{folder}/rows", _BREACH_SCHEMA, _BREACH_KEY, sorted_by=["end"]
        )

    def start(
        self, changes_df: DataFrame, trigger: Trigger = CONTINUOUS_TRIGGER
    ) -> StreamingQuery:
        """Start the query on a change stream. Rows from the initial snapshot never count as overdue."""
        intervals_df = changes_df.filter(F.col("change_type") != "SNAPSHOT").select(
            "change_seq",
            *_TABLE_KEY,
            shifted("source_ts", self._bound).alias("start"),
            F.col("received_at").alias("end"),
            F.lit(1).alias("changes"),
            floor_div(micros_until("source_ts", F.col("received_at")), 1000).alias(
                "worst_lag_ms"
            ),
        )
        overdue_df = (
            intervals_df.filter(F.col("end") > F.col("start"))
            .dropDuplicates(["change_seq"])
            .drop("change_seq")
        )
        return start_stateful_updates(overdue_df, self._merge, self._folder, trigger)

    def read(self) -> DataFrame:
        """Return each table's breaches with their overdue change count and maximum lag."""
        column_mapping = {
            "start": "breach_from",
            "end": "breach_to",
            "changes": "overdue_changes",
        }
        return (
            self._breaches.read()
            .filter(F.col("changes") > 0)
            .withColumnsRenamed(column_mapping)
        )

    def _merge(self, overdue_df: DataFrame, tag: str) -> None:
        (min_start_micros,) = overdue_df.agg(F.unix_micros(F.min("start"))).first()
        if min_start_micros is None:
            return
        candidates_df = self._breaches.read_where(
            F.col("end") >= F.timestamp_micros(F.lit(min_start_micros))
        )
        existing_df = checkpoint_df(candidates_df.filter(F.col("changes") > 0))
        aggregations = {
            "changes": F.sum("changes"),
            "worst_lag_ms": F.max("worst_lag_ms"),
        }
        merged_df = merged(
            union_by_name([existing_df, overdue_df]), _TABLE_KEY, **aggregations
        )
        # A breach that was merged into a longer one is soft-deleted by setting its change count to 0.
        joined_df = merged_df.join(
            existing_df.select(*_BREACH_KEY, F.col("changes").alias("reported")),
            list(_BREACH_KEY),
            "full",
        )
        changed_df = joined_df.filter(~F.col("changes").eqNullSafe(F.col("reported")))
        self._breaches.upsert(changed_df.fillna(0, ["changes"]), tag)
