"""Replicate source tables by merging their change data capture (CDC) stream."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.expressions import first_matching_label
from rollbook.functions.json_text import drop_json_keys
from rollbook.functions.predicates import one_of, matches_include_list
from rollbook.operators.versions import get_snapshot_as_of
from rollbook.sources.inputs import CHANGE_ORDER, ROW_KEY
from rollbook.sources.tables import KeyedTable, Table
from rollbook.streaming.batches import CONTINUOUS_TRIGGER, Trigger, start_foreach_batch

_BACKFILL = "backfill"
_ROW_SCHEMA = """
    db_name string, table_name string, row_key string, change_seq bigint, source_ts timestamp,
    change_type string, payload string, origin string
"""
_BACKFILL_STATE_SCHEMA = (
    "db_name string, table_name string, state string, backfilled_rows bigint"
)


@dataclass(frozen=True)
class SourceSelection:
    """Include and exclude rules for replication. An empty ``databases`` list includes all databases."""

    databases: Sequence[str] = ()
    excluded_tables: Sequence[str] = ()
    excluded_columns: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def restrict(self, changes: DataFrame) -> DataFrame:
        """Filter batch or streaming changes to the selected databases, tables and columns.

        For tables with excluded columns, a malformed payload is set to null because it may contain those columns.
        """
        payload = F.col("payload")
        for table, columns in self.excluded_columns.items():
            payload = F.when(
                F.col("table_name") == table, drop_json_keys("payload", columns)
            ).otherwise(payload)
        is_included = matches_include_list("db_name", self.databases) & ~one_of(
            "table_name", self.excluded_tables
        )
        return changes.filter(is_included).withColumn("payload", payload)


class Replica:
    """A target table that stores the latest change for each source row.

    Deletes are kept as tombstones so that an older, late-arriving change can't restore a deleted row.
    The result is therefore independent of change order, batch boundaries and duplicate delivery.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._rows = KeyedTable(
            spark, f"{folder}/rows", _ROW_SCHEMA, ROW_KEY, CHANGE_ORDER
        )
        self.backfill_states = Table(
            spark, f"{folder}/backfill_states", _BACKFILL_STATE_SCHEMA
        )

    def backfill(self, history: DataFrame, skipped_tables: Sequence[str] = ()) -> None:
        """Load the initial snapshot from the change history and record each table's backfill state. Runs only once."""
        if self.backfill_states.has(_BACKFILL):
            return
        is_skipped = one_of("table_name", skipped_tables)
        snapshot_df = get_snapshot_as_of(
            history.filter(~is_skipped),
            ROW_KEY,
            CHANGE_ORDER,
            F.col("change_type") == "DELETE",
        )
        self._rows.append(snapshot_df.withColumn("origin", F.lit(_BACKFILL)), _BACKFILL)

        table_keys = ["db_name", "table_name"]
        row_counts_df = (
            self._rows.read()
            .filter(F.col("origin") == _BACKFILL)
            .groupBy(*table_keys)
            .count()
        )
        state_columns = {
            "state": first_matching_label({"NOT_STARTED": is_skipped}, "COMPLETED"),
            "backfilled_rows": F.zeroifnull("count"),
        }
        tables_df = (
            history.select(*table_keys)
            .distinct()
            .join(row_counts_df, table_keys, "left")
        )
        self.backfill_states.replace(tables_df.withColumns(state_columns), _BACKFILL)

    def merge(self, changes: DataFrame, tag: str = "") -> None:
        """Upsert one batch of changes. This operation is idempotent."""
        self._rows.upsert(
            changes.withColumn("origin", F.lit("stream")).select(
                *self._rows.schema.names
            ),
            tag,
        )

    def start(
        self, changes: DataFrame, trigger: Trigger = CONTINUOUS_TRIGGER
    ) -> StreamingQuery:
        """Start a streaming query that merges each micro-batch of changes."""
        return start_foreach_batch(changes, self.merge, self._folder, trigger)

    def read(self) -> DataFrame:
        """Return the current rows, excluding tombstones."""
        return (
            self._rows.read()
            .filter(F.col("change_type") != "DELETE")
            .drop("change_type")
        )
