"""Time-to-live (TTL) expiry for rows written by a change stream."""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rollbook.functions.expressions import first_matching_label
from rollbook.functions.times import Instant, to_epoch_micros, timestamp_literal
from rollbook.operators.ordering import lead_value, apply_sliced_window
from rollbook.operators.reshape import union_by_name
from rollbook.sources import folders
from rollbook.sources.inputs import CHANGE_ORDER
from rollbook.sources.tables import KeyedTable
from rollbook.streaming.batches import CONTINUOUS_TRIGGER, Trigger
from rollbook.streaming.state import (
    nulls_first,
    collect_struct_tuples,
    start_stateful_updates,
    prereduce_to_latest,
)

_ROW_KEY = ("db_name", "row_key")
_VERSION_COLUMNS = (*CHANGE_ORDER, "expired_at")
_STATE_COLUMNS = [*_VERSION_COLUMNS, "gone", "payload"]
# Timestamps are stored as epoch microseconds to avoid time zone conversion in pandas.
_VERSION_SCHEMA = "source_ts bigint, change_seq bigint, expired_at bigint"
_STATE_SCHEMA = f"{_VERSION_SCHEMA}, gone boolean, payload string"
_OUTPUT_SCHEMA = f"db_name string, row_key string, {_VERSION_SCHEMA}, verdict string"
_NO_EXPIRY_SENTINEL = 2**62


class RowExpiry:
    """Keeps a table's live rows in the state store, evicts each when its timer fires, and records the expiry.

    Each change has an ``expired_at``, which is null if it never expires. A change expires if that time precedes the
    row's next change or, if there is none, once the watermark reaches it. The watermark has millisecond precision.

    The state holds the latest change for each row. Expired and deleted rows leave a tombstone with no payload, so an
    older change cannot restore them. A late change can also reveal that a row was overwritten before it expired, so the
    output gives every change a ``verdict`` (current, expired or overwritten) that later batches may correct.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._ticks = f"{folder}/ticks"
        self._verdicts = KeyedTable(
            spark,
            f"{folder}/verdicts",
            _OUTPUT_SCHEMA,
            ["change_seq"],
            sorted_by=["source_ts"],
        )

    def start(
        self,
        changes_df: DataFrame,
        until: Instant | None = None,
        trigger: Trigger = CONTINUOUS_TRIGGER,
    ) -> StreamingQuery:
        """Start the query. The watermark tracks the latest arrival, capped at ``until``, or the time set by ``advance``."""
        ticks_path = folders.literal(folders.make_dirs(self._spark, self._ticks))
        arrival_time = F.col("received_at")
        if until is not None:
            arrival_time = F.least(arrival_time, timestamp_literal(until))
            if (
                not self._spark.read.json(ticks_path, "tick bigint")
                .where(F.col("tick") > to_epoch_micros(until))
                .isEmpty()
            ):
                raise ValueError(f"rows have already been expired beyond {until}")
        normalized_df = changes_df.withColumns(
            {
                "source_ts": F.unix_micros("source_ts"),
                "expired_at": F.coalesce(
                    F.unix_micros("expired_at"), F.lit(_NO_EXPIRY_SENTINEL)
                ),
                "gone": F.col("change_type") == "DELETE",
                "tick": F.unix_micros(arrival_time),
            }
        )
        latest_df = prereduce_to_latest(
            normalized_df.select(*_ROW_KEY, *_STATE_COLUMNS), _ROW_KEY, CHANGE_ORDER
        )
        # Only tick rows advance the watermark. Change rows have a null event time, so they are never dropped as late.
        watermarked_df = union_by_name(
            [
                latest_df,
                normalized_df.select("tick"),
                self._spark.readStream.json(ticks_path, "tick bigint"),
            ]
        )
        watermarked_df = watermarked_df.withColumn(
            "tick", F.timestamp_micros(F.col("tick") + 1000)
        ).withWatermark("tick", "0 seconds")
        evicted_df = _emit_evicted_changes(watermarked_df.where(F.col("tick").isNull()))
        return start_stateful_updates(
            union_by_name(
                [evicted_df, normalized_df.select(*_ROW_KEY, *_VERSION_COLUMNS)]
            ),
            self._judge,
            self._folder,
            trigger,
        )

    def advance(self, now: Instant) -> None:
        """Advance the watermark to ``now`` without new input. This takes effect the next time the query runs."""
        if not folders.exists(
            self._spark, tick_path := f"{self._ticks}/{to_epoch_micros(now)}.json"
        ):
            folders.write_text(
                self._spark, tick_path, json.dumps({"tick": to_epoch_micros(now)})
            )

    def held_rows(self) -> DataFrame:
        """Read the rows that are neither deleted nor expired from the state store."""
        state_df = self._spark.read.format("statestore").load(
            f"{self._folder}/_checkpoint"
        )
        return _with_timestamps(
            state_df.select("key.*", "value.groupState.*")
            .where(~F.col("gone"))
            .drop("gone")
        )

    def expiries(self) -> DataFrame:
        """Return the changes that have expired."""
        return _with_timestamps(
            self._verdicts.read().where(F.col("verdict") == "expired").drop("verdict")
        )

    def _judge(self, batch_df: DataFrame, tag: str) -> None:
        """Classify new and evicted changes against each row's history, and upsert the verdicts that changed."""
        verdict = F.col("verdict")
        expired_at = F.col("expired_at")
        next_change = F.col("next_change")
        row_count, min_source_ts = batch_df.agg(
            F.count("*"), F.min(F.when(verdict.isNull(), F.col("source_ts")))
        ).first()
        if not row_count:
            return
        if min_source_ts is None:
            self._verdicts.upsert(batch_df, tag)
            return
        # Verdicts that were final before the batch's earliest change cannot be affected by this batch.
        may_be_affected = (F.col("source_ts") >= min_source_ts) | expired_at.between(
            min_source_ts, _NO_EXPIRY_SENTINEL - 1
        )
        existing_df = self._verdicts.read_matching(
            batch_df.select(*_ROW_KEY), may_be_affected
        ).withColumn("recorded", verdict)
        changes = union_by_name([existing_df, batch_df]).groupBy(
            *_ROW_KEY, *_VERSION_COLUMNS
        )
        changes = changes.agg(
            F.max(verdict).alias("verdict"), F.max("recorded").alias("recorded")
        )
        verdict_conditions = {
            "overwritten": (verdict == "overwritten") | (expired_at >= next_change),
            "expired": (verdict == "expired") | next_change.isNotNull(),
        }
        history_df = apply_sliced_window(
            changes, _ROW_KEY, CHANGE_ORDER, next_change=lead_value("source_ts")
        )
        history_df = history_df.withColumn(
            "verdict", first_matching_label(verdict_conditions, "current")
        )
        self._verdicts.upsert(
            history_df.where(~verdict.eqNullSafe(F.col("recorded"))), tag
        )


def _emit_evicted_changes(changes_df: DataFrame) -> DataFrame:
    """Keep each row's latest change in state, and emit changes as they are superseded or expire."""

    def update_row_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_state = [state.get] if state.exists else []
        *version, is_tombstone, payload = max(
            previous_state + collect_struct_tuples(pdf_iter, "change"),
            key=lambda row: nulls_first(row[:2]),
        )
        evicted_rows = [
            (*key, *row[:3], "current")
            for row in previous_state
            if list(row[:3]) != version and not row[3]
        ]
        expiry_millis = -(-version[2] // 1000)
        if not is_tombstone and expiry_millis < state.getCurrentWatermarkMs():
            is_tombstone = True
            evicted_rows.append((*key, *version, "expired"))
        state.update((*version, is_tombstone, None if is_tombstone else payload))
        if not is_tombstone and version[2] != _NO_EXPIRY_SENTINEL:
            state.setTimeoutTimestamp(max(expiry_millis, 1))
        if evicted_rows:
            yield pd.DataFrame(
                evicted_rows,
                columns=[*_ROW_KEY, *_VERSION_COLUMNS, "verdict"],
                dtype=object,
            )

    # Event-time timeouts need the watermark column, which Spark identifies by its metadata. A bigint is cheaper to convert.
    tick = F.unix_micros("tick").alias(
        "tick", metadata=changes_df.schema["tick"].metadata
    )
    grouped_changes = changes_df.select(
        *_ROW_KEY, F.struct(*_STATE_COLUMNS).alias("change"), tick
    ).groupBy(*_ROW_KEY)
    return grouped_changes.applyInPandasWithState(
        update_row_state,
        _OUTPUT_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )


def _with_timestamps(df: DataFrame) -> DataFrame:
    timestamp_columns = {
        name: F.timestamp_micros(F.nullif(F.col(name), F.lit(_NO_EXPIRY_SENTINEL)))
        for name in ("source_ts", "expired_at")
    }
    return df.withColumns(timestamp_columns)
