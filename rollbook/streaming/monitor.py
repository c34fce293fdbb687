"""State and progress of change streams, derived from control events and change arrival times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.expressions import (
    first_matching_label,
    floor_div,
    null_as_false,
)
from rollbook.functions.times import (
    MICROS_PER_SECOND,
    Instant,
    to_epoch_micros,
    timestamp_literal,
)
from rollbook.operators.joins import join_skewed_lookup
from rollbook.operators.ordering import (
    group_sum,
    preceding_max,
    running_sum,
    apply_sliced_window,
)
from rollbook.operators.reshape import union_by_name
from rollbook.workspace import checkpoint_df


def get_stream_states(events_df: DataFrame, now: Instant) -> DataFrame:
    """Return each stream's ``db_name``, ``state``, ``state_since`` and the ``cutoff`` up to which it consumed changes.

    A start always transitions to RUNNING, a drain moves RUNNING to DRAINING, and a pause or failure ends either state.
    Events do not need to be replayed in order: a stream is never RUNNING after a drain, pause or failure, so the state
    depends only on the last such event, the last start, and the first events that follow each.
    """
    event = F.struct("event_time", "event_id", "action")

    def match_event(*actions: str, after: str | None = None) -> Column:
        is_later = ~null_as_false(event <= F.col(after)) if after else F.lit(True)
        return F.when(F.col("action").isin(*actions) & is_later, event)

    events_df = events_df.filter(F.col("event_time") <= timestamp_literal(now))
    last_events_df = events_df.groupBy("stream_name").agg(
        F.max(match_event("start")).alias("last_start"),
        F.max(match_event("drain", "pause", "fail")).alias("last_halt"),
    )
    streams_df = (
        join_skewed_lookup(events_df, last_events_df, ["stream_name"])
        .groupBy("stream_name")
        .agg(
            F.min_by("db_name", match_event("create")).alias("db_name"),
            F.bool_or(F.col("last_start").isNotNull()).alias("has_run"),
            F.min(match_event("start", after="last_halt")).alias("resume"),
            F.min(match_event("pause", "fail", after="last_start")).alias("stop"),
            F.min(match_event("drain", after="last_start")).alias("drain"),
        )
    )
    has_run = F.col("has_run")
    is_running = F.col("resume").isNotNull()
    state_conditions = {
        "NOT_STARTED": ~has_run,
        "RUNNING": is_running,
        "FAILED": F.col("stop.action") == "fail",
        "PAUSED": F.col("stop.action") == "pause",
    }
    return streams_df.select(
        "stream_name",
        "db_name",
        first_matching_label(state_conditions, "DRAINING").alias("state"),
        F.when(has_run, F.coalesce("resume", "stop", "drain")["event_time"]).alias(
            "state_since"
        ),
        F.when(is_running, timestamp_literal(now))
        .when(has_run, F.least("stop", "drain")["event_time"])
        .alias("cutoff"),
    )


def with_progress(
    states_df: DataFrame, changes_df: DataFrame, now: Instant
) -> DataFrame:
    """Replace each stream's ``cutoff`` with ``taken_changes``, ``pending_changes`` and ``lag_seconds``.

    Lag is the age of the oldest pending change. Many streams replicate the same database, so joining them to its changes
    would fan out. Instead, cutoffs are unioned with the arrivals, sorted newest first, and evaluated with running totals.
    """
    arrivals_df = (
        changes_df.filter(F.col("source_ts") <= timestamp_literal(now))
        .groupBy("db_name", (-F.unix_micros("received_at")).alias("recency"))
        .agg(
            F.count_distinct("change_seq").alias("changes"),
            (to_epoch_micros(now) - F.unix_micros(F.min("source_ts"))).alias("age"),
        )
    )
    states_df = checkpoint_df(
        states_df.withColumn(
            "recency", F.coalesce(-F.unix_micros("cutoff"), F.lit(2**63 - 1))
        )
    )
    # Cutoff rows have changes = 0, so they sort before arrivals with the same timestamp, which count as consumed.
    cutoffs_df = states_df.select(
        "db_name", "recency", F.lit(0).alias("changes")
    ).distinct()
    timeline_df = apply_sliced_window(
        union_by_name([arrivals_df, cutoffs_df]),
        ["db_name"],
        ["recency", "changes"],
        pending=running_sum("changes"),
        total=group_sum("changes"),
        oldest=preceding_max("age"),
    )
    return join_skewed_lookup(
        states_df, timeline_df.filter(F.col("changes") == 0), ["db_name", "recency"]
    ).select(
        *states_df.drop("cutoff", "recency").columns,
        (F.col("total") - F.col("pending")).alias("taken_changes"),
        F.col("pending").alias("pending_changes"),
        F.zeroifnull(floor_div(F.col("oldest"), MICROS_PER_SECOND)).alias(
            "lag_seconds"
        ),
    )
