"""Streaming jobs for change data capture (CDC) from the source databases."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.json_text import object_fields
from rollbook.functions.predicates import compare_time
from rollbook.functions.times import Instant
from rollbook.plans import NOW
from rollbook.plans.catalog import job
from rollbook.plans.store.state import parse_expiry_time
from rollbook.plans.streams.intake import open_source, streaming_run
from rollbook.sources.folders import literal
from rollbook.sources.inputs import ROW_KEY, load
from rollbook.sources.replay import DEFAULT_DELIVERIES
from rollbook.sources.tables import Table, publish
from rollbook.streaming.batches import CONTINUOUS_TRIGGER, play
from rollbook.streaming.breaches import FreshnessBreachTracker
from rollbook.streaming.expiry import RowExpiry
from rollbook.streaming.journal import get_batch_progress, read_journals, get_run_states
from rollbook.streaming.monitor import get_stream_states, with_progress
from rollbook.streaming.pacing import FRESHNESS_SECONDS, BatchSizeController
from rollbook.streaming.replica import Replica, SourceSelection
from rollbook.streaming.sinks import (
    MAX_ROTATION_SECONDS,
    RotatingFileSink,
    start_deduplicated_append,
)
from rollbook.workspace import (
    checkpoint_df,
    run_concurrently,
    resolve_output_folder,
    get_shared_folder,
)

PRIVATE_COLUMNS = {"accounts": ("tel_home", "tel_work")}


@job
def cdc_merge_replica(
    spark: SparkSession,
    data_dir: str,
    *,
    freshness_seconds: int = FRESHNESS_SECONDS,
    landing: str | None = None,
    batches: int = DEFAULT_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Merge the change stream into a replica to keep it in sync with its source, within a freshness SLA.

    The batch size adapts to meet the SLA. Batches that miss it are recorded in ``pace/missed``.
    """
    with streaming_run(spark, "cdc_merge_replica", output, landing) as output:
        source = open_source(spark, data_dir, "row_changes", landing, batches, output)
        replica = Replica(spark, f"{output}/replica")
        BatchSizeController(spark, output, freshness_seconds).play(
            source, replica.start
        )
    return replica.read().drop("origin")


@job
def cdc_freshness_breaches(
    spark: SparkSession,
    data_dir: str,
    *,
    freshness_seconds: int = FRESHNESS_SECONDS,
    landing: str | None = None,
    batches: int = DEFAULT_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Maintain a table of the intervals during which a replicated table breached the freshness SLA.

    The job adapts its batch size to keep its own latency within the same SLA. Batches that miss it are
    recorded separately in ``pace/missed``.
    """

    def select_change_metadata(changes: DataFrame) -> DataFrame:
        return changes.drop("row_key", "payload")

    with streaming_run(
        spark, "cdc_freshness_breaches", output, landing, freshness_seconds
    ) as output:
        source = open_source(
            spark,
            data_dir,
            "row_changes",
            landing,
            batches,
            output,
            select_change_metadata,
        )
        breach_tracker = FreshnessBreachTracker(
            spark, f"{output}/breaches", freshness_seconds
        )
        BatchSizeController(spark, output, freshness_seconds).play(
            source, breach_tracker.start
        )
    return breach_tracker.read()


@job
def cdc_append_history(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    batches: int = DEFAULT_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Write deduplicated changes, including deletes, to an append-only history partitioned by source table."""

    def to_history_rows(changes: DataFrame) -> DataFrame:
        target_table = F.concat_ws("_", "db_name", "table_name").alias("target_table")
        return changes.select(
            "change_seq", target_table, "row_key", "change_type", "source_ts", "payload"
        )

    with streaming_run(spark, "cdc_append_history", output, landing) as output:
        source = open_source(spark, data_dir, "row_changes", landing, batches, output)
        history = Table(
            spark,
            f"{output}/history",
            to_history_rows(source.stream()).schema,
            partition_by=["target_table"],
        )
        play(
            source,
            start_deduplicated_append(
                to_history_rows(source.stream()), history, "change_seq"
            ),
        )
    return history.read()


@job
def cdc_backfill_then_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    backfill_time: Instant = "2024-03-10T00:00:00Z",
    databases: Sequence[str] = ("shop_eu", "shop_us", "shop_apac"),
    excluded_tables: Sequence[str] = ("scratch",),
    excluded_columns: Mapping[str, Sequence[str]] = PRIVATE_COLUMNS,
    not_backfilled: Sequence[str] = ("sessions",),
    landing: str | None = None,
    batches: int = DEFAULT_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Backfill a replica from a snapshot as of ``backfill_time``, then stream the subsequent changes into it.

    Returns each row's origin and the names of its stored columns.
    """
    selection_args = (databases, excluded_tables, excluded_columns)
    run_options = (landing, backfill_time, selection_args, not_backfilled)
    with streaming_run(
        spark, "cdc_backfill_then_stream", output, *run_options
    ) as output:
        selection = SourceSelection(*selection_args)
        is_after_backfill = compare_time("source_ts", ">", backfill_time)

        def filter_incremental_changes(changes: DataFrame) -> DataFrame:
            return selection.restrict(changes.filter(is_after_backfill))

        backfill_changes = selection.restrict(
            load(spark, data_dir, "row_changes").filter(~is_after_backfill)
        )
        replica = Replica(spark, f"{output}/replica")
        source, _ = run_concurrently(
            spark,
            lambda: open_source(
                spark,
                data_dir,
                "row_changes",
                landing,
                batches,
                output,
                filter_incremental_changes,
            ),
            lambda: replica.backfill(backfill_changes, not_backfilled),
        )
        play(source, replica.start(source.stream()))
    column_names = F.sort_array(F.map_keys(object_fields("payload"))).alias(
        "column_names"
    )
    return replica.read().select(*ROW_KEY, "change_seq", "origin", column_names)


@job
def cdc_file_sink_rotation(
    spark: SparkSession,
    data_dir: str,
    *,
    rotation_seconds: int = MAX_ROTATION_SECONDS,
    rotation_mb: float = 50,
    landing: str | None = None,
    batches: int = DEFAULT_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Write every delivered change to gzipped JSON files partitioned by database, table and day, and read them back.

    With a landing folder as the source, output files are closed once per rotation interval. A historical replay
    doesn't wait for the interval: each batch closes its files immediately.
    """
    with streaming_run(spark, "cdc_file_sink_rotation", output, landing) as output:
        source = open_source(spark, data_dir, "row_changes", landing, batches, output)
        table_key = ["db_name", "table_name"]
        sink = RotatingFileSink(
            source.stream(),
            f"{output}/landed",
            table_key,
            "source_ts",
            rotation_seconds,
            rotation_mb,
        )
        play(source, sink.start(None if landing else CONTINUOUS_TRIGGER))
    return sink.read().select(
        "change_seq",
        "folder",
        "row_key",
        "change_type",
        "source_ts",
        "received_at",
        "payload",
    )


@job
def stream_row_ttl(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "sessions",
    expiry_field: str = "expires_at",
    end: Instant = NOW,
    landing: str | None = None,
    batches: int = DEFAULT_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Expire a table's rows on the stream once the time in ``expiry_field`` passes, and return every expiration.

    A row written with an expiry time in the past expires at its write time. A rerun may set a later ``end``.
    """

    def with_expiry(changes: DataFrame) -> DataFrame:
        return (
            changes.filter(F.col("table_name") == table)
            .withColumn(
                "expiry",
                F.when(
                    F.col("change_type") != "DELETE",
                    parse_expiry_time("payload", expiry_field),
                ),
            )
            .withColumn(
                "expired_at",
                F.when(F.col("expiry").isNotNull(), F.greatest("expiry", "source_ts")),
            )
            .drop("expiry")
        )

    with streaming_run(
        spark, "stream_row_ttl", output, landing, table, expiry_field
    ) as output:
        source = open_source(
            spark, data_dir, "row_changes", landing, batches, output, with_expiry
        )
        state = RowExpiry(spark, f"{output}/state")
        play(source, state.start(source.stream(), until=end))
        state.advance(end)
        play(source, state.start(source.stream(), until=end))
    return state.expiries().select("change_seq", "db_name", "row_key", "expired_at")


@job
def stream_state_report(
    spark: SparkSession,
    data_dir: str,
    *,
    now: Instant = NOW,
    job_outputs: Sequence[str] = (),
    checked_at: Instant | None = None,
    output: str | None = None,
) -> DataFrame:
    """Report each change stream's state, progress and lag as of ``now``, from its control events. Starts no streams.

    The library's own streaming jobs are reported separately in ``runs`` and ``batches``. These cover jobs that wrote
    to ``job_outputs`` or, if it is empty, to the shared folder. A run whose heartbeat had stopped by ``checked_at``
    is considered failed. Heartbeats use wall-clock time, so ``checked_at`` defaults to the current time.
    """
    output = resolve_output_folder(spark, output)
    output_globs = [*map(literal, job_outputs)] or [
        f"{literal(get_shared_folder(spark))}/*"
    ]
    journal_entries = checkpoint_df(read_journals(spark, output_globs))
    run_concurrently(
        spark,
        lambda: publish(get_run_states(journal_entries, checked_at), f"{output}/runs"),
        lambda: publish(get_batch_progress(journal_entries), f"{output}/batches"),
    )
    states = get_stream_states(load(spark, data_dir, "stream_events"), now)
    return with_progress(states, load(spark, data_dir, "row_changes"), now)
