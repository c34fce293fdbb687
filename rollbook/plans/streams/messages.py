"""Streaming jobs for log entries, metric points and asset versions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import as_condition, is_finite
from rollbook.functions.log_text import is_error
from rollbook.functions.predicates import (
    compares,
    compare_time,
    contains,
    equals,
    matches_include_list,
)
from rollbook.functions.times import HOUR, MINUTE, Instant, shifted
from rollbook.operators.reshape import union_by_name, route_rows
from rollbook.plans.catalog import job
from rollbook.plans.streams.intake import open_source, streaming_run
from rollbook.sources.inputs import SERIES_KEY
from rollbook.sources.replay import DEFAULT_DELIVERIES
from rollbook.sources.tables import Table, publish
from rollbook.streaming.asset_feed import AssetFeed
from rollbook.streaming.batches import play
from rollbook.streaming.sinks import start_deduplicated_append
from rollbook.streaming.subscription import Subscription
from rollbook.streaming.windows import WindowedAggregator
from rollbook.workspace import run_concurrently


def get_standard_sinks() -> dict[str, Column]:
    """Return the filter condition for each standard log sink, keyed by sink name."""
    is_audit = contains("log_name", "audit.example%2F")
    return {
        "audit": is_audit,
        "errors": is_error(F.col("severity"))
        | compares("http_request.status", ">=", 500),
        "default": ~is_audit & ~equals("severity", "DEBUG"),
    }


@job
def stream_log_route(
    spark: SparkSession,
    data_dir: str,
    *,
    sinks: Mapping[str, Column | str] | None = None,
    landing: str | None = None,
    batches: int = DEFAULT_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Route each full log entry exactly once to the partition of every sink whose filter it matches."""
    with streaming_run(spark, "stream_log_route", output, landing, sinks) as output:
        source = open_source(spark, data_dir, "log_entries", landing, batches, output)
        filters = {
            name: as_condition(condition)
            for name, condition in (sinks or get_standard_sinks()).items()
        }
        routed_entries = route_rows(source.stream(), filters, "sink")
        sink_table = Table(
            spark, f"{output}/sinks", routed_entries.schema, partition_by=["sink"]
        )
        play(source, start_deduplicated_append(routed_entries, sink_table, "entry_id"))
    return sink_table.read().select("sink", "entry_id", "project_id", "logged_at")


@job
def stream_drain_log_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    drain_time: Instant = "2024-03-20T12:30:00Z",
    landing: str | None = None,
    batches: int = DEFAULT_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Count log entries and errors per project and hour until the stream is drained.

    Entries received after ``drain_time`` are never ingested. Once the rest are counted, all windows
    are written to ``windows``, including those still open.
    """

    def filter_before_drain(entries: DataFrame) -> DataFrame:
        before_drain = entries.filter(compare_time("received_at", "<=", drain_time))
        return before_drain.select(
            "entry_id", "project_id", "logged_at", "received_at", "severity"
        )

    with streaming_run(
        spark, "stream_drain_log_counts", output, landing, drain_time
    ) as output:
        source = open_source(
            spark,
            data_dir,
            "log_entries",
            landing,
            batches,
            output,
            filter_before_drain,
        )
        aggregator = WindowedAggregator(
            source.stream(),
            f"{output}/counts",
            id_column="entry_id",
            keys=["project_id"],
            event_time="logged_at",
            period_seconds=HOUR,
            totals={
                "entries": F.count("*"),
                "errors": F.count_if(is_error(F.col("severity"))),
            },
        )
        play(source, aggregator.start())
    return publish(
        aggregator.read().withColumnRenamed("period_start", "window_start"),
        f"{output}/windows",
    ).read()


@job
def stream_metric_align(
    spark: SparkSession,
    data_dir: str,
    *,
    period_seconds: int = 10 * MINUTE,
    lateness_seconds: int = HOUR,
    landing: str | None = None,
    batches: int = DEFAULT_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Aggregate gauge points into tumbling windows in ``aligned``, routing late-arriving points to ``late``."""

    def filter_finite_gauges(points: DataFrame) -> DataFrame:
        return points.filter(equals("metric_kind", "GAUGE") & is_finite("reading"))

    with streaming_run(
        spark, "stream_metric_align", output, landing, period_seconds, lateness_seconds
    ) as output:
        source = open_source(
            spark,
            data_dir,
            "metric_points",
            landing,
            batches,
            output,
            filter_finite_gauges,
        )
        points = source.stream()
        is_late = F.col("received_at") > shifted("point_time", lateness_seconds)
        aggregator = WindowedAggregator(
            points.filter(~is_late),
            f"{output}/aligned",
            id_column="point_id",
            keys=SERIES_KEY,
            event_time="point_time",
            period_seconds=period_seconds,
            totals={
                "points": F.count("*"),
                "mean_value": F.avg("reading"),
                "max_value": F.max("reading"),
            },
        )
        late_table = Table(spark, f"{output}/late", points.schema)
        play(
            source,
            aggregator.start(),
            start_deduplicated_append(points.filter(is_late), late_table, "point_id"),
        )
    return aggregator.read()


@job
def stream_seek_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    seek_time: Instant = "2024-03-20T00:00:00Z",
    snapshot_time: Instant = "2024-03-25T00:00:00Z",
    snapshot_name: str = "before-release",
    landing: str | None = None,
    batches: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Consume the log as a subscription, then seek to a timestamp and to a snapshot, replaying from each to the end.

    The subscriber acknowledges all entries except errors. The snapshot captures its position after consuming
    everything published before ``snapshot_time``. Each replay is written to its own folder under ``replays``.
    """

    def select_message_columns(entries: DataFrame) -> DataFrame:
        return entries.select("entry_id", "project_id", "received_at", "severity")

    with streaming_run(
        spark,
        "stream_seek_replay",
        output,
        landing,
        seek_time,
        snapshot_time,
        snapshot_name,
    ) as output:
        topic = open_source(
            spark,
            data_dir,
            "log_entries",
            landing,
            batches,
            output,
            select_message_columns,
        )
        messages = topic.stream()
        subscription = Subscription(messages, f"{output}/subscription", "entry_id")
        play(topic, subscription.start(acknowledged=~equals("severity", "ERROR")))
        subscription.save_snapshot(snapshot_name, before=snapshot_time)

        replays = {
            kind: Table(spark, f"{output}/replays/{kind}", messages.schema)
            for kind in ("time", "snapshot")
        }
        run_concurrently(
            spark,
            lambda: subscription.seek(
                replays["time"], time=seek_time
            ).awaitTermination(),
            lambda: subscription.seek(
                replays["snapshot"], snapshot=snapshot_name
            ).awaitTermination(),
        )
    return union_by_name(
        table.read().select(
            F.lit(kind).alias("seek_kind"), "entry_id", "project_id", "received_at"
        )
        for kind, table in replays.items()
    )


@job
def stream_asset_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    asset_types: Sequence[str] = (
        "apps.cloud.example/Service",
        "apps.cloud.example/Job",
    ),
    landing: str | None = None,
    batches: int = DEFAULT_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Publish a notification with the asset's prior state for each incoming version of the selected asset types."""

    def filter_asset_types(versions: DataFrame) -> DataFrame:
        return versions.filter(matches_include_list("asset_type", asset_types)).drop(
            "body"
        )

    with streaming_run(
        spark, "stream_asset_feed", output, landing, asset_types
    ) as output:
        source = open_source(
            spark,
            data_dir,
            "asset_versions",
            landing,
            batches,
            output,
            filter_asset_types,
        )
        asset_feed = AssetFeed(spark, f"{output}/feed")
        play(source, asset_feed.start(source.stream()))
    return asset_feed.notices.read()
