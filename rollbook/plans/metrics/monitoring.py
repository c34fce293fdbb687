"""Jobs that align time series, evaluate alert conditions and detect missing data."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import as_condition, full_match, record, sum_or_zero
from rollbook.functions.paths import segment
from rollbook.functions.predicates import in_time_range, equals, field
from rollbook.functions.times import HOUR, MINUTE, Instant, timestamp_literal
from rollbook.operators.intervals import intersect_intervals, find_interval_gaps
from rollbook.operators.joins import join_skewed_lookup
from rollbook.operators.series import (
    ALIGNERS,
    align_series,
    compute_counter_rates,
    find_series_gaps,
    find_threshold_runs,
)
from rollbook.operators.versions import get_latest_by_key
from rollbook.plans import NOW
from rollbook.plans.catalog import job
from rollbook.plans.resources.inventory import load_current_resources
from rollbook.sources.inputs import SERIES_KEY, load
from rollbook.workspace import checkpoint_df, checkpoint_with_metrics

log = logging.getLogger(__name__)


@job
def metric_align_series(
    spark: SparkSession,
    data_dir: str,
    *,
    period_seconds: int = HOUR,
    start: Instant | None = "2024-03-02T00:00:00Z",
    end: Instant | None = "2024-03-30T00:00:00Z",
    where: Column | str | None = "metric_kind = 'GAUGE'",
    aligners: Sequence[str] = tuple(ALIGNERS),
) -> DataFrame:
    """Align each series to fixed periods within the half-open interval [start, end)."""
    points_df = load(spark, data_dir, "metric_points").filter(as_condition(where))
    return align_series(
        points_df.filter(in_time_range("point_time", start, end, include_end=False)),
        SERIES_KEY,
        period_seconds,
        aligners,
    )


@job
def metric_counter_rates(
    spark: SparkSession, data_dir: str, *, period_seconds: int = HOUR
) -> DataFrame:
    """Convert cumulative counters to per-period increases and rates, handling counter resets."""
    counters_df = load(spark, data_dir, "metric_points").filter(
        equals("metric_kind", "CUMULATIVE")
    )
    return compute_counter_rates(counters_df, SERIES_KEY, period_seconds)


@job
def metric_threshold_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    metric_type: str = "cpu/utilization",
    threshold: float = 0.9,
    min_seconds: int = 5 * MINUTE,
    max_gap_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Backtest a threshold alert: find every interval in which a metric stayed above the threshold."""
    points_df = load(spark, data_dir, "metric_points").filter(
        equals("metric_type", metric_type)
    )
    return find_threshold_runs(
        points_df, ["resource_name"], threshold, max_gap_seconds, min_seconds
    )


@job
def metric_incidents_snoozed(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: str = "cpu-high",
    metric_type: str = "cpu/utilization",
    threshold: float = 0.9,
) -> DataFrame:
    """Find when an alert policy was firing by subtracting snoozed intervals from its incidents.

    A snooze is scoped to a project and optionally a zone and/or an instance, so each instance matches four scopes.
    """
    incident_key = ["resource_name", "started_at", "ended_at"]
    threshold_incidents_df = metric_threshold_incidents(
        spark, data_dir, metric_type=metric_type, threshold=threshold
    )
    interval_cols = {"start": F.col("started_at"), "end": F.col("ended_at")}
    incidents_df = checkpoint_df(
        threshold_incidents_df.select(*incident_key).withColumns(interval_cols)
    )
    project, zone, instance = (segment("resource_name", index) for index in (1, 3, 5))
    wildcard = F.lit(None).cast("string")
    scopes = [
        record(project=project, zone=scope_zone, instance_id=scope_instance)
        for scope_zone in (zone, wildcard)
        for scope_instance in (instance, wildcard)
    ]
    is_instance = full_match(
        F.col("resource_name"), "projects/[^/]*/zones/[^/]*/instances/[^/]*"
    )
    scoped_incidents_df = incidents_df.filter(is_instance).select(
        "*", F.inline(F.array(*scopes))
    )

    snoozes_df = (
        get_latest_by_key(
            load(spark, data_dir, "alert_snoozes").drop("display_name"),
            ["snooze_name"],
            ["revision"],
        )
        .withColumn("policy", F.explode("policies"))
        .filter(
            full_match(
                F.col("policy"), f"projects/[^/]*/alertPolicies/{re.escape(policy)}"
            )
        )
        .withColumnsRenamed({"start_time": "start", "end_time": "end"})
        .select(
            segment("policy", 1).alias("project"), "resource_filter.*", "start", "end"
        )
    )
    snoozed_intervals_df = intersect_intervals(
        scoped_incidents_df, snoozes_df, ["project", "zone", "instance_id"]
    )
    return find_interval_gaps(
        incidents_df, snoozed_intervals_df, incident_key
    ).withColumnsRenamed({"start": "alert_from", "end": "alert_to"})


def load_monitored_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``name`` and ``parent`` of the instances that are expected to report metrics."""
    monitored = field("labels.monitored").alias("monitored")
    return load_current_resources(
        spark, data_dir, ["instances"], "parent", monitored
    ).filter(equals("monitored", "true"))


@job
def metric_absence_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    longer_than_seconds: int = HOUR,
    start: Instant = "2024-03-01T00:00:00Z",
    end: Instant = NOW,
) -> DataFrame:
    """Backtest an absence alert: find every gap longer than the given duration in a monitored instance's data.

    Gaps are clipped to the time range, so an instance that never reported yields one row spanning the whole range.
    """
    monitored_df = checkpoint_df(
        load_monitored_instances(spark, data_dir).select(
            F.col("name").alias("resource_name")
        )
    )
    points_df = load(spark, data_dir, "metric_points").filter(
        in_time_range("point_time", start, end)
    )
    boundaries_df = monitored_df.withColumn(
        "point_time",
        F.explode(F.array(timestamp_literal(start), timestamp_literal(end))),
    )
    gaps_df = find_series_gaps(
        boundaries_df.union(points_df.select(*boundaries_df.columns)),
        ["resource_name"],
        longer_than_seconds,
    )
    return join_skewed_lookup(gaps_df, monitored_df, ["resource_name"], "left_semi")


@job
def metric_missing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise monitoring coverage per project, listing instances with no data and logging a warning if any exist."""
    points_df = load(spark, data_dir, "metric_points")
    point_counts_df = points_df.groupBy(F.col("resource_name").alias("name")).agg(
        F.count_distinct("point_id").alias("points")
    )
    summary_df = (
        load_monitored_instances(spark, data_dir)
        .join(point_counts_df, "name", "left")
        .groupBy("parent")
        .agg(
            F.count("*").alias("expected"),
            F.count("points").alias("reporting"),
            sum_or_zero("points").alias("points"),
            F.sort_array(
                F.collect_list(F.when(F.col("points").isNull(), F.col("name")))
            ).alias("unreachable"),
        )
    )
    summary_df, metrics = checkpoint_with_metrics(
        summary_df, unreachable=sum_or_zero(F.size("unreachable"))
    )
    if metrics["unreachable"]:
        log.warning(
            "%(unreachable)d monitored instances sent nothing; the result covers the others",
            metrics,
        )
    return summary_df
