"""Time series operators. Each point has the series key columns, a ``point_id``, a ``point_time`` and a ``reading``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.expressions import null_as_false, is_finite
from rollbook.functions.times import MICROS_PER_SECOND, micros_until, period_start
from rollbook.operators.ordering import lag_value, running_sum, apply_sliced_window

# Maps each aligner to its output column and aggregate function.
ALIGNERS = {
    "count": ("points", F.count),
    "mean": ("mean_value", F.avg),
    "min": ("min_value", F.min),
    "max": ("max_value", F.max),
    "sum": ("sum_value", F.sum),
}


def align_series(
    points_df: DataFrame,
    series_keys: Sequence[str],
    period_seconds: int,
    aligners: Sequence[str],
) -> DataFrame:
    """Aggregate finite readings into one row per series and period. Redelivered points are deduplicated."""
    if not aligners or not set(aligners) <= ALIGNERS.keys():
        raise ValueError(f"choose aligners from {list(ALIGNERS)}, not {list(aligners)}")
    period = period_start("point_time", period_seconds).alias("period_start")
    deduplicated_df = (
        points_df.filter(is_finite("reading"))
        .select(*series_keys, period, "point_id", "reading")
        .distinct()
    )
    agg_exprs = [
        agg_func("reading").alias(name)
        for name, agg_func in map(ALIGNERS.get, aligners)
    ]
    return deduplicated_df.groupBy(*series_keys, "period_start").agg(*agg_exprs)


def compute_counter_rates(
    points_df: DataFrame, series_keys: Sequence[str], period_seconds: int
) -> DataFrame:
    """Compute a cumulative counter's ``increase``, elapsed ``seconds`` and ``rate`` per series and period.

    The delta between consecutive points is attributed to the later point's period. A decrease is treated
    as a counter reset, in which case the increase is the new reading.
    """
    readings_df = _deduplicate_points(points_df, series_keys)
    lagged_df = apply_sliced_window(
        readings_df,
        series_keys,
        ["point_time"],
        before=lag_value(F.struct("point_time", "reading")),
    )
    delta = F.col("reading") - F.col("before.reading")
    return (
        lagged_df.filter(F.col("before").isNotNull())
        .groupBy(
            *series_keys,
            period_start("point_time", period_seconds).alias("period_start"),
        )
        .agg(
            F.sum(F.when(delta < 0, F.col("reading")).otherwise(delta)).alias(
                "increase"
            ),
            (
                F.sum(micros_until("before.point_time", F.col("point_time")))
                / MICROS_PER_SECOND
            ).alias("seconds"),
        )
        .withColumn("rate", F.col("increase") / F.col("seconds"))
    )


def find_threshold_runs(
    points_df: DataFrame,
    series_keys: Sequence[str],
    threshold: float,
    max_gap_seconds: int,
    min_seconds: int,
) -> DataFrame:
    """Find maximal runs above ``threshold`` that last at least ``min_seconds`` with no gap over ``max_gap_seconds``.

    Each run has ``started_at``, ``ended_at``, its number of ``points`` and its ``peak``.
    """
    is_above_threshold = F.col("reading") > threshold
    readings_df = _deduplicate_points(points_df, series_keys)
    # Gaps and islands: consecutive readings above the threshold share the same running count of low readings.
    above_threshold_df = apply_sliced_window(
        readings_df,
        series_keys,
        ["point_time"],
        lows=running_sum((~is_above_threshold).cast("int")),
    ).filter(is_above_threshold)

    # A gap within one period of ``max_gap_seconds`` cannot break a run. Pre-aggregating by period gives the
    # window below one row per period, however densely the series is sampled.
    segments_df = above_threshold_df.groupBy(
        *series_keys, "lows", period_start("point_time", max_gap_seconds)
    ).agg(
        F.min("point_time").alias("started_at"),
        F.max("point_time").alias("ended_at"),
        F.count("*").alias("points"),
        F.max("reading").alias("peak"),
    )
    window = Window.partitionBy(*series_keys, "lows").orderBy("started_at")
    gap_micros = micros_until(F.lag("ended_at").over(window), F.col("started_at"))
    return (
        segments_df.withColumn(
            "after_gap", null_as_false(gap_micros > max_gap_seconds * MICROS_PER_SECOND)
        )
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy(*series_keys, "lows", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("points").alias("points"),
            F.max("peak").alias("peak"),
        )
        .filter(
            micros_until("started_at", F.col("ended_at"))
            >= min_seconds * MICROS_PER_SECOND
        )
        .drop("lows", "run")
    )


def find_series_gaps(
    points_df: DataFrame, series_keys: Sequence[str], longer_than_seconds: int
) -> DataFrame:
    """Find gaps over ``longer_than_seconds`` between consecutive points, from ``silent_from`` to ``silent_to``."""
    # Such a gap cannot fit within one period of that length, so only each period's first and last point are shuffled.
    periods_df = points_df.groupBy(
        *series_keys, period_start("point_time", longer_than_seconds).alias("period")
    ).agg(F.min("point_time").alias("silent_to"), F.max("point_time").alias("last"))
    gaps_df = apply_sliced_window(
        periods_df, series_keys, ["period"], silent_from=lag_value("last")
    )
    is_long_gap = (
        micros_until("silent_from", F.col("silent_to"))
        > longer_than_seconds * MICROS_PER_SECOND
    )
    return gaps_df.filter(is_long_gap).select(*series_keys, "silent_from", "silent_to")


def _deduplicate_points(points_df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Keep the finite reading with the highest ``point_id`` for each series and timestamp."""
    finite_df = points_df.filter(is_finite("reading"))
    return finite_df.groupBy(*series_keys, "point_time").agg(
        F.max_by("reading", "point_id").alias("reading")
    )
