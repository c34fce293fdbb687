"""Jobs that compute log volumes, latency percentiles and column profiles."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import as_condition, is_finite
from rollbook.functions.times import HOUR, period_start, utc_date
from rollbook.operators.reshape import route_rows
from rollbook.operators.statistics import describe_numbers, sketch_text_columns
from rollbook.plans.catalog import job
from rollbook.sources.inputs import load, spread
from rollbook.sources.tables import write_result
from rollbook.workspace import resolve_output_folder

PERCENTILES = (50, 90, 99)
PROFILED_COLUMNS = (
    "project_id",
    "service",
    "log_name",
    "severity",
    "text_payload",
    "http_request.request_url",
    "http_request.remote_ip",
)
STANDARD_METRICS = {
    "errors": "severity IN ('ERROR', 'CRITICAL')",
    "failed_requests": "http_request.status >= 500",
    "tracebacks": "contains(text_payload, 'Traceback')",
}


def compute_daily_volumes(entries_df: DataFrame) -> DataFrame:
    """Count distinct ``entries`` per project and UTC ``day``."""
    grouped = entries_df.groupBy("project_id", utc_date("logged_at").alias("day"))
    return grouped.agg(F.count_distinct("entry_id").alias("entries"))


@job
def log_daily_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    disposition: str = "WRITE_EMPTY",
    output: str | None = None,
) -> DataFrame:
    """Write daily entry counts per project using a write disposition: write if empty, overwrite or append."""
    volumes_df = compute_daily_volumes(load(spark, data_dir, "log_entries"))
    return write_result(
        volumes_df, resolve_output_folder(spark, output), disposition
    ).read()


@job
def log_metric_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    metrics: Mapping[str, Column | str] = STANDARD_METRICS,
    period_seconds: int = HOUR,
) -> DataFrame:
    """Compute log-based counter metrics: the number of entries matching each named filter per project and period."""
    filters = {name: as_condition(condition) for name, condition in metrics.items()}
    return (
        route_rows(load(spark, data_dir, "log_entries"), filters, "metric")
        .groupBy(
            "metric",
            "project_id",
            period_start("logged_at", period_seconds).alias("period_start"),
        )
        .agg(F.count_distinct("entry_id").alias("entries"))
    )


@job
def request_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per project and service."""
    latency = F.col("http_request.latency_ms")
    requests_df = (
        load(spark, data_dir, "log_entries")
        .filter(F.col("http_request").isNotNull())
        .select(
            "entry_id",
            "project_id",
            "service",
            F.when(is_finite(latency), latency).alias("latency"),
        )
    )
    return describe_numbers(
        requests_df,
        ["project_id", "service"],
        F.col("latency"),
        PERCENTILES,
        ["entry_id"],
    ).select(
        "project_id",
        "service",
        (F.col("non_null") + F.col("missing")).alias("requests"),
        F.col("non_null").alias("measured"),
        *[f"p{percent}" for percent in PERCENTILES],
    )


@job
def request_latency_percentiles_approx(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.005
) -> DataFrame:
    """Estimate daily and overall latency percentiles per service, shuffling only quantile sketches.

    Redelivered entries are not deduplicated, because that would require a full shuffle.
    """
    latency = F.col("http_request.latency_ms")
    requests_df = load(spark, data_dir, "log_entries").filter(
        F.col("service").isNotNull() & is_finite(latency)
    )
    periods = F.array(utc_date("logged_at").cast("string"), F.lit("all"))
    # Reserve half of the allowed rank error for merging sketches.
    estimates = F.percentile_approx(
        latency, [percent / 100 for percent in PERCENTILES], int(2 / rank_error)
    )
    return (
        requests_df.withColumn("period", F.explode(periods))
        .groupBy("service", "period")
        .agg(
            F.count("*").alias("measured"),
            *[estimates[i].alias(f"p{p}") for i, p in enumerate(PERCENTILES)],
        )
    )


@job
def log_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the log's string columns with approximate distinct counts and frequent values in a single pass.

    Redelivered entries are not deduplicated.
    """
    columns = {path.rpartition(".")[2]: F.col(path) for path in PROFILED_COLUMNS}
    return sketch_text_columns(spread(load(spark, data_dir, "log_entries")), columns)
