"""Status and duration reports for long-running operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.arrays import first_where
from rollbook.functions.durations import coarse_text, elapsed_text
from rollbook.functions.expressions import first_matching_label, floor_div
from rollbook.functions.paths import segment
from rollbook.functions.predicates import (
    compare_time,
    equals,
    has_element,
    matches_include_list,
)
from rollbook.functions.text import truncated
from rollbook.functions.times import (
    MICROS_PER_SECOND,
    Instant,
    from_epoch_millis,
    micros_until,
    millis_display,
    parse_rfc3339,
    time_text,
)
from rollbook.operators.reshape import with_pushdown_barrier
from rollbook.operators.versions import get_latest_by_key
from rollbook.plans.catalog import job
from rollbook.sources.inputs import load

# The error code for a timeout, the error reason for exceeding the concurrent operations quota, and
# the API version that identifies the platform's internal operations.
DEADLINE_EXCEEDED = 4
QUOTA_REASON = "CONCURRENT_OPERATIONS_QUOTA_EXCEEDED"
INTERNAL_API_VERSION = "v1internal1"

MAX_REASON_LENGTH = 80


@job
def operation_status_report(
    spark: SparkSession,
    data_dir: str,
    *,
    verbs: Sequence[str] = ("create", "update", "delete")
) -> DataFrame:
    """List user-initiated operations with their status, zone, truncated failure reason and quota error flag."""
    polls_df = load(spark, data_dir, "cloud_operations").select(
        "name", "poll_id", "verb", "done", "error", "metadata"
    )
    status_conditions = {
        "WAITING": ~equals("done", True),
        "SUCCESS": F.col("error").isNull(),
        "TIMEOUT": equals("error.code", DEADLINE_EXCEEDED),
    }
    return (
        get_latest_by_key(polls_df, ["name"], ["poll_id"])
        .filter(matches_include_list("verb", verbs))
        .select(
            "name",
            segment("name", 3).alias("zone"),
            first_where("metadata", lambda entry: entry["attribute"] == "apiVersion")[
                "setting"
            ].alias("api_version"),
            first_matching_label(status_conditions, "FAILURE").alias("status"),
            truncated("error.message", MAX_REASON_LENGTH, undefined="").alias(
                "failure_reason"
            ),
            has_element("error.details.reason", QUOTA_REASON).alias("quota_error"),
        )
        .filter(~equals("api_version", INTERNAL_API_VERSION))
    )


@job
def operation_times(
    spark: SparkSession,
    data_dir: str,
    *,
    created_from: Instant = "2024-03-05T02:00:00+02:00"
) -> DataFrame:
    """Parse RFC 3339 timestamps and format times and durations for polls created at or after ``created_from``."""
    polls_df = with_pushdown_barrier(
        load(spark, data_dir, "cloud_operations"), created=parse_rfc3339("create_time")
    )
    elapsed_micros = F.col("elapsed")
    return (
        polls_df.filter(compare_time("created", ">=", created_from))
        .withColumn("elapsed", micros_until("created", parse_rfc3339("end_time")))
        .withColumn(
            "seconds",
            F.when(elapsed_micros >= 0, floor_div(elapsed_micros, MICROS_PER_SECOND)),
        )
        .select(
            "poll_id",
            "created",
            time_text("created", "%Y-%m-%dT%H:%MZ").alias("created_minute"),
            millis_display("create_time").alias("created_display"),
            from_epoch_millis("queued_ms").alias("queued"),
            "seconds",
            elapsed_text("seconds").alias("duration_text"),
            coarse_text("seconds").alias("coarse_text"),
        )
    )
