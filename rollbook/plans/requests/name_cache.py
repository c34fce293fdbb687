"""The resource name cache used for command completion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import null_as_false
from rollbook.functions.paths import basename, dirname
from rollbook.functions.times import DAY, Instant, is_expired, shifted
from rollbook.operators.joins import join_skewed_lookup
from rollbook.plans import NOW
from rollbook.plans.catalog import job
from rollbook.plans.requests.commands import load_requests
from rollbook.sources.tables import publish
from rollbook.workspace import checkpoint_df, resolve_output_folder


def get_cached_names(results_df: DataFrame) -> DataFrame:
    """Return the names cached after applying create, delete and list results, with each table's last update time.

    A name's cache table is its prefix before the last slash; names without a slash are skipped.
    A list result overwrites every table it contains a name for. A name therefore stays cached if
    its latest event is not a delete and is no older than its table's latest list result.
    """
    verb = F.col("verb")
    request_id = F.col("request_id")
    names_df = checkpoint_df(
        results_df.withColumn("path", F.explode("names"))
        .filter(F.col("path").contains("/"))
        .groupBy("path")
        .agg(
            F.max(F.when(verb != "delete", request_id)).alias("added_by"),
            F.max(F.when(verb == "delete", request_id)).alias("deleted_by"),
            F.max(F.when(verb == "list", request_id)).alias("listed_by"),
            F.max("submitted_at").alias("mentioned_at"),
        )
        .withColumns({"cache_table": dirname("path"), "resource_id": basename("path")})
        .drop("path")
    )
    tables_df = names_df.groupBy("cache_table").agg(
        F.max("listed_by").alias("replaced_by"),
        F.max("mentioned_at").alias("touched_at"),
    )
    is_evicted = null_as_false(
        F.greatest("deleted_by", "replaced_by") > F.col("added_by")
    )
    cached_names_df = join_skewed_lookup(
        names_df.dropna(subset="added_by"), tables_df, ["cache_table"]
    ).filter(~is_evicted)
    return cached_names_df.select("cache_table", "resource_id", "touched_at")


@job
def name_cache_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    lifetime_days: int = 14,
    now: Instant = NOW,
    output: str | None = None
) -> DataFrame:
    """Rebuild the name cache from command results, flagging tables not updated within ``lifetime_days`` as expired.

    The output is sorted by cache table, so a read that filters on one table can skip the others' row groups.
    """
    names_df = get_cached_names(
        load_requests(spark, data_dir, "create", "delete", "list")
    )
    cache_df = names_df.withColumn(
        "expired", is_expired(shifted("touched_at", lifetime_days * DAY), now)
    )
    return publish(
        cache_df.orderBy("cache_table", "resource_id"),
        resolve_output_folder(spark, output),
    ).read()
