"""Load API requests and parse their arguments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import first_matching_label
from rollbook.functions.index_sets import select_by_indexes
from rollbook.functions.predicates import exists, one_of
from rollbook.functions.text import tokens
from rollbook.operators.joins import join_skewed_lookup
from rollbook.plans.catalog import job
from rollbook.plans.resources.inventory import load_current_resources
from rollbook.sources.inputs import load


def load_requests(spark: SparkSession, data_dir: str, *verbs: str) -> DataFrame:
    """Load requests with any of the given verbs, renaming ``target`` to ``name`` to match the resource join key."""
    return (
        load(spark, data_dir, "api_requests")
        .filter(one_of("verb", verbs))
        .withColumnRenamed("target", "name")
    )


@job
def flag_tokenize(
    spark: SparkSession, data_dir: str, *, separators: str = ":,"
) -> DataFrame:
    """Tokenize update request flags into literals and separators. A dangling backslash produces an error row."""
    flags_df = load_requests(spark, data_dir, "update").filter(exists("argument"))
    tokens_df = flags_df.select(
        "request_id",
        F.posexplode_outer(tokens("argument", separators)).alias("position", "token"),
    )
    position = F.col("position")
    token_kind = first_matching_label(
        {"error": position.isNull(), "literal": position % 2 == 0}, "separator"
    )
    token_no = F.zeroifnull(position + 1)
    return tokens_df.select(
        "request_id",
        token_no.alias("token_no"),
        token_kind.alias("token_kind"),
        "token",
    )


@job
def node_index_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each requested resource's nodes by an index set such as ``0-3,5`` or ``ALL``."""
    requests_df = load_requests(spark, data_dir, "select_nodes").select(
        "request_id", "name", "argument"
    )
    resources_df = load_current_resources(
        spark, data_dir, ["queuedResources"], "members"
    )
    joined_df = join_skewed_lookup(requests_df, resources_df, ["name"]).withColumn(
        "nodes", select_by_indexes(F.col("members"), F.col("argument"))
    )
    outcome = first_matching_label(
        {"no_target": ~exists("list_pos"), "invalid": ~exists("nodes")}, "ok"
    )
    return joined_df.select("request_id", outcome.alias("outcome"), "nodes")
